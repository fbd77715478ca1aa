"""Tests for row counts pushed down to an embedded database, used to audit ingested daily partitions."""

from datetime import date, datetime

import pytest

from storekeep.plans.catalog.columns import metastore_table_stats
from storekeep.plans.counts.row_counts import count_database, table_row_counts
from storekeep.plans.counts.sizes import growth_lookup
from storekeep.plans.ingest.external import ingest_database
from tests.build import create_embedded_database, make_data_dir, collect_sorted


@pytest.fixture
def source(spark):
    database = create_embedded_database(spark, "audited")
    database.execute(
        "CREATE TABLE big (n INT)", "INSERT INTO big VALUES (1), (1), (NULL)"
    )
    database.execute("CREATE TABLE bare (t CLOB)")
    return database


@pytest.fixture
def land(spark, source, out_dir):
    def ingest_day(day: int, *denylist: str):
        load_time = datetime(2024, 3, day + 1, 2)
        ingest_database(
            spark,
            source="audited",
            location=out_dir,
            load_time=load_time,
            deny=denylist,
            connections=1,
        )

    return ingest_day


def test_row_counts_are_pushed_down_to_database(spark, source):
    source.execute(*(f'CREATE TABLE "it\'s ""{n}""" (n INT)' for n in range(5)))
    counts_df = count_database(spark, source="audited", connections=2)
    assert dict(counts_df.collect()) == {"BIG": 3, "BARE": 0} | {
        f'it\'s "{n}"': 0 for n in range(5)
    }
    scans = counts_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ] == [4, 3]
    assert (
        collect_sorted(source.row_counts(["BIG", "BIG"])) == [("BIG", 3)]
        and source.row_counts([]).isEmpty()
    )


def test_table_row_counts_deduplicates_table_names(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, name_lists=[(1, "a"), (1, "a"), ()])
    counts_df = table_row_counts(
        spark, data_dir, tables=["name_lists", "job_logs", "name_lists"]
    )
    assert collect_sorted(counts_df) == [("job_logs", 0), ("name_lists", 3)]
