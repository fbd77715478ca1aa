import re
import shutil

import pytest
from pyspark.sql.functions import lit

from storekeep.operators import catalog
from storekeep.plans.catalog.columns import bucket_catalog, nest_table_columns
from storekeep.plans.expected import read_expected_sql
from storekeep.plans.registry import JOBS
from storekeep.sources.bucketed import publish_bucketed, read_current_version
from storekeep.sources.tables import read_catalog
from storekeep.sources.versioned import VersionedTable
from tests.build import get_executed_plan, collect_sorted
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def bucketed_dir(spark, tiny_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("bucketed") / "data folder")
    bucket_catalog(spark, tiny_dir, buckets=3, out_dir=data_dir)
    shutil.copy(f"{tiny_dir}/name_lists.parquet", data_dir)
    return data_dir


@pytest.mark.parametrize(
    "join", [catalog.source_columns, catalog.warehouse_columns, catalog.serving_columns]
)
def test_bucketed_join_avoids_shuffle(spark, bucketed_dir, no_broadcast, join):
    plan = get_executed_plan(join(*read_catalog(spark, bucketed_dir)))
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan
        and len(re.findall("Bucketed: true", plan)) == 2
    )


def test_nest_table_columns_avoids_shuffle(spark, bucketed_dir):
    assert "Exchange" not in get_executed_plan(nest_table_columns(spark, bucketed_dir))


@pytest.mark.parametrize(
    "job", ["mysql_column_catalog", "hive_column_catalog", "nest_table_columns"]
)
def test_bucketing_does_not_change_results(spark, bucketed_dir, tiny_dir, job):
    assert (
        assert_matches_sql(
            JOBS[job](spark, bucketed_dir), tiny_dir, read_expected_sql(job)
        )
        > 0
    )


def test_append_drops_bucketing_and_partitioned_table_is_rejected(spark, out_dir):
    publish_bucketed(spark.range(3), out_dir, "id", 2)
    assert not any("bucketed" in table.name for table in spark.catalog.listTables())
    VersionedTable(spark, out_dir, partition=lit("late")).append(spark.range(1))
    assert collect_sorted(
        read_current_version(spark, out_dir).groupBy("id").count()
    ) == [(0, 2), (1, 1), (2, 1)]
    with pytest.raises(ValueError, match="partitions"):
        publish_bucketed(spark.range(3), out_dir, "id", 2)
