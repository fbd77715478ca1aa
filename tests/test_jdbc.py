"""Test the JDBC connector against embedded Derby, which runs in-process and opens no network port."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from storekeep.plans.counts.row_counts import monitor_watched_tables
from storekeep.plans.counts.sizes import growth_lookup
from storekeep.plans.ingest import external
from storekeep.plans.locks.waits import lock_root_blockers
from storekeep.sources.jdbc import SETTING_PREFIX, Connection, JdbcDatabase, LoadError
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table
from tests.build import create_embedded_database, make_data_dir, make_df, collect_sorted

DATABASE_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def database(spark) -> JdbcDatabase:
    database = create_embedded_database(spark, "main")
    database.execute(
        'CREATE TABLE "t" ("id" INT PRIMARY KEY, "code" VARCHAR(3))',
        """INSERT INTO "t" VALUES (1, 'a')""",
    )
    return database


def test_values_round_trip_and_partitioned_reads_return_each_row_once(spark, database):
    rows = [
        (
            2**63 - 1,
            None,
            'it\'s "x" \\ \r\n日\N{PACKAGE} ',
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30, 0, 7),
        ),
        (-(2**63), 5, "", None, None),
        *[(0, 1000, None, date(2024, 3, 31), None)] * 3,
        (None, 5, "x" * 100_000, None, None),
    ]
    input_df = make_df(
        spark, "big bigint, small int, words string, day date, at timestamp_ntz", rows
    )
    database.create_table("odd name", input_df.schema)
    database.append("odd name", input_df)
    for partition_column in (None, "small", "day"):
        result_df = database.read("odd name", partition_column)
        assert result_df.rdd.getNumPartitions() > 1 and collect_sorted(
            result_df
        ) == collect_sorted(input_df)
    query_df = external.read_database(
        spark, source="main", sql='SELECT "small" FROM "odd name" WHERE "small" < 9;'
    )
    assert collect_sorted(query_df) == [(5,), (5,)]


@pytest.mark.parametrize(
    ("key", "step"), [("PRIMARY KEY", 1), ("PRIMARY KEY", 1000), ("", 1000)]
)
def test_read_balances_partitions_despite_skewed_first_column_or_outlier_id(
    spark, database, key, step
):
    database.execute(f'CREATE TABLE "runs" ("site" INT, "id" BIGINT {key})')
    database.append(
        "runs",
        make_df(
            spark,
            "site int, id bigint",
            [(1, n * step) for n in range(399)] + [(2, 399 * step**4)],
        ),
    )
    partition_sizes = [
        row[1]
        for row in database.read("runs").groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 130


def test_replace_rolls_back_on_primary_key_violation(spark, database):
    with pytest.raises(DATABASE_ERRORS):
        database.replace(
            "t", make_df(spark, "id int, code string", [(2, "b"), (2, "c")])
        )
    assert (collect_sorted(database.read("t")), database.table_names()) == (
        [(1, "a")],
        ["t"],
    )


def test_extra_settings_become_connection_properties(spark):
    spark.conf.set(f"{SETTING_PREFIX}.tuned.url", "jdbc:postgresql://h/d")
    spark.conf.set(f"{SETTING_PREFIX}.tuned.gssEncMode", "disable")
    assert Connection.from_settings(spark, "tuned").properties() == {
        "gssEncMode": "disable"
    }


def test_monitor_watched_tables_uses_database_counts_and_catalog_descriptions(
    spark, database, tmp_path, out_dir
):
    def run_monitor(day, comment, *table_names):
        data_dir = make_data_dir(
            tmp_path,
            catalog_tables=[(1, 1, "gp", "public", "t", comment)],
            catalog_columns=[(1, 1, "id", "int", "int", None, None, "Key")],
            name_lists=[
                *((1, "count_watch", name) for name in table_names),
                (2, "count_watch", "elsewhere"),
            ],
        )
        return monitor_watched_tables(
            spark,
            data_dir,
            source="main",
            site_id=1,
            day=date(2024, 3, day),
            out_dir=out_dir,
        )

    run_monitor(1, None, "t", "t")
    for table_names, error in [((), ValueError), (("t", "nowhere"), LookupError)]:
        with pytest.raises(error):
            run_monitor(2, "Never stored", *table_names)
    run_monitor(3, "After a gap", "t")
    database.execute("""INSERT INTO "t" VALUES (2, 'b')""")
    assert collect_sorted(
        run_monitor(4, "Things", "t"), "run_no", "table_desc", "table_cnt", "ratio"
    ) == [(1, "", 1, 0.0), (2, "After a gap", 1, 0.0), (3, "Things", 2, 2.0)]
    *_, (last_payload,) = reports = collect_sorted(
        JobOutput(spark, out_dir).outbox.read(), "payload"
    )
    assert (
        len(reports) == 3
        and "2024-03-04\\nThings(t) rows=2 ratio=2.0000" in last_payload
    )


def test_query_on_missing_table_raises(database):
    with pytest.raises(DATABASE_ERRORS):
        database.query("SELECT * FROM nowhere")


def test_append_matches_columns_by_name_and_is_atomic(spark, database):
    assert (
        database.append("t", make_df(spark, "CODE string, ID string", [("b", "2")]))
        == 1
    )
    assert database.append("t", make_df(spark, "id int, code string", [])) == 0
    with pytest.raises(DATABASE_ERRORS):
        database.append(
            "t", make_df(spark, "id int, code string", [(3, "c"), (4, "d"), (1, "key")])
        )
    assert collect_sorted(database.read("t")) == [(1, "a"), (2, "b")]
    assert database.table_names() == ["t"]


@pytest.mark.parametrize(
    ("schema", "row", "error"),
    [
        ("id int, code string", (2, "too long"), LoadError),
        ("id int, code string", (None, "b"), LoadError),
        ("id double, code string", (2.5, "b"), LoadError),
        ("id int, other string", (2, "b"), ValueError),
    ],
)
def test_schema_violations_leave_target_unchanged(spark, database, schema, row, error):
    with pytest.raises(error):
        database.replace("t", make_df(spark, schema, [row]))
    assert collect_sorted(database.read("t")) == [(1, "a")]


def test_replace_preserves_schema_and_can_read_from_target(database):
    original_schema = database.table_schema("t")
    database.replace("t", database.read("t").selectExpr("id + 1 AS id", "code"))
    assert collect_sorted(database.read("t")) == [(2, "a")]
    database.replace("t", database.read("t").limit(0))
    assert (
        database.read("t").isEmpty() and database.table_schema("t") == original_schema
    )


def test_load_database_appends_or_overwrites_from_parquet(spark, database, tmp_path):
    make_df(spark, "id int, code string", [(2, "b")]).write.parquet(
        str(tmp_path / "t.parquet")
    )
    assert collect_sorted(
        external.load_database(spark, str(tmp_path), target="main", table="t")
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted(
        external.load_database(
            spark, str(tmp_path), target="main", table="t", replace=True
        )
    ) == [(2, "b")]


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    count_rows = database._row_count

    def count_after_task_retry(table: str) -> int:
        monkeypatch.undo()
        database.execute(f"INSERT INTO {table} VALUES (2, 'b')")
        return count_rows(table)

    monkeypatch.setattr(database, "_row_count", count_after_task_retry)
    database.append("t", make_df(spark, "id int, code string", [(2, "b")]))
    assert collect_sorted(database.read("t")) == [(1, "a"), (2, "b")]


def test_ingest_database_writes_to_raw_layer(spark, database, out_dir):
    result_df = external.ingest_database(
        spark, source="main", location=out_dir, load_time=datetime(2024, 3, 1, 2)
    )
    assert collect_sorted(result_df.filter("ordinal < 3")) == [
        ("ods_t_dd_f", "code", 2, "string", "20240229", 1, 1),
        ("ods_t_dd_f", "id", 1, "int", "20240229", 1, 1),
    ]


def test_append_is_idempotent_after_post_commit_failure(spark, database, monkeypatch):
    database.execute('CREATE TABLE "log" ("n" INT)')
    execute = database.execute
    batch_df = make_df(spark, "n int", [(5,), (5,)])

    def fail_after_commit(*statements):
        execute(*statements)
        if statements[-1].startswith('INSERT INTO "log"'):
            raise InterruptedError

    monkeypatch.setattr(database, "execute", fail_after_commit)
    with pytest.raises(InterruptedError):
        database.append("log", batch_df, "monday")
    retry_db = JdbcDatabase.named(spark, "main")
    assert (
        retry_db.append("log", batch_df, "monday"),
        retry_db.append("log", batch_df, "Monday"),
    ) == (0, 2)
    assert (collect_sorted(retry_db.row_counts(["log"])), retry_db.table_names()) == (
        [("log", 4)],
        ["log", "t"],
    )


def test_rolled_back_batch_can_be_retried(spark, database):
    with pytest.raises(DATABASE_ERRORS):
        database.append(
            "t", make_df(spark, "id int, code string", [(2, "b"), (1, "key")]), 7
        )
    assert (
        database.append("t", make_df(spark, "id int, code string", [(2, "b")]), 7) == 1
    )
