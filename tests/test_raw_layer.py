from datetime import date, datetime
from pathlib import Path

import pytest
from pyarrow import orc
from storekeep.plans.expected import read_expected_sql
from storekeep.plans.ingest import archives, loads, specs
from storekeep.sources.day_tables import DayPartitionedTable
from storekeep.sources.outputs import JobOutput
from storekeep.sources.warehouse import Warehouse
from tests.build import make_data_dir, make_df, collect_sorted
from tests.compare import assert_matches_sql

LOAD_TIME = datetime(2024, 4, 1, 2)
SPECIAL_CHARS_TEXT = 'it\'s \\ "${env:HOME}"\r\n日'


def test_ods_type_projection_round_trips_source_values(spark, tiny_dir):
    source_types = dict(spark.read.parquet(f"{tiny_dir}/lineitem.parquet").dtypes)
    restored_df = loads.ods_type_projection(spark, tiny_dir).selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in source_types.items())
    )
    assert_matches_sql(restored_df, tiny_dir, "SELECT * FROM lineitem")


def test_day_partitions_are_overwritten_independently(spark, out_dir):
    def list_partition_files() -> dict[str, set[Path]]:
        return {
            day_dir.name[-1]: set(day_dir.glob("*.orc"))
            for day_dir in Path(out_dir, "t").glob("partition_day=*")
        }

    df = make_df(
        spark,
        "n int, partition_day string",
        [(1, "01"), (2, "02"), (3, "03"), (4, "04"), (4, "04")],
    )
    table = DayPartitionedTable(Warehouse(spark, out_dir), "t", df.schema)
    table.replace_days(df)
    untouched_files = list_partition_files()["4"]
    table.replace_day("01", df.limit(0))
    for _ in range(2):
        table.replace_day("02", df.filter("n = 1"))
        table.replace_days(
            make_df(spark, "n int, partition_day string", [(9, "03"), (9, "05")])
        )
    expected = [(1, "02"), (4, "04"), (4, "04"), (9, "03"), (9, "05")]
    assert (
        collect_sorted(table.read()) == expected
        and list_partition_files()["4"] == untouched_files
    )
    assert {orc.ORCFile(file).compression for file in untouched_files} == {
        "UNCOMPRESSED"
    }

    reopened_table = DayPartitionedTable(
        Warehouse(spark, out_dir, "another_catalog"), "t", df.schema
    )
    assert collect_sorted(reopened_table.read()) == expected
    with pytest.raises(ValueError, match="defined as"):
        DayPartitionedTable(Warehouse(spark, out_dir), "t", spark.range(1).schema)


def test_rejects_table_where_overwrite_would_drop_all_partitions(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    df = make_df(spark, "n int, partition_day string", [(1, "01")])
    warehouse.create_table("t", df.schema, "orc", partition_by="partition_day")
    with pytest.raises(ValueError, match="would lose all days"):
        DayPartitionedTable(warehouse, "t", df.schema).replace_days(df)


def test_ingest_column_lists(spark, hostile_dir):
    assert_matches_sql(
        specs.ods_ingest_specs(spark, hostile_dir).drop("ddl"),
        hostile_dir,
        read_expected_sql("ingest_column_lists"),
    )


def test_generated_ddl_escapes_special_characters_in_names_and_comments(
    spark, tmp_path
):
    data_dir = make_data_dir(
        tmp_path,
        catalog_tables=[(1, 1, "mysql", "front", "awkward", SPECIAL_CHARS_TEXT)],
        catalog_columns=[
            (1, 2, "A `b` \"c'", "bigint", "bigint", None, None, SPECIAL_CHARS_TEXT),
            (1, 1, "ID", "int", "int(11)"),
        ],
    )
    spark.sql(
        specs.ods_ingest_specs(spark, data_dir)
        .first()
        .ddl.replace("STORED AS ORC\n", "")
    )
    assert spark.catalog.getTable("ods_awkward_dd_f").description == SPECIAL_CHARS_TEXT
    schema = spark.table("ods_awkward_dd_f").schema
    assert schema.names == [
        "id",
        "a `b` \"c'",
        "data_create_time",
        "data_last_upd_time",
        "partition_day",
    ]
    assert [field.dataType.simpleString() for field in schema] == [
        "int",
        *["string"] * 4,
    ]
    assert schema[1].metadata["comment"] == SPECIAL_CHARS_TEXT


def test_sql_scan_binds_parameters_and_preserves_session_temp_views(spark, hostile_dir):
    spark.range(1).createTempView("name_lists")
    sql = "SELECT DISTINCT entry FROM NAME_LISTS WHERE entry = :entry"
    assert collect_sorted(
        loads.warehouse_sql_scan(
            spark, hostile_dir, sql=sql, parameters={"entry": "it's"}
        )
    ) == [("it's",)]
    assert loads.warehouse_sql_scan(
        spark, hostile_dir, sql=sql, parameters={"entry": "' OR ''='"}
    ).isEmpty()
    assert spark.table("name_lists").columns == ["id"] and spark.catalog.dropTempView(
        "name_lists"
    )


def test_sql_scan_reads_published_job_output(spark, out_dir):
    JobOutput(spark, out_dir).publish("numbers", spark.range(3))
    assert collect_sorted(
        loads.warehouse_sql_scan(spark, out_dir, sql="SELECT sum(id) FROM numbers")
    ) == [(3,)]


def test_archives_overwrite_only_target_partitions(spark, tmp_path, out_dir):
    runs = [
        (1, 1, "p", "f", 70, None, 0, 0),
        (2, 1, "p", "f", 50, None, 0, 1),
        (3, 1, "p", "f", None, None, 0, -1),
    ]
    counts = [(1, "t", None, 5, date(2024, 3, day)) for day in (1, 1, 2)]
    data_dir = make_data_dir(tmp_path, execution_flows=runs, count_history=counts)
    archives.archive_runs(spark, data_dir, location=out_dir)
    archives.archive_counts(spark, data_dir, location=out_dir)

    data_dir = make_data_dir(tmp_path, execution_flows=runs[:1])
    run_summary_df = archives.archive_runs(spark, data_dir, location=out_dir)
    count_summary_df = archives.archive_counts(
        spark, data_dir, location=out_dir, day=date(2024, 3, 2)
    )
    assert collect_sorted(run_summary_df) == [
        ("19700101", 1, 1, 1, 1),
        ("unstarted", 1, 0, 3, 3),
    ]
    assert collect_sorted(count_summary_df) == [("20240301", 1, 2, 1)]
