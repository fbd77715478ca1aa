"""Tests for daily partition loads with schema evolution, table recovery from storage, and layer builds."""

import re
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from storekeep.plans.ingest.loads import warehouse_sql_scan
from storekeep.plans.warehouse.layers import build_layer
from storekeep.sources.day_tables import ALL_SCHEMA_CHANGES, DayPartitionedTable
from storekeep.sources.warehouse import Warehouse
from tests.build import make_df, collect_sorted

RAW_TABLE = "ods_t_dd_f"


@pytest.fixture
def reopened(spark, out_dir):
    """Return a factory that opens the warehouse with an empty catalog database, simulating a new session."""
    return lambda: Warehouse(spark, out_dir, f"fresh_{uuid.uuid4().hex}")


def data_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.orc")}


def corrupt_partition(directory: str, partition_day: str) -> None:
    """Overwrite a partition's ORC files with invalid bytes so that any read of them fails."""
    for path in Path(directory).glob(f"**/partition_day={partition_day}/*.orc"):
        path.write_bytes(b"no ORC file")


def test_managed_table_allows_new_columns_but_is_never_dropped(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    spark.sql(
        f"CREATE TABLE {warehouse.qualified('t')} (k int) USING orc PARTITIONED BY (partition_day string)"
    )
    df = make_df(spark, "k int, more string", [(1, "x")])
    DayPartitionedTable(
        warehouse, "t", df.schema, allowed=ALL_SCHEMA_CHANGES
    ).replace_day("01", df)
    with pytest.raises(ValueError, match="managed"):
        DayPartitionedTable(
            warehouse, "t", StructType.fromDDL("k string"), allowed=ALL_SCHEMA_CHANGES
        )
    assert collect_sorted(warehouse.read("t")) == [(1, "x", "01")]


@pytest.fixture
def build(spark, out_dir):
    def build_and_collect(
        day: int, sql: str, *inputs: str, target: str = "dws_sum", **kwargs
    ):
        database = f"fresh_{uuid.uuid4().hex}"
        destination = {"location": out_dir, "database": database, "target": target}
        return collect_sorted(
            build_layer(
                spark,
                sql=sql,
                day=date(2024, 3, day),
                inputs=inputs,
                **destination,
                **kwargs,
            )
        )

    return build_and_collect
