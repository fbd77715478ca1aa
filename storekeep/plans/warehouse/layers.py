"""Jobs that build downstream warehouse layers from landed (fully loaded) day partitions."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekeep.functions.layers import LAYERS, PARTITION_COLUMN
from storekeep.sources.databases import run_sql
from storekeep.sources.day_tables import (
    DayPartitionedTable,
    get_day_statistics,
    list_day_statistics,
    mark_landed,
)
from storekeep.sources.warehouse import Warehouse
from storekeep.workspace import create_small_df

_PARTITION_STATUS_SCHEMA = f"table_name string, {PARTITION_COLUMN} string, landed boolean, total_records bigint, total_size bigint"


class InputsNotLandedError(RuntimeError):
    """Raised before anything is built when the day's partition has not landed for the tables in ``missing``."""

    def __init__(self, day: str, missing: Sequence[str]):
        super().__init__(f"{day} has not landed in {', '.join(missing)}")
        self.missing = list(missing)


def build_layer(
    spark: SparkSession,
    *,
    location: str,
    sql: str,
    day: date,
    inputs: Sequence[str],
    target: str,
    parameters: Mapping[str, Any] | None = None,
    comment: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build one day partition of ``target`` by running SQL on that partition of the ``inputs``, and read it back.

    In the SQL, each input is filtered to that partition, and ``:day`` is bound to the date as yyyyMMdd. Every input
    partition must have landed, even if empty; there is no fallback to an earlier day. Only that target partition is
    overwritten, and it is marked as landed once written so that downstream layers can use it. Schema evolution
    allows added and dropped columns, but rejects type changes.
    """
    if target.lower().startswith(LAYERS[0]) or target.lower() in map(str.lower, inputs):
        raise ValueError(
            f"{target} is a raw table or one of its own inputs, and would be overwritten"
        )
    warehouse = Warehouse(spark, location, database)
    partition_day = f"{day:%Y%m%d}"
    if missing := sorted(
        {
            name
            for name in inputs
            if not get_day_statistics(warehouse, name, partition_day)
        }
    ):
        raise InputsNotLandedError(partition_day, missing)
    input_dfs = {
        name.lower(): warehouse.read(name).filter(
            col(PARTITION_COLUMN) == partition_day
        )
        for name in inputs
    }
    result_df = run_sql(
        spark, sql, input_dfs, {**(parameters or {}), "day": partition_day}
    )
    target_table = DayPartitionedTable(
        warehouse,
        target.lower(),
        result_df.schema,
        comment,
        allowed=("added", "dropped"),
    )
    target_table.replace_day(partition_day, result_df)
    return target_table.read(partition_day)


def list_landed_days(
    spark: SparkSession, *, location: str, database: str | None = None
) -> DataFrame:
    """List each warehouse table's day partitions with landed status, row count and byte size, using only metadata."""
    warehouse = Warehouse(spark, location, database)
    partition_rows = (
        (table, day, statistics is not None, *(statistics or (None, None)))
        for table in warehouse.table_names()
        for day, statistics in list_day_statistics(warehouse, table).items()
    )
    return create_small_df(spark, partition_rows, _PARTITION_STATUS_SCHEMA)


def declare_landed(
    spark: SparkSession,
    *,
    location: str,
    table: str,
    day: date,
    database: str | None = None,
) -> DataFrame:
    """Mark an externally written partition as landed and record its statistics, so downstream jobs can use it."""
    warehouse = Warehouse(spark, location, database)
    partition_day = f"{day:%Y%m%d}"
    if not warehouse.attach(table) or partition_day not in list_day_statistics(
        warehouse, table
    ):
        raise LookupError(f"{table} has no folder for {partition_day}")
    return create_small_df(
        spark,
        [(table, partition_day, True, *mark_landed(warehouse, table, partition_day))],
        _PARTITION_STATUS_SCHEMA,
    )
