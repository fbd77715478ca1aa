"""Jobs that convert, validate, export and query individual tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from storekeep.functions.layers import RAW_TYPES
from storekeep.functions.quoting import column
from storekeep.functions.statuses import FAILED
from storekeep.operators.conversion import ErrorLimits, TypedLoad, raw_layer_rows
from storekeep.operators.skew import filter_by_keys
from storekeep.plans.defaults import LOAD_TIME
from storekeep.sources.databases import FolderDatabase, query_tables
from storekeep.sources.delimited import BulkLoadFiles
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table
from storekeep.sources.warehouse import Warehouse, list_tables_at
from storekeep.workspace import materialize

TYPED_READINGS = "table_id bigint, create_time timestamp_ntz, total_records bigint, total_size bigint"

EXPORTED_COLUMNS = (
    "table_id",
    "ordinal",
    "column_name",
    "column_type",
    "not_null",
    "column_default",
    "column_comment",
)

# Log coverage per flow for runs with a given status.
LOG_COVERAGE_QUERY = """
    SELECT site_id, project_name, flow_id,
           count(*) AS runs, count(jobs) AS logged_runs, coalesce(sum(jobs), 0) AS logged_jobs
    FROM execution_flows
    LEFT JOIN (SELECT exec_id, count(DISTINCT job_id) AS jobs FROM job_logs GROUP BY exec_id) USING (exec_id)
    WHERE status = :status
    GROUP BY site_id, project_name, flow_id
"""
LOG_COVERAGE_PARAMETERS = {"status": FAILED}


def ods_type_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    load_time: datetime = LOAD_TIME,
    raw_types: Mapping[str, str] = RAW_TYPES,
    zone: str = "UTC",
) -> DataFrame:
    """Cast a source table's columns to raw-layer types and add the load timestamp."""
    return raw_layer_rows(
        read_table(spark, data_dir, table), load_time, raw_types, zone
    )


def error_limit_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bad_records: int = ErrorLimits.records,
    max_bad_share: float = ErrorLimits.share,
    out_dir: str | None = None,
) -> DataFrame:
    """Cast each table's size metrics from strings and load them, unless bad records exceed the error limits.

    Loads that pass validation are written to ``size_readings``. All bad records go to ``rejected_size_readings``,
    along with the columns that failed. Returns each load's validation result and row count in the target.
    """
    load = TypedLoad(
        read_table(spark, data_dir, "data_grow_info"),
        StructType.fromDDL(TYPED_READINGS),
    )
    validation_df = materialize(
        load.verdicts(ErrorLimits(max_bad_records, max_bad_share), ["table_id"])
    )
    output = JobOutput(spark, out_dir)
    output.publish("rejected_size_readings", load.bad_rows())
    target_df = output.publish(
        "size_readings",
        filter_by_keys(
            load.good_rows(), validation_df.filter("passed").select("table_id")
        ),
    )
    loaded_counts_df = target_df.groupBy("table_id").agg(
        count("*").alias("loaded_rows")
    )
    return validation_df.join(loaded_counts_df, "table_id", "left").fillna(
        0, ["loaded_rows"]
    )


def delimited_bulk_export(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "catalog_columns",
    columns: Sequence[str] = EXPORTED_COLUMNS,
    separator: str = "|",
    out_dir: str | None = None,
) -> DataFrame:
    """Export a table's columns to delimited files in ``load_files/<table>`` for bulk loading, and read them back."""
    df = read_table(spark, data_dir, table).select(*map(column, columns))
    files = BulkLoadFiles(
        spark, JobOutput(spark, out_dir).path(f"load_files/{table}"), separator
    )
    files.write(df)
    return files.read(df.schema)


def warehouse_sql_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = LOG_COVERAGE_QUERY,
    parameters: Mapping[str, Any] = LOG_COVERAGE_PARAMETERS,
) -> DataFrame:
    """Run parameterized SQL on the tables in ``data_dir``; by default, report log coverage for failed runs.

    ``data_dir`` can be a data directory, a warehouse, or a job output directory containing a ``warehouse``.
    Filtering on ``partition_day`` enables partition pruning for ingested tables.
    """
    warehouses = [
        Warehouse(spark, path)
        for path in (data_dir, f"{data_dir}/warehouse")
        if list_tables_at(spark, path)
    ]
    return query_tables([FolderDatabase(spark, data_dir), *warehouses], sql, parameters)
