"""Schemas and readers for the operational tables that the jobs use.

A data directory stores each table either as ``<name>.parquet`` (a file or a directory of files) or as a versioned
table ``<name>`` written by a job. Every table covers multiple warehouse installations, called sites. Names and
process ids are scoped to their site.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from storekeep.sources.bucketed import read_current_version
from storekeep.sources.files import SharedPath
from storekeep.sources.versioned import COMMITS_DIR
from storekeep.workspace import materialize, create_small_df

SCHEMAS = {
    # One row per workflow run. Times are epoch milliseconds, and -1 until the run starts or ends.
    "execution_flows": """
        exec_id bigint, site_id bigint, project_name string, flow_id string, status int, submit_user string,
        submit_time bigint, start_time bigint, end_time bigint""",
    # One row per fetch of a job's log.
    "job_logs": "exec_id bigint, job_id string, fetched_at timestamp_ntz, log_text string",
    # One row per captured HTTP response from the scheduler.
    "scheduler_replies": """
        reply_id bigint, site_id bigint, kind string, project_name string, flow_id string,
        captured_at timestamp_ntz, http_status int, body string""",
    # One row per table in the source database, the warehouse and the serving database.
    "catalog_tables": """
        table_id bigint, site_id bigint, platform string, schema_name string, table_name string,
        table_comment string, params array<struct<param_key: string, param_value: string>>""",
    # One row per column of a catalog table. System columns have negative ordinals.
    "catalog_columns": """
        table_id bigint, ordinal int, column_name string, data_type string, column_type string,
        not_null boolean, column_default string, column_comment string""",
    # One row per entry in a data dictionary's index sheet, with the table's own sheet nested in it.
    "dictionary_rows": """
        site_id bigint, book string, row_no bigint, serial_number string, layer string, category string,
        table_type string, name_cell string, table_comment string, schedule_frequency string,
        schedule_name string, script_name string, script_dir string, online_time string, collect_flg string,
        principal string, source_table string, source_table_comment string, incremental_flg string,
        remark string, link_location string,
        sheet_columns array<struct<column_name: string, column_type: string, column_comment: string>>""",
    # One row per entry in a manually maintained deny, allow, watch or request list.
    "name_lists": "site_id bigint, list_name string, entry string, job_id string",
    # One row per recorded row count. A rerun appends a row.
    "count_history": """
        site_id bigint, table_name string, table_desc string, table_cnt bigint, statistics_date date,
        create_time timestamp_ntz""",
    # One row per size measurement of a warehouse table, with values stored as strings.
    "data_grow_info": "table_id bigint, create_time string, total_records string, total_size string",
    # One row per lock seen in a poll of the serving database.
    "lock_samples": """
        site_id bigint, sampled_at timestamp_ntz, pid bigint, relation bigint, lock_mode string,
        granted boolean""",
    # One row per session seen in a poll of the serving database.
    "session_samples": """
        site_id bigint, sampled_at timestamp_ntz, pid bigint, usename string, current_query string,
        query_start timestamp_ntz""",
    # One row per entry in a listing of dated backup folders. An empty folder has a null file_path.
    "backup_files": """
        site_id bigint, dataset string, folder string, file_path string, size_bytes bigint,
        modified_at timestamp_ntz""",
}

# Raw inputs from which jobs derive some of the tables above.
RAW_SCHEMAS = {
    # One row per uploaded dictionary file.
    "dictionary_workbooks": """
        workbook_id bigint, site_id bigint, file_name string, saved_at timestamp_ntz, content binary""",
    # Dumps of each platform's system tables. A row populates only the columns of its source system table.
    "mysql_system_rows": """
        site_id bigint, system_table string, table_schema string, table_name string, table_type string,
        table_comment string, ordinal_position int, column_name string, data_type string, column_type string,
        is_nullable string, column_default string, column_comment string""",
    "hive_system_rows": """
        site_id bigint, system_table string, db_id bigint, name string, tbl_id bigint, sd_id bigint, tbl_name string,
        tbl_type string, cd_id bigint, location string, integer_idx int, column_name string, type_name string,
        comment string, param_key string, param_value string""",
    "gp_system_rows": """
        site_id bigint, system_table string, oid bigint, nspname string, relname string, relnamespace bigint,
        relkind string, attrelid bigint, attnum int, attname string, type_name string, attnotnull boolean,
        attisdropped boolean, objoid bigint, objsubid int, description string""",
}


def stored_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the tables in a data directory."""
    directory = SharedPath(spark, data_dir)
    tables = (
        name
        for name in directory.names()
        if name.endswith(".parquet") or directory.exists(f"{name}/{COMMITS_DIR}")
    )
    return sorted({name.removesuffix(".parquet") for name in tables})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, using its stored schema if none is declared."""
    if SharedPath(spark, data_dir).exists(f"{name}/{COMMITS_DIR}"):
        return read_current_version(spark, f"{data_dir}/{name}")
    schema = (SCHEMAS | RAW_SCHEMAS).get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
    exists = name in stored_table_names(spark, data_dir)
    return (
        read_table(spark, data_dir, name)
        if exists
        else create_small_df(spark, [], SCHEMAS[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read ``catalog_tables`` and ``catalog_columns``."""
    return read_tables(spark, data_dir, "catalog_tables", "catalog_columns")


def append_to_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Append rows as new files, as streaming readers expect, and return them cast to the declared schema."""
    conformed_df = materialize(
        df.select(
            *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(SCHEMAS[name]))
        )
    )
    conformed_df.write.mode("append").parquet(f"{data_dir}/{name}.parquet")
    return conformed_df


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
