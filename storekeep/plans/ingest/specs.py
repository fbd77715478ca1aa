"""Pre-ingestion jobs for source tables: copy specs, DDL dumps, schema drift detection and column profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from storekeep.operators import copy_specs
from storekeep.operators.conversion import ErrorLimits
from storekeep.operators.profiles import column_profile
from storekeep.plans.defaults import PROFILED_TABLES
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_catalog, read_table

_STATEMENT_SEPARATOR = ";\n-----"


def ods_ingest_specs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each ingested source table's raw-layer definition and columns to copy to ``ingest_specs``."""
    specs_df = copy_specs.ingest_specs(
        *read_catalog(spark, data_dir), read_table(spark, data_dir, "name_lists")
    )
    return JobOutput(spark, out_dir).publish(
        "ingest_specs", specs_df.sortWithinPartitions("site_id", "ods_table")
    )


def replication_specs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Generate a replication spec for each source table and write it to ``replication_specs``."""
    specs_df = copy_specs.replication_specs(
        *read_catalog(spark, data_dir), ErrorLimits()
    )
    return JobOutput(spark, out_dir).publish(
        "replication_specs", specs_df.sortWithinPartitions("site_id", "table_name")
    )


def source_ddl_dump(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Dump a CREATE TABLE statement for every source table, written as one script per site to ``ddl_dump``."""
    ddl_df = copy_specs.source_ddl(*read_catalog(spark, data_dir))
    script_df = ddl_df.select(
        "site_id", "dump_no", concat("ddl", lit(_STATEMENT_SEPARATOR)).alias("text")
    )
    JobOutput(spark, out_dir).publish_documents("ddl_dump", script_df, ["dump_no"])
    return ddl_df


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between source and raw-layer tables, and list the changes needed before the next load."""
    return copy_specs.detect_schema_drift(
        *read_catalog(spark, data_dir), read_table(spark, data_dir, "name_lists")
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile each column's null count and approximate distinct count, to help choose keys and split columns."""
    profile_dfs = (
        column_profile(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, profile_dfs)
