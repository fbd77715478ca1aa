"""Lineage and impact analysis based on the source tables and loading projects in the manually curated book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import lineage, runs
from storekeep.plans.defaults import BUSINESS_DAY
from storekeep.sources.tables import read_table, read_tables


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive upstream dependencies of every table."""
    return lineage.upstream_tables(read_table(spark, data_dir, "dictionary_rows"))


def failure_impact(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY, zone: str = "UTC"
) -> DataFrame:
    """List the tables that are stale on ``day`` because an upstream project failed, along with their owners."""
    dictionary_rows, run_history = read_tables(
        spark, data_dir, "dictionary_rows", "execution_flows"
    )
    return lineage.find_stale_tables(
        dictionary_rows,
        runs.failed_projects(runs.started_since(run_history, day, zone)),
    )


def runs_blocked_by_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped with a lock wait on a table loaded by the run's project."""
    return lineage.find_runs_overlapping_lock_waits(
        *read_tables(
            spark,
            data_dir,
            "execution_flows",
            "dictionary_rows",
            "catalog_tables",
            "lock_samples",
        )
    )


def stale_input_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that had stale input because they started before an upstream project succeeded that day."""
    return lineage.find_runs_with_stale_input(
        *read_tables(spark, data_dir, "execution_flows", "dictionary_rows")
    )
