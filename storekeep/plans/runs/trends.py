"""Trend analysis over the full run history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storekeep.functions.times import midnight_ms
from storekeep.operators import job_logs, run_trends
from storekeep.plans.defaults import RUN_DAY
from storekeep.sources.tables import read_table, read_tables


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flow's streaks of consecutive failed or killed runs, and the time to recovery."""
    return run_trends.failure_streaks(read_table(spark, data_dir, "execution_flows"))


def hung_runs(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DAY, factor: int = 3
) -> DataFrame:
    """Find runs whose elapsed time at the start of ``day`` exceeds ``factor`` times their flow's median duration.

    The daily check misses hung runs from previous days.
    """
    return run_trends.find_hung_runs(
        read_table(spark, data_dir, "execution_flows"), midnight_ms(day), factor
    )


def peak_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per site and day, for executor sizing."""
    return run_trends.peak_concurrency(read_table(spark, data_dir, "execution_flows"))


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flow's typical and worst-case run duration using approximate quantiles."""
    return run_trends.duration_quantiles(read_table(spark, data_dir, "execution_flows"))


def active_flows_estimate(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Estimate distinct counts of active and failed flows per site over a trailing window of ``days`` days."""
    return run_trends.active_flows(read_table(spark, data_dir, "execution_flows"), days)


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job log error lines by signature, with the runs and flows affected by each."""
    return job_logs.error_signatures(
        *read_tables(spark, data_dir, "job_logs", "execution_flows")
    )
