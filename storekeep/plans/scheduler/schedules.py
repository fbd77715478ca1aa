"""Jobs that extract flow schedules and compare them with actual runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekeep.functions.text import is_non_empty
from storekeep.operators import schedules
from storekeep.operators.projects import project_facts
from storekeep.operators.replies import captured_before, captured_on
from storekeep.operators.runs import PROJECT_KEY
from storekeep.plans.defaults import BUSINESS_DAY, RUN_DAY
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables
from storekeep.workspace import materialize


def extract_schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flow and its next start time from each table row of the captured schedule pages."""
    return schedules.schedule_rows(read_table(spark, data_dir, "scheduler_replies"))


def next_day_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None
) -> DataFrame:
    """Extract the flows due the next day from schedule pages captured on ``day``, or on all days if omitted.

    Results are written to ``expected_flows``, partitioned by run day; a rerun overwrites the partitions it covers.
    Captures with no due flows produce no rows there and are listed in ``empty_captures``.
    """
    replies_df = read_table(spark, data_dir, "scheduler_replies")
    replies_df = captured_on(replies_df, day) if day else replies_df
    due_flows_df = materialize(schedules.due_flows(replies_df))
    captures_df = schedules.page_captures(replies_df)
    output = JobOutput(spark, out_dir)
    expected_table = output.table("expected_flows", col("run_day"))
    expected_table.replace(expected_table.partitions_of(captures_df), due_flows_df)
    flow_counts_df = schedules.expected_flow_counts(due_flows_df)
    output.publish(
        "empty_captures",
        captures_df.join(flow_counts_df, ["site_id", "run_day"], "left_anti"),
    )
    return due_flows_df


def missed_schedules(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY, zone: str = "UTC"
) -> DataFrame:
    """Compare flows due each day up to ``day`` with actual runs, to find those that never ran or never succeeded."""
    replies_df, runs_df = read_tables(
        spark, data_dir, "scheduler_replies", "execution_flows"
    )
    return schedules.schedule_outcomes(
        schedules.due_flows(captured_before(replies_df, day)), runs_df, zone
    )


def cron_fire_times(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Validate each scheduled project's cron expression and compute its fire times for ``days`` days from ``day``."""
    schedules_df = project_facts(
        read_table(spark, data_dir, "scheduler_replies"), "schedule"
    )
    return schedules.fire_times(
        schedules_df.filter(is_non_empty("cron_expression")).select(
            *PROJECT_KEY, "cron_expression"
        ),
        day,
        days,
    )


def schedule_change_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each project's cron expressions with their validity periods (SCD Type 2) to ``schedule_history``.

    The project dimension does not retain past values.
    """
    versions_df = schedules.schedule_versions(
        read_table(spark, data_dir, "scheduler_replies")
    )
    return JobOutput(spark, out_dir).publish("schedule_history", versions_df)
