"""Jobs that derive the project dimension and other project and run data from scheduler responses."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, monotonically_increasing_id, pmod

from storekeep.functions.numbers import integer_divide
from storekeep.functions.times import timestamp_ntz_literal
from storekeep.operators import backups, flow_graphs, projects
from storekeep.operators.ordering import latest_by
from storekeep.operators.replies import (
    REPLY_ORDER,
    captured_on,
    rejected_replies,
    parse_run_reports,
)
from storekeep.operators.runs import PROJECT_KEY
from storekeep.plans.defaults import BUSINESS_DAY, LOAD_TIME
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables
from storekeep.workspace import materialize

# Run IDs increase over time, so a batch of responses touches only a few ID ranges in the run history.
_IDS_PER_RANGE = 1 << 22
_HISTORY_PARTITIONS = 256


def parse_project_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten project-related JSON responses into typed rows: IDs, first flows, cron expressions and jobs."""
    replies_df = read_table(spark, data_dir, "scheduler_replies")
    return projects.project_mentions(
        replies_df, "projects", "flows", "schedule", "graph"
    )


def extract_project_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from every captured project page."""
    pages_df = projects.project_mentions(
        read_table(spark, data_dir, "scheduler_replies"), "project_page"
    )
    return pages_df.select("reply_id", *PROJECT_KEY, "captured_at", "project_desc")


def project_dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = BUSINESS_DAY,
    load_time: datetime = LOAD_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the project dimension (description, flow and cron expression) from one day's responses.

    ``project_dimension`` is overwritten atomically, with a surrogate key and the load timestamp on each row.
    Invalid responses are quarantined in ``rejected_project_replies``.
    """
    replies_df = captured_on(read_table(spark, data_dir, "scheduler_replies"), day)
    dimension_df = projects.project_dimension(replies_df)
    loaded_at = timestamp_ntz_literal(load_time)
    metadata_columns = {
        "id": monotonically_increasing_id(),
        "create_time": loaded_at,
        "last_upd_time": loaded_at,
    }
    output = JobOutput(spark, out_dir)
    output.publish(
        "rejected_project_replies",
        rejected_replies(replies_df, *projects.DIMENSION_KINDS),
    )
    published_df = output.publish(
        "project_dimension", dimension_df.withColumns(metadata_columns)
    )
    return published_df.select(*dimension_df.columns)


def scheduled_projects(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the dimension rows for projects that had a cron expression on ``day``."""
    replies_df = captured_on(read_table(spark, data_dir, "scheduler_replies"), day)
    return projects.project_dimension(replies_df).filter(col("cron_expression") != "")


def scheduler_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = BUSINESS_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate the create, upload and schedule steps that migrate each project to another scheduler.

    The steps are written to ``migration_plan``; no scheduler is contacted. Projects with no archive to upload
    are listed in ``projects_without_archive``.
    """
    replies_df, backup_files_df = read_tables(
        spark, data_dir, "scheduler_replies", "backup_files"
    )
    output = JobOutput(spark, out_dir)
    steps_df = projects.migration_steps(
        captured_on(replies_df, day), backups.get_latest_archives(backup_files_df)
    )
    plan_df = output.publish("migration_plan", steps_df)
    uploads_df = plan_df.groupBy(*PROJECT_KEY).agg(
        bool_or(col("action") == "upload").alias("uploaded")
    )
    output.publish(
        "projects_without_archive",
        uploads_df.filter(~col("uploaded")).select(*PROJECT_KEY),
    )
    return plan_df


def flow_job_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's execution stage in its flow's dependency graph. A job without a stage can never run."""
    return flow_graphs.job_stages(read_table(spark, data_dir, "scheduler_replies"))


def parse_run_replies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flatten the responses that list a flow's runs into typed records.

    Failed and malformed responses are quarantined in ``rejected_run_replies``.
    """
    replies_df = read_table(spark, data_dir, "scheduler_replies")
    JobOutput(spark, out_dir).publish(
        "rejected_run_replies", rejected_replies(replies_df, "executions")
    )
    reply_columns = ["reply_id", "pos", "site_id", "flow_id", "project_id"]
    return parse_run_reports(replies_df).select(
        *reply_columns,
        "exec_id",
        "submit_user",
        "status",
        "submit_time",
        "start_time",
        "end_time",
    )


def merge_run_history(replies_df: DataFrame, output: JobOutput) -> DataFrame:
    """Upsert the runs from a batch of responses into ``run_history`` and return the updated table.

    The latest record for each run is kept, so batches may overlap, be replayed or arrive out of order.
    """
    key_columns = ["site_id", "exec_id"]
    order_columns = [*REPLY_ORDER, "pos"]
    value_columns = ["project_name", "flow_id", "status", "start_time", "end_time"]
    updates_df = (
        parse_run_reports(replies_df)
        .dropna(subset=["exec_id"])
        .select(*key_columns, *value_columns, *order_columns)
    )
    history_table = output.table(
        "run_history",
        pmod(integer_divide(col("exec_id"), _IDS_PER_RANGE), _HISTORY_PARTITIONS),
    )
    history_table.upsert(
        materialize(latest_by(updates_df, key_columns, order_columns)),
        key_columns,
        order_columns,
    )
    return history_table.read().select(*key_columns, *value_columns, "reply_id")


def run_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert runs into ``run_history`` from one day's responses, or from all responses if ``day`` is omitted."""
    replies_df = read_table(spark, data_dir, "scheduler_replies")
    return merge_run_history(
        captured_on(replies_df, day) if day else replies_df, JobOutput(spark, out_dir)
    )
