"""Retention planning and audits for dated backup folders. These jobs never delete files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import backups
from storekeep.operators.projects import listed_projects
from storekeep.operators.replies import captured_on
from storekeep.plans.defaults import BUSINESS_DAY
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables
from storekeep.workspace import materialize


def backup_retention(
    spark: SparkSession, data_dir: str, *, keep: int = 30, out_dir: str | None = None
) -> DataFrame:
    """Build a retention plan that retains the latest ``keep`` dated folders of each dataset and expires the rest.

    The list of expired folders and their files is written to ``removal_list``.
    """
    listing = read_table(spark, data_dir, "backup_files")
    plan = materialize(backups.retention_plan(listing, keep))
    JobOutput(spark, out_dir).publish(
        "removal_list", backups.removal_list(listing, plan)
    )
    return plan


def archive_backup_audit(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Check that each project listed on ``day`` was backed up that day, and report the age of its last valid backup."""
    replies, listing = read_tables(spark, data_dir, "scheduler_replies", "backup_files")
    return backups.audit_archives(
        listed_projects(captured_on(replies, day)), listing, day
    )


def backup_folder_diff(
    spark: SparkSession, data_dir: str, *, dataset: str = backups.ARCHIVES_DATASET
) -> DataFrame:
    """List the files that were added, removed or changed size between consecutive backups of a dataset."""
    return backups.diff_consecutive_folders(
        read_table(spark, data_dir, "backup_files"), dataset
    )


def snapshot_gaps(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """List the date ranges, up to ``day``, for which a dataset has no usable snapshot."""
    return backups.snapshot_gaps(read_table(spark, data_dir, "backup_files"), day)
