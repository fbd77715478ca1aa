"""Run and row count history in day-partitioned warehouse tables that support reloading individual partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from storekeep.functions.layers import PARTITION_COLUMN
from storekeep.functions.statuses import FAILED
from storekeep.functions.times import day_key, epoch_ms_to_date
from storekeep.sources.day_tables import DayPartitionedTable
from storekeep.sources.tables import SCHEMAS, read_table
from storekeep.sources.warehouse import Warehouse


class RunArchive:
    """Workflow runs partitioned by UTC start date. Runs that have not started go to the 'unstarted' partition."""

    def __init__(self, warehouse: Warehouse):
        self.table = DayPartitionedTable(
            warehouse, "run_archive", StructType.fromDDL(SCHEMAS["execution_flows"])
        )

    def store(self, runs_df: DataFrame) -> None:
        """Overwrite the day partitions present in the batch."""
        start_time = col("start_time")
        day = coalesce(
            when(start_time >= 0, day_key(epoch_ms_to_date(start_time))),
            lit("unstarted"),
        )
        self.table.replace_days(runs_df.withColumn(PARTITION_COLUMN, day))

    def summary(self) -> DataFrame:
        """Return the run count, failure count and execution ID range for each partition."""
        grouped = self.table.read().groupBy(PARTITION_COLUMN)
        return grouped.agg(
            count("*").alias("runs"),
            count_if(col("status") == FAILED).alias("failed"),
            F.min("exec_id").alias("min_exec_id"),
            F.max("exec_id").alias("max_exec_id"),
        )


class CountArchive:
    """Row count history partitioned by statistics date."""

    def __init__(self, warehouse: Warehouse):
        self.table = DayPartitionedTable(
            warehouse, "count_archive", StructType.fromDDL(SCHEMAS["count_history"])
        )

    def store(self, history_df: DataFrame) -> None:
        """Overwrite the day partitions present in the batch."""
        self.table.replace_days(
            history_df.withColumn(PARTITION_COLUMN, day_key(col("statistics_date")))
        )

    def reload(self, day: date, history_df: DataFrame) -> None:
        """Overwrite one partition with the batch's counts for ``day``. If there are none, the partition is emptied."""
        self.table.replace_day(
            f"{day:%Y%m%d}", history_df.filter(col("statistics_date") == lit(day))
        )

    def summary(self) -> DataFrame:
        """Return the number of stored rows and distinct tables per day and site."""
        grouped = self.table.read().groupBy(PARTITION_COLUMN, "site_id")
        return grouped.agg(
            count("*").alias("row_count"),
            count_distinct("table_name").alias("table_count"),
        )


def archive_runs(
    spark: SparkSession, data_dir: str, *, location: str, database: str | None = None
) -> DataFrame:
    """Archive the runs in ``data_dir`` to a warehouse, overwriting only the affected day partitions."""
    archive = RunArchive(Warehouse(spark, location, database))
    archive.store(read_table(spark, data_dir, "execution_flows"))
    return archive.summary()


def archive_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str,
    database: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Archive the count history in ``data_dir`` to a warehouse by day, or reload only the partition for ``day``."""
    archive = CountArchive(Warehouse(spark, location, database))
    history_df = read_table(spark, data_dir, "count_history")
    if day:
        archive.reload(day, history_df)
    else:
        archive.store(history_df)
    return archive.summary()
