"""Streaming job for daily table row counts."""

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators.counts import COUNT_ORDER, TABLE_DAY_KEY, daily_counts
from storekeep.sources.versioned import VersionedTable
from storekeep.streaming.base import TableStream, day_bucket_partition
from storekeep.workspace import materialize


class DailyCountStream(TableStream):
    """Maintains the latest row count per table and day. A rerun replaces it only if it was recorded later."""

    inputs = ("count_history",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "site_id bigint, table_name string, statistics_date date, table_cnt bigint, create_time timestamp_ntz"
        partition = day_bucket_partition("statistics_date")
        self._counts = VersionedTable(
            spark, f"{self.root}/daily_counts", schema, partition
        )

    def prepare(self, history: DataFrame) -> DataFrame:
        """Select the key and ordering columns, dropping the descriptive ones."""
        return history.select(*TABLE_DAY_KEY, *COUNT_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's counts by table and day."""
        self._counts.upsert(
            materialize(daily_counts(batch_df)), TABLE_DAY_KEY, COUNT_ORDER, batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per site, table and day."""
        return self._counts.read()
