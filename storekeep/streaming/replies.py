"""Streaming ingestion of scheduler replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from storekeep.operators.replies import LANDED, classify_reply
from storekeep.sources.tables import SCHEMAS
from storekeep.streaming.base import StreamingJob

QUARANTINE_PARTITION = "quarantine"


class ReplyLandingStream(StreamingJob):
    """Validates replies, writes valid ones partitioned by kind and day, and quarantines the rest with their verdict.

    Both share one file sink, so each body is read and validated once and each batch commits atomically. Partitions
    are ``area=<kind>/day=<date>``, or ``area=quarantine/day=<first of the month>`` for the few invalid replies.
    """

    inputs = ("scheduler_replies",)

    def writer(self, replies: DataFrame) -> DataStreamWriter:
        """Build a writer that validates each reply and appends it to its partition without a shuffle."""
        is_valid = col("verdict") == LANDED
        day = col("captured_at").cast("date")
        routed = replies.withColumn("verdict", classify_reply()).withColumns(
            {
                "area": when(is_valid, col("kind")).otherwise(QUARANTINE_PARTITION),
                "day": when(is_valid, day).otherwise(trunc(day, "month")),
            }
        )
        return (
            routed.writeStream.format("parquet")
            .partitionBy("area", "day")
            .option("path", f"{self.root}/replies")
        )

    def _stored(self) -> DataFrame:
        schema = (
            f"{SCHEMAS['scheduler_replies']}, verdict string, area string, day date"
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/replies")

    def landed(self, kind: str) -> DataFrame:
        """Return the valid replies of one kind. Filtering on ``day`` enables partition pruning."""
        return (
            self._stored()
            .filter((col("area") == kind) & (col("verdict") == LANDED))
            .drop("area", "verdict")
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid replies in full, each with its verdict."""
        return (
            self._stored()
            .filter(col("area") == QUARANTINE_PARTITION)
            .drop("area", "day")
        )

    def read(self) -> DataFrame:
        """Return the validation verdict for every reply processed so far."""
        day = col("captured_at").cast("date").alias("captured_day")
        return self._stored().select("reply_id", "site_id", "kind", day, "verdict")
