"""Outbox queue between the jobs that raise alerts and the streaming query that delivers them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct, to_json

from storekeep.sources.files import SharedPath

OUTBOX_SCHEMA = "alert_id string, topic string, site_id bigint, payload string"


def alert_id(topic: str, *key_columns: Column | str) -> Column:
    """Build a deterministic alert ID by hashing the topic and key columns."""
    return sha2(to_json(struct(lit(topic).alias("topic"), *key_columns)), 256)


class Outbox:
    """An append-only Parquet directory of chat payloads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def queue(self, topic: str, alerts_df: DataFrame, known_new: bool = False) -> None:
        """Enqueue alerts, deriving ``alert_id`` from the topic, ``site_id`` and ``payload`` if the column is missing.

        Alerts already queued are skipped, so reruns are idempotent. Set ``known_new`` to skip this full queue scan.
        """
        id_col = (
            col("alert_id")
            if "alert_id" in alerts_df.columns
            else alert_id(topic, "site_id", "payload")
        )
        new_df = alerts_df.select(
            id_col.alias("alert_id"), lit(topic).alias("topic"), "site_id", "payload"
        )
        if not known_new and SharedPath(self.spark, self.folder).exists():
            new_df = new_df.join(
                self.read().filter(col("topic") == topic), "alert_id", "left_anti"
            )
        new_df.write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        """Read all queued alerts."""
        return self.spark.read.schema(OUTBOX_SCHEMA).parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read queued alerts as a streaming DataFrame."""
        return self.spark.readStream.schema(OUTBOX_SCHEMA).parquet(self.folder)
