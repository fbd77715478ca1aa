"""Output directory for a job's tables, documents and queued alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from storekeep.sources.outbox import Outbox
from storekeep.sources.versioned import VersionedFolder, VersionedTable
from storekeep.workspace import new_scratch_path


class JobOutput:
    """Named outputs under ``out_dir``, which defaults to a new scratch directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (out_dir or new_scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition: Column | None = None) -> VersionedTable:
        """Return the named output as a versioned table."""
        return VersionedTable(self.spark, self.path(name), partition=partition)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new table version and return the stored data."""
        return self.table(name).publish(df)

    def publish_documents(
        self, name: str, lines_df: DataFrame, order_by: Sequence[str]
    ) -> str:
        """Write the ``text`` column as one UTF-8 document per site and return the new version's directory.

        Each document consists of the part files in ``site_id=<id>``, concatenated in file name order. This lets
        multiple tasks write a large site in parallel.
        """
        sorted_df = lines_df.repartitionByRange(
            "site_id", *order_by
        ).sortWithinPartitions("site_id", *order_by)
        writer = sorted_df.select("site_id", "text").write.partitionBy("site_id")
        return VersionedFolder(self.spark, self.path(name)).publish_files(writer.text)

    @property
    def outbox(self) -> Outbox:
        """The queue of chat messages awaiting delivery."""
        return Outbox(self.spark, self.path("outbox"))
