"""Base classes for streaming jobs: root directory, checkpointing and query startup."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storekeep.functions.numbers import integer_divide

# Buckets hold consecutive site ids, so adding sites creates more buckets rather than larger ones. Both constants are
# part of the storage layout: changing either requires rebuilding the stream from scratch.
SITES_PER_BUCKET = 32
BUCKETS = 256


def day_bucket_partition(day: Column | str) -> Column:
    """Build the partition key ``<day>_<site bucket>``, so a late row rewrites only part of its day."""
    return concat_ws(
        "_",
        to_date(day),
        pmod(integer_divide(col("site_id"), SITES_PER_BUCKET), lit(BUCKETS)),
    )


def month_partition(day_partition: str) -> str:
    """Map a :func:`day_bucket_partition` key to the same bucket's key for the first of the month."""
    return re.sub(r"\d\d_", "01_", day_partition)


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output under ``root`` and resumes from there on restart."""

    # Input table names, in the order their streams are passed to the job.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '5 minutes'), or with ``availableNow`` if omitted."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()


class TableStream(StreamingJob):
    """A streaming job that merges each micro-batch into versioned tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a writer that calls :meth:`apply` on each micro-batch of the prepared input."""
        return self.prepare(*streams).writeStream.foreachBatch(self.apply)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input before ``foreachBatch``, so both are pushed down to the file scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the tables. An interrupted batch is replayed on restart."""
