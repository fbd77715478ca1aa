"""Versioned tables bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storekeep.functions.quoting import column, quote_identifier, quote_literal
from storekeep.sources.files import SharedPath
from storekeep.sources.versioned import VersionedTable

_BUCKET_SPEC_FILE = "_BUCKETS"


def publish_bucketed(df: DataFrame, root: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root``, with one sorted file per bucket, and read it back."""
    table = _BucketedTable(df.sparkSession, root, key, buckets)
    if any(table.version().folders):
        raise ValueError(f"{root} is kept in partitions, which bucketing would merge")
    table.publish(df)
    return read_current_version(df.sparkSession, root)


def read_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table, exposing its bucket spec to Spark if it is bucketed."""
    table = VersionedTable(spark, root)
    df = table.read()
    folders = [name for names in table.version().folders.values() for name in names]
    if len(folders) != 1 or not (
        data_path := SharedPath(spark, f"{root}/{folders[0]}")
    ).exists(_BUCKET_SPEC_FILE):
        return df
    bucket_spec = json.loads(data_path.read_text(_BUCKET_SPEC_FILE))
    key = quote_identifier(bucket_spec["key"])
    buckets = int(bucket_spec["buckets"])
    with _temporary_catalog_entry(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {quote_literal(data_path.absolute())}"
        )
        return spark.table(name)


class _BucketedTable(VersionedTable):
    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int):
        super().__init__(spark, root)
        self._key, self._buckets = key, buckets

    def _save(self, df: DataFrame, path: str) -> None:
        data_path = SharedPath(self.spark, path)
        repartitioned_df = df.repartition(self._buckets, column(self._key))
        with _temporary_catalog_entry(self.spark) as name:
            writer = repartitioned_df.write.bucketBy(self._buckets, self._key).sortBy(
                self._key
            )
            writer.saveAsTable(name, "parquet", path=data_path.absolute())
        data_path.create_text(
            _BUCKET_SPEC_FILE, json.dumps({"key": self._key, "buckets": self._buckets})
        )


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark only supports bucketing through the catalog. The data files and query plans remain valid after the drop.
    """
    name = f"storekeep_bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
