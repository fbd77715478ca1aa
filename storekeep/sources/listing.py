"""Recursive directory listing, distributed across executors.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, so they miss the marker
files that matter most in a landing zone. They also collect the whole listing in a single process.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storekeep.sources.files import SharedPath
from storekeep.workspace import materialize, create_small_df

_ENTRY_SCHEMA = (
    "path string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession, root: str, filesystem: fs.FileSystem | None = None
) -> DataFrame:
    """Recursively list the relative ``path`` and ``size_bytes`` of all files under ``root`` without opening them."""
    return (
        list_entries(spark, root, filesystem)
        .where(~col("is_folder"))
        .select("path", "size_bytes")
    )


def list_entries(
    spark: SparkSession, root: str, filesystem: fs.FileSystem | None = None
) -> DataFrame:
    """Recursively list files and directories under ``root``, with ``modified_at`` in UTC.

    If ``root`` is a file, only that file is returned. The directories at each level are distributed across tasks.
    If ``filesystem`` is omitted, it is inferred from the URI scheme (local, HDFS, S3 or GCS).
    """
    if filesystem is None:
        filesystem, root = open_filesystem(spark, root)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def to_record_batch(
        prefix: str, file_infos: Sequence[fs.FileInfo]
    ) -> pa.RecordBatch:
        entries = [
            entry
            for entry in file_infos
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]
        columns = [
            [prefix + entry.base_name for entry in entries],
            [entry.size for entry in entries],
            [entry.mtime for entry in entries],
            [not entry.is_file for entry in entries],
        ]
        return pa.record_batch(columns, schema=schema)

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix in batch.column("prefix").to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{prefix}")
                )
                for start in range(0, len(file_infos), _ENTRIES_PER_BATCH):
                    yield to_record_batch(
                        prefix, file_infos[start : start + _ENTRIES_PER_BATCH]
                    )

    root_info = filesystem.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    if root_info.is_file:
        return create_small_df(
            spark,
            (row.values() for row in to_record_batch("", [root_info]).to_pylist()),
            _ENTRY_SCHEMA,
        )
    levels = []
    dirs_df = create_small_df(spark, [("",)], "prefix string")
    while True:
        levels.append(materialize(dirs_df.mapInArrow(list_dirs, _ENTRY_SCHEMA)))
        dirs_df = (
            levels[-1]
            .where("is_folder")
            .select(concat("path", lit("/")).alias("prefix"))
        )
        if dirs_df.isEmpty():
            return reduce(DataFrame.union, levels)
        dirs_df = dirs_df.repartition(spark.sparkContext.defaultParallelism, "prefix")


def open_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, _, location = SharedPath(spark, path).absolute().partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
