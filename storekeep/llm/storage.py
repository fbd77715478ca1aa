"""Binary file I/O on shared storage from within tasks, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from storekeep.sources.files import SharedPath


def resolve_new_output_path(spark: SparkSession, output_dir: str) -> str:
    """Return the absolute URI of an output directory. Raise if it already exists, to prevent overwrites."""
    path = SharedPath(spark, output_dir)
    if path.exists():
        raise FileExistsError(f"{output_dir} exists already")
    return path.absolute()


def repartition_files(files: DataFrame, files_per_task: int = 4) -> DataFrame:
    """Repartition a DataFrame with one row per file by file count. Spark would otherwise size tasks by row bytes."""
    num_files = files.count()
    return files.repartition(
        max(
            1,
            min(num_files, files.sparkSession.sparkContext.defaultParallelism),
            num_files // files_per_task,
        )
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites the output of its previous attempt."""
    fs, path = _resolve_filesystem(address)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, location = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
