"""Read and write small metadata files on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._root = str(path).rstrip("/")
        self._new_path = self._hadoop("Path")
        self._files = self._path("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._path("")).toString()

    def resolve(self, path: str) -> str:
        """Resolve a relative or absolute path against this one and return the fully qualified result."""
        return self._new_path(self.absolute(), path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this path, or the named file under it, exists."""
        return self._files.exists(self._path(name))

    def names(self, folder: str = "") -> list[str]:
        """Return the sorted names of the direct children of this path or the given subdirectory."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def folders_with(self, pattern: str) -> list[str]:
        """List direct subdirectories that have only word characters in their name and contain a glob match."""
        glob_filter = self._hadoop("GlobFilter")(pattern)
        names = (
            name
            for name in (self.names() if self.exists() else ())
            if re.fullmatch(r"\w+", name)
        )
        return [
            name
            for name in names
            if len(self._files.listStatus(self._path(name), glob_filter))
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or directory under this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file under this path."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file under this path, failing if it already exists."""
        temp_name = self._draft(self._files, name, text)
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self._root}/{name} was created by another writer")

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a UTF-8 file under this path. Readers never see a partial write."""
        self.put_in_place(self._draft(self._unchecked_files(), name, text), name)

    def put_in_place(self, source: str, target: str) -> None:
        """Rename a file fully written by this run to ``target``, overwriting any existing file."""
        options = self._hadoop("Options$Rename")
        overwrite = self._gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        self._hadoop("FileUtil").rename(
            self._unchecked_files(), self._path(source), self._path(target), overwrite
        )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory under this path, yield its name and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self._files.delete(self._path(name), True)

    def _draft(self, filesystem, name: str, text: str) -> str:
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = filesystem.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return temp_name

    def _unchecked_files(self):
        """Return the raw file system, bypassing local checksum files that an overwrite would leave stale."""
        is_checksum_fs = self._hadoop("ChecksumFileSystem")._java_lang_class.isInstance(
            self._files
        )
        return self._files.getRawFileSystem() if is_checksum_fs else self._files
