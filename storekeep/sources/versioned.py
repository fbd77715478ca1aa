"""Versioned folders and tables with atomic commits.

Every write goes to a new timestamped folder and becomes visible through a small numbered commit file that
lists the active folders. A job that fails mid-write leaves the previous version readable, a job can
read the table it is about to replace, and no file is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from storekeep.operators.ordering import latest_by
from storekeep.sources.files import SharedPath
from storekeep.workspace import create_small_df

COMMITS_DIR = "_commits"

_PARTITION_KEY = "partition_key"
_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class Version:
    """A committed snapshot listing each partition's folders, relative to the root. Version 0 is empty."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: dict | None = None
    batch_id: int | None = None


class VersionedFolder:
    """A folder whose contents are replaced atomically. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = SharedPath(spark, self.root)

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current one."""
        number = self._last_number() if number is None else number
        return (
            Version(**json.loads(self._files.read_text(_commit_file(number))))
            if number
            else Version()
        )

    def publish_files(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to populate a new folder, commit it as the current version, and return its path."""
        base_version = self.version()
        folder_name = _new_folder_name()
        write_fn(f"{self.root}/{folder_name}")
        self._commit(
            Version(base_version.number + 1, {_UNPARTITIONED_KEY: [folder_name]})
        )
        return f"{self.root}/{folder_name}"

    def current_folder(self) -> str:
        """Return the path most recently published by :meth:`publish_files`."""
        paths = self._paths(self.version())
        if not paths:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        return paths[0]

    def superseded_folders(self) -> list[str]:
        """Return the folder paths referenced only by earlier versions, which are eligible for cleanup."""
        old_paths = {
            path
            for number in range(1, self._last_number())
            for path in self._paths(self.version(number))
        }
        return sorted(old_paths.difference(self._paths(self.version())))

    def _paths(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = version.folders if partitions is None else partitions
        return [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in version.folders.get(partition, ())
        ]

    def _commit(self, version: Version) -> None:
        self._files.create_text(
            _commit_file(version.number), json.dumps(asdict(version))
        )

    def _last_number(self) -> int:
        """Find the latest commit number by binary search. Numbers are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._files.exists(_commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._files.exists(_commit_file(mid)) else (low, mid)
            )
        return low


class VersionedTable(VersionedFolder):
    """A Parquet table with atomic replace, append and upsert.

    With a ``partition`` expression (a non-null date, number or single word), only affected partitions are rewritten.
    A write that repeats the last ``batch_id`` is skipped, so a stream can safely replay that batch after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ):
        super().__init__(spark, root)
        self._schema = schema
        self._partition = None if partition is None else partition.cast("string")

    def read(
        self, partitions: Collection[str] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at version ``number`` (default: current)."""
        version = self.version(number)
        schema = StructType.fromJson(version.schema) if version.schema else self._schema
        if schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        paths = self._paths(version, partitions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the most recently committed batch."""
        return self.version().batch_id == batch_id

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            row[0] for row in rows.select(self._partition).distinct().collect()
        )

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored result."""
        self._write(rows, lambda _: True, None)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data."""
        self._write(rows, lambda _: False, batch_id)

    def replace(
        self, partitions: Collection[str], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically clear the given partitions and append ``rows``."""
        self._write(rows, lambda partition: partition in partitions, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        batch_id: int | None = None,
    ) -> list[str]:
        """Keep the latest existing or incoming row per key by ``order_cols``, and return the affected partitions.

        The key must determine the partition. ``rows`` is evaluated twice.
        """
        affected_partitions = self.partitions_of(rows)
        combined_df = (
            self.read(affected_partitions).unionByName(rows)
            if self.version().number
            else rows
        )
        self.replace(
            affected_partitions, latest_by(combined_df, key_cols, order_cols), batch_id
        )
        return affected_partitions

    def compact(self, max_folders: int = 16) -> None:
        """Compact partitions that appends have fragmented across more than ``max_folders`` folders."""
        fragmented = [
            partition
            for partition, folders in self.version().folders.items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented))

    def _write(
        self,
        rows: DataFrame,
        should_replace: Callable[[str], bool],
        batch_id: int | None,
    ) -> None:
        base_version = self.version()
        if batch_id is not None and batch_id == base_version.batch_id:
            return
        folders = {
            partition: paths
            for partition, paths in base_version.folders.items()
            if not should_replace(partition)
        }
        for partition, folder in self._write_files(rows).items():
            folders[partition] = [*folders.get(partition, ()), folder]
        last_batch_id = base_version.batch_id if batch_id is None else batch_id
        self._commit(
            Version(
                base_version.number + 1, folders, rows.schema.jsonValue(), last_batch_id
            )
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _write_files(self, rows: DataFrame) -> dict[str, str]:
        folder_name = _new_folder_name()
        path = f"{self.root}/{folder_name}"
        if self._partition is None:
            self._save(rows, path)
            return {_UNPARTITIONED_KEY: folder_name}
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rows.withColumn(_PARTITION_KEY, self._partition).hint(
            "rebalance", _PARTITION_KEY
        ).write.partitionBy(_PARTITION_KEY).parquet(path)
        partition_dirs = (
            entry
            for entry in SharedPath(self.spark, path).names()
            if entry.startswith(f"{_PARTITION_KEY}=")
        )
        return {
            entry.removeprefix(f"{_PARTITION_KEY}="): f"{folder_name}/{entry}"
            for entry in partition_dirs
        }


def _commit_file(number: int) -> str:
    return f"{COMMITS_DIR}/{number:08d}.json"


def _new_folder_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
