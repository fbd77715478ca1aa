"""Day-partitioned warehouse tables: partition loads, completion markers and schema evolution."""

import json
import logging
import re
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from storekeep.functions.layers import PARTITION_COLUMN
from storekeep.functions.quoting import quote_literal
from storekeep.operators.evolution import column_changes, evolved_schema, fitted
from storekeep.sources.databases import run_sql
from storekeep.sources.files import SharedPath
from storekeep.sources.warehouse import DAY_TABLE_OPTIONS, OVERWRITE_MODE, Warehouse

logger = logging.getLogger(__name__)

ALL_SCHEMA_CHANGES = ("added", "dropped", "retyped")

_OVERWRITE_MODE_SETTING = f"spark.sql.sources.{OVERWRITE_MODE}"
_LANDED_MARKER_PATH = f"{PARTITION_COLUMN}={{day}}/_LANDED"


class DayStatistics(NamedTuple):
    """Row count and size in bytes of a landed partition."""

    records: int
    size: int


def get_day_statistics(
    warehouse: Warehouse, table: str, day: str
) -> DayStatistics | None:
    """Return a partition's statistics if it has landed (even if empty), otherwise None. Reads no data files."""
    definition = warehouse.attach(table)
    return definition and _read_marker(
        SharedPath(warehouse.spark, warehouse.path(definition.folder)), day
    )


def list_day_statistics(
    warehouse: Warehouse, table: str
) -> dict[str, DayStatistics | None]:
    """Map each day that has a partition directory to its :func:`get_day_statistics` result."""
    root = SharedPath(warehouse.spark, warehouse.path(warehouse.attach(table).folder))
    prefix = f"{PARTITION_COLUMN}="
    days = (
        [name.removeprefix(prefix) for name in root.names() if name.startswith(prefix)]
        if root.exists()
        else []
    )
    return {day: _read_marker(root, day) for day in days}


def mark_landed(warehouse: Warehouse, table: str, day: str) -> DayStatistics:
    """Mark a partition as complete, computing its statistics and storing them in the catalog and its marker file."""
    root = SharedPath(warehouse.spark, warehouse.path(warehouse.attach(table).folder))
    partition = _partition_sql(day)
    analyze_sql = (
        f"ANALYZE TABLE {warehouse.qualified(table)} {partition} COMPUTE STATISTICS"
    )
    # Compute the size first: Spark drops an unchanged row count when it stores a new size.
    warehouse.spark.sql(f"{analyze_sql} NOSCAN")
    warehouse.spark.sql(analyze_sql)
    stats_text = warehouse.describe(table, partition).get("partition_statistics", "")
    metrics = {
        unit: int(number)
        for number, unit in re.findall(r"(\d+) (bytes|rows)", stats_text)
    }
    statistics = DayStatistics(metrics.get("rows", 0), metrics.get("bytes", 0))
    _write_marker(root, day, statistics)
    return statistics


class DayPartitionedTable:
    """An uncompressed ORC table partitioned by ``partition_day``, with partition-level overwrites.

    Columns are matched by name. A column missing from a partition reads as null, so adding, dropping or reordering
    columns does not rewrite existing partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        comment: str | None = None,
        allowed: Collection[str] = (),
    ):
        """Create the table, or evolve it to accept ``schema`` if all schema changes are in ``allowed``."""
        self._warehouse, self._name = warehouse, name
        incoming = evolved_schema(
            StructType(),
            StructType([f for f in schema if f.name.lower() != PARTITION_COLUMN]),
        )
        current = warehouse.create_table(
            name, incoming, "orc", comment, PARTITION_COLUMN, DAY_TABLE_OPTIONS
        )
        changes = column_changes(current.columns, incoming)
        if current.partition_by != PARTITION_COLUMN or not set(changes.values()) <= set(
            allowed
        ):
            table_schema = warehouse.read(name).schema.simpleString()
            raise ValueError(
                f"{name} is defined as {table_schema}, but the rows of a day are {incoming.simpleString()}"
            )
        columns = evolved_schema(current.columns, incoming)
        comment = current.comment or comment
        if (columns, comment) != (
            current.columns,
            current.comment,
        ) or not current.number:
            logger.info("redefining %s: %s", name, changes)
            has_type_change = (
                "retyped" in column_changes(current.columns, columns).values()
            )
            folder = self._rewritten(columns) if has_type_change else current.folder
            warehouse.redefine(name, columns=columns, comment=comment, folder=folder)

    def read(self, day: str | None = None) -> DataFrame:
        """Read the whole table, or only the partition for ``day``."""
        df = self._warehouse.read(self._name)
        return df if day is None else df.filter(col(PARTITION_COLUMN) == day)

    def replace_day(self, day: str, df: DataFrame) -> DayStatistics:
        """Overwrite one partition with ``df``, marking it as not landed until the write completes.

        Historical snapshots cannot be recreated, so the old rows stay readable until the new ones are committed
        and survive a failed load. This requires dynamic partition overwrite, which is enabled on all tables created
        by this class. An empty DataFrame clears the partition.
        """
        warehouse = self._warehouse
        partition = _partition_sql(day)
        marker_path = _LANDED_MARKER_PATH.format(day=day)
        root = SharedPath(
            warehouse.spark, warehouse.path(warehouse.attach(self._name).folder)
        )
        aligned_df = fitted(df, self.read().drop(PARTITION_COLUMN).schema)
        target = warehouse.qualified(self._name)
        view = f"load_{uuid.uuid4().hex}"
        if root.exists(f"{PARTITION_COLUMN}={day}"):
            _write_marker(root, day, None)
            if self._overwrite_mode().lower() == "dynamic":
                aligned_df.withColumn(PARTITION_COLUMN, lit(day)).write.insertInto(
                    target, overwrite=True
                )
                # The commit only replaces the partition directory, removing the marker, if rows were written.
                if not root.exists(marker_path):
                    return mark_landed(warehouse, self._name, day)
                aligned_df = aligned_df.limit(0)
        run_sql(
            warehouse.spark,
            f"INSERT OVERWRITE {target} {partition} SELECT * FROM {view}",
            {view: aligned_df},
        )
        return mark_landed(warehouse, self._name, day)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in the ``partition_day`` column of ``df``.

        A batch may contain partial days, so the partitions only count as landed after :func:`mark_landed`.
        """
        if self._overwrite_mode().lower() != "dynamic":
            raise ValueError(
                f"{self._name} was defined elsewhere and would lose all days; set {_OVERWRITE_MODE_SETTING}=dynamic"
            )
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        aligned_df = fitted(df.hint("rebalance", PARTITION_COLUMN), self.read().schema)
        aligned_df.write.insertInto(
            self._warehouse.qualified(self._name), overwrite=True
        )

    def _overwrite_mode(self) -> str:
        options = self._warehouse.describe(self._name).get("storage_properties", {})
        table_mode = next(
            (
                mode
                for name, mode in options.items()
                if name.lower() == OVERWRITE_MODE.lower()
            ),
            None,
        )
        return table_mode or self._warehouse.spark.conf.get(_OVERWRITE_MODE_SETTING)

    def _rewritten(self, schema: StructType) -> str:
        """Rewrite all partitions with widened types to a new directory and return its relative path.

        ORC converts types on read, but Spark fails when it pushes a predicate down to a converted column. The old
        files stay in use until the new table definition is saved, and are then left for housekeeping to clean up.
        """
        warehouse = self._warehouse
        folder = f"_rewritten/{self._name}/{uuid.uuid4().hex}"
        warehouse.require_external(self._name)
        df = fitted(
            self.read(), StructType(list(schema)).add(PARTITION_COLUMN, "string")
        )
        df.write.options(**DAY_TABLE_OPTIONS).partitionBy(PARTITION_COLUMN).orc(
            warehouse.path(folder)
        )
        root = SharedPath(warehouse.spark, warehouse.path(folder))
        for day, statistics in list_day_statistics(warehouse, self._name).items():
            if statistics:
                _write_marker(
                    root,
                    day,
                    statistics._replace(size=root.size(f"{PARTITION_COLUMN}={day}")),
                )
        return folder


def _partition_sql(day: str) -> str:
    if not re.fullmatch(r"[\w-]+", day):
        raise ValueError(f"{day!r} cannot name a day's folder")
    return f"PARTITION ({PARTITION_COLUMN} = {quote_literal(day)})"


def _read_marker(root: SharedPath, day: str) -> DayStatistics | None:
    marker_path = _LANDED_MARKER_PATH.format(day=day)
    payload = (
        json.loads(root.read_text(marker_path)) if root.exists(marker_path) else None
    )
    return payload and DayStatistics(**payload)


def _write_marker(root: SharedPath, day: str, statistics: DayStatistics | None) -> None:
    root.replace_text(
        _LANDED_MARKER_PATH.format(day=day),
        json.dumps(statistics and statistics._asdict()),
    )
