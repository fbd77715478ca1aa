"""Find the key ranges where two tables differ, using a hash tree.

A node's digest is the row count and the sum of row hashes in its range, so it is independent of row order. One grouped
query computes a whole level, and the next level is queried only under mismatched nodes. Each level has a fixed maximum
size, so driver memory does not grow with the tables.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from storekeep.functions.quoting import quote_identifier
from storekeep.operators.reconciliation import comparable_sql, row_hash
from storekeep.workspace import materialize

NODES_PER_LEVEL = 1024
MAX_RANGES = 64
# Fetching up to this many rows is cheaper than querying another level.
LEAF_ROWS = 1000
# Until the key bounds are known, group keys by this many leading bits. This gives under 30,000 groups for any table.
_LEADING_BITS = 9
# Minimum number of nodes in a level needed to estimate the density of differences.
_MIN_NODES = 128


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, inclusive key ranges, optionally including the null key."""

    spans: tuple[tuple[int, int], ...]
    with_null: bool

    def __bool__(self) -> bool:
        return bool(self.spans) or self.with_null

    @property
    def size(self) -> int:
        """The number of possible non-null keys in the ranges."""
        return sum(high - low + 1 for low, high in self.spans)

    def covers(self, min_key: int | None, max_key: int | None) -> bool:
        """Return whether the ranges contain every key within these bounds, as well as the null key."""
        return self.with_null and (
            min_key is None
            or any(low <= min_key and max_key <= high for low, high in self.spans)
        )

    def sql(self, key: str) -> str:
        """Build a SQL predicate that tests whether the expression ``key`` is within the ranges."""
        predicates = [f"{key} BETWEEN {low} AND {high}" for low, high in self.spans]
        return " OR ".join(
            [*predicates, f"{key} IS NULL" if self.with_null else "1 = 0"]
        )


class HashedTable(Protocol):
    """A table with an integer key: either its first column or a hash of that column."""

    def extent(self) -> tuple[int | None, int | None]:
        """Return the minimum and maximum key."""

    def first_width(self) -> int:
        """Return the minimum node width for the first level, a power of two."""

    def digests(self, ranges: KeyRanges, width: int) -> DataFrame:
        """Return the node, row count and hash sum for each node in the ranges. A node is ``key - key % width``."""

    def rows(self, ranges: KeyRanges) -> DataFrame:
        """Return the rows within the ranges."""


class HashedFrame:
    """A table hashed in Spark. Each task emits at most one sum per node, and key ranges are pushed down to the scan.

    A single scan yields both the key bounds and the first level. It pre-aggregates rows by the leading bits of their
    keys, and any nodes at least as wide as those groups can be rolled up from them.
    """

    def __init__(self, rows: DataFrame):
        self._rows, key_field = rows, rows.schema[0]
        is_integral = isinstance(key_field.dataType, IntegralType)
        self._key = (
            quote_identifier(key_field.name)
            if is_integral
            else f"xxhash64({comparable_sql(*rows.dtypes[0])})"
        )

    @cached_property
    def _outline(self) -> tuple[DataFrame, dict[str, int | None]]:
        """The materialized digests by leading bits, with their ``low`` and ``high`` keys and maximum ``width``."""
        key, stats = col("key"), Observation()
        width = expr(
            f"shiftleft(1L, greatest(int(log2(abs(double(key)))) + 1 - {_LEADING_BITS}, 0))"
        )
        groups = (
            self._hashed(self._rows)
            .groupBy(_node(key, width), width.alias("width"))
            .agg(F.min(key).alias("key"), F.max(key).alias("high"), *_digest())
            .observe(
                stats,
                F.min(key).alias("low"),
                F.max("high").alias("high"),
                F.max("width").alias("width"),
            )
        )
        return materialize(groups.select("key", "rows", "hash")).coalesce(1), stats.get

    def _hashed(self, rows: DataFrame) -> DataFrame:
        values = [expr(comparable_sql(*name_and_type)) for name_and_type in rows.dtypes]
        return rows.select(
            expr(self._key).alias("key"),
            lit(1).alias("rows"),
            row_hash(values).alias("hash"),
        )

    def extent(self) -> tuple[int | None, int | None]:
        """Return the minimum and maximum key."""
        _, stats = self._outline
        return stats["low"], stats["high"]

    def first_width(self) -> int:
        """Return the minimum node width at which digests can be computed without another scan."""
        _, stats = self._outline
        return stats["width"] or 1

    def digests(self, ranges: KeyRanges, width: int) -> DataFrame:
        """Return the node, row count and hash sum for each node in the ranges."""
        groups, _ = self._outline
        can_roll_up = width >= self.first_width() and ranges.covers(*self.extent())
        hashed = groups if can_roll_up else self._hashed(self.rows(ranges))
        return hashed.groupBy(_node(col("key"), width)).agg(*_digest())

    def rows(self, ranges: KeyRanges) -> DataFrame:
        """Return the rows within the ranges."""
        return self._rows.filter(ranges.sql(self._key))


def find_differing_ranges(
    source: HashedTable, replica: HashedTable, leaf_rows: int = LEAF_ROWS
) -> KeyRanges:
    """Return key ranges covering all differences between two tables, which must be hashed the same way.

    The search stops when few rows remain, or when differences are so dense that a level prunes less than half the keys.
    """
    bounds = [
        key for table in (source, replica) for key in table.extent() if key is not None
    ]
    ranges = KeyRanges(((min(bounds), max(bounds)),) if bounds else (), True)
    width = max(_level_width(ranges), source.first_width(), replica.first_width())
    while True:
        source_digests, replica_digests = (
            set(table.digests(ranges, width).collect()) for table in (source, replica)
        )
        mismatches = source_digests ^ replica_digests
        nodes = sorted({int(node) for node, _, _ in mismatches if node is not None})
        # The remainder has the same sign as the key, so node ranges extend away from zero.
        spans = (
            (node - (width - 1) * (node <= 0), node + (width - 1) * (node >= 0))
            for node in nodes
        )
        clipped = (
            (max(low, min(bounds)), min(high, max(bounds))) for low, high in spans
        )
        narrowed = KeyRanges(
            _coalesce_ranges(clipped), any(node is None for node, _, _ in mismatches)
        )
        row_count = sum(count for node, count, _ in mismatches if node is not None)
        if (
            width == 1
            or row_count <= leaf_rows
            or 2 * narrowed.size > ranges.size >= _MIN_NODES * width
        ):
            return narrowed
        ranges, width = narrowed, _level_width(narrowed)


def _level_width(ranges: KeyRanges) -> int:
    return 1 << (ranges.size // NODES_PER_LEVEL).bit_length()


def _node(key: Column, width: Column | int) -> Column:
    return (key - key % width).alias("node")


def _digest() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "hash")]


def _coalesce_ranges(spans: Iterable[tuple[int, int]]) -> tuple[tuple[int, int], ...]:
    """Merge sorted spans into at most :data:`MAX_RANGES` covering ranges, split at the widest gaps."""
    if not (spans := list(spans)):
        return ()
    gaps = [(end, start) for (_, end), (start, _) in pairwise(spans) if start > end + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        spans[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        spans[-1][1],
    ]
    return tuple(zip(bounds[::2], bounds[1::2], strict=True))
