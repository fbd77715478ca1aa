"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

import hashlib
import json
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from storekeep.llm.batches import mix64
from storekeep.llm.blocks import assign_range_blocks

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1`` that needs no lookup table.

    The Feistel network permutes all integers of an even bit width. Out-of-range results are permuted again until
    they fall below ``size`` (cycle walking), which takes at most four passes on average.
    """

    size: int
    seed: int

    def position_of(self, row_numbers: ArrayLike) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def row_number_at(self, positions: ArrayLike) -> np.ndarray:
        """Return the row number at each shuffled position. A shard's slot is at position ``slot * num_shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``row_number`` in ``key`` order, and its shuffled ``shard`` and ``slot``.

    Shuffled positions are assigned to shards round-robin, so row counts differ by at most one and slots are contiguous
    from 0. The result depends on the data and the seed, not on partitioning. Null keys sort first. Ties are broken
    by a hash of the row's values, and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, row_count = _with_row_numbers(
        df.drop("row_number", "shard", "slot"), key
    )
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("bigint")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute_row_numbers("row_number")).select(
        "row.*",
        "row_number",
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards:d}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned as ``shard=<n>``. Reading a shard's files in name order yields rows in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with a zero-based global ``row_number``, and the total row count."""
    struct_df = df.select(struct("*").alias("row"))
    hashable = (
        to_json("row") if "map<" in struct_df.schema.simpleString() else col("row")
    )
    sort_key = struct(col("row")[key].alias("key"), xxhash64(hashable).alias("tie"))
    blocked_df, num_blocks = assign_range_blocks(
        struct_df.withColumn("order", sort_key), "order"
    )
    block_sizes = dict(blocked_df.groupBy("block").count().collect())
    *block_offsets, row_count = accumulate(
        (block_sizes.get(block, 0) for block in range(num_blocks)), initial=0
    )
    offset = get(from_json(lit(json.dumps(block_offsets)), "array<bigint>"), "block")
    local_rank = row_number().over(Window.partitionBy("block").orderBy("order"))
    return (
        blocked_df.repartitionById(num_blocks, "block").select(
            "row", (offset + local_rank - 1).alias("row_number")
        ),
        row_count,
    )
