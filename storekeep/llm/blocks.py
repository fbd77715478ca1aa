"""Deterministic range partitioning into blocks with fixed boundaries.

``repartitionByRange`` resamples its boundaries on every execution, so two passes can disagree unless the rows are
materialized in between. Here the boundaries are literals in the plan: every pass and task retry assigns a row to the
same block, and wide rows are shuffled only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

BLOCK_ROWS = 1_000_000

_SAMPLES_PER_BLOCK = 100


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_sample(keys: DataFrame, size: int, row_count: int) -> DataFrame:
    """Deterministically sample about ``size`` distinct keys from ``row_count`` rows, shuffling only the sample."""
    return keys.filter(pmod(xxhash64("*"), lit(max(1, row_count))) < size).distinct()


def assign_range_blocks(
    rows: DataFrame, key: str, num_blocks: int | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``block``, non-decreasing in the struct column ``key``, and the block count.

    Spark cannot split a block later, so the default is one block per :data:`BLOCK_ROWS` rows and at least one per
    shuffle partition. Boundaries come from a sample of keys, which affects only how balanced the blocks are.
    """
    row_count = rows.count()
    num_blocks = num_blocks or max(
        get_shuffle_partitions(rows), -(-row_count // BLOCK_ROWS)
    )
    sample = hash_sample(rows.select(key), num_blocks * _SAMPLES_PER_BLOCK, row_count)
    sorted_keys = sample.agg(sort_array(collect_list(key)).alias("keys"))
    stride = F.size("keys") / num_blocks
    quantiles = transform(
        sequence(lit(1), lit(num_blocks)),
        lambda i: get("keys", (i * stride).cast("int")),
    )
    bounds_json = sorted_keys.select(
        to_json(F.slice(quantiles, 1, num_blocks - 1))
    ).first()[0]
    bounds = from_json(lit(bounds_json), ArrayType(rows.schema[key].dataType))
    binary_search_steps = lit(
        [1 << bit for bit in reversed(range(num_blocks.bit_length()))]
    )
    block_id = aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= col(key), acc + step
        ).otherwise(acc),
    )
    return rows.withColumn("block", block_id), num_blocks
