"""Join strategies for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that join, which
:func:`balanced_join` ensures. AQE does not detect small inputs that fan out into a large output, so use
:func:`pairing_join` for those many-to-many joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from storekeep.workspace import store_and_sum

# Measured as serialized JSON, which overestimates the in-memory size.
MAX_BROADCAST_BYTES = 32 << 20

# Approximate number of rows from each side that one task joins for a single key.
TILE_ROWS = 500


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its measured size is within the limit."""
    return _materialize_with_size(rows)[0]


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, size_bytes = store_and_sum(
        rows, octet_length(to_json(struct(*rows.columns)))
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    ), size_bytes


def balanced_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions AQE can always split.

    A hash of the key is added as an extra join key. No upstream or downstream step is partitioned by it, so both
    sides are shuffled for this join alone and Spark is free to split large partitions. Triggers no Spark actions.
    """
    key_hash = F.hash(*(col(name).cast(rows.schema[name].dataType) for name in on))
    return (
        rows.withColumn("_route", key_hash)
        .join(other.withColumn("_route", key_hash), [*on, "_route"], how)
        .drop("_route")
    )


def shuffled_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a :func:`balanced_join` as a sort-merge join, for cases where both sides grow with the input.

    Spark chooses to broadcast based on compressed size, which for materialized keys is far below their in-memory
    size. An iterative job would otherwise collect its entire state on the driver in every iteration.
    """
    return balanced_join(rows, other.hint("merge"), on, how)


def pairing_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
    *,
    shuffled: bool = False
) -> DataFrame:
    """Perform a salted inner join for keys that may have many distinct rows on both sides.

    A first pass counts rows per key, so both inputs should be cheap to read. Each key's cross product is then split
    into a grid of tiles of about ``tile_rows`` squared pairs, and each input row is replicated across one grid row
    or column. The salt is a row hash, so task retries are deterministic. If ``shuffled``, neither side is broadcast.
    """
    keys = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    grid_sizes = keys.groupBy(*on).agg(
        ceil(left_count * least(right_count, lit(tile_rows)) / tile_rows**2).alias(
            "_down"
        ),
        ceil(right_count * least(left_count, lit(tile_rows)) / tile_rows**2).alias(
            "_across"
        ),
    )
    hot_keys, size_bytes = _materialize_with_size(
        grid_sizes.filter(greatest("_down", "_across") > 1)
    )
    if not size_bytes:
        return (shuffled_join if shuffled else balanced_join)(left, right, on)

    def add_salt(df: DataFrame, dim: str, other_dim: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(dim, lit(1)))
        all_salts = explode(sequence(lit(0), coalesce(other_dim, lit(1)) - 1))
        return balanced_join(df, hot_keys, on, "left").select(
            *df.columns, salt.alias(dim), all_salts.alias(other_dim)
        )

    # Set the partition count explicitly, or AQE would coalesce these partitions, which are small before the join.
    join_keys = [*on, "_down", "_across"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_dfs = (
        add_salt(left, "_down", "_across"),
        add_salt(right, "_across", "_down"),
    )
    left, right = (df.repartition(num_partitions, *join_keys) for df in salted_dfs)
    return left.join(right.hint("merge") if shuffled else right, join_keys).drop(
        "_down", "_across"
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a left semi join on all columns of ``keys``.

    Small key sets are broadcast to avoid shuffling non-matching rows.
    """
    return balanced_join(
        rows, broadcast_if_small(keys.distinct()), keys.columns, "left_semi"
    )
