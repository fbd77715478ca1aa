"""Ordering and ranking operations that scale to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    last,
    log1p,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from storekeep.operators.skew import broadcast_if_small
from storekeep.workspace import materialize


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), optionally with a per-key row count.

    Uses an aggregation so that a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    if count_as is None:
        return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")
    return (
        df.groupBy(*keys)
        .agg(latest_row, count("*").alias(count_as))
        .select(*keys, "_winner.*", count_as)
    )


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_as: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1.

    For ``n`` up to 1000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    number_as: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, sorted by ``order_by``.

    A window would sort an entire group in one task. Instead, rows are range-partitioned evenly, and each row
    number is the position within the partition plus the group's row count in preceding partitions. The
    partitions are materialized so that both terms use the same partitioning even if executors are lost.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    prior_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block")) - col(
        "_rows"
    )
    offsets = (
        sorted_df.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            struct(*keys, "_block").alias("_piece"),
            (prior_rows - col("_first") + start).alias("_shift"),
        )
    )
    return (
        sorted_df.withColumn("_piece", struct(*keys, "_block"))
        .join(broadcast_if_small(offsets), "_piece")
        .select(*df.columns, (col("_place") + col("_shift")).alias(number_as))
    )


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a group into an array of structs, sorted by their fields from left to right."""
    return sort_array(collect_list(struct(*fields)))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_slice: Column,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value in the group.

    ``time_slice`` must be non-decreasing in ``order_by``. Each slice is filled independently and carries its
    last value forward to the next, which distributes the sort of a skewed group across tasks.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", time_slice)
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            max_by(
                value_col, when(col(value_col).isNotNull(), struct(*order_by))
            ).alias("_last")
        )
        .select(
            *slice_keys,
            last("_last", ignorenulls=True).over(prior_slices).alias("_inherited")
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = coalesce(
        last(value_col, ignorenulls=True).over(running_window), "_inherited"
    )
    return (
        sliced_df.join(carryover_df, slice_keys)
        .withColumn(value_col, filled_value)
        .select(*df.columns)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact median of non-negative integers per group, taking the lower value for even counts.

    A log-scale histogram with buckets about 2% wide locates the median's bucket, and only that bucket's
    distinct values are sorted. No task processes all rows of a group.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(log1p(value_col) * 50))
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_rows = F.sum("_rows").over(bucket_window) - col("_rows")
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_rank", shiftright(F.sum("_rows").over(group_window) + 1, 1) - prior_rows
        )
        .filter(col("_rank").between(1, col("_rows")))
        .drop("_rows")
    )
    return (
        value_counts.join(median_buckets, [*keys, "_band"])
        .withColumn(
            "_reached",
            F.sum("_rows").over(Window.partitionBy(*keys, "_band").orderBy(value_col)),
        )
        .filter((col("_reached") - col("_rank")).between(0, col("_rows") - 1))
        .select(*keys, value_col)
    )
