"""Flow metrics over time: failure streaks, durations, concurrency and activity.

A single flow or site can account for a third of all runs, so no window here spans all the raw runs of either.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from storekeep.functions.numbers import integer_divide
from storekeep.functions.statuses import FAILED, KILLED, RUNNING, SUCCEEDED
from storekeep.functions.times import DAY_MS, MINUTE_MS
from storekeep.operators.ordering import lower_median
from storekeep.operators.runs import FLOW_KEY, RUN_ORDER, started_runs
from storekeep.operators.skew import balanced_join, filter_by_keys


def failure_streaks(runs: DataFrame, slice_ms: int = MINUTE_MS) -> DataFrame:
    """Find each flow's streaks of consecutive failed or killed runs, and the successful run that ended each.

    Runs are first aggregated into segments within time slices. Only a slice's first and last segments can cross
    its boundaries, so the cross-slice merge processes at most two rows per flow and slice.
    """
    run = struct(*RUN_ORDER)
    is_failure = col("status") != SUCCEEDED
    run_segments = runs.filter(
        col("status").isin(SUCCEEDED, KILLED, FAILED) & (col("start_time") >= 0)
    ).select(
        *FLOW_KEY,
        integer_divide(col("start_time"), slice_ms).alias("slice"),
        is_failure.cast("bigint").alias("failures"),
        when(is_failure, run).alias("first"),
        when(~is_failure, run).alias("recovery"),
    )
    is_within_slice = (col("stretch") > 0) & col("recovery").isNotNull()
    slice_segments = (
        _merge_streak_segments(run_segments, [*FLOW_KEY, "slice"])
        .filter((col("failures") > 0) | (col("stretch") == 0))
        .withColumn("settled_in", when(is_within_slice, col("slice")))
    )
    return (
        _merge_streak_segments(slice_segments, [*FLOW_KEY, "settled_in"])
        .filter(col("failures") > 0)
        .select(
            col("first.exec_id").alias("first_exec_id"),
            *FLOW_KEY,
            col("first.start_time").alias("first_start"),
            "failures",
            col("recovery.exec_id").alias("recovery_exec_id"),
            (col("recovery.start_time") - col("first.start_time")).alias("recovery_ms"),
        )
    )


def _merge_streak_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments in each group, up to and including the next one that ends in a recovery."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(coalesce("first", "recovery"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("stretch", count("recovery").over(preceding))
        .groupBy(*keys, "stretch")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first").alias("first"),
            F.max("recovery").alias("recovery"),
        )
    )


def durations(runs: DataFrame) -> DataFrame:
    """Return the flow key and ``duration_ms`` of each successful run with valid start and end times."""
    is_valid = (
        (col("status") == SUCCEEDED)
        & (col("start_time") >= 0)
        & (col("end_time") >= col("start_time"))
    )
    return runs.filter(is_valid).select(
        *FLOW_KEY, (col("end_time") - col("start_time")).alias("duration_ms")
    )


def duration_quantiles(runs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations per flow, with rank error ``1 / accuracy``."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx("duration_ms", list(quantiles.values()), accuracy)
    return (
        durations(runs)
        .groupBy(*FLOW_KEY)
        .agg(
            count("*").alias("runs"),
            F.max("duration_ms").alias("max_ms"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_hung_runs(
    runs: DataFrame, as_of_ms: int, factor: int = 3, fallback_ms: int = DAY_MS
) -> DataFrame:
    """Find runs still running after more than ``factor`` times their flow's exact median duration.

    Flows that have never succeeded have no median and use ``fallback_ms`` as the threshold.
    """
    running = runs.filter((col("status") == RUNNING) & (col("start_time") >= 0)).select(
        "exec_id", *FLOW_KEY, (as_of_ms - col("start_time")).alias("age_ms")
    )
    medians = lower_median(
        filter_by_keys(durations(runs), running.select(*FLOW_KEY)),
        FLOW_KEY,
        "duration_ms",
    )
    threshold_ms = coalesce(
        col("usual_ms").cast("decimal(19,0)") * factor, lit(fallback_ms)
    )
    return (
        balanced_join(
            running,
            medians.withColumnRenamed("duration_ms", "usual_ms"),
            FLOW_KEY,
            "left",
        )
        .filter(col("age_ms") > threshold_ms)
        .select("exec_id", *FLOW_KEY, "age_ms", "usual_ms")
    )


def peak_concurrency(runs: DataFrame, slice_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Compute peak run concurrency, when it was first reached, and total run time per site and UTC day.

    Start and end events are reduced to a net change per millisecond, then summed within time slices. Each
    window partition therefore sorts at most ``slice_ms`` rows, regardless of the site's load.
    """
    start = col("start_time")
    end = col("end_time")
    day_start = col("day") * DAY_MS
    events = array(
        struct(greatest(start - day_start, lit(0)).alias("at"), lit(1).alias("change")),
        struct(
            least(end - day_start, lit(DAY_MS)).alias("at"), lit(-1).alias("change")
        ),
    )
    deltas = (
        runs.filter((start >= 0) & (end > start))
        .withColumn(
            "day",
            explode(
                sequence(integer_divide(start, DAY_MS), integer_divide(end - 1, DAY_MS))
            ),
        )
        .select("site_id", "day", inline(events))
        .groupBy("site_id", "day", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("slice", integer_divide(col("at"), slice_ms))
    )
    slice_stats = (
        deltas.withColumn(
            "active",
            F.sum("change").over(
                Window.partitionBy("site_id", "day", "slice").orderBy("at")
            ),
        )
        .groupBy("site_id", "day", "slice")
        .agg(
            F.sum("change").alias("net"),
            F.sum(-col("change") * col("at")).alias("busy_ms"),
            F.max("active").alias("peak"),
            min_by("at", struct(-col("active"), "at")).alias("peak_at"),
        )
    )
    active_at_slice_start = F.sum("net").over(
        Window.partitionBy("site_id", "day").orderBy("slice")
    ) - col("net")
    return (
        slice_stats.withColumn("peak", col("peak") + active_at_slice_start)
        .groupBy("site_id", "day")
        .agg(
            date_from_unix_date(col("day").cast("int")).alias("run_day"),
            F.max("peak").alias("peak_runs"),
            (day_start + min_by("peak_at", struct(-col("peak"), "peak_at"))).alias(
                "peak_at"
            ),
            F.sum("busy_ms").alias("busy_ms"),
        )
        .drop("day")
    )


def active_flows(runs: DataFrame, days: int = 7, lg_config_k: int = 14) -> DataFrame:
    """Count runs and estimate distinct active and failing flows over the trailing ``days``, per site and run day.

    Each day is aggregated into two HyperLogLog sketches, which are merged over the rolling window. The standard
    error is 0.8% with ``lg_config_k=14``.
    """
    flow_hash = xxhash64("project_name", "flow_id")
    daily_sketches = (
        started_runs(runs)
        .groupBy("site_id", "run_day")
        .agg(
            count("*").alias("runs"),
            hll_sketch_agg(flow_hash, lg_config_k).alias("active"),
            hll_sketch_agg(when(col("status") == FAILED, flow_hash), lg_config_k).alias(
                "failing"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("run_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "site_id",
        "run_day",
        F.sum("runs").over(rolling_window).alias("week_runs"),
        hll_sketch_estimate(hll_union_agg("active").over(rolling_window)).alias(
            "active_flows"
        ),
        hll_sketch_estimate(hll_union_agg("failing").over(rolling_window)).alias(
            "failing_flows"
        ),
    )
