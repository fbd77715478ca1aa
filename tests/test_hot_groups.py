"""Test that operators that split skewed groups match single-task results at any split granularity."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col, floor, least, lit, spark_partition_id

from storekeep.operators import lineage, locks, ordering, outline, run_trends, skew
from storekeep.plans.expected import read_expected_sql
from storekeep.sources.tables import read_table, read_tables
from tests.build import make_df, collect_sorted
from tests.compare import assert_matches_sql


def max_partition_rows(df) -> int:
    return max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def sides(spark):
    left_df = make_df(
        spark,
        "k int, v int",
        [(key, n // 2) for key in (1, 1, 2, None) for n in range(40)] + [(3, 0)],
    )
    return left_df, make_df(
        spark,
        "k bigint, w string",
        [*((1, w) for w in "abcdefg"), (3, "c"), (4, "d"), (None, "e")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(sides, how):
    left_df, right_df = sides
    assert collect_sorted(
        skew.balanced_join(left_df, right_df, ["k"], how)
    ) == collect_sorted(left_df.join(right_df, "k", how))


def test_balanced_join_to_aggregate_distributes_identical_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    skewed_df = session.range(80_000, numPartitions=8).select(
        least("id", lit(1)).alias("k")
    )
    assert (
        max_partition_rows(
            skew.balanced_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        )
        < 25_000
    )


def test_pairing_join_matches_standard_join(sides, no_broadcast):
    left_df, right_df = sides
    assert collect_sorted(
        skew.pairing_join(left_df, right_df, ["k"], tile_rows=3)
    ) == collect_sorted(left_df.join(right_df, "k"))


@pytest.mark.parametrize(("lefts", "rights"), [(5, 8000), (8000, 5), (200, 200)])
def test_pairing_join_distributes_skewed_key_on_either_side(spark, lefts, rights):
    left_df, right_df = (
        make_df(spark, f"k int, {v} int", [(1, n) for n in range(size)])
        for v, size in zip("ab", (lefts, rights))
    )
    assert (
        max_partition_rows(skew.pairing_join(left_df, right_df, ["k"], tile_rows=20))
        < lefts * rights / 3
    )


def test_filter_by_keys_works_without_broadcast(spark, no_broadcast):
    filtered_df = skew.filter_by_keys(
        spark.range(10), make_df(spark, "id bigint", [(3,), (3,), (None,), (11,)])
    )
    assert collect_sorted(filtered_df) == [(3,)]


def test_row_numbers_are_consecutive_across_blocks(spark, many_blocks, no_broadcast):
    group_sizes = {"hot": 900, "small": 3, None: 40}
    rows = [
        (group, name)
        for group, size in group_sizes.items()
        for name in [None, *(f"n{n:04}" for n in range(size))]
    ]
    unordered_df = make_df(
        spark, "g string, name string", random.Random(1).sample(rows, len(rows))
    )
    expected = {
        (*row, n)
        for _, group_rows in itertools.groupby(rows, lambda row: row[0])
        for n, row in enumerate(group_rows, 2)
    }
    assert (
        set(
            collect_sorted(
                ordering.with_row_number(unordered_df, ["g"], ["name"], "n", start=2)
            )
        )
        == expected
    )


def test_lower_median_is_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(10**6, 10**6 + 90_000) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    groups |= {
        -1: [0, 0, 0, 9],
        -2: [0, 2**63 - 1],
        -3: [2**63 - 2, 2**63 - 1, 2**63 - 1],
    }
    df = make_df(
        spark,
        "g int, v bigint",
        [(group, value) for group, values in groups.items() for value in values],
    )
    expected = {
        group: statistics.median_low(values) for group, values in groups.items()
    }
    assert dict(ordering.lower_median(df, ["g"], "v").collect()) == expected


def test_forward_fill_propagates_across_all_null_slices(spark):
    df = make_df(
        spark,
        "g int, t int, v string",
        [(1, 0), (1, 1, "a"), (1, 12), (1, 25), (1, 26, "b"), (1, 27), (2, 30)],
    )
    filled_df = ordering.forward_fill(df, ["g"], floor(col("t") / 10), ["t"], "v")
    assert [row[2] for row in collect_sorted(filled_df)] == [
        None,
        "a",
        "a",
        "a",
        "b",
        "b",
        None,
    ]


def test_heading_numbers_match_sequential_reference(spark):
    rng, rows, expected = random.Random(3), [], []
    for doc_name in ("a", "b"):
        counters = [0] * 4
        for position in sorted(rng.sample(range(-50, 400), 150)):
            level = rng.choice([None, 0, 1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 4, 4, 5])
            number = None
            if level in (1, 2, 3, 4):
                counters[level - 1 :] = [counters[level - 1] + 1] + [0] * (4 - level)
                number = ".".join(map(str, counters[:level]))
            rows.append((doc_name, position, level, "t"))
            expected.append(
                (doc_name, position, number, f"{number} t" if number else "t")
            )
    headings_df = make_df(spark, "doc string, at int, depth int, words string", rows)
    numbered_df = outline.number_headings(
        headings_df, "doc", "at", "depth", "words", max_level=4, block_positions=9
    )
    assert (
        collect_sorted(numbered_df, "doc", "at", "outline_no", "numbered_title")
        == expected
    )


@pytest.mark.parametrize("slice_ms", [1, 10**8])
@pytest.mark.parametrize(
    ("operator", "table", "sql"),
    [
        (run_trends.failure_streaks, "execution_flows", "failure_streaks"),
        (run_trends.peak_concurrency, "execution_flows", "peak_run_concurrency"),
    ],
)
def test_results_are_independent_of_time_slice_size(
    spark, hostile_dir, operator, table, sql, slice_ms
):
    assert_matches_sql(
        operator(read_table(spark, hostile_dir, table), slice_ms),
        hostile_dir,
        read_expected_sql(sql),
    )


def test_results_are_independent_of_range_join_bucket_size(spark, hostile_dir):
    input_dfs = read_tables(
        spark,
        hostile_dir,
        "execution_flows",
        "dictionary_rows",
        "catalog_tables",
        "lock_samples",
    )
    blocked_df = lineage.find_runs_overlapping_lock_waits(*input_dfs, bucket_ms=70_000)
    assert_matches_sql(
        blocked_df, hostile_dir, read_expected_sql("runs_blocked_by_locks")
    )


def test_duplicate_lock_rows_are_exploded_in_blocks(spark, hostile_dir):
    pairs_df = locks.wait_pairs(
        *read_tables(
            spark, hostile_dir, "lock_samples", "session_samples", "catalog_tables"
        )
    )
    assert_matches_sql(
        locks.explode_lock_pairs(pairs_df, block_rows=3),
        hostile_dir,
        read_expected_sql("lock_waits"),
    )
