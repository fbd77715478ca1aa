from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from storekeep.operators.hash_tree import (
    MAX_RANGES,
    HashedFrame,
    KeyRanges,
    find_differing_ranges,
)
from tests.build import create_embedded_database, make_df, collect_sorted

# The embedded database has no hash function, so use two Java methods from Spark's classpath as SQL functions.
HASH_FUNCTIONS = {
    "md5(text VARCHAR(999)) RETURNS CHAR(32)": "org.apache.commons.codec.digest.DigestUtils.md5Hex",
    "parse(text VARCHAR(99), radix INT) RETURNS BIGINT": "java.lang.Long.parseLong",
}


def test_ranges_narrow_to_individual_differing_keys(spark):
    edge_cases_df = make_df(
        spark, "id bigint, v bigint", [(-(2**63), 0), (2**63 - 1, 0), (None, 0)]
    )
    source_df = (
        spark.range(-50_000, 50_000).withColumn("v", col("id") % 7).union(edge_cases_df)
    )
    changed_df = source_df.withColumn(
        "v", when(~col("id").isin(-4097, 2**63 - 1), col("v"))
    )
    replica_df = changed_df.filter("id IS DISTINCT FROM 0").union(
        source_df.filter("id = 31000")
    )
    ranges = find_differing_ranges(
        HashedFrame(source_df), HashedFrame(replica_df), leaf_rows=0
    )
    assert ranges.with_null and ranges.spans == tuple(
        (key, key) for key in (-4097, 0, 31_000, 2**63 - 1)
    )
    assert not find_differing_ranges(
        HashedFrame(source_df), HashedFrame(source_df.orderBy("v"))
    )


def test_bounded_number_of_ranges_covers_all_scattered_differences(spark):
    source = HashedFrame(spark.range(100_000))
    ranges = find_differing_ranges(
        source, HashedFrame(spark.range(100_000).filter("id % 500 <> 3")), leaf_rows=0
    )
    assert (
        len(ranges.spans) <= MAX_RANGES
        and source.rows(ranges).filter("id % 500 = 3").count() == 200
    )


def test_handles_string_keys_and_empty_tables(spark):
    source_df = spark.range(5000).selectExpr("concat('key ', id) AS `a key`")
    ranges = find_differing_ranges(
        HashedFrame(source_df), HashedFrame(source_df.filter("`a key` <> 'key 77'"))
    )
    assert ("key 77",) in (
        candidates := collect_sorted(HashedFrame(source_df).rows(ranges))
    ) and len(candidates) < 40
    assert not find_differing_ranges(
        HashedFrame(source_df.limit(0)), HashedFrame(source_df.limit(0))
    )


@pytest.mark.parametrize(
    ("first", "kept"),
    [(0, "true"), (10**15, "true"), (0, "id % 3 > 0"), (-2000, "id % 3 > 0")],
)
def test_equal_or_widely_differing_tables_are_scanned_once(spark, first, kept):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = spark.range(first, first + 5000, numPartitions=2)
    replica_df = source_df.filter(kept)
    ranges = find_differing_ranges(
        *(
            HashedFrame(df.mapInArrow(count_rows, df.schema))
            for df in (source_df, replica_df)
        )
    )
    assert ranges.size == (0 if kept == "true" else 5000)
    assert rows_read.value == source_df.count() + replica_df.count()


@pytest.mark.parametrize("first", [10**15, 2**62 - 10_000, -(2**63)])
def test_ranges_narrow_for_large_magnitude_keys(spark, first):
    source_df = spark.range(20_000).select((col("id") + first).alias("id"))
    ranges = find_differing_ranges(
        HashedFrame(source_df),
        HashedFrame(source_df.filter(col("id") != first + 77)),
        leaf_rows=0,
    )
    assert ranges == KeyRanges(((first + 77, first + 77),), False)


@pytest.mark.parametrize(
    ("source", "replica", "spans", "with_null"),
    [
        ([None, None], [None], (), True),
        ([None, 0, 0], [0, None, 0], (), False),
        ([7, 7, 900], [7, 900], ((7, 7),), False),
        ([], [None, -5], ((-5, -5),), True),
    ],
)
def test_comparison_counts_every_row_with_null_or_duplicate_key(
    spark, source, replica, spans, with_null
):
    hashed_frames = (
        HashedFrame(make_df(spark, "key smallint", [(key,) for key in keys]))
        for keys in (source, replica)
    )
    assert find_differing_ranges(*hashed_frames, leaf_rows=0) == KeyRanges(
        spans, with_null
    )
