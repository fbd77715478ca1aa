import hashlib
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit, spark_partition_id

from storekeep.llm import blocks, jobs
from storekeep.llm.sharding import FeistelPermutation, assign_shards
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    read_sample_texts,
    with_clashing_columns,
)


def reference_position(index: int, size: int, seed: int) -> int:
    """Permute one index in pure Python, using eight SplitMix64 Feistel rounds and cycle walking until it is in range."""
    base = next(2**bits for bits in range(33) if 4**bits >= size)
    while True:
        left, right = divmod(index, base)
        for round_key in struct.unpack(
            "<8Q", hashlib.shake_128(b"%d" % seed).digest(64)
        ):
            mixed = (right + round_key) % 2**64
            for shift, factor in [
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ]:
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % base
        if (index := right * base + left) < size:
            return index


def assert_evenly_sharded(rows, n_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, n_shards) for position in range(len(rows))
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers())
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions)
        == list(range(size))
        == list(permutation.row_number_at(positions))
    )


def test_permutation_supports_large_domain_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(10**15 + 1, 7)
    assert list(permutation.row_number_at(permutation.position_of([0, 10**15]))) == [
        0,
        10**15,
    ]
    for invalid_index in (-1, 10**15 + 1):
        with pytest.raises(ValueError, match="must be from 0"):
            permutation.position_of(invalid_index)


def test_positions_are_uncorrelated_with_input_order_adjacent_rows_and_other_seeds():
    first, second = (
        FeistelPermutation(20_000, seed).position_of(np.arange(20_000))
        for seed in (0, 1)
    )
    for x, y in [(np.arange(20_000), first), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


def test_shard_assignment_matches_reference_regardless_of_partitioning(spark):
    ids = [n * n - 5000 for n in range(3000)]
    positions = [reference_position(index, len(ids), 5) for index in range(len(ids))]
    expected = [
        (doc_id, index, positions[index] % 7, positions[index] // 7)
        for index, doc_id in enumerate(ids)
    ]
    for n_partitions in (1, 5):
        df = make_documents_df(
            spark, [(doc_id, "same") for doc_id in reversed(ids)]
        ).repartition(n_partitions)
        assert (
            collect_sorted(
                assign_shards(df, 7, seed=5), "doc_id", "row_number", "shard", "slot"
            )
            == expected
        )


def test_skewed_key_is_split_across_partitions(spark):
    df = make_df(
        spark,
        "url string, n int",
        [("hot" if n % 3 == 0 else f'"{n}é', n) for n in range(6000)],
    )
    sharded_rows = (
        assign_shards(df, 4, key="url")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_evenly_sharded(sharded_rows, 4)
    assert len({row.task for row in sharded_rows if row.url == "hot"}) > 1


def test_partition_count_scales_without_changing_shard_assignment(spark, monkeypatch):
    df = make_documents_df(spark, [(n, "same") for n in range(6000)])
    expected = collect_sorted(assign_shards(df, 8))
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    sharded_rows = (
        assign_shards(df, 8).withColumn("task", spark_partition_id()).collect()
    )
    partition_sizes = Counter(row.task for row in sharded_rows)
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 450
    assert sorted(row[:-1] for row in sharded_rows) == expected


def test_handles_edge_case_rows_and_clashing_columns(spark):
    df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    extra_columns = {"Shard": lit("old"), "tags": create_map(lit("a"), "doc_id")}
    sharded_rows = assign_shards(df.withColumns(extra_columns), 8).collect()
    assert len(sharded_rows) == len(edge_case_rows())
    assert_evenly_sharded(sharded_rows, 8)
    assert_clashing_columns_preserved(sharded_rows)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []


def test_written_shards_contain_all_documents_in_slot_order(spark, tiny_dir, out_dir):
    manifest_df = jobs.shard_documents(spark, tiny_dir, out_dir=out_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(read_sample_texts(tiny_dir).items())
    }
    assert collect_sorted(manifest_df, "doc_id", "size", "text_crc32") == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts.items()
    ]
    assert collect_sorted(manifest_df) == collect_sorted(
        jobs.shard_documents(spark, tiny_dir)
    )
    files = sorted(Path(out_dir, "shard=3").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(texts) // 8))
