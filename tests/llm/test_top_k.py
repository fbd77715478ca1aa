import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storekeep.llm import jobs
from storekeep.llm.ball_tree import NO_ID, NO_SCORE, BallTreeSearch, build_ball_tree
from storekeep.llm.top_k import BallTreeIndex, quantize
from storekeep.plans.expected import read_expected_sql
from tests.build import make_df, collect_sorted
from tests.compare import assert_matches_sql
from tests.llm.corpus import with_clashing_columns

LONG_MAX = 2**63 - 1


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id bigint, vector array<bigint>", rows)
    return with_clashing_columns(df).withColumns(
        dict.fromkeys(["shard", "score", "rank", "tile"], lit("taken"))
    )


def brute_force_top_k(rows, queries, k) -> list[tuple]:
    def filter_valid(records):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in records
            if None not in (vec_id, vector) and None not in vector
        ]

    def clamped_dot(a, b):
        return max(
            -LONG_MAX, min(LONG_MAX, sum(x * y for x, y in zip(a, b, strict=False)))
        )

    results = []
    for query_id, query in set(filter_valid(queries)):
        top_k = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.integers(-200, 200, (32, 16))[np.arange(count) % 32] + rng.integers(
        -5, 5, (count, 16)
    )


def run_search(
    points, queries, min_scores=None
) -> tuple[BallTreeSearch, np.ndarray, np.ndarray]:
    balls = {
        ball.node: ball for ball in build_ball_tree(np.arange(len(points)), points, 16)
    }
    min_scores = np.full(len(queries), NO_SCORE) if min_scores is None else min_scores
    search = BallTreeSearch(
        np.full(len(queries), -1), queries, 5, min_scores, np.full(len(queries), NO_ID)
    )
    return search, *search.run(balls)[1:]


def test_bounds_prune_clustered_shard_and_score_threshold_prunes_further():
    points = clustered_vectors(4096)
    exact_scores = -np.sort(-(points[:64] @ points.T))[:, :5]
    baseline, _, scores = run_search(points, points[:64])
    assert np.array_equal(
        scores.reshape(-1, 5), exact_scores
    ) and baseline.scored < 0.15 * 64 * len(points)
    thresholded, _, scores = run_search(
        points, points[:64], exact_scores[:, 0] * 11 // 10
    )
    assert not len(scores) and thresholded.scored < baseline.scored / 2


def test_duplicate_vectors_are_pruned_by_id():
    search, ids, _ = run_search(np.full((4096, 4), 7), np.ones((1, 4), int))
    assert ids.tolist() == [0, 1, 2, 3, 4] and search.scored == 16


@pytest.mark.parametrize(("k", "tile_components"), [(1, 1 << 20), (7, 150)])
def test_ties_and_skew_match_brute_force_across_tile_sizes(spark, k, tile_components):
    points = np.random.default_rng(2).integers(-2, 3, (600, 3))
    points[::3] = 2
    rows = list(enumerate(points.tolist(), -300))
    index = BallTreeIndex.build(
        make_vectors_df(spark, rows), tile_components, leaf_rows=4
    )
    assert collect_sorted(
        index.search(make_vectors_df(spark, rows[::4]), k)
    ) == brute_force_top_k(rows, rows[::4], k)
    shard_sizes = [
        size
        for _, size in index.balls.groupBy("shard").agg(F.sum(F.size("ids"))).collect()
    ]
    assert (
        sum(shard_sizes) == len(rows)
        and max(shard_sizes) < 2 * len(rows) / index.shards
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [0, 0]),
        (5, [-1]),
        (6, [1, 2, 3]),
        (6, [1, 2, 3]),
    ]
    rows += [
        (6, [-4, 1]),
        (LONG_MAX, [2**30 + 1, 1]),
        (-(2**63), [2**30 + 3, 2]),
        (7, [2**62, 1]),
        (8, [-(2**63), 5]),
    ]
    queries = [*rows, (9, [1, 1, 1, 1, 1])]
    index = BallTreeIndex.build(make_vectors_df(spark, rows), leaf_rows=1)
    for k in (2, 50):
        assert collect_sorted(
            index.search(make_vectors_df(spark, queries), k)
        ) == brute_force_top_k(rows, queries, k)


def test_search_handles_empty_inputs_and_rejects_zero_k(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert BallTreeIndex.build(empty_df).search(single_row_df, 5).collect() == []
    index = BallTreeIndex.build(single_row_df)
    assert (
        index.search(empty_df, 5).collect()
        == index.search(single_row_df, 5).collect()
        == []
    )
    with pytest.raises(ValueError, match="k must"):
        index.search(single_row_df, 0)


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        [1e30],
        None,
        [1, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized_df = make_df(
        spark, "n int, embedding array<float>", enumerate(embeddings)
    ).select("n", quantize(col("embedding")))
    assert [vector for _, vector in collect_sorted(quantized_df)] == [
        [128, -1, 255],
        [],
        [LONG_MAX],
        None,
        None,
        None,
        None,
    ]


def test_best_matches_job_matches_expected_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            jobs.best_matches(spark, sample_dir),
            sample_dir,
            read_expected_sql("best_matches"),
        )
        > 0
    )
