import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from storekeep.llm import jobs, vantage_tree
from storekeep.llm.components import connected_components
from storekeep.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
    find_near_fingerprint_pairs,
)
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_texts,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def all_close_pairs(points, radius):
    values = points.view(np.int64).tolist()
    neighbor_indices = (
        np.flatnonzero(np.bitwise_count(points ^ point) <= radius) for point in points
    )
    return sorted(
        (value, values[i])
        for value, indices in zip(values, neighbor_indices, strict=True)
        for i in indices
        if value < values[i]
    )


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def clustered_points(seed):
    """Generate unique fingerprints forming many small clusters and one dense cluster."""
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(1500)] * 3 + [2**64 - 1] * 2500
    flip_masks = (
        sum({1 << rng.randrange(0, 64, 3) for _ in range(rng.randrange(5))})
        for _ in centers
    )
    return np.unique(
        np.array(
            [center ^ mask for center, mask in zip(centers, flip_masks, strict=True)],
            np.uint64,
        )
    )


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS, ids=range(len(EDGE_CASE_TEXTS)))
def test_simhash_matches_reference(text):
    assert compute_simhash((text or "").encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert compute_simhash(b"same " * 200_000) % 2**64 == xxh64_intdigest(
        b"same same same", 42
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 4])
def test_vantage_tree_finds_each_close_pair_once(radius):
    points = clustered_points(radius)
    pair_batches = vantage_tree.close_pairs(points, np.zeros_like(points), radius)
    pairs = [
        tuple(sorted(pair))
        for batch in pair_batches
        for pair in np.stack(batch).view(np.int64).T.tolist()
    ]
    assert sorted(pairs) == all_close_pairs(points, radius)


def test_pruning_skips_most_comparisons(monkeypatch):
    leaf_sizes = []
    monkeypatch.setattr(
        vantage_tree,
        "_compare",
        lambda points, *_: leaf_sizes.append(len(points)) or (),
    )
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    list(vantage_tree.close_pairs(points, np.zeros_like(points), 2))
    assert sum(size**2 for size in leaf_sizes) < 0.03 * len(points) ** 2


def test_pairs_across_shard_boundaries_are_found_once(spark):
    points = clustered_points(9)
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in points.view(np.int64).tolist()] * 2,
    )
    assert collect_sorted(
        find_near_fingerprint_pairs(fingerprints_df, 2, shard_size=600)
    ) == all_close_pairs(points, 2)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(5000, -n) for n in range(1, 300)]
        + [(7000, 7001)]
    )
    edges_df = make_df(spark, "source bigint, target bigint", edges).repartition(6)
    labels = dict(connected_components(edges_df, links_per_task=100).collect())
    assert Counter(labels.values()) == {
        labels[0]: 601,
        labels[5000]: 300,
        labels[7000]: 2,
    }
    assert labels[0] == labels[600] and labels[5000] == labels[-1]


def test_keeps_smallest_id_among_near_and_exact_duplicates(spark):
    text = random_text(3, 6000)
    rows = [
        (9, text),
        (4, f"{text} more"),
        (7, random_text(4, 80)),
        *((n, random_text(5, 60)) for n in range(100, 400)),
    ]
    assert collect_sorted(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    ) == [(4,), (7,), (100,)]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*edge_case_rows(), (None, random_text(8, 40))])
    )
    groups = Counter(
        collect_sorted(near_duplicate_groups(docs_df), "doc_id", "component_id")
    )
    assert (
        groups.total() == len(edge_case_rows()) + 1
        and groups[4, 4] == groups[3, 3] == 2
    )
    assert {
        (1, 0),
        (2, 0),
        (None, 0),
        (None, -(2**63)),
        (2**63 - 2, -(2**63)),
        (None, None),
    } <= set(groups)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [0, 3, *range(3, len(EDGE_CASE_TEXTS)), -(2**63), None]
    )
    assert_clashing_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_texts(tiny_dir).items()
    }
    labels = reference_component_labels(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    assert collect_sorted(jobs.near_duplicates(spark, tiny_dir)) == [
        (n, f"{fingerprints[n]:016x}", labels[n]) for n in sorted(fingerprints)
    ]
