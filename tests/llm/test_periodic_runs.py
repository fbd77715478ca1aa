"""Tests for periodic run detection and collapsing. All texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storekeep.llm import jobs, periodic_runs
from storekeep.llm.ntt import occurrences, squared_differences
from storekeep.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    build_run_report,
)
from tests.build import collect_sorted
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_texts,
    with_clashing_columns,
)

PRIME = 3221225473


def split_words(text) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def reference_runs(words, min_words=6, min_repeats=4) -> list[tuple]:
    """Find runs by brute force over every period, keeping only the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = (
        "".join("{},{},{}\n".format(*run) for run in runs),
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def find_zero_based_runs(word_ids, min_words=6, min_repeats=4) -> list[tuple]:
    symbols = np.array([0, *(word_id + 2 for word_id in word_ids), 1], np.uint64)
    return [
        (start - 1, *rest)
        for start, *rest in find_runs(
            symbols, len(word_ids), min_words, min_repeats
        ).tolist()
    ]


def random_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        word_id
        for _ in range(rng.randint(1, 2))
        for word_id in random_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_ntt_squared_differences_are_exact(size):
    symbols = np.random.default_rng(size).integers(0, 2**32, (3 * size, 5), np.uint64)
    blocks, windows = symbols[:size], symbols[size:]
    differences = (
        blocks.astype(object) - windows[shift : shift + size].astype(object)
        for shift in range(size + 1)
    )
    expected = [
        ((difference**2).sum(axis=0) % PRIME).tolist() for difference in differences
    ]
    assert squared_differences(blocks, windows, PRIME).tolist() == expected


def test_occurrences_rejects_false_match_modulo_first_prime():
    block = np.array([[0]], np.uint64)
    window = np.array([[PRIME], [0]], np.uint64)
    assert not squared_differences(block, window, PRIME).any()
    assert occurrences(block, window).tolist() == [[False], [True]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=90), st.integers(0, 9), st.integers(4, 6))
def test_binary_sequences_match_brute_force(word_ids, min_words, min_repeats):
    assert find_zero_based_runs(word_ids, min_words, min_repeats) == reference_runs(
        word_ids, min_words, min_repeats
    )


def test_nested_and_overlapping_runs_match_brute_force():
    for seed in range(300):
        word_ids = random_nested_repeats(
            random.Random(seed), 4
        ) + random_nested_repeats(random.Random(-seed), 3)
        assert find_zero_based_runs(word_ids) == reference_runs(word_ids)


@pytest.mark.parametrize("period", [2, 3, 4, 5, 8, 9, 16, 17, 31, 32, 33, 65])
def test_run_requires_four_full_periods_at_every_offset(period):
    for offset in range(2 * period):
        prefix = list(range(period, period + offset))
        run = list(range(period)) * 4
        assert (
            find_zero_based_runs(prefix + run),
            find_zero_based_runs(prefix + run[:-1]),
        ) == ([(offset, 4 * period, period)], [])


def test_finds_no_runs_without_convolution_matches(monkeypatch):
    monkeypatch.setattr(
        periodic_runs,
        "occurrences",
        lambda blocks, windows: np.zeros(windows.shape, bool),
    )
    assert find_zero_based_runs([0] * 9 + [1, 2, 3] * 9) == []


@pytest.mark.parametrize("vocabulary", [2, 10, 60])
def test_small_vocabulary_avoids_full_transform_at_every_scale(monkeypatch, vocabulary):
    rng, sizes = random.Random(vocabulary), []
    word_ids = rng.choices(range(vocabulary), k=20_000)
    for start, period in [(0, 5), (3001, 33), (7000, 64), (19_000, 250)]:
        word_ids[start : start + 4 * period] = word_ids[start : start + period] * 4
    monkeypatch.setattr(
        periodic_runs,
        "occurrences",
        lambda a, b: sizes.append(a.size) or occurrences(a, b),
    )
    assert find_zero_based_runs(word_ids) == reference_runs(word_ids)
    assert sum(sizes) < 5 * len(word_ids)


def test_collapse_preserves_surrounding_whitespace(spark):
    texts = ["Start.\n\nno no\tno  no no no\nEnd. ", "a b a b a b a b a", " x\ny "]
    rows = (
        collapse_periodic_runs(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.collapsed_text, row.runs) for row in rows] == [
        ("Start.\n\nno\nEnd. ", [(1, 6, 1)]),
        ("a b", [(0, 9, 2)]),
        (" x\ny ", []),
    ]


def test_edge_case_rows_and_adjacent_documents_match_brute_force(spark):
    periodic_rows = [
        (n, " ".join(map(str, random_nested_repeats(random.Random(n), 4))))
        for n in range(100, 200)
    ]
    rows = [
        *edge_case_rows(),
        *[(50, "la la la")] * 9,
        (51, "a a a a a a b b b b b b"),
        *periodic_rows,
    ]
    collapsed_df = collapse_periodic_runs(
        with_clashing_columns(make_documents_df(spark, rows)).coalesce(2)
    )
    expected = Counter(
        reference_report(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert Counter(collect_sorted(build_run_report(collapsed_df))) == expected
    assert_clashing_columns_preserved(collapsed_df.collect())


def test_collapses_very_long_runs_with_short_and_long_periods(spark):
    unit = random_text(3, 20_000)
    rows = [
        (1, "again and " * 500_000),
        (2, f"{unit} " * 5),
        (3, ("a " * 30_000 + "b ") * 4),
    ]
    actual = collect_sorted(
        collapse_periodic_runs(make_documents_df(spark, rows)),
        "doc_id",
        "runs",
        "collapsed_text",
    )
    inner_runs = [(30_001 * i, 30_000, 1) for i in range(4)]
    assert actual == [
        (1, [(0, 1_000_000, 2)], "again and "),
        (2, [(0, 100_000, 20_000)], f"{unit} "),
        (3, [inner_runs[0], (0, 120_004, 30_001), *inner_runs[1:]], "a b "),
    ]


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert (
        build_run_report(collapse_periodic_runs(make_documents_df(spark, []))).collect()
        == []
    )
    assert collect_sorted(
        build_run_report(collapse_periodic_runs(make_documents_df(spark, [(1, None)])))
    ) == [reference_report(1, [])]
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=3)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        reference_report(doc_id, split_words(text))
        for doc_id, text in sorted(read_sample_texts(sample_dir).items())
    ]
    assert (
        collect_sorted(build_run_report(jobs.collapse_loops(spark, sample_dir)))
        == expected
    )
