import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storekeep.llm import jobs, suffix_sort
from storekeep.llm.anchors import compute_anchor_runs
from storekeep.llm.repeats import _DuplicateSearch, deduplicate_substrings
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_texts,
    with_clashing_columns,
)


def brute_force(rows, length):
    """Yield the expected ``(doc_id, n_bytes, spans, kept)`` for each row by indexing every byte window."""
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                first_rank_by_window.setdefault(data[offset : offset + length], rank)
                < rank
            ):
                removal_mask[offset : offset + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_brute_force(spark, rows, length=50, **options):
    results = deduplicate_substrings(
        with_clashing_columns(make_documents_df(spark, rows)), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == Counter(brute_force(rows, length))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"\0" * 20]),
        min_size=1,
        max_size=60,
    )
)
def test_suffix_array_is_sorted(parts):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_AT_ONCE", 5)
        order = suffix_sort.suffix_array(np.frombuffer(data, np.uint8), 50).tolist()
    windows = [
        data[offset : offset + 50] for offset in order if offset + 50 <= len(data)
    ]
    assert sorted(order) == list(range(len(data)))
    assert windows == sorted(windows)


def test_equal_windows_share_anchors_and_stay_within_document_boundaries():
    texts = [random_text(1, 9000), "short", "", "zz" + random_text(1, 9000), "x" * 50]
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *(len(text.encode()) for text in texts)])
    runs = zip(
        *compute_anchor_runs(np.frombuffer(data, np.uint8), bounds, 50), strict=True
    )
    anchors = {
        offset: anchor
        for start, n_windows, anchor in runs
        for offset in range(start, start + n_windows)
    }
    assert list(anchors) == [
        offset
        for start, end in zip(bounds, bounds[1:], strict=False)
        for offset in range(start, end - 49)
    ]
    seen = {}
    assert all(
        seen.setdefault(data[offset : offset + 50], anchor) == anchor
        for offset, anchor in anchors.items()
    )


def test_duplicate_requires_full_length_match_in_earlier_document(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (5, f"<{passage}>"),
        (1, f"{passage}-{passage}"),
        (2, f"({passage[:49]})"),
        (3, passage[:25]),
        (4, passage[25:]),
    ]
    results = {
        row.doc_id: row
        for row in deduplicate_substrings(make_documents_df(spark, rows)).collect()
    }
    assert (results[5].kept, results[5].spans) == (b"<>", [(1, 51)])
    assert not any(results[doc_id].spans for doc_id in (1, 2, 3, 4))


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        spark,
        [*edge_case_rows(), (50, "x" * 60), (51, "é" * 30 + "è"), (52, "é" * 30 + "ê")],
    )


@pytest.mark.parametrize("length", [8, 13, 50, 64])
def test_random_overlaps_across_many_blocks(spark, length):
    rng = random.Random(length)
    source = "".join(rng.choices("ab é", k=3000))
    slices_per_doc = [
        [(rng.randrange(3000), rng.randrange(120)) for _ in range(4)] for _ in range(60)
    ]
    rows = [
        (
            rng.randrange(50),
            "".join(source[offset : offset + size] for offset, size in slices),
        )
        for slices in slices_per_doc
    ]
    assert_matches_brute_force(spark, rows, length, block_bytes=2048)


def test_handles_skew_from_shared_passage_and_duplicate_documents(spark):
    text_factories = [
        lambda _: random_text(7, 60),
        lambda n: f"{random_text(n, 9)} {random_text(8, 14)} {random_text(n + 1, 9)}",
        lambda n: random_text(n, 30),
    ]
    assert_matches_brute_force(
        spark,
        [(n, text_factories[n % 3](n)) for n in range(100, 700)],
        block_bytes=16384,
    )


@pytest.mark.parametrize("block_bytes", [1024, 1 << 20])
def test_handles_periodic_and_templated_text(spark, block_bytes):
    rng = random.Random(1)
    line_prefix = "GET /a/long/path/that/never/changes/at/all/ever?page="
    units = [
        *(f"{line_prefix}{n}\n" for n in range(30)),
        "again and ",
        "x",
        random_text(5, 14),
    ]
    texts = (
        "".join(unit * rng.choice([1, 3, 150]) for unit in rng.sample(units, 3) * 2)
        for _ in range(12)
    )
    rows = [(rng.randrange(9), text[rng.randrange(40) :]) for text in texts]
    rows += [(-1, "again and " * 5 + "aga"), (20, "again and " * 900)]
    assert_matches_brute_force(spark, rows, block_bytes=block_bytes)


def test_memory_is_bounded_for_20mb_of_repeated_text():
    texts = [b"again and " * 6, b"again and " * 2_000_000 + b"done"]
    block = pa.table({"doc_id": [1, 2], "text": texts, "block": np.int32([0, 0])})
    search = _DuplicateSearch(50, 1, 8192)

    def get_shared_anchors(anchors: pa.Table, level: int) -> pa.Table:
        return search.shared_anchors(anchors).append_column("level", [[level]])

    tracemalloc.start()
    coarse_anchors = get_shared_anchors(search.list_anchors(block), 0)
    fine_anchors = get_shared_anchors(
        search.list_finer_anchors(block, coarse_anchors), 1
    )
    fragments = search.cut_fragments(
        block, pa.concat_tables([coarse_anchors, fine_anchors])
    )
    result = search.remove_spans(block, search.repeated_spans(fragments))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["kept"].to_pylist() == [texts[0], b"done"]
    assert fragments.nbytes < 1 << 20 and peak_bytes < 120 << 20


def test_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_and_scans_input_once(spark, tiny_dir):
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_sample_texts(tiny_dir).items(), 50
        )
    }
    result_df = jobs.report_duplicate_passages(spark, tiny_dir)
    assert set(map(tuple, result_df.collect())) == expected
    executed_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert executed_plan.count("FileScan") == 1
