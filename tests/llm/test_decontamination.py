import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storekeep.llm import decontamination, jobs
from storekeep.llm.benchmark_items import split_normalized_words
from storekeep.llm.decontamination import (
    RetrievalConfig,
    find_benchmark_items,
    flag_contaminated,
    lcs_length,
)
from storekeep.llm.latent_space import LatentSpace, Passages
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_texts,
    with_clashing_columns,
)

VOCAB_SIZE = 120


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string, answer string", rows)


def count_matrix(passages):
    counts = np.array(
        [np.bincount(row, minlength=VOCAB_SIZE) for row in passages.words()], float
    )
    counts[:, 0] = 0
    return counts


def topical_texts(seed, count):
    """Generate texts as packed term IDs, each sampled from one of six vocabulary ranges."""
    rng = np.random.default_rng(seed)
    return [
        (20 * (n % 6) + rng.integers(0, 20, rng.integers(0, 90)))
        .astype(np.uint8)
        .tobytes()
        for n in range(count)
    ]


def perturb_text(text, edit_rate, seed):
    """Apply a random substitution, deletion or insertion to roughly ``edit_rate`` of the words."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), int(edit_rate * len(words))):
        words[i] = rng.choice([f"other{i}", "", f"also {words[i]}"])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=40)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1
                if item_word == text_word
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(item, text) == row[-1]


def test_tokenization_lowercases_and_strips_punctuation():
    words, row_indices = split_normalized_words(
        pa.array(["«Été»—it’s 3.5", "", "x中文y"])
    )
    assert (words.to_pylist(), list(row_indices)) == (
        "été it s 3 5 x 中 文 y".split(),
        [0] * 5 + [2] * 4,
    )


def test_passage_operations_match_dense_count_matrix():
    passages = Passages(pa.array(topical_texts(0, 30)), VOCAB_SIZE)
    counts = count_matrix(passages)
    matrix = np.random.default_rng(0).standard_normal((VOCAB_SIZE, 5))
    matrix[0] = 0
    assert np.allclose(passages.times(matrix), counts @ matrix)
    assert np.allclose(passages.gram_times(matrix), counts.T @ counts @ matrix)
    assert list(passages.frequencies()) == [len(counts), *(counts > 0).sum(axis=0)[1:]]


@pytest.mark.parametrize(("passes", "closeness"), [(1, 0.99), (2, 0.9999)])
def test_randomized_svd_spans_exact_top_singular_vectors(spark, passes, closeness):
    datasets = [topical_texts(1, 400), topical_texts(2, 60)]
    corpus_df, queries_df = (
        make_df(spark, "terms binary", zip(texts)).repartition(3) for texts in datasets
    )
    space = LatentSpace.fit(corpus_df, queries_df, VOCAB_SIZE, 6, passes)
    matrices = [
        count_matrix(Passages(pa.array(texts), VOCAB_SIZE)) for texts in datasets
    ]
    exact = np.linalg.svd(
        np.vstack([counts / np.sqrt(len(counts)) for counts in matrices])
        * space.weights,
        False,
    )[2][:6]
    fitted = space.projection[1:] / space.weights[1:, None]
    assert np.linalg.svd(exact[:, 1:] @ fitted, compute_uv=False).min() > closeness


def test_matches_copies_and_paraphrases_with_answers_but_not_near_misses(spark):
    words = [f"term{n}" for n in range(40)]
    item = " ".join(words)
    paraphrase = " ".join(
        "swapped" if n % 3 == 0 else word for n, word in enumerate(words)
    )
    snippets = [
        item,
        ",\n".join(words).upper(),
        f"{paraphrase} so it is Forty-Two",
        paraphrase,
        " ".join(reversed(words)),
        " ".join(words[:12]) + " forty two",
        " ".join(f"{word} {random_text(n, 30)}" for n, word in enumerate(words)),
        "short but copied whole",
    ]
    rows = [
        (n, f"{random_text(n, 37 * n)} {text} {random_text(n + 50, 90)}")
        for n, text in enumerate(snippets)
    ]
    rows += [(n, random_text(n, 200)) for n in range(20, 60)]
    benchmark_df = make_benchmark_df(
        spark, [(7, item, "forty two"), (8, snippets[-1], None)]
    )
    matches = collect_sorted(
        find_benchmark_items(make_documents_df(spark, rows), benchmark_df),
        "doc_id",
        "item_id",
        "lcs_share",
        "answer_found",
    )
    assert matches == [
        (0, 7, 1.0, False),
        (1, 7, 1.0, False),
        (2, 7, 0.65, True),
        (7, 8, 1.0, False),
    ]


def test_item_without_answer_matches_paraphrases_and_long_exact_spans(spark):
    words = [f"term{n}" for n in range(59)]
    paraphrase = [
        "swapped" if n % 10 in (2, 5, 8) else word for n, word in enumerate(words)
    ]
    snippets = [paraphrase, words[:30], words[20:33], words[20:32], words[::2]]
    rows = [
        (n, f"{random_text(n, 37 * n)} {' '.join(text)} {random_text(n + 50, 90)}")
        for n, text in enumerate(snippets)
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert collect_sorted(matches_df, "doc_id", "lcs_share") == [
        (0, 41 / 59),
        (1, 30 / 59),
        (2, 13 / 59),
    ]


def test_common_words_and_short_cjk_spans_do_not_match(spark):
    kana = "".join(map(chr, range(0x3041, 0x3091))) + "".join(
        map(chr, range(0x30A1, 0x30F1))
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, "which of the following is a noble gas"), (2, kana)]
    )
    texts = [
        "which of the following is prime",
        kana[:20],
        kana[:52],
        "which one is a noble gas",
    ]
    rows = [
        *enumerate(texts),
        *(
            (n, f"a following is the which of {random_text(n, 20)}")
            for n in range(10, 40)
        ),
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows),
        benchmark_df,
        RetrievalConfig(min_cosine=0, min_overlap=0),
    )
    assert collect_sorted(matches_df, "doc_id", "item_id") == [(2, 2), (3, 1)]


def test_recall_with_far_more_items_than_dimensions(spark):
    items = [(n, random_text(10_000 + n, 15 + n % 50)) for n in range(1500)]
    texts = [perturb_text(text, 0.2 * (n % 2), n) for n, text in items[:400]]
    rows = [
        (n, f"{random_text(n, n % 97)} {text} {random_text(n + 500, 60)}")
        for n, text in enumerate(texts)
    ]
    matches = collect_sorted(
        find_benchmark_items(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        "doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    copy_recall, paraphrase_recall = (
        sum(doc_id % 2 == parity for doc_id, _ in matches) / 200 for parity in (0, 1)
    )
    assert copy_recall >= 0.99 and paraphrase_recall >= 0.9


def test_recall_per_length_bucket_with_thousands_of_items(spark):
    buckets = [range(8, 15), range(15, 21), range(21, 33), range(33, 60)]
    items = [
        (n, random_text(10_000 + n, random.Random(n).choice(buckets[n % 4])))
        for n in range(2000)
    ]
    texts = [text for _, text in items] + [
        perturb_text(text, 0.2, n) for n, text in items
    ]
    rows = [
        (n, f"{random_text(n, n % 97)} {text} {random_text(n + 5000, 60)}")
        for n, text in enumerate(texts)
    ]
    matches = collect_sorted(
        find_benchmark_items(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        "doc_id",
        "item_id",
    )
    hits = Counter(
        (doc_id // 2000, item_id % 4)
        for doc_id, item_id in matches
        if doc_id % 2000 == item_id
    )
    copy_hits, paraphrase_hits = (
        [hits[is_edited, bucket] for bucket in range(4)] for is_edited in (0, 1)
    )
    assert copy_hits == [500] * 4 and min(paraphrase_hits) >= 495, (
        copy_hits,
        paraphrase_hits,
    )
    # Allow rare false positives: across eight million pairs, a document may contain most of a very short item by chance.
    assert hits.total() >= 0.999 * len(matches)


def test_exact_copy_matches_at_any_offset_regardless_of_cosine_similarity(spark):
    item = random_text(1, 8).split()
    rows = [
        (n, " ".join([random_text(n + 2, n), *item, random_text(n + 90, n % 3 * 20)]))
        for n in range(50)
    ]
    split_item_rows = [(50, " ".join(item[:4])), (51, " ".join(item[4:]))]
    corpus_df = make_documents_df(spark, rows + split_item_rows).coalesce(1)
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    matches_df = find_benchmark_items(
        corpus_df, benchmark_df, RetrievalConfig(min_cosine=float("inf"))
    )
    assert collect_sorted(matches_df, "doc_id", "lcs_share", "by_cosine") == [
        (n, 1.0, False) for n in range(50)
    ]


def test_short_item_requires_all_words_and_answer(spark, caplog):
    question = "What is the capital of Burkina Faso"
    snippets = [
        f"{question}? It is Ouagadougou.",
        question,
        "What is the capital of Mali, Ouagadougou?",
        "true, of the",
    ]
    rows = [
        (n, f"{random_text(n, 45)} {text} {random_text(n + 9, 45)}")
        for n, text in enumerate(snippets)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, question, "Ouagadougou"), (2, "True"), (3, "of the")]
    )
    matches_df = find_benchmark_items(make_documents_df(spark, rows), benchmark_df)
    assert collect_sorted(matches_df, "doc_id", "item_id", "answer_found") == [
        (0, 1, True)
    ]
    assert sorted(caplog.records[-1].args[0]) == [2, 3]


def test_shared_prompt_template_alone_does_not_match(spark):
    preamble = f"Read the question below and answer it with a single letter {random_text(77, 20)}"
    questions = [random_text(100 + n, 12) for n in range(40)] + [
        f"{n} plus {n + 1}" for n in range(10)
    ]
    snippets = [
        preamble,
        f"{preamble} {questions[3]}",
        questions[4],
        f"{preamble} {questions[45]}",
        questions[46],
        f"{preamble} {random_text(9, 12)}",
    ]
    rows = [
        (n, f"{random_text(n, 30)} {text} {random_text(n + 20, 30)}")
        for n, text in enumerate(snippets)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{preamble} {text}") for n, text in enumerate(questions)]
    )
    assert collect_sorted(
        find_benchmark_items(make_documents_df(spark, rows), benchmark_df),
        "doc_id",
        "item_id",
    ) == [(1, 3), (2, 4), (3, 45)]


def test_5mb_benchmark_uses_single_approximate_search_with_high_recall(
    spark, monkeypatch
):
    def make_text(seed: int, num_words: int) -> str:
        return " ".join(
            f"w{int(word)}"
            for word in 60_000 ** np.random.default_rng(seed).random(num_words)
        )

    search_calls = []
    original_through = decontamination._BenchmarkSearch.through
    monkeypatch.setattr(
        decontamination._BenchmarkSearch,
        "through",
        lambda *args: search_calls.append(1) or original_through(*args),
    )
    items = [(n, make_text(n, 20 + n % 50)) for n in range(24_000)]
    assert sum(len(item) for _, item in items) > 5_000_000
    paraphrases = (
        " ".join("x" if i % 5 == 2 else word for i, word in enumerate(item.split()))
        for _, item in items[:300]
    )
    rows = [
        (n, f"{make_text(30_000 + n, n % 40)} {item} {make_text(40_000 + n, 30)}")
        for n, item in enumerate(paraphrases)
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    recall = matches_df.filter("doc_id = item_id AND by_cosine").count() / len(rows)
    assert recall >= 0.9 and len(search_calls) == 1, recall


def test_benchmark_blocks_share_one_latent_space(spark):
    items = [(n, random_text(100 + n, 30)) for n in range(20)]
    corpus_df = make_documents_df(
        spark,
        [
            (n, f"{random_text(n, 20)} {perturb_text(text, 0.2, n)}")
            for n, text in items
        ],
    )
    single_block_matches, multi_block_matches = (
        collect_sorted(
            find_benchmark_items(
                corpus_df,
                make_benchmark_df(spark, items),
                RetrievalConfig(block_bytes=size),
            )
        )
        for size in (9999, 999)
    )
    assert (
        single_block_matches == multi_block_matches and len(single_block_matches) == 20
    )


def test_preserves_edge_case_rows_and_clashing_columns_across_benchmark_blocks(spark):
    suffix = " ".join(random_text(0, 30_000).split()[-20:])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, random_text(1, 80)),
            (1, random_text(1, 80)),
            (2, None),
            (3, "?!"),
            (None, suffix),
        ],
    )
    corpus_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    flagged_rows = flag_contaminated(
        corpus_df, benchmark_df, RetrievalConfig(block_bytes=400)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in flagged_rows) == Counter(
        edge_case_rows()
    )
    item_ids_by_doc = {
        row.doc_id: row.item_ids for row in flagged_rows if row.contaminated
    }
    assert item_ids_by_doc == {-(2**63): [1], 2**63 - 2: [1], None: [1], 11: []}
    assert_clashing_columns_preserved(flagged_rows)


def test_handles_empty_inputs_and_corpus_identical_to_benchmark(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert collect_sorted(
        flag_contaminated(make_documents_df(spark, rows), make_benchmark_df(spark, [])),
        "contaminated",
    ) == [(False,)]
    assert collect_sorted(
        flag_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, rows)
        ),
        "contaminated",
    ) == [(True,)]


def test_job_matches_substring_search_on_sample_data(spark, sample_dir):
    def normalize(text):
        return " ".join(split_normalized_words(pa.array([text]))[0].to_pylist())

    items = {
        item_id: normalize(text)
        for item_id, text in sorted(read_sample_texts(sample_dir, "benchmark").items())
    }
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sorted(read_sample_texts(sample_dir).items())
    }
    expected = [
        (doc_id, [n for n, item in items.items() if item in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted(
            jobs.detect_benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )
