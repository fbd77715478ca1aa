from collections import Counter, defaultdict
from importlib.resources import files

import pyarrow as pa
import pyarrow.parquet as pq

from storekeep.llm import jobs
from storekeep.llm.quality import BoilerplateThresholds, evaluate_quality, line_key
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FOOTER = "Copyright 2024, all rights reserved."


def verdicts(spark, rows, **thresholds):
    return {
        row.doc_id: row
        for row in evaluate_quality(
            make_documents_df(spark, rows), BoilerplateThresholds(**thresholds)
        ).collect()
    }


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "é😀\xa0x <#>": (2, 7, 3, 0, 0),
        "x\n \nx\n \nx\r\nx": (4, 4, 0, 2, 4),
    }
    results = verdicts(spark, list(enumerate(expected)))
    assert {
        row.text: tuple(row[name] for name in METRIC_COLUMNS)
        for row in results.values()
    } == expected


def test_base_rule_boundary_values(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:16]]
    results = verdicts(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert [(results[n].base_failed, results[n].kept) for n in range(4)] == [
        (n in (0, 3), n in (1, 2)) for n in range(4)
    ]


def test_line_key_normalizes_case_whitespace_punctuation_and_digits():
    assert (
        line_key(FOOTER)
        == line_key(" COPYRIGHT 1999  all rights reserved\r")
        != line_key("Copyright 2024")
    )
    assert line_key(" --- ") is None
    assert line_key("| 12 | 3.5 |") == line_key("12 3,5") != line_key("| 47 | 8.1 |")


def test_removes_lines_only_above_per_host_threshold(spark):
    hosts = ["a"] * 5 + ["b"] * 4 + [None] * 5
    results = verdicts(
        spark,
        [
            (n, f"{FOOTER}\n{random_text(n, 60)}\n\n{FOOTER.upper()}", host)
            for n, host in enumerate(hosts)
        ],
    )
    for n, host in enumerate(hosts):
        expected = (
            (0, 0, results[n].text)
            if host == "b"
            else (2, 10, f"{random_text(n, 60)}\n")
        )
        assert (
            results[n].n_removed_lines,
            results[n].n_removed_words,
            results[n].clean_text,
        ) == expected
        assert results[n].kept


def test_counts_duplicates_once_and_rejects_depleted_documents(spark):
    duplicate_rows = [(n, random_text(1, 70), "a") for n in range(20)]
    boilerplate_rows = [
        (100 + n_words, f"{random_text(2, 70)}\n{random_text(n_words, n_words)}", "a")
        for n_words in (0, 5, 29, 30, 90)
    ]
    results = verdicts(spark, duplicate_rows + boilerplate_rows)
    assert sorted(n for n, row in results.items() if row.depleted) == [100, 105, 129]
    assert all(row.kept != row.depleted for row in results.values())


def test_boilerplate_removal_matches_brute_force_with_skewed_host_and_no_broadcast(
    spark, no_broadcast
):
    rows = [
        (
            n,
            "\n".join(
                [random_text(n, 50), random_text(n % 7, 4), random_text(n % 23, 5)]
            ),
            "hot" if n % 3 == 0 else f"host{n % 5}",
        )
        for n in range(100, 700)
    ]
    doc_ids_by_line = defaultdict(set)
    host_counts = Counter(host for _, _, host in rows)
    for n, text, host in rows:
        for line in text.split("\n"):
            doc_ids_by_line[host, line].add(n)
    results = verdicts(spark, rows, max_share=0.05)
    for n, text, host in rows:
        expected_lines = [
            line
            for line in text.split("\n")
            if len(doc_ids_by_line[host, line]) <= max(4, 0.05 * host_counts[host])
        ]
        assert results[n].clean_text == "\n".join(expected_lines)
    assert any(row.n_removed_lines == 1 for row in results.values())


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = evaluate_quality(
        with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    ).collect()
    assert Counter((row.doc_id, row.clean_text) for row in rows) == Counter(
        edge_case_rows()
    )
    assert all(row.kept is not None for row in rows)
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert verdicts(spark, []) == {}


def test_job_matches_reference_sql(spark, tiny_dir, tmp_path):
    edge_case_data = {
        "doc_id": range(len(EDGE_CASE_TEXTS)),
        "text": EDGE_CASE_TEXTS,
        "source": ["a"] * len(EDGE_CASE_TEXTS),
    }
    pq.write_table(pa.table(edge_case_data), tmp_path / "documents.parquet")
    sql = files("storekeep.llm").joinpath("text_measures.sql").read_text()
    for data_dir in (tiny_dir, str(tmp_path)):
        assert assert_matches_sql(
            jobs.assess_document_quality(spark, data_dir).select(
                "doc_id", *METRIC_COLUMNS, "base_failed"
            ),
            data_dir,
            sql,
        )
