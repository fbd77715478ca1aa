import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from storekeep.llm import jobs
from storekeep.llm.token_ledger import (
    CHANGE_TYPES,
    TokenLedger,
    count_tokens,
    tokenizer_version,
)
from storekeep.llm.tokenizing import tokenizer_path
from storekeep.sources.files import SharedPath
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    read_sample_texts,
    with_clashing_columns,
)


@pytest.fixture
def ledger(spark, out_dir):
    return TokenLedger(spark, out_dir)


def make_changes_df(spark, *rows):
    schema = "change string, doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
    return with_clashing_columns(make_df(spark, schema, rows))


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    inserts = [
        (1, "v1", "web", "en", 10),
        (2, "v1", "web", "en", 5),
        (3, "v1", "books", None, 7),
        (1, "v2", "web", "en", 9),
    ]
    ledger.apply(make_changes_df(spark, *(("insert", *row) for row in inserts)), 0)
    assert collect_sorted(ledger.totals()) == [
        ("books", None, "v1", 1, 7),
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 9),
    ]

    ledger.apply(
        make_changes_df(
            spark,
            ("revise", 1, "v1", "web", "de", 12),
            ("delete", 3, "v1"),
            ("delete", 99, "v1"),
        ),
        1,
    )
    assert collect_sorted(ledger.totals()) == [
        ("web", "de", "v1", 1, 12),
        ("web", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 9),
    ]
    assert collect_sorted(
        ledger.rollup()
        .filter("tokenizer = 'v1' AND level <> 'source_lang'")
        .drop("tokenizer")
    ) == [
        (None, None, "all", 2, 17),
        (None, "de", "lang", 1, 12),
        (None, "en", "lang", 1, 5),
        ("web", None, "source", 2, 17),
    ]


def test_apply_is_idempotent_and_rejects_out_of_order_or_invalid_batches(
    spark, ledger, out_dir
):
    insert_df = make_changes_df(spark, ("insert", 1, "v", "s", "l", 4))
    update_df = make_changes_df(spark, ("revise", 1, "v", "s", "l", 6))
    assert ledger.apply(insert_df, 0) and ledger.apply(update_df, 1)
    reopened_ledger = TokenLedger(spark, out_dir)
    assert not reopened_ledger.apply(insert_df, 0) and not reopened_ledger.apply(
        update_df, 1
    )
    with pytest.raises(ValueError, match="before batch 2"):
        reopened_ledger.apply(insert_df, 3)
    with pytest.raises(ValueError, match="must be one of"):
        reopened_ledger.apply(make_changes_df(spark, ("erase", 1, "v")), 2)
    assert collect_sorted(reopened_ledger.totals()) == [("s", "l", "v", 1, 6)]


def test_batch_interrupted_before_commit_has_no_effect_and_can_be_retried(
    spark, ledger, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    batch_df = make_changes_df(spark, ("insert", None, "v", "s", "l", 4))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "create_text", fail_commit)
        ledger.apply(batch_df, 0)
    assert collect_sorted(ledger.totals()) == []
    assert ledger.apply(batch_df, 0) and collect_sorted(ledger.totals()) == [
        ("s", "l", "v", 1, 4)
    ]


def test_handles_conflicts_duplicates_nulls_and_empty_batches(spark, ledger):
    assert ledger.apply(make_changes_df(spark), 0)
    duplicate_inserts = [("insert", 1, "v", "a", "l", 3)] * 2 + [
        ("insert", 1, "v", "a", "l", 2)
    ]
    insert_and_update = [
        ("insert", 2, "v", "b", "l", 9),
        ("revise", 2, "v", "b", "l", 1),
    ]
    update_and_delete = [("revise", 3, "v", "c", "l", 9), ("delete", 3, "v")]
    null_id_inserts = [("insert", None, "v", "d", "l", 5)] * 2
    ledger.apply(
        make_changes_df(
            spark,
            *duplicate_inserts,
            *insert_and_update,
            *update_and_delete,
            *null_id_inserts,
            (None, 4),
            (None, 5),
        ),
        1,
    )
    ledger.apply(
        make_changes_df(spark, ("delete", None, "v", "d", "l"), ("delete", 5)), 2
    )
    assert collect_sorted(ledger.totals(), "source", "documents", "tokens") == [
        (None, 1, 0),
        ("a", 1, 3),
        ("b", 1, 1),
        ("d", 2, 10),
    ]


def test_random_batches_with_compaction_match_full_recompute(spark, ledger):
    rng, latest_records = random.Random(0), {}
    for batch_id in range(4):
        rows = [
            (
                rng.choice(CHANGE_TYPES),
                n,
                rng.choice("uv"),
                rng.choice("aab"),
                "l",
                rng.randrange(9),
            )
            for n in rng.sample(range(60), 40)
        ]
        latest_records |= {
            (n, version): (change, source, tokens)
            for change, n, version, source, _, tokens in rows
        }
        ledger.apply(make_changes_df(spark, *rows), batch_id)
        if batch_id == 2:
            ledger.compact()
    active_records = [
        ((source, "l", key[1]), tokens)
        for key, (change, source, tokens) in latest_records.items()
        if change != "delete"
    ]
    counts = Counter(group for group, _ in active_records)
    expected = [
        (
            *group,
            counts[group],
            sum(n for record_group, n in active_records if record_group == group),
        )
        for group in sorted(counts)
    ]
    assert collect_sorted(ledger.totals()) == expected


def test_sparse_updates_scan_small_fraction_of_journal(spark, ledger):
    def make_batch_df(change: str, step: int, tokens: int):
        literals = {
            "change": change,
            "tokenizer": "v",
            "source": "s",
            "lang": "l",
            "n_tokens": tokens,
        }
        return (
            spark.range(0, 1_000_000, step)
            .toDF("doc_id")
            .withColumns({k: lit(v) for k, v in literals.items()})
        )

    ledger.apply(make_batch_df("insert", 1, 1), 0)
    (
        candidates_df := ledger._entries_near(
            updates_df := make_batch_df("revise", 10_007, 3)
        )
    ).collect()
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000
    ledger.apply(updates_df, 1)
    assert collect_sorted(ledger.totals()) == [("s", "l", "v", 1_000_000, 1_000_200)]


def test_totals_after_text_changes_match_reference_tokenizer(spark, ledger):
    vocab_path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(vocab_path))
    latest_records = {}
    rng = random.Random(2)
    for batch_id, change in enumerate(CHANGE_TYPES):
        texts = (f"It ends at {rng.random()}.\n\n<|endoftext|>Next" for _ in range(20))
        rows = [
            (n, text, rng.choice("ab"), "l")
            for n, text in zip(rng.sample(range(40), 20), texts, strict=True)
        ]
        ledger.apply(
            count_tokens(make_documents_df(spark, rows), vocab_path).withColumn(
                "change", lit(change)
            ),
            batch_id,
        )
        latest_records |= {
            n: (source, text) if change != "delete" else None
            for n, text, source, _ in rows
        }
    expected = Counter()
    for source, text in filter(None, latest_records.values()):
        expected[source] += len(tokenizer.encode(text, add_special_tokens=False))
    assert dict(collect_sorted(ledger.totals(), "source", "tokens")) == expected


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    vocab_path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(vocab_path))
    rows = count_tokens(
        with_clashing_columns(make_documents_df(spark, edge_case_rows())), vocab_path
    ).collect()
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert {row.tokenizer for row in rows} == {tokenizer_version(vocab_path)}
    assert_clashing_columns_preserved(rows)


def test_job_is_idempotent_for_same_batch_id(spark, tiny_dir, out_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.WORD_VOCABULARY)))
    texts = read_sample_texts(tiny_dir).values()
    expected = [
        (
            len(texts),
            sum(
                len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
            ),
        )
    ]
    for _ in range(2):
        totals_df = jobs.update_token_totals(
            spark, tiny_dir, out_dir=out_dir, batch_id=0
        )
        assert (
            collect_sorted(totals_df.filter("level = 'all'"), "documents", "tokens")
            == expected
        )
