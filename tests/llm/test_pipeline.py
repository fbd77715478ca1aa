import pytest
from pyspark.sql.functions import concat, length, lit

import corpus_pipeline
from storekeep.llm.jobs import PIECE_MODEL
from storekeep.llm.sentence_pieces import decode_pieces
from storekeep.llm.tokenizing import tokenizer_path
from storekeep.workspace import write_through
from tests.build import make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = random_text(900, 30)


def make_corpus_dir(spark, tmp_path, rows):
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    passthrough_columns = {
        name: lit(name) for name in ("kept", "contaminated", "surrogates")
    }
    docs_df.withColumns(passthrough_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def collect_decoded(df) -> list:
    """Collect a stage's output rows, decoding the text if the stage encoded it."""
    return (
        df if "text" in df.columns else decode_pieces(df, tokenizer_path(PIECE_MODEL))
    ).collect()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    bodies = [
        random_text(1, 90),
        random_text(1, 90),
        "too short",
        f"{random_text(3, 70)} {BENCHMARK_TEXT}",
        f"{random_text(4, 80)} jo.doe@mail.example",
    ]
    bodies += [random_text(n, 80) for n in range(5, 9)]
    corpus_dir = make_corpus_dir(
        spark,
        tmp_path,
        [(n, f"{body}\nShare this page", "web") for n, body in enumerate(bodies)],
    )
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = write_through(stage(spark, docs_df, corpus_dir))
        dropped_ids.append(set(range(9)) - {row.doc_id for row in docs_df.collect()})
    assert dropped_ids == [{2}, {1, 2}, {1, 2, 3}, {1, 2, 3}, {1, 2, 3}]

    rows = collect_decoded(docs_df)
    assert [row.doc_id for row in rows if row.text != bodies[row.doc_id]] == [4]
    assert all(
        "jo.doe" not in row.text and row.n_chars == len(row.text) and row.round_trip
        for row in rows
    )
    assert {(row.kept, row.contaminated, row.surrogates) for row in rows} == {
        ("kept", "contaminated", "surrogates")
    }
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, tmp_path, stage):
    corpus_dir = make_corpus_dir(spark, tmp_path, edge_case_rows())
    rows = collect_decoded(
        stage(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir)
    )
    actual = {(row.doc_id, row.text) for row in rows}
    if stage is corpus_pipeline.encode:
        assert actual == {(doc_id, text or "") for doc_id, text in edge_case_rows()}
    else:
        assert {(3, random_text(2, 70))} <= actual <= set(edge_case_rows())


def test_source_column_is_optional_and_encode_overwrites_stale_output_columns(
    spark, tmp_path
):
    corpus_dir = make_corpus_dir(spark, tmp_path, [])
    stale_columns = dict.fromkeys(["n_pieces", "piece_ids", "round_trip"], lit("x"))
    docs_df = (
        make_documents_df(spark, [(1, random_text(1, 60))])
        .select("doc_id", "text")
        .withColumns(stale_columns)
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = write_through(stage(spark, docs_df, corpus_dir))
    (row,) = docs_df.collect()
    assert sorted(docs_df.columns) == ["doc_id", *stale_columns] and (
        row.n_pieces,
        row.round_trip,
    ) == (len(row.piece_ids), True)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_corpus_dir(spark, tmp_path, [])).collect() == []
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_truncated_utf8(spark, tmp_path, stage):
    # The malformed text and its email address are synthetic.
    corpus_dir = make_corpus_dir(
        spark, tmp_path, [(1, f"jo@a.example {random_text(1, 60)}")]
    )
    malformed_text = concat("text", lit(b"\xc3").cast("string"))
    result_df = stage(
        spark,
        spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumn(
            "text", malformed_text
        ),
        corpus_dir,
    )
    assert [row.text[-1] for row in collect_decoded(result_df)] == [
        "\N{REPLACEMENT CHARACTER}"
    ]
