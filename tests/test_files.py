import itertools
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from storekeep.plans.backups.folders import backup_retention
from storekeep.sources.delimited import BulkLoadFiles
from tests.build import get_executed_plan, make_df, collect_sorted


@pytest.mark.parametrize("separator", ["|", "\t"])
def test_load_files_round_trip_special_characters_and_nulls(spark, out_dir, separator):
    tokens = [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "",
        "\\",
        "N",
        "n",
        "134",
        "174",
        "|",
        "\t",
        "\r",
        "\n",
        '"',
        " ",
        "日",
    ]
    values = [*map("".join, itertools.product(tokens, repeat=3)), None]
    df = make_df(spark, "a string, b string", zip(values, values[::-1], strict=True))
    files = BulkLoadFiles(spark, out_dir, separator)
    files.write(df)
    assert collect_sorted(files.read(df.schema)) == collect_sorted(df)


def test_load_files_use_copy_text_format_and_are_overwritten_on_rerun(spark, out_dir):
    schema = "n int, t string, flag boolean, at timestamp_ntz, raw binary"
    df = make_df(
        spark, schema, [(None, "a|b\\\n", True, datetime(2024, 3, 10, 2, 30), b"\x00|")]
    )
    files = BulkLoadFiles(spark, out_dir)
    files.write(df.union(df).union(df))
    files.write(df)
    contents = "".join(file.read_text() for file in Path(out_dir).rglob("[!_]*"))
    assert contents == r"\N|a\174b\\\n|true|2024-03-10 02:30:00|\\x007C" + "\n"
    assert collect_sorted(files.read(df.schema)) == collect_sorted(df)


def test_read_rejects_incomplete_export_and_returns_no_rows_for_empty_export(
    spark, out_dir
):
    files = BulkLoadFiles(spark, out_dir)
    df = spark.range(3)
    files.write(df)
    with pytest.raises(PySparkException, match="stopped by the test"):
        files.write(
            df.selectExpr("CAST(raise_error('stopped by the test') AS bigint) AS id")
        )
    with pytest.raises(RuntimeError, match="not finished"):
        files.read(df.schema)
    files.write(df.limit(0))
    assert files.read(df.schema).isEmpty()


def test_speculative_task_attempt_does_not_affect_load_files(
    spark, out_dir, monkeypatch
):
    original_write_text = DataFrameWriter.text
    attempt_paths = []

    def write_with_speculative_attempt(writer, path, **options):
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(writer._df))
        original_write_text(writer, path, **options)
        # Simulate uncommitted output from a speculative task attempt.
        attempt_paths.append(
            Path(
                path,
                "_temporary/0/_temporary/attempt_1",
                next(Path(path).glob("part-*")).name,
            )
        )
        attempt_paths[0].parent.mkdir(parents=True)
        attempt_paths[0].write_text("0\n")

    monkeypatch.setattr(DataFrameWriter, "text", write_with_speculative_attempt)
    files = BulkLoadFiles(spark, out_dir, "-")
    df = spark.range(-2, 2, numPartitions=2)
    files.write(df)
    assert sorted(path.name for path in Path(out_dir).iterdir()) == [
        "_STATE",
        "load-000000.txt",
        "load-000001.txt",
    ]
    attempt_paths[0].parent.mkdir(parents=True)
    attempt_paths[0].write_text("1\n")
    assert collect_sorted(files.read(df.schema)) == collect_sorted(df)


@pytest.mark.parametrize("separator", ["", "||", "\\", "\n", "N", "1", "，"])
def test_rejects_ambiguous_separator(spark, out_dir, separator):
    with pytest.raises(ValueError, match="separator"):
        BulkLoadFiles(spark, out_dir, separator)
