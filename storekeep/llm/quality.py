"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated across a host's documents."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from storekeep.llm.batches import (
    unique_column_name,
    split_words,
    text_or_empty,
    valid_text,
    with_computed_columns,
)
from storekeep.workspace import write_through

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = "[#*$%&|<>]"
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_BYTES = (string.punctuation + string.whitespace).encode()
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_REMOVAL_SCHEMA = "n_removed_lines bigint, n_removed_words bigint, clean_text string"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and documents with too little content after their removal.

    A line is removed if it appears in more than ``max_documents`` of its host's documents and in more than
    ``max_share`` of them. A document is depleted if removal leaves fewer than ``min_words_left`` words or less than
    ``min_share_left`` of its words.
    """

    max_documents: int = 4
    max_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.3


def evaluate_quality(
    documents_df: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add quality metrics, ``clean_text`` with boilerplate lines removed, and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` flags text that is too short or too
    repetitive, and ``depleted`` flags text that is mostly boilerplate. Either flag rejects the document.

    Null text has zero words and stays null. Documents with a null host are grouped as one host. Every row is
    evaluated, and duplicate rows get the same result.
    """
    host_key_col = unique_column_name(documents_df, "host_key")
    boilerplate_col = unique_column_name(documents_df, "boilerplate")
    boilerplate_df = (
        find_frequent_lines(documents_df, thresholds, host_col)
        .groupBy("host_key")
        .agg(collect_list("line_key"))
    )
    # Materialise the lists so Spark knows their size: it broadcasts them if small and otherwise splits skewed hosts.
    joined_df = documents_df.withColumn(host_key_col, xxhash64(host_col)).join(
        write_through(boilerplate_df).toDF(host_key_col, boilerplate_col),
        host_key_col,
        "left",
    )
    metrics_df = with_computed_columns(
        joined_df,
        [valid_text(), col(boilerplate_col)],
        f"{_METRICS_SCHEMA}, {_REMOVAL_SCHEMA}",
        lambda texts, boilerplate: (
            *_compute_metrics(texts.fill_null("")),
            *_remove_lines(texts, boilerplate),
        ),
    )
    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < thresholds.min_words_left)
        | (n_remaining < thresholds.min_share_left * n_words)
    )
    quality_flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return metrics_df.drop(host_key_col, boilerplate_col).withColumns(quality_flags)


def find_frequent_lines(
    documents_df: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``host_key``, ``line_key`` and the ``documents`` count for lines above both frequency thresholds.

    Documents with the same set of lines are deduplicated so that copies of an article do not make it boilerplate. Only
    hashes are shuffled. The output per host is bounded by its mean lines per document divided by ``max_share``.
    """
    hashed_df = with_computed_columns(
        documents_df.select(
            xxhash64(host_col).alias("host_key"), text_or_empty().alias("lines")
        ),
        [col("lines")],
        "lines array<bigint>",
        lambda texts: [
            [
                sorted(set(map(line_key, text.split("\n"))) - {None})
                for text in texts.to_pylist()
            ]
        ],
    )
    # Append a null sentinel to every document, so its count gives the host's total number of documents.
    exploded_keys = explode(array_append("lines", lit(None).cast("bigint"))).alias(
        "line_key"
    )
    counts_df = (
        hashed_df.distinct()
        .select("host_key", exploded_keys)
        .groupBy("host_key", "line_key")
        .count()
    )
    frequent_df = write_through(
        counts_df.filter(col("count") > thresholds.max_documents)
    )
    totals_df = frequent_df.filter(col("line_key").isNull()).select(
        "host_key", col("count").alias("total")
    )
    return (
        frequent_df.filter(col("line_key").isNotNull())
        .join(totals_df, "host_key")
        .filter(col("count") > thresholds.max_share * col("total"))
        .select("host_key", "line_key", col("count").alias("documents"))
    )


def line_key(line: str) -> int | None:
    """Hash a line, ignoring case, whitespace and ASCII punctuation. Return None if nothing else remains.

    Digits are masked so that lines differing only in dates or page numbers match. Numeric-only lines keep their digits.
    """
    normalized = line.lower().encode().translate(None, _IGNORED_BYTES)
    normalized = (
        normalized if normalized.isdigit() else normalized.translate(_DIGITS_TO_ZERO)
    )
    return xxh3_64_intdigest(normalized) >> 1 if normalized else None


def _compute_metrics(texts: pa.Array) -> tuple:
    words, row_ids = split_words(texts)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)).astype(np.int64)

    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return (
        sum_per_text(None),
        sum_per_text(pc.utf8_length(words).to_numpy()),
        pc.count_substring_regex(texts, _SYMBOLS),
        [len(lines) - len(set(lines)) for lines in nonblank_lines],
        sum_per_text(_in_repeated_trigram(words, row_ids)),
    )


def _in_repeated_trigram(words: pa.Array, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    word_ids, vocab_size = _dictionary_encode(words)
    bigram_ids, _ = _dictionary_encode(
        pa.array(
            (row_ids[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
        )
    )
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    trigram_ids, _ = _dictionary_encode(
        pa.array((bigram_ids * vocab_size + word_ids[2:])[starts])
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, int]:
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _remove_lines(texts: pa.Array, boilerplate: pa.Array) -> tuple[list, list, list]:
    removed_line_counts = []
    removed_word_counts = []
    clean_texts = []
    for text, keys in zip(
        texts.to_pylist(), boilerplate.to_numpy(zero_copy_only=False), strict=True
    ):
        boilerplate_keys, clean_lines, removed_lines = (
            set(() if keys is None else keys.tolist()),
            [],
            [],
        )
        for line in (text or "").split("\n"):
            (
                removed_lines
                if boilerplate_keys and line_key(line) in boilerplate_keys
                else clean_lines
            ).append(line)
        removed_line_counts.append(len(removed_lines))
        removed_word_counts.append(
            sum(len(line.encode().split()) for line in removed_lines)
        )
        clean_texts.append("\n".join(clean_lines) if removed_lines else text)
    return removed_line_counts, removed_word_counts, clean_texts
