"""Detect and collapse periodic runs (tandem repeats) in text using block convolution.

Each power-of-two block ``size`` handles periods in ``(size / 2, size]``. Words are split into blocks of that size with
50% overlap, so a run of four such periods contains a full block and its next occurrence. A convolution finds each
block's occurrences in the following window. The distance to the nearest one is the smallest local period, and the
match is used as a seed and extended in both directions.

Documents are processed independently, so there is no shuffle and a failed task can simply be retried.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    expr,
    format_string,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
)

from storekeep.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    mix64,
    split_words,
    text_or_empty,
    with_computed_columns,
)
from storekeep.llm.ntt import occurrences

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
_POINT_BATCH_SIZE = 1 << 15
_MAX_NGRAM_LENGTH = 64
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def collapse_periodic_runs(
    documents_df: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Replace the ``text`` column with ``runs``, sorted by start and period, and ``collapsed_text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest period at least ``min_repeats`` times. Runs may overlap and nest.
    Collapsing removes every word in a run after its first period, along with the whitespace before that word, and
    leaves the rest of the text unchanged.

    Null text is treated as empty. Each input row produces one output row, regardless of its ID, with its other columns
    preserved. Texts of any length are searched in full, using memory proportional to their size.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")
    texts_df = documents_df.withColumn("collapsed_text", text_or_empty()).drop("text")
    collapse = partial(_collapse_runs, min_words=min_words, min_repeats=min_repeats)
    return with_computed_columns(
        texts_df, [col("collapsed_text")], _RESULT_SCHEMA, collapse
    )


def build_run_report(collapsed_df: DataFrame) -> DataFrame:
    """Report the run count, longest run and digests of both outputs for each row of :func:`collapse_periodic_runs`.

    Ties for the longest run go to the first one, and its four columns are null if there are no runs.
    ``collapsed_sha256`` is the hash of the remaining words joined by single spaces.
    """

    def format_run(run):
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    longest_run = array_min(
        transform("runs", lambda run: struct(-run["length"], run.alias("run")))
    )["run"]
    single_spaced = trim(regexp_replace("collapsed_text", r"\s{2,}|[\t-\r]", " "))
    return collapsed_df.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(single_spaced, 256).alias("collapsed_sha256"),
    )


def find_runs(
    symbols: np.ndarray, max_period: int, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return runs as sorted ``(start, length, period)`` rows. The first and last symbols must be unique sentinels."""
    runs = np.zeros((0, 3), np.int64)
    size = 1
    ngram_length = 1
    gaps = _distances_to_next(symbols)
    while size // 2 < max_period:
        # A block cannot recur before each of its words does, so most ordinary text can skip the transform.
        max_gaps = np.maximum(gaps[:-1], gaps[1:]) if size > 1 else gaps
        stride = max(1, size // 2)
        starts = _find_uncovered_blocks(
            runs, np.flatnonzero(max_gaps <= size) * stride, size
        )
        if 2 * len(starts) * size > len(symbols) and 4 * ngram_length <= min(
            size, _MAX_NGRAM_LENGTH
        ):
            # With a small vocabulary, such as a table of digits, every word recurs quickly. N-grams prune better.
            ngram_length = min(size, _MAX_NGRAM_LENGTH)
            ngram_gaps = _distances_to_next(_hash_ngrams(symbols, ngram_length))
            positions = np.arange(len(max_gaps))[:, None] * stride + np.arange(
                0, size, ngram_length
            )
            max_gaps = np.maximum(
                max_gaps, ngram_gaps.take(positions, mode="clip").max(axis=1)
            )
            starts = starts[max_gaps[starts // stride] <= size]
        distances = _nearest_occurrences(symbols, starts, size)
        if (is_seed := distances > size // 2).any():
            runs = np.vstack(
                [
                    runs,
                    _extend_seeds(
                        symbols, starts[is_seed], distances[is_seed], size, stride
                    ),
                ]
            )
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        gaps, size = max_gaps[:: size // stride], 2 * size
    return runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]


def _distances_to_next(symbols: np.ndarray) -> np.ndarray:
    """Return the distance to each symbol's next occurrence, or a value above any valid distance if there is none."""
    keys = np.sort((symbols.astype(np.int64) << 32) + np.arange(len(symbols)))
    distances = np.full(len(symbols), 1 << 32)
    distances[keys[:-1] & 0xFFFFFFFF] = np.diff(keys)
    return distances


def _hash_ngrams(symbols: np.ndarray, ngram_length: int) -> np.ndarray:
    """Return a 31-bit hash of the n-gram at each position. Collisions only underestimate recurrence distances."""
    hashes, hashed_length = mix64(symbols), 1
    while hashed_length < ngram_length:
        hashes[:-hashed_length] += mix64(hashes[hashed_length:])
        hashes = mix64(hashes)
        hashed_length = 2 * hashed_length
    return hashes >> 33


def _find_uncovered_blocks(
    runs: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return the starts of blocks not already known to recur at the shorter period of one of ``runs``."""
    coverage_ends = np.maximum.accumulate(
        np.append(0, runs[:, 0] + runs[:, 1] - runs[:, 2])
    )
    return starts[
        starts + size > coverage_ends[np.searchsorted(runs[:, 0], starts, "right")]
    ]


def _nearest_occurrences(
    symbols: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return the distance to each block's next occurrence, or 0 if there is none within ``size``."""
    distances = np.zeros(len(starts), np.int64)
    batch_size = max(1, _POINT_BATCH_SIZE // (2 * size))
    for offset in range(0, len(starts), batch_size):
        windows = symbols.take(
            np.arange(2 * size + 1)[:, None] + starts[offset : offset + batch_size],
            mode="clip",
        )
        matches = occurrences(windows[:size], windows[1:])[:size]
        distances[offset : offset + batch_size] = (
            matches.argmax(axis=0) + 1
        ) * matches.any(axis=0)
    return distances


def _extend_seeds(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray, size: int, stride: int
) -> np.ndarray:
    """Extend seeds in both directions into maximal runs.

    Adjacent seeds with the same period belong to one run. The run extends less than one stride past its outermost
    seeds, since otherwise the next block would also be a seed.
    """
    is_boundary = (np.diff(starts) != stride) | (np.diff(periods) != 0)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    periods, offsets = periods[is_first], np.arange(stride)[:, None]

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        return (
            symbols.take(positions, mode="clip")
            == symbols.take(positions + periods, mode="clip")
        ).argmin(axis=0)

    run_starts = starts[is_first] - count_leading_matches(
        starts[is_first] - 1 - offsets
    )
    run_ends = (
        starts[is_last]
        + size
        + count_leading_matches(starts[is_last] + size + offsets)
        + periods
    )
    return np.column_stack([run_starts, run_ends - run_starts, periods])


def _collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> tuple[pa.Array, pa.Array]:
    symbols, boundaries = _encode_symbols(texts)
    starts, lengths, periods = find_runs(
        symbols, (np.diff(boundaries).max() - 1) // min_repeats, min_words, min_repeats
    ).T

    row_ids = np.searchsorted(boundaries, starts) - 1
    runs = pa.StructArray.from_arrays(
        [starts - boundaries[row_ids] - 1, lengths, periods],
        ["start", "length", "period"],
    )
    collapsed_texts = _remove_word_ranges(
        texts, starts - row_ids - 1 + periods, starts - row_ids - 1 + lengths
    )
    return (
        pa.ListArray.from_arrays(np.searchsorted(starts, boundaries), runs),
        collapsed_texts,
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one symbol sequence with unique sentinels around each text, and the sentinel positions."""
    words, row_ids = split_words(texts)
    word_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    boundaries = word_offsets + np.arange(len(word_offsets))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64) + len(
        boundaries
    )
    return (
        np.insert(word_ids, word_offsets, np.arange(len(boundaries), dtype=np.uint64)),
        boundaries,
    )


def _remove_word_ranges(
    texts: pa.Array, range_starts: np.ndarray, range_ends: np.ndarray
) -> pa.Array:
    """Remove word ranges and their leading whitespace. Ranges may overlap but must not include a text's first word."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.append(_IS_WHITESPACE[data], True)
    is_word_byte = ~is_boundary[:-1]
    is_boundary[offsets] = True
    last_bytes = np.flatnonzero(is_word_byte & is_boundary[1:])
    order = np.argsort(range_starts)
    edges = (
        last_bytes[
            np.maximum.accumulate(
                np.column_stack([range_starts, range_ends])[order].ravel()
            )
            - 1
        ]
        + 1
    )
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=len(data))
    )
    offset_shifts = np.append(0, np.cumsum(edges[1::2] - edges[::2]))[
        np.searchsorted(edges[::2], offsets)
    ]
    return from_byte_buffer(data[keep_mask], offsets - offset_shifts)
