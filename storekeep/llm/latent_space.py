"""Latent semantic analysis of passages, using TF-IDF weights and a randomized SVD aggregated on Spark.

Input texts are packed term ids, where 0 is any out-of-vocabulary word. The passage-by-term matrix is never
materialized. Tasks multiply by it using lookups and emit only vocabulary-sized partial sums.
"""

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storekeep.llm.batches import to_byte_buffer, concat_ranges, mix64, slice_batches

PASSAGE_WORDS = 32
SLICE_BYTES = 1 << 17
# Maximum number of SVD columns. Half map one-to-one to the first terms, and all remaining terms share the other half.
FEATURES = 1 << 15

_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 8
# Small enough for a batch's rows to fit in the CPU cache.
_HALF_PASSAGE_BATCH_SIZE = 64
_TILE_VALUES = 1 << 15


def get_term_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype used to pack term ids for a vocabulary of this size."""
    return np.min_scalar_type(vocab_size)


class Passages:
    """Sliding-window passages with 50% overlap over a batch of texts, treated as rows of a term count matrix.

    ``owners`` holds the index of each passage's source text, and ``offsets`` its starting word offset in that text.
    Every text has at least one passage.
    """

    def __init__(self, packed: pa.Array, vocab_size: int):
        (data, bounds), dtype = to_byte_buffer(packed), get_term_dtype(vocab_size)
        self.terms = vocab_size
        self._words = data.view(dtype)
        self._bounds = bounds // dtype.itemsize
        lengths = np.diff(self._bounds)
        half_counts = np.maximum(2, -(-lengths // _STRIDE))
        half_offsets = np.cumsum(half_counts) - half_counts
        self._halves = np.zeros((half_counts.sum(), _STRIDE), dtype)
        self._halves.ravel()[
            concat_ranges(half_offsets * _STRIDE, lengths)
        ] = self._words
        self._fronts = concat_ranges(half_offsets, half_counts - 1)
        self.owners = np.repeat(np.arange(len(lengths)), half_counts - 1)
        self.offsets = (self._fronts - half_offsets[self.owners]) * _STRIDE

    def __len__(self) -> int:
        return len(self.owners)

    def text(self, text_index: int) -> np.ndarray:
        """Return the term ids of a full text."""
        return self._words[self._bounds[text_index] : self._bounds[text_index + 1]]

    def words(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the term ids of the selected passages, one row per passage."""
        return np.hstack(
            [
                self._halves[self._fronts[indices]],
                self._halves[self._fronts[indices] + 1],
            ]
        )

    def text_lengths(self) -> np.ndarray:
        """Return the word count of each passage's source text."""
        return np.diff(self._bounds)[self.owners]

    def known_words(self) -> np.ndarray:
        """Return the in-vocabulary word count of each passage's source text."""
        return self.count_known(self._bounds[:-1], np.diff(self._bounds))[self.owners]

    def count_known(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Count the in-vocabulary words in the given spans of the concatenated texts."""
        prefix_sums = np.append(0, np.cumsum(self._words != 0))
        return prefix_sums[starts + lengths] - prefix_sums[starts]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the offsets in the concatenated texts of all in-vocabulary n-grams that lie within a single text."""
        oov_prefix_sums = np.append(0, np.cumsum(self._words == 0))
        starts = np.flatnonzero(oov_prefix_sums[length:] == oov_prefix_sums[:-length])
        return starts[
            starts + length
            <= self._bounds[np.searchsorted(self._bounds, starts, side="right")]
        ]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each n-gram from :meth:`run_starts` and the last passage containing its first word."""
        starts = self.run_starts(length)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + self._words[starts + offset])
        return (
            hashes,
            np.searchsorted(
                self._bounds[self.owners] + self.offsets, starts, side="right"
            )
            - 1,
        )

    def folded(self) -> "Passages":
        """Apply feature hashing, returning a count matrix with one column per feature instead of per term."""
        hashed = copy(self)
        hashed.terms, hashed._halves = min(self.terms, FEATURES), _terms_to_features(
            self._halves
        )
        return hashed

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each term. Entry 0 holds the total passage count."""
        sorted_terms = np.sort(self.words().astype(np.int32), axis=1)
        sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
        return np.append(
            len(self), np.bincount(sorted_terms.ravel(), minlength=self.terms)[1:]
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the count matrix by ``matrix``, which has one row per term."""
        sums = np.zeros((len(self._halves), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(sums), _HALF_PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _HALF_PASSAGE_BATCH_SIZE)
            matrix.take(self._halves[batch_slice].T, axis=0).sum(
                axis=0, out=sums[batch_slice]
            )
        return sums[self._fronts] + sums[self._fronts + 1]

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the Gram product ``A.T @ A @ matrix``, where ``A`` is the count matrix."""
        projected = self.times(matrix)
        half_sums = np.zeros((len(self._halves), matrix.shape[1]), matrix.dtype)
        half_sums[self._fronts] += projected
        half_sums[self._fronts + 1] += projected
        positions = np.flatnonzero(self._halves)
        positions = positions[
            np.argsort(self._halves.ravel()[positions], kind="stable")
        ]
        term_ids, group_starts = np.unique(
            self._halves.ravel()[positions], return_index=True
        )
        result = np.zeros(matrix.shape[::-1])
        rows = positions // _STRIDE
        for sums, column in zip(result, np.ascontiguousarray(half_sums.T), strict=True):
            sums[term_ids] = np.add.reduceat(column.take(rows), group_starts)
        return result.T


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent semantic analysis model.

    ``weights`` holds each term's IDF, ``projection`` each feature's IDF-weighted singular vector coordinates, and
    ``passages`` the number of passages the model was fitted on.
    """

    weights: np.ndarray
    projection: np.ndarray
    passages: int

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        queries: DataFrame,
        vocab_size: int,
        rank: int,
        num_passes: int = 1,
        seed: int = 0,
    ) -> "LatentSpace":
        """Fit the model on all passages in the ``terms`` columns of ``corpus`` and ``queries``.

        Both datasets get the same total weight, since a large corpus would otherwise dominate the queries. A Gaussian
        sketch is multiplied by the queries' Gram matrix, then ``num_passes`` times by the Gram matrix of all passages.
        The Nyström method (Halko, Martinsson and Tropp, 2011) recovers the singular vectors from the last product.
        """
        counts = _aggregate_statistic(
            [corpus, queries], vocab_size, Passages.frequencies, (vocab_size,)
        )
        passage_counts = counts[:, 0].clip(min=1)
        frequencies = counts.sum(axis=0)
        weights = _compute_idf(
            np.bincount(_terms_to_features(np.arange(vocab_size)), frequencies)
        )[:, None]

        def compute_gram_products(
            dfs: list[DataFrame], basis: np.ndarray
        ) -> np.ndarray:
            weighted_basis = (weights * basis).astype(np.float32)
            return weights * _aggregate_statistic(
                dfs,
                vocab_size,
                lambda passages: passages.folded().gram_times(weighted_basis),
                weighted_basis.shape,
            )

        sketch = np.random.default_rng(seed).standard_normal(
            (len(weights), min(len(weights), rank + _OVERSAMPLING))
        )
        (product,) = compute_gram_products([queries], sketch)
        for _ in range(num_passes):
            basis, _ = np.linalg.qr(product)
            product = np.tensordot(
                1 / passage_counts, compute_gram_products([corpus, queries], basis), 1
            )

        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        above_tolerance = eigenvalues > eigenvalues[-1] * 1e-6
        singular_vectors, _, _ = np.linalg.svd(
            product
            @ eigenvectors[:, above_tolerance]
            / np.sqrt(eigenvalues[above_tolerance]),
            full_matrices=False,
        )
        projection = (weights * singular_vectors[:, :rank]).astype(np.float32)
        return cls(_compute_idf(frequencies), projection, int(frequencies[0]))

    def directions(self, passages: Passages) -> np.ndarray:
        """Embed each passage as a unit vector, or as a zero vector if it has no in-vocabulary words."""
        vectors = passages.folded().times(self.projection)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    def chance_of(self, term_ids: np.ndarray) -> float:
        """Estimate how many times this term sequence would occur in the corpus under a unigram model."""
        return (
            self.passages
            * _STRIDE
            * np.exp(-(self.weights[term_ids] + np.log(PASSAGE_WORDS)).sum())
        )


def _terms_to_features(term_ids: np.ndarray) -> np.ndarray:
    half = np.uint16(FEATURES // 2)
    return np.minimum(term_ids, half | (term_ids & (half - 1))).astype(np.uint16)


def _compute_idf(frequencies: np.ndarray) -> np.ndarray:
    return np.append(
        0, np.log((1 + frequencies[0]) / frequencies[1:].clip(1, frequencies[0]))
    )


def _aggregate_statistic(
    dfs: list[DataFrame],
    vocab_size: int,
    statistic: Callable[[Passages], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a statistic over each DataFrame. Partition sums are merged by tile, so the driver collects only one copy."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, 0, SLICE_BYTES):
            total += statistic(Passages(batch.column(0), vocab_size))
        for start in range(0, total.size, _TILE_VALUES):
            if (tile := total.ravel()[start : start + _TILE_VALUES]).any():
                yield pa.record_batch({"start": [start], "tile": [tile.tobytes()]})

    def sum_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = sum(
            np.frombuffer(partial_sum.as_buffer())
            for batch in batches
            for partial_sum in batch["tile"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "tile": [tile.tobytes()]})

    schema = "start bigint, tile binary"
    totals = np.zeros((len(dfs), *shape))
    tile_dfs = (
        df.select("terms")
        .mapInArrow(sum_partition, schema)
        .withColumn("start", col("start") + index * totals[0].size)
        for index, df in enumerate(dfs)
    )
    for start, tile in (
        reduce(DataFrame.union, tile_dfs)
        .groupBy("start")
        .applyInArrow(sum_tile, schema)
        .collect()
    ):
        values = np.frombuffer(tile)
        totals.ravel()[start : start + len(values)] = values
    return totals
