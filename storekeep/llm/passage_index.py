"""Indexes that match corpus passages to candidate benchmark passages by cosine similarity or shared n-grams."""

import math
from collections.abc import Iterator

import numpy as np

from storekeep.llm.batches import concat_ranges
from storekeep.llm.latent_space import PASSAGE_WORDS, LatentSpace, Passages

CELL_PASSAGES = 256

_CLUSTERING_PASSES = 4
_PASSAGE_BATCH_SIZE = 1024
_FLAGS_PER_ROW = 2048


class CosineIndex:
    """An inverted file (IVF) index of ``benchmark`` passages, clustered into cells by spherical k-means.

    Each corpus passage is compared with the members of its ``probe_factor * sqrt(n_cells)`` nearest cells. The search
    is exhaustive for a small benchmark, and its cost grows only with the square root of a large benchmark's size.
    """

    def __init__(
        self,
        benchmark: Passages,
        space: LatentSpace,
        min_cosine: float,
        min_overlap: float,
        probe_factor: float,
    ):
        self.directions = space.directions(benchmark)
        self._words = benchmark.words()
        self._weights = space.weights.astype(np.float32)[self._words]
        self._bounds = (
            min_cosine * benchmark.known_words().clip(1, PASSAGE_WORDS) / PASSAGE_WORDS
        ).astype(np.float32)
        self._needed = min_overlap * self._weights.sum(axis=1)
        nonempty_ids = np.flatnonzero(self._words.any(axis=1))
        self._centres, cell_ids = _spherical_kmeans(self.directions[nonempty_ids])
        self._members = [
            nonempty_ids[cell_ids == cell_id] for cell_id in range(len(self._centres))
        ]
        self._probes = math.ceil(
            min(len(self._centres), probe_factor * math.sqrt(len(self._centres)))
        )

    def close_pairs(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield corpus and benchmark passage indices for pairs that meet the cosine and weighted overlap thresholds."""
        for start in range(
            0, len(passages) if self._probes else 0, _PASSAGE_BATCH_SIZE
        ):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            words = passages.words(batch)
            bitmap = np.zeros(_PASSAGE_BATCH_SIZE * _FLAGS_PER_ROW, bool)
            bitmap[_flag_indices(np.arange(len(words)), words)] = True
            for corpus_ids, benchmark_ids in self._above_bounds(embeddings[batch]):
                # The bitmap is a fast prefilter, but terms can collide, so verify the candidates word by word.
                is_candidate = self._overlap(
                    benchmark_ids,
                    bitmap.take(
                        _flag_indices(
                            corpus_ids, self._words.take(benchmark_ids, axis=0)
                        )
                    ),
                )
                corpus_ids = corpus_ids[is_candidate]
                benchmark_ids = benchmark_ids[is_candidate]
                is_match = self._overlap(
                    benchmark_ids,
                    (
                        self._words[benchmark_ids, :, None] == words[corpus_ids, None]
                    ).any(axis=2),
                )
                yield corpus_ids[is_match] + start, benchmark_ids[is_match]

    def _above_bounds(
        self, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nearest_cells = np.argpartition(
            -(embeddings @ self._centres.T), self._probes - 1
        )[:, : self._probes]
        probe_mask = np.zeros((len(self._centres), len(embeddings)), bool)
        probe_mask[nearest_cells.T, np.arange(len(embeddings))] = True
        for corpus_ids, members in zip(
            map(np.flatnonzero, probe_mask), self._members, strict=True
        ):
            for benchmark_ids in np.array_split(
                members, 1 + len(members) // (2 * CELL_PASSAGES)
            ):
                cosines = (
                    embeddings.take(corpus_ids, axis=0)
                    @ self.directions[benchmark_ids].T
                )
                rows, columns = np.divmod(
                    np.flatnonzero(cosines >= self._bounds[benchmark_ids]),
                    len(benchmark_ids),
                )
                yield corpus_ids[rows], benchmark_ids[columns]

    def _overlap(self, benchmark_ids: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", self._weights.take(benchmark_ids, axis=0), is_shared)
            >= self._needed[benchmark_ids]
        )


class NgramIndex:
    """A hash-sorted index of the word n-grams in the texts selected by ``search_mask``.

    A text shorter than ``ngram_length`` is treated as a single n-gram. A text with ``distinctive`` words is indexed by
    the n-grams that contain one. Any other text only matches if copied in full, so its rarest n-gram is sufficient.
    """

    def __init__(
        self,
        benchmark: Passages,
        distinctive: Passages,
        search_mask: np.ndarray,
        ngram_length: int,
    ):
        self._tables = {}
        lengths = (
            np.minimum(benchmark.text_lengths(), ngram_length)
            * search_mask[benchmark.owners]
        )
        for size in set(lengths.tolist()) - {0}:
            hashes, passage_ids = benchmark.runs(size)
            _, ngram_ids, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            frequency_order = np.lexsort(
                (counts[ngram_ids], benchmark.owners[passage_ids])
            )
            is_indexed = distinctive.count_known(benchmark.run_starts(size), size) > 0
            is_indexed[
                frequency_order[np.diff(benchmark.owners[passage_ids], prepend=-1) > 0]
            ] = True
            selected = np.flatnonzero(is_indexed & (lengths[passage_ids] == size))
            selected = selected[np.argsort(hashes[selected])]
            self._tables[size] = hashes[selected], passage_ids[selected].astype(
                np.int32
            )

    def sharing_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield corpus and benchmark passage indices for pairs in which the same n-gram starts."""
        for size, (indexed_hashes, benchmark_ids) in self._tables.items():
            hashes, corpus_ids = passages.runs(size)
            starts = np.searchsorted(indexed_hashes, hashes)
            counts = np.searchsorted(indexed_hashes, hashes, side="right") - starts
            yield np.repeat(corpus_ids, counts), benchmark_ids[
                concat_ranges(starts, counts)
            ]


def _flag_indices(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return rows[:, None] * _FLAGS_PER_ROW + (words & np.uint16(_FLAGS_PER_ROW - 1))


def _spherical_kmeans(embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the embeddings and return the centroids and each embedding's cell ID."""
    centroids = embeddings[::CELL_PASSAGES]
    cell_ids = np.zeros(len(embeddings), int)
    for _ in range(_CLUSTERING_PASSES):
        for start in range(0, len(embeddings), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            cell_ids[batch] = (embeddings[batch] @ centroids.T).argmax(axis=1)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, cell_ids, embeddings)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-12)
    return centroids, cell_ids
