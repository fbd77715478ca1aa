"""Minimizers: sliding-window anchors that depend only on a window's bytes and are often shared by adjacent windows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from storekeep.llm.batches import concat_ranges, mix64
from storekeep.llm.suffix_sort import GRAM_BYTES, pack_byte_ngrams

_WINDOW_BATCH_SIZE = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as start offsets, window counts and anchors."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Runs"]) -> "Runs":
        """Concatenate the runs from all parts in order."""
        return cls(
            *map(np.concatenate, zip([np.zeros(0, np.int64)] * 3, *parts, strict=True))
        )

    def pick(self, indexer: np.ndarray | slice) -> "Runs":
        """Select runs by index array, boolean mask or slice."""
        return Runs(*(column[indexer] for column in self))

    def cut(self, max_windows: int) -> "Runs":
        """Split each run into chunks of at most ``max_windows`` windows."""
        chunk_counts = -(-self.windows // max_windows)
        starts, window_counts, anchors = (
            np.repeat(column, chunk_counts) for column in self
        )
        offsets = max_windows * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        return Runs(
            starts + offsets, np.minimum(window_counts - offsets, max_windows), anchors
        )

    def portions(self) -> Iterator["Runs"]:
        """Yield batches of runs small enough to expand into individual windows."""
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(self.windows) // _WINDOW_BATCH_SIZE, prepend=-1)
        )
        return (
            self.pick(slice(*bounds))
            for bounds in pairwise([*batch_starts, len(self.starts)])
        )


def compute_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window_size: int, kmer_ratio: float = 0.5
) -> Runs:
    """Compute runs covering every ``window_size``-byte window within a single text, with texts delimited by ``bounds``.

    A window's anchor is derived from its minimum k-mer hash, where k is roughly ``kmer_ratio * window_size``.
    """
    change_points = [np.zeros(1, np.int64)]
    run_hashes = [np.zeros(1, np.uint64)]
    previous_hash = run_hashes[0]
    for start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        min_hashes = _compute_min_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size,
            kmer_ratio,
        )
        change_indices = np.flatnonzero(
            min_hashes != np.concatenate([previous_hash, min_hashes[:-1]])
        )
        change_points.append(change_indices + start)
        run_hashes.append(min_hashes[change_indices])
        previous_hash = min_hashes[-1:]
    change_points = np.concatenate(change_points)
    run_hashes = np.concatenate(run_hashes)

    start_limits = np.maximum(bounds[:-1], bounds[1:] - window_size + 1)
    run_bounds = np.sort(
        np.concatenate([change_points, bounds, start_limits]), kind="stable"
    )
    non_empty = np.flatnonzero(np.diff(run_bounds))
    starts = run_bounds[non_empty]
    window_counts = np.diff(run_bounds)[non_empty]
    in_bounds = starts < start_limits[np.searchsorted(bounds, starts, "right") - 1]
    anchors = run_hashes[np.searchsorted(change_points, starts[in_bounds], "right") - 1]
    return Runs(starts[in_bounds], window_counts[in_bounds], mix64(anchors))


def _compute_min_hashes(
    data: np.ndarray, window_size: int, kmer_ratio: float
) -> np.ndarray:
    kmer_size = GRAM_BYTES * max(1, int(window_size * kmer_ratio) // GRAM_BYTES)
    ngram_hashes = mix64(pack_byte_ngrams(data))
    num_kmers = len(data) - kmer_size + 1
    hashes = ngram_hashes[:num_kmers]
    for offset in range(GRAM_BYTES, kmer_size, GRAM_BYTES):
        hashes = hashes * _GOLDEN_RATIO + ngram_hashes[offset : offset + num_kmers]
    span = 1
    kmers_per_window = window_size - kmer_size + 1
    while span < kmers_per_window:
        step = min(span, kmers_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
