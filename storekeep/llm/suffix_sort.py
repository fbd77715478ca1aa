"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007), local to a single task."""

import numpy as np

GRAM_BYTES = 8

_SUFFIXES_AT_ONCE = 1 << 16


def pack_byte_ngrams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset into an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first n-gram. A suffix's bucket pointer is the start position of its
    bucket. A bucket whose suffixes share an ``offset``-byte prefix is split by sorting on the pointers ``offset``
    bytes ahead. Pointers are updated in place, so later buckets benefit from the refinement of earlier ones.
    """
    keys = pack_byte_ngrams(data)
    order = np.argsort(keys)
    pointers = np.full(len(data) + depth, -1)
    positions = _split_buckets(pointers, order, np.arange(len(data)), keys[order])
    offset = GRAM_BYTES
    while len(positions) and offset < depth:
        unresolved = []
        batch_starts = np.unique(
            np.searchsorted(positions, pointers[order[positions[::_SUFFIXES_AT_ONCE]]])
        )
        for batch in np.split(positions, batch_starts[1:]):
            suffixes = order[batch]
            keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
            sort_indices = np.argsort(keys, kind="stable")
            order[batch] = suffixes = suffixes[sort_indices]
            unresolved.append(
                _split_buckets(pointers, suffixes, batch, keys[sort_indices])
            )
        positions = np.concatenate(unresolved)
        offset = 2 * offset
    return order


def min_owner_per_window(
    data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each ``length``-byte window at the distinct ``starts``, return the minimum owner among identical windows."""
    window_by_offset = np.full(len(data), -1)
    window_by_offset[starts] = np.arange(len(starts))
    order = window_by_offset[suffix_array(data, length)]
    order = order[order >= 0]

    # Identical windows are now adjacent, so comparing neighbours finds the run boundaries.
    keys = pack_byte_ngrams(data)
    offsets = starts[order]
    duplicates = np.arange(1, len(order))
    for shift in [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]:
        duplicates = duplicates[
            keys[offsets[duplicates] + shift] == keys[offsets[duplicates - 1] + shift]
        ]
    is_run_start = np.ones(len(order), bool)
    is_run_start[duplicates] = False
    min_owners = np.empty_like(owners)
    min_owners[order] = np.minimum.reduceat(
        owners[order], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]
    return min_owners


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create a bucket per run of equal sorted keys, and return the positions in buckets with multiple suffixes."""
    is_run_start = np.ones(len(positions) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    pointers[suffixes] = np.maximum.accumulate(positions * is_run_start[:-1])
    return positions[~(is_run_start[:-1] & is_run_start[1:])]
