"""Exact pattern matching by convolution, using a number-theoretic transform (NTT).

A block matches at a shift if and only if its sum of squared differences from the window is zero. That sum expands to
the block's and the window's sums of squares minus twice their cross-correlation, which the transform computes for all
shifts at once. All arithmetic uses integers modulo a prime, so there is no rounding error.
"""

import numpy as np

# Maps each prime to a primitive root. All are below 2**32, so products fit in 64 bits, and support 2**27 points.
_PRIMES = {3221225473: 5, 3489660929: 3, 3892314113: 3}


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a (shift, column) mask of where each column of ``blocks`` matches the same column of ``windows``.

    Symbols must be uint64 values below 2**32, and the window length must be a power of two. Primes are applied until
    their product exceeds the maximum possible sum, so a sum divisible by all of them must be zero.
    """
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    modulus = 1
    for prime in _PRIMES:
        candidates = np.flatnonzero(matches.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        matches[:, candidates] &= (
            squared_differences(blocks[:, candidates], windows[:, candidates], prime)
            == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Compute the sum of squared differences at each shift of each block within its window, modulo ``prime``."""
    block_size, n_points = len(blocks), len(windows)
    root = pow(_PRIMES[prime], (prime - 1) // n_points, prime)
    reversed_blocks = np.zeros(windows.shape, np.uint64)
    reversed_blocks[:block_size] = blocks[::-1]
    spectrum = (
        _compute_ntt(reversed_blocks % prime, root, prime)
        * _compute_ntt(windows % prime, root, prime)
        % prime
    )
    cross_term = _compute_ntt(spectrum, pow(root, -1, prime), prime)[
        block_size - 1 :
    ] * (2 * pow(n_points, -1, prime) % prime)

    prefix_sums = np.zeros((n_points + 1, windows.shape[1]), np.uint64)
    np.cumsum(windows * windows % prime, axis=0, out=prefix_sums[1:])
    sum_of_squares = (
        prefix_sums[block_size:]
        - prefix_sums[:-block_size]
        + (blocks * blocks % prime).sum(axis=0)
    )
    return (sum_of_squares + prime - cross_term % prime) % prime


def _compute_ntt(columns: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column with the Stockham algorithm, which needs no bit-reversal permutation."""
    n_points = len(columns)
    twiddles = np.ones(1, np.uint64)
    while len(twiddles) < n_points // 2:
        twiddles = np.concatenate(
            [twiddles, twiddles * pow(root, len(twiddles), prime) % prime]
        )
    spectra = columns.reshape(1, -1)
    while len(spectra) < n_points:
        even, odd = np.hsplit(spectra, 2)
        scaled_odd = odd * twiddles[:: n_points // (2 * len(spectra)), None] % prime
        spectra = np.vstack([even + scaled_odd, even + prime - scaled_odd])
        # Unsigned subtraction wraps around, so taking the minimum reduces modulo the prime.
        np.minimum(spectra, spectra - prime, out=spectra)
    return spectra
