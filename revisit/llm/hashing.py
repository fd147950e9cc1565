"""64-bit hashing of words and word windows, with related array utilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in log(width) passes by repeatedly doubling the window size."""
    if len(hashes) < width:
        return hashes[:0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _SECOND + hashes[step:])
        current_width += step
    return hashes


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and the indices of the matching keys."""
    key_indices = np.searchsorted(sorted_keys, values)
    candidate_indices = np.flatnonzero(key_indices < len(sorted_keys))
    match_indices = candidate_indices[
        sorted_keys[key_indices[candidate_indices]] == values[candidate_indices]
    ]
    return match_indices, key_indices[match_indices]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` selecting the positions covered by any ``range(start, stop)``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
