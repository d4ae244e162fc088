"""NumPy helpers for ragged and sorted arrays."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_hash_constants(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, returning 0 for empty segments."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(lookup_keys), values.dtype)
    indices = np.searchsorted(sorted_keys, lookup_keys).clip(max=len(sorted_keys) - 1)
    return values[indices] * (sorted_keys[indices] == lookup_keys)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def make_structured_array(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from its fields, broadcasting scalars and zero-filling omitted fields."""
    result = np.zeros(np.broadcast_shapes(*map(np.shape, fields.values())), dtype)
    for name, values in fields.items():
        result[name] = values
    return result
