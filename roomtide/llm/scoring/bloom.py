"""A log-frequency Bloom filter (Talbot and Osborne 2007).

A key that occurs ``c`` times is inserted as the events ``(key, 1)`` to ``(key, 1 + floor(log2 c))``. Its
count is estimated by probing successive events until one is absent. The level is never underestimated, and
each extra level requires a separate false positive. An event's bits are stored in two 64-bit words, so a
probe takes at most two memory accesses; with a single word, the same error rate would need 20% more space.
"""

from __future__ import annotations

import numpy as np

from roomtide.llm.common.arrays import mix64

# Gives a false positive rate of about 1% per probe.
BITS_PER_EVENT = 10
_CELLS_PER_EVENT = 2
_MAX_LEVEL = 63
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_BIT_MASKS[:, None] | _BIT_MASKS).ravel()


def _hash_events(
    fingerprints: np.ndarray, level: int, hash_index: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each event to a word index in a filter of ``sizes`` words and a mask of up to three bits."""
    hashes = mix64(
        fingerprints + np.uint64(level * _CELLS_PER_EVENT + hash_index << 32)
    ).view(np.int64)
    return (hashes >> 36 & 0xFFFFFFF) * sizes >> 28, _TWO_BIT_MASKS[
        hashes & 0xFFF
    ] | _BIT_MASKS[hashes >> 12 & 63]


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter of 64-bit words, sized for the given distinct 32-bit fingerprints and their counts."""
    levels = np.frexp(counts)[1]
    bitset = np.zeros(int(levels.sum()) * BITS_PER_EVENT // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        fingerprints = fingerprints[levels >= level]
        levels = levels[levels >= level]
        for hash_index in range(_CELLS_PER_EVENT):
            np.bitwise_or.at(
                bitset, *_hash_events(fingerprints, level, hash_index, len(bitset))
            )
    return bitset


def probe_levels(
    bitset: np.ndarray, fingerprints: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each fingerprint's last consecutive matching level in its filter of ``sizes`` words at ``offsets``."""
    levels = np.zeros(len(fingerprints), np.int64)
    active = np.arange(len(fingerprints))
    for level in range(1, _MAX_LEVEL + 1):
        for hash_index in range(_CELLS_PER_EVENT):
            word_indices, masks = _hash_events(
                fingerprints[active], level, hash_index, sizes[active]
            )
            active = active[bitset[offsets[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5, ..."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)
