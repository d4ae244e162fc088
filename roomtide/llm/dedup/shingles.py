"""Shingling, min-max hash signatures, and exact Jaccard clustering within a single task."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from roomtide.llm.common.arrays import (
    GOLDEN_GAMMA,
    generate_hash_constants,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    sum_segments,
)
from roomtide.llm.common.texts import Texts


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A shingle is ``width`` consecutive words with ASCII letters lowercased. A text with fewer words
    produces a single shingle containing all of them.
    """
    word_hashes, word_offsets = Texts(column, lower=True).words()
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = word_offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = mark_run_starts(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(sum_segments(is_first, offsets))


def band_pairs_needed(threshold: float, band_rows: int, miss_rate: float) -> int:
    """Return the number of band pairs needed for a false negative rate of at most ``miss_rate`` at ``threshold``."""
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)) / 2)
        if threshold < 1
        else 1
    )


def compute_lsh_buckets(
    hashes: np.ndarray, offsets: np.ndarray, band_pairs: int, band_rows: int
) -> np.ndarray:
    """Compute each set's LSH bucket in ``2 * band_pairs`` bands. Buckets of empty sets are not meaningful.

    Under a permutation, the minimum and maximum each match with probability equal to the Jaccard
    similarity (Ji et al. 2013), so each permutation is evaluated once and used for two bands. Putting the
    minimum and maximum in different bands keeps the rows of a band independent, and their slight negative
    correlation lowers the false negative rate.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    multipliers = (
        generate_hash_constants(band_pairs * band_rows, seed=1).astype(np.uint32) | 1
    ).reshape(band_pairs, -1)
    keys = np.repeat(
        generate_hash_constants(2 * band_pairs, seed=2), len(non_empty)
    ).reshape(band_pairs, 2, -1)
    permuted = np.empty_like(values)
    for pair, band_multipliers in enumerate(multipliers):
        for multiplier in band_multipliers:
            np.multiply(values, multiplier, out=permuted)
            min_max = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
                permuted, starts
            )
            keys[pair] = mix64(keys[pair] ^ np.stack(min_max))
    buckets = np.zeros((len(offsets) - 1, 2 * band_pairs), np.int64)
    buckets[non_empty] = keys.reshape(2 * band_pairs, -1).view(np.int64).T
    return buckets


def cluster_similar_sets(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Cluster sets by exact Jaccard similarity or shared label, assigning each its cluster's minimum label.

    Sets already in the same cluster are not compared, so a group of near duplicates takes one pass. The
    rest are intersected 64 bits at a time, as bitsets over the shingles that occur in more than one set.
    """

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    labels, sizes = labels.copy(), np.diff(offsets)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    bit_idx = is_shared.cumsum()[codes[is_shared[codes]]]
    n_shared = np.bincount(set_idx, minlength=len(sizes))
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), "u8")
    np.add.at(
        bitsets.ravel(),
        set_idx * bitsets.shape[1] + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).view("u8"),
    )
    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[i], n_shared[candidates]),
                sizes[i] + sizes[candidates],
            )
        ]
        if not len(candidates):
            continue
        nonzero_cols = np.flatnonzero(bitsets[i])
        overlap = np.bitwise_count(
            bitsets[:, nonzero_cols][candidates] & bitsets[i, nonzero_cols]
        ).sum(axis=1, dtype=np.int64)
        labels_to_merge = np.append(
            labels[candidates[meets_threshold(overlap, sizes[i] + sizes[candidates])]],
            labels[i],
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
