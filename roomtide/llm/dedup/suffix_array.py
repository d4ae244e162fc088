"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007, "Fast BWT in small space").

Only the suffixes sampled by the cover, 9 of every 64, are ranked against each other. For any two
positions there is a shift below 64 that maps both into the cover, so suffixes with the same first 64
bytes can be ordered by two stored ranks, regardless of their common prefix length. The suffix array is
then streamed one bucket at a time and is never fully held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow.compute as pc

from roomtide.llm.common.texts import to_fixed_binary_array

# Difference cover: every residue modulo PERIOD is the difference of two of its elements.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_COVER_BY_DIFFERENCE = np.zeros(PERIOD, np.int64)
_COVER_BY_DIFFERENCE[(DIFFERENCE_COVER - DIFFERENCE_COVER[:, None]) % PERIOD] = (
    DIFFERENCE_COVER[:, None]
)
_PERIOD_MASK = PERIOD - 1
_SPLITTER_CANDIDATES = 32
_BUCKET_SIZE = 1 << 14

SortKey = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _refine_ties(order: np.ndarray, is_group_start: np.ndarray, key: SortKey) -> bool:
    """Sort each group of tied items in place by an additional key. Return False if there were no ties.

    ``is_group_start`` marks the first item of each group. ``key`` receives the tied items and their group ids.
    """
    is_tied = ~is_group_start
    is_tied[:-1] |= is_tied[1:]
    tied_idx = np.flatnonzero(is_tied)
    if not len(tied_idx):
        return False
    items = order[tied_idx]
    is_tie_start = is_group_start[tied_idx]
    group_ids = np.cumsum(is_tie_start) - 1
    keys = key(items, group_ids)
    is_unsorted = np.zeros(group_ids[-1] + 1, bool)
    is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_tie_start[1:]]] = True
    unsorted_idx = np.flatnonzero(is_unsorted[group_ids])
    by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
    sorted_idx = by_key[
        np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
    ]
    keys[unsorted_idx], order[tied_idx[unsorted_idx]] = (
        keys[sorted_idx],
        items[sorted_idx],
    )
    is_group_start[tied_idx[1:][keys[1:] != keys[:-1]]] = True
    return True


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & _PERIOD_MASK]
    )


class SuffixSorter:
    """Sorts an arbitrary subset of a text's suffixes."""

    def __init__(self, text: bytes):
        self._padded = text + bytes(3 * PERIOD)
        self._ranks = self._rank_sample(len(text))

    def _prefixes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return np.ndarray(
            len(self._padded) - length + 1, f"V{length}", self._padded, strides=(1,)
        )[starts]

    def _sort_by_period(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = starts[
            pc.array_sort_indices(
                to_fixed_binary_array(self._prefixes(starts, PERIOD))
            ).to_numpy()
        ]
        return order, self.group_heads(order, PERIOD)

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Steps are whole periods, so they stay in the cover."""
        sample = (
            np.arange(0, size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = map(
            np.concatenate,
            zip(*map(self._sort_by_period, self._deal(sample, _BUCKET_SIZE))),
        )
        order, ranks, step = (
            _sample_index(order),
            np.empty(len(sample), np.int32),
            len(DIFFERENCE_COVER),
        )

        def get_shifted_ranks(items: np.ndarray, _: np.ndarray) -> np.ndarray:
            return np.where(
                items + step < len(ranks),
                ranks.take(items + step, mode="clip"),
                -items - 1,
            )

        ranks[order] = np.cumsum(is_group_start)
        while _refine_ties(order, is_group_start, get_shifted_ranks):
            ranks[order] = np.cumsum(is_group_start)
            step *= 2
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        shift = (
            _COVER_BY_DIFFERENCE[(right - left) & _PERIOD_MASK] - left
        ) & _PERIOD_MASK
        return np.sign(
            self._ranks[_sample_index(left + shift)]
            - self._ranks[_sample_index(right + shift)]
        )

    def _side_of_pivot(self, items: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        sizes = np.bincount(group_ids)
        pivot_idx = np.cumsum(sizes) - (sizes + 1) // 2
        return self._compare_tied(items, items[pivot_idx][group_ids])

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break all ties with a vectorized quicksort on sample ranks."""
        order, is_group_start = self._sort_by_period(starts)
        while _refine_ties(order, is_group_start, self._side_of_pivot):
            pass
        return order

    def _deal(self, starts: np.ndarray, size: int) -> list[np.ndarray]:
        """Range-partition suffixes by their first four bytes into buckets of about ``size`` suffixes."""
        packed_keys = np.sort(
            self._prefixes(starts, 4).view(">u4").astype(np.uint64) << 32
            | starts.astype(np.uint64)
        )
        boundaries = np.unique(
            np.searchsorted(packed_keys, packed_keys[::size] >> 32 << 32)
        )
        return np.split((packed_keys & 0xFFFFFFFF).view(np.int64), boundaries[1:])

    def _halve(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition suffixes in two around a sampled splitter, regardless of their common prefix length."""
        candidates = self._sort(starts[:: max(1, len(starts) // _SPLITTER_CANDIDATES)])
        splitter = candidates[len(candidates) // 2, None]
        is_below, tied_idx = np.zeros(len(starts), bool), np.arange(len(starts))
        for offset in range(0, PERIOD, 8):
            keys, splitter_key = (
                self._prefixes(positions + offset, 8).view(">u8")
                for positions in (starts[tied_idx], splitter)
            )
            is_below[tied_idx], tied_idx = (
                keys < splitter_key,
                tied_idx[keys == splitter_key],
            )
        is_below[tied_idx] = self._compare_tied(starts[tied_idx], splitter) < 0
        return starts[is_below], starts[~is_below]

    def buckets(
        self, starts: np.ndarray, bucket_size: int = _BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the positions in ``starts`` in suffix order, in buckets of at most ``bucket_size``."""
        pending = (
            self._deal(starts, max(1, bucket_size // 2))[::-1] if len(starts) else []
        )
        while pending:
            bucket = pending.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
            else:
                pending += reversed(self._halve(bucket))

    def group_heads(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes that differ from the previous one in their first ``length`` bytes."""
        prefixes = to_fixed_binary_array(self._prefixes(order, length))
        return np.append(
            True,
            pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False),
        )


def mark_duplicate_starts(
    text: bytes, starts: np.ndarray, length: int, bucket_size: int = _BUCKET_SIZE
) -> np.ndarray:
    """Return a mask over ``text`` of the ``starts`` whose ``length``-byte substring occurs at an earlier start."""
    sorter = SuffixSorter(text)
    is_duplicate = np.zeros(len(text), bool)
    # Equal substrings may span two buckets, so carry over the earliest position of the last group.
    carryover = starts[:0]
    for bucket in sorter.buckets(starts, bucket_size):
        order = np.concatenate([carryover, bucket])
        first_occurrences = np.minimum.reduceat(
            order, np.flatnonzero(sorter.group_heads(order, length))
        )
        is_duplicate[order] = True
        is_duplicate[first_occurrences] = False
        carryover = first_occurrences[-1:]
    return is_duplicate
