"""Find pairs of strings at edit distance 1 in a sorted list, using banded dynamic programming.

Each string is a *query* that scans the strings after it and stores one row of the edit distance matrix per
character. When it advances to the next candidate, it reuses the rows of the prefix the two candidates share.
Once a row exceeds distance 1, it skips all strings with that prefix. The steps per query are therefore bounded
by its length and the alphabet size, regardless of list length. Queries advance in lockstep, vectorized with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from roomtide.llm.common.arrays import lengths_to_offsets, concat_ranges

# For edit distance 1, only the diagonal and the cell on either side of it matter. Distances are capped at 2.
_BANDS = list(product(range(3), repeat=3))
_FIRST_ROW = _BANDS.index((2, 0, 1))
_HOPELESS = _BANDS.index((2, 2, 2))
_DISTANCES = np.array(_BANDS)
# Padding before each string, so that a band can extend past either end of it.
_MARGIN = 3


def _next_band(band: tuple[int, ...], mismatches: tuple[int, ...]) -> tuple[int, ...]:
    left = min(band[0] + mismatches[0], band[1] + 1, 2)
    diagonal = min(band[1] + mismatches[1], band[2] + 1, left + 1, 2)
    return left, diagonal, min(band[2] + mismatches[2], diagonal + 1, 2)


# Next band, indexed by the current band and by which of its three query characters mismatch the input character.
_BAND_TRANSITIONS = np.array(
    [
        _BANDS.index(_next_band(band, mismatches))
        for band in _BANDS
        for mismatches in product((0, 1), repeat=3)
    ],
    np.uint8,
)


class SortedLists:
    """Concatenated sorted lists of distinct strings; ``is_list_start`` marks the first string of each list."""

    def __init__(self, strings: Sequence[str], is_list_start: np.ndarray):
        count = len(strings)
        self.lengths = np.fromiter(map(len, strings), np.int64, count)
        self.starts = lengths_to_offsets(self.lengths + _MARGIN) + _MARGIN
        self.list_ends = np.append(np.flatnonzero(is_list_start), count)[
            np.cumsum(is_list_start)
        ]
        string_ids = np.repeat(np.arange(count), self.lengths)
        depths = concat_ranges(np.zeros(count, int), self.lengths)
        positions = self.starts[string_ids] + depths
        self.letters = np.full(self.starts[-1], -1, np.int32)
        self.letters[positions] = np.frombuffer(
            "".join(strings).encode("utf-32-le"), "<i4"
        )

        # LCP array: the length of the longest common prefix of each string and its predecessor.
        self.shared = np.append(np.where(is_list_start, 0, self.lengths), 0)
        mismatches = (
            self.letters[positions]
            != self.letters[self.starts[(string_ids - 1).clip(min=0)] + depths]
        )
        np.minimum.at(self.shared, string_ids[mismatches], depths[mismatches])

        # Skip pointers: for each character, the first later string without the prefix ending at that character.
        by_depth = np.argsort(depths, kind="stable")
        string_ids = string_ids[by_depth]
        depths = depths[by_depth]
        positions = positions[by_depth]
        is_last = self.shared[string_ids + 1] <= depths
        self.beyond = np.zeros(len(self.letters), np.int64)
        self.beyond[positions] = string_ids[is_last][np.cumsum(is_last) - is_last] + 1

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (earlier, later) index arrays for all pairs of strings at edit distance 1 within the same list."""
        chars = self.letters
        starts = self.starts
        lengths = self.lengths
        rows = np.full(len(chars), _FIRST_ROW, np.uint8)
        query = np.flatnonzero(np.arange(len(lengths)) + 1 < self.list_ends)
        candidate, depth = query + 1, np.zeros_like(query)
        while len(query):
            query_pos = starts[query] + depth
            candidate_pos = starts[candidate] + depth
            char = chars[candidate_pos]
            transition = rows[query_pos]
            for shift in (-1, 0, 1):
                transition = 2 * transition + (char != chars[query_pos + shift])
            row = rows[query_pos + 1] = _BAND_TRANSITIONS[transition]
            depth += 1

            is_pruned = row == _HOPELESS
            finished = np.flatnonzero(~is_pruned & (depth == lengths[candidate]))
            final_cell = lengths[query[finished]] - depth[finished] + 1
            matches = finished[
                (abs(final_cell - 1) <= 1)
                & (_DISTANCES[row[finished], final_cell.clip(0, 2)] == 1)
            ]
            yield query[matches], candidate[matches]

            next_candidate = np.where(is_pruned, self.beyond[candidate_pos], candidate)
            next_candidate[finished] += 1
            depth = np.where(
                next_candidate == candidate, depth, self.shared[next_candidate]
            )
            active = np.flatnonzero(next_candidate < self.list_ends[query])
            query = query[active]
            candidate = next_candidate[active]
            depth = depth[active]
