"""Histogram-based split finding and row routing, shared by both trainers.

A histogram has one *cell* per feature and bin, holding the gradient and Hessian sums of a node's rows in that bin.
The two are packed as the real and imaginary parts of a complex number, so one scatter-add accumulates both.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from roomtide.models.trees.forest import Forest
from roomtide.settings import TreeSettings

# A split must reduce the loss by more than this.
MIN_GAIN = 1e-6
# Upper bound on the relative rounding error when weights are compared in single precision.
_ROUNDING_TOLERANCE = 1e-6


class Splits(NamedTuple):
    """Per-node splits: the last cell routed left, missing-value direction, gain, and left gradient/Hessian sum.

    An unsplit node has zero gain and routes all its rows left.
    """

    cell: np.ndarray
    missing_right: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def _scores(left: np.ndarray, totals: np.ndarray, params: TreeSettings) -> np.ndarray:
    """Return the summed child scores of each candidate split, or 0 if a child is below ``min_child_weight``.

    Scores are computed in single precision so that summation order cannot affect tie-breaking.
    """
    right = totals - left
    gradient, hessian = np.empty((2, 2, len(left)), np.float32)
    gradient[0], hessian[0], gradient[1], hessian[1] = (
        left.real,
        left.imag,
        right.real,
        right.imag,
    )
    valid = np.minimum(hessian[0], hessian[1]) >= params.min_child_weight
    gradient *= gradient
    hessian += params.l2_penalty
    gradient /= hessian
    return (gradient[0] + gradient[1]) * valid


def compute_leaf_values(pulls: np.ndarray, params: TreeSettings) -> np.ndarray:
    """Compute each leaf's contribution to the log prediction from the gradient/Hessian sums in ``pulls``."""
    step = -pulls.real / (pulls.imag + params.l2_penalty)
    return params.learning_rate * step.clip(
        -params.max_delta_step, params.max_delta_step
    )


class HistogramLayout:
    """The cell layout of a flattened histogram, given the number of bin edges per feature.

    Each feature has one cell per upper bin edge, one for values above the last edge, and one for missing values.
    """

    def __init__(self, edge_counts: Sequence[int]):
        sizes = np.add(edge_counts, 2)
        self.count = int(sizes.sum())
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.missing = np.cumsum(sizes) - 1
        self.first = self.missing - sizes + 1
        self._is_missing = np.arange(self.count) == self.missing[self.feature]
        self.dtype = np.min_scalar_type(self.count)

    def of_rows(self, x: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
        """Map each value of a matrix with one column per feature to its cell index."""
        bins = np.stack(
            [
                edges.searchsorted(values)
                for edges, values in zip(bin_edges, x.astype(np.float32).T)
            ],
            axis=1,
        )
        return np.where(np.isnan(x), self.missing, self.first + bins).astype(self.dtype)

    def add(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        node: np.ndarray,
        grad_hess: np.ndarray,
    ) -> None:
        """Accumulate the gradients and Hessians of binned rows into their nodes' histograms."""
        flat_indices = (node * self.count).repeat(rows.shape[1])
        flat_indices += rows.ravel()
        np.add.at(histograms.ravel(), flat_indices, grad_hess.repeat(rows.shape[1]))

    def best_splits(
        self,
        histograms: np.ndarray,
        totals: np.ndarray,
        usable: np.ndarray,
        params: TreeSettings,
    ) -> Splits:
        """Find each node's best split among the ``usable`` cells. Nodes cycle through the rows of that mask.

        Empty cells are skipped because they duplicate the preceding split, and routing missing values left is
        evaluated only for nodes that have them. Ties are broken by lowest feature index, then by missing values
        routed right, then by lowest cell index.
        """
        nodes = np.arange(len(totals))
        is_candidate = (histograms.view(float) != 0).view(np.uint16) != 0
        is_candidate |= self._is_missing
        is_candidate.reshape(-1, *usable.shape)[:] &= usable
        is_candidate[
            totals.imag * (1 + _ROUNDING_TOLERANCE) < 2 * params.min_child_weight
        ] = False
        flat_indices = is_candidate.ravel().nonzero()[0]
        if not len(flat_indices):
            return Splits(np.zeros_like(nodes), nodes < 0, np.zeros(len(nodes)), totals)

        # The cells of each (node, feature) pair form a contiguous segment ending in the missing-value cell.
        # Subtracting the node total there resets the cumulative sum for the next segment.
        node, feature = is_candidate.take(self.missing, axis=1).nonzero()
        segment_ends = flat_indices.searchsorted(
            node * self.count + self.missing[feature]
        )
        lengths = segment_ends + 1
        left = histograms.take(flat_indices)
        lengths[1:] = segment_ends[1:] - segment_ends[:-1]
        missing, total = left[segment_ends], totals[node]
        left[segment_ends] = missing - total
        left.cumsum(out=left)
        scores = np.zeros((2, histograms.size), np.float32)
        scores[0][flat_indices] = _scores(left, total.repeat(lengths), params)
        lengths = (lengths - 1) * (missing != 0)
        rescore_indices = (segment_ends - lengths.cumsum()).repeat(lengths)
        rescore_indices += np.arange(len(rescore_indices))
        left_with_missing = left.take(rescore_indices) + missing.repeat(lengths)
        scores[1][flat_indices.take(rescore_indices)] = _scores(
            left_with_missing, total.repeat(lengths), params
        )

        best_cells = scores.reshape(2, -1, self.count).argmax(axis=2)
        score = scores[[[0], [1]], nodes * self.count + best_cells]
        feature = self.feature[best_cells]
        missing_left = np.where(
            score[0] == score[1], feature[1] < feature[0], score[1] > score[0]
        )
        cell = np.where(missing_left, best_cells[1], best_cells[0])
        gain = score.max(axis=0) - totals.real**2 / (totals.imag + params.l2_penalty)
        left_sums = left.take(
            flat_indices.searchsorted(nodes * self.count + cell), mode="clip"
        )
        left_sums += missing_left * histograms[nodes, self.missing[self.feature[cell]]]
        is_split = gain > MIN_GAIN
        return Splits(
            cell,
            is_split & ~missing_left,
            np.where(is_split, gain, 0),
            np.where(is_split, left_sums, totals),
        )

    def go_right(
        self, rows: np.ndarray, node: np.ndarray, splits: Splits
    ) -> np.ndarray:
        """Return a mask of the binned rows that are routed to their node's right child."""
        feature = self.feature[splits.cell]
        first_right = splits.cell + 1
        num_right_cells = (
            self.missing[feature] + splits.missing_right - first_right
        ) * (splits.gain > 0)
        row_cells = rows.take(
            feature.take(node) + np.arange(0, rows.size, rows.shape[1])
        )
        # Cell indices are unsigned, so any index below first_right wraps around and fails the range check.
        return row_cells - first_right.astype(self.dtype).take(
            node
        ) < num_right_cells.astype(self.dtype).take(node)

    def limits(self, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
        """Return the inclusive upper bound of every cell."""
        upper_bounds = np.full(self.count, np.inf, np.float32)
        for offset, edges in zip(self.first, bin_edges):
            upper_bounds[offset : offset + len(edges)] = edges
        return upper_bounds

    def as_forest(
        self,
        bin_edges: Sequence[np.ndarray],
        splits: Splits,
        leaves: np.ndarray,
        params: TreeSettings,
    ) -> Forest:
        """Build a forest from splits indexed by (tree, internal node) and gradient/Hessian sums by (tree, leaf)."""
        upper_bounds = self.limits(bin_edges)
        is_split = splits.gain > 0
        return Forest(
            feature=np.where(is_split, self.feature[splits.cell], 0),
            threshold=np.where(is_split, upper_bounds[splits.cell], np.inf),
            missing_right=splits.missing_right,
            gain=splits.gain,
            value=compute_leaf_values(leaves, params),
            cover=leaves.imag,
        )
