"""A trained forest as arrays, and what scoring tasks compute from it.

Trees are complete binary trees in breadth-first order: node ``i`` has the children ``2i + 1`` and
``2i + 2``. A node that was not split has no gain and sends every row to the left. Features and
thresholds are compared in single precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Rows and leaves handled at a time, so that intermediate arrays stay in the processor's cache.
_ROW_BLOCK_SIZE = 512
_LEAF_BLOCK_SIZE = 128
# The same for rows times trees.
_TRAVERSAL_BLOCK_SIZE = 32_768

# The element type of each of a forest's arrays when it is stored as a row.
FOREST_TYPES = {
    "feature": "int",
    "threshold": "float",
    "missing_right": "boolean",
    "gain": "float",
    "value": "float",
    "cover": "float",
}
FOREST_SCHEMA = ", ".join(
    f"{name} array<{kind}>" for name, kind in FOREST_TYPES.items()
)


class Forest(NamedTuple):
    """One row per tree; the first four arrays describe inner nodes, the last two leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits above every leaf."""
        return self.feature.shape[-1].bit_length()

    @property
    def overflows(self) -> bool:
        """Whether its sums went beyond what can be stored."""
        return not all(
            (part < np.finfo(np.float32).max).all() for part in (self.gain, self.cover)
        )

    def as_columns(self) -> dict[str, np.ndarray]:
        """The arrays flattened, in the types in which they are stored."""
        stored = {"int": np.int32, "float": np.float32, "boolean": bool}
        return {
            name: getattr(self, name).astype(stored[kind]).ravel()
            for name, kind in FOREST_TYPES.items()
        }

    @classmethod
    def from_columns(cls, row: dict[str, np.ndarray], trees: int) -> Forest:
        """The forest stored in a row."""
        return cls(*(row[name].reshape(trees, -1) for name in cls._fields))


def _split_row_blocks(x: np.ndarray, rows: int = _ROW_BLOCK_SIZE) -> list[np.ndarray]:
    return [x[start : start + rows] for start in range(0, len(x), rows)]


def _expand_missing_directions(x: np.ndarray) -> np.ndarray:
    """Each feature laid out twice: with missing values going left, and with them going right."""
    return np.ascontiguousarray(
        np.concatenate([np.where(np.isnan(x.T), -np.inf, x.T), x.T], dtype=np.float32)
    )


def _compute_path_masks(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Per leaf and row, one bit for each split above the leaf that would send the row its way."""
    values = _expand_missing_directions(x)
    column = (forest.feature + forest.missing_right * x.shape[1]).ravel()
    threshold = forest.threshold.astype(np.float32).ravel()
    # The trees repeat the same few hundred splits, so each distinct one is evaluated once.
    split_code = (column << 32) | threshold.view(np.uint32)
    _, first, which = np.unique(split_code, return_index=True, return_inverse=True)
    left = values[column[first]] <= threshold[first, None]
    turns = np.stack([left, ~left], axis=1).view(np.uint8)
    which = which.reshape(forest.feature.shape)
    followed = np.zeros((len(which), 1, len(x)), np.uint8)
    for level in range(forest.depth):
        children = (turns << level).take(
            which[:, 2**level - 1 : 2 ** (level + 1) - 1], axis=0
        )
        children |= followed[:, :, None]
        followed = children.reshape(len(which), -1, len(x))
    return followed[forest.cover > 0]


def sum_leaf_values(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Sum of the values of the leaves that each row ends in. Rows walk down all trees at once."""
    trees, inner = forest.feature.shape
    tree, sums = np.arange(trees)[:, None], []
    column = forest.feature + forest.missing_right * x.shape[1]
    threshold = forest.threshold.astype(np.float32)
    value = np.where(forest.cover > 0, forest.value, 0).astype(float)
    for block in _split_row_blocks(x, max(1, _TRAVERSAL_BLOCK_SIZE // trees)):
        values = _expand_missing_directions(block)
        node = tree * inner
        offset = column * len(block)
        row = np.arange(len(block))
        for _ in range(forest.depth):
            goes_left = values.take(offset.take(node) + row) <= threshold.take(node)
            node = 2 * node + (2 - tree * inner) - goes_left
        # A running sum adds the trees in order, whatever the shape of the block.
        sums.append(value.take(node + (tree - inner)).cumsum(axis=0)[-1].copy())
    return np.concatenate(sums)


def compute_expected_value(forest: Forest) -> float:
    """The forest's output when every split is averaged over by its training weight."""
    cover = forest.cover.astype(float)
    return float(
        (forest.value * cover / cover.sum(axis=1, keepdims=True).clip(1e-300)).sum()
    )


def _extract_path_features(forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per leaf and level: the split feature, its bits in a path, and the weight share it passes.

    A feature that occurs twice on a path is one player, kept at its first level; its later
    levels hold a player that changes nothing.
    """
    tree, leaf = np.nonzero(forest.cover > 0)
    levels = np.arange(forest.depth)
    above = leaf[:, None] >> (forest.depth - levels)
    feature = forest.feature[tree[:, None], 2**levels - 1 + above]
    cover = forest.cover.astype(float)
    weight_at = [
        cover.reshape(len(cover), 2**level, -1).sum(axis=2)[
            tree, leaf >> (forest.depth - level)
        ]
        for level in range(forest.depth + 1)
    ]
    bits = np.zeros(feature.shape, np.uint8)
    share = np.ones(feature.shape)
    for level in range(forest.depth):
        player = np.arange(len(leaf)), (feature == feature[:, [level]]).argmax(axis=1)
        bits[player] |= 1 << level
        share[player] *= weight_at[level + 1] / weight_at[level]
    return feature, bits, share


def _compute_leaf_shapley_values(
    bits: np.ndarray, share: np.ndarray, quadrature: list[list[float]]
) -> np.ndarray:
    """Shapley values of "the row reaches this leaf", by leaf, followed path and player.

    The game is a product with one factor per player: 0 or 1 if the feature is known, its weight
    share if not. The Shapley value of a product game is the integral of its partial derivative
    along the diagonal (Owen, 1972), a polynomial that Gauss quadrature integrates exactly.
    """
    depth = bits.shape[1]
    paths = np.arange(2**depth, dtype=np.uint8)
    bits = bits.T[:, :, None]
    share = share.T[:, :, None].astype(np.float32).repeat(len(paths), axis=2)
    change = np.ascontiguousarray((paths & bits) == bits, np.float32) - share
    payoff = np.zeros_like(change)
    for point, weight in quadrature:
        factors = share + change * ((point + 1) / 2)
        payoff += factors.prod(axis=0) * (weight / 2) / factors
    return np.stack(payoff * change, axis=-1)


def compute_shapley_values(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values (Lundberg et al., 2020), by row and feature."""
    feature, bits, share = _extract_path_features(forest)
    value = forest.value[forest.cover > 0].astype(np.float32)
    quadrature = np.transpose(
        np.polynomial.legendre.leggauss((forest.depth + 1) // 2)
    ).tolist()
    one_hot = np.eye(x.shape[1], dtype=np.float32)
    blocks = []
    for block in _split_row_blocks(x):
        followed = _compute_path_masks(forest, block)
        total = np.zeros(block.shape)
        for start in range(0, len(value), _LEAF_BLOCK_SIZE):
            leaves = slice(start, start + _LEAF_BLOCK_SIZE)
            payoff = (
                _compute_leaf_shapley_values(bits[leaves], share[leaves], quadrature)
                * value[leaves, None, None]
            )
            place = (
                np.ascontiguousarray(followed[leaves].T)
                + np.arange(len(payoff)) * 2**forest.depth
            )
            earned = payoff.reshape(-1, forest.depth).take(place, axis=0)
            total += earned.reshape(len(block), -1) @ one_hot[feature[leaves].ravel()]
        blocks.append(total)
    return np.concatenate(blocks)
