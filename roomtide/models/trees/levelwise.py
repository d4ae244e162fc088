"""Distributed gradient boosting for datasets too large for one task, with one pass over binned blocks per tree level.

Each task aggregates its blocks into one histogram per model and node, and shuffles only the non-empty cells.
Downstream tasks merge these partial histograms and select the splits, so the driver collects a few values per
node and never a row or a histogram. Binning, subsampling and split finding match the single-task trainer.

Blocks are stored in the shared directory and checkpointed with updated predictions every few trees. Trees grown
since the last checkpoint are sent in the task closure. Nothing is cached, so executor loss causes no data loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.models.folds import get_training_rows
from roomtide.models.tasks import Record, matrix, vector
from roomtide.models.trees.features import DATASET_KEYS
from roomtide.models.trees.forest import FOREST_TYPES, Forest
from roomtide.models.trees.histogram import (
    SAMPLING_HASH_RANGE,
    compute_grad_hess,
    draw_tree_subsamples,
)
from roomtide.models.trees.splits import HistogramLayout, Splits, compute_leaf_values
from roomtide.operators.joins import shuffle_join
from roomtide.session import IterationStateStore, materialize, partitions_for_cores
from roomtide.settings import TreeSettings

# Bounds driver memory and broadcast size: each model in a batch needs its bin edges and about 1 MB of trees.
MODELS_AT_ONCE = 128
TREES_PER_REWRITE = 8
BLOCK_CELLS = 250_000

_BLOCK_TYPES = {"y": float, "weight": np.int64, "ticket": np.int64, "mean": float}
_BLOCK_SCHEMA = ", ".join(
    ["model_id long", *(f"{name} binary" for name in ["rows", *_BLOCK_TYPES])]
)
_HISTOGRAM_SCHEMA = "model_id long, node int, cells binary, pulls binary"
_SPLIT_SCHEMA = "model_id long, node int, cell int, missing_right boolean, gain double, pulls binary"
_MODEL_FOREST_SCHEMA = ", ".join(
    [
        "model_id long",
        *(f"{name} array<{sql_type}>" for name, sql_type in FOREST_TYPES.items()),
    ]
)


class _TreeState(NamedTuple):
    """A tree's subsampling state, its splits per level so far, and the gradient/Hessian sums of its current leaves."""

    multiplier: int
    usable: np.ndarray
    levels: tuple[Splits, ...] = ()
    leaves: np.ndarray | None = None

    def nodes_of(self, rows: np.ndarray, cells: HistogramLayout) -> np.ndarray:
        node = np.zeros(len(rows), np.intp)
        for splits in self.levels:
            node = 2 * node + cells.go_right(rows, node, splits)
        return node

    def deepened(self, chosen: list[Record]) -> _TreeState:
        """Return the tree extended by one level, given the splits of its non-empty nodes."""
        num_nodes = 2 ** len(self.levels)
        splits = Splits(
            *(np.zeros(num_nodes, dtype) for dtype in (np.intp, bool, float, complex))
        )
        totals = np.zeros(num_nodes, complex)
        for row in chosen:
            for name in ("cell", "missing_right", "gain"):
                getattr(splits, name)[row["node"]] = row[name]
            splits.left[row["node"]], totals[row["node"]] = np.frombuffer(
                row["pulls"], complex
            )
        leaves = np.column_stack([splits.left, totals - splits.left]).ravel()
        return self._replace(levels=(*self.levels, splits), leaves=leaves)


class _PassState(NamedTuple):
    """Task state for one pass: each model's bin edges and the trees not yet included in its stored predictions."""

    cuts: Broadcast
    trees: dict[int, list[_TreeState]]
    params: TreeSettings

    def _cells(self, model: int) -> HistogramLayout:
        return HistogramLayout(list(map(len, self.cuts.value[model])))

    def _opened(
        self, block: Record, cells: HistogramLayout, trees: list[_TreeState]
    ) -> tuple[np.ndarray, ...]:
        """Deserialize a block's arrays and update the predicted means with ``trees``."""
        y, weight, sampling_hash, mean = (
            np.frombuffer(block[name], dtype) for name, dtype in _BLOCK_TYPES.items()
        )
        rows = np.frombuffer(block["rows"], cells.dtype).reshape(len(y), -1)
        for tree in trees:
            mean = mean * np.exp(compute_leaf_values(tree.leaves, self.params)).take(
                tree.nodes_of(rows, cells)
            )
        return rows, y, weight, sampling_hash, mean

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        """Bin training rows and serialize them into blocks. The input must be sorted by model."""
        for batch in batches:
            for model_id, offset, count in zip(
                *np.unique(vector(batch["model_id"]), True, return_counts=True)
            ):
                model_rows, bin_edges = (
                    batch.slice(offset, count),
                    self.cuts.value[model_id],
                )
                block_size = max(1, BLOCK_CELLS // len(bin_edges))
                for chunk in (
                    pa.table(model_rows.slice(start, block_size))
                    for start in range(0, count, block_size)
                ):
                    arrays = {
                        name: vector(chunk[name]).astype(dtype)
                        for name, dtype in _BLOCK_TYPES.items()
                    }
                    arrays["rows"] = self._cells(model_id).of_rows(
                        matrix(chunk["x"]), bin_edges
                    )
                    yield {"model_id": model_id} | {
                        name: values.tobytes() for name, values in arrays.items()
                    }

    def catch_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        """Update each block's predictions to include all trees."""
        for block in _iter_records(batches):
            *_, mean = self._opened(
                block, self._cells(block["model_id"]), self.trees[block["model_id"]]
            )
            yield block | {"mean": mean.tobytes()}

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        """Build one partition's partial histograms for the current leaves of each model's last tree."""
        for model_id, blocks in groupby(_iter_records(batches), itemgetter("model_id")):
            layout, (*completed_trees, tree) = (
                self._cells(model_id),
                self.trees[model_id],
            )
            histograms = np.zeros((2 ** len(tree.levels), layout.count), complex)
            for block in blocks:
                rows, y, weight, sampling_hash, mean = self._opened(
                    block, layout, completed_trees
                )
                grad_hess = compute_grad_hess(
                    mean, y, weight, sampling_hash * tree.multiplier, self.params
                )
                layout.add(histograms, rows, tree.nodes_of(rows, layout), grad_hess)
            for node, histogram in enumerate(histograms):
                if len(nonzero := np.flatnonzero(histogram)):
                    sparse = {
                        "cells": nonzero.astype(layout.dtype).tobytes(),
                        "pulls": histogram[nonzero].tobytes(),
                    }
                    yield {"model_id": model_id, "node": node} | sparse

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        """Merge each node's partial histograms and select its best split."""
        for (model_id, node), partial_histograms in groupby(
            _iter_records(batches), itemgetter("model_id", "node")
        ):
            layout = self._cells(model_id)
            histogram = np.zeros((1, layout.count), complex)
            for record in partial_histograms:
                histogram[
                    0, np.frombuffer(record["cells"], layout.dtype)
                ] += np.frombuffer(record["pulls"], complex)
            total = histogram[:, : layout.missing[0] + 1].sum(axis=1)
            split = layout.best_splits(
                histogram,
                total,
                self.trees[model_id][-1].usable[None, layout.feature],
                self.params,
            )
            split_fields = {
                name: getattr(split, name).item()
                for name in ("cell", "missing_right", "gain")
            }
            yield split_fields | {
                "model_id": model_id,
                "node": node,
                "pulls": np.append(split.left, total).tobytes(),
            }


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _map_partition_records(
    frame: DataFrame, func: Callable[..., Iterator[Record]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition. Output records are large, so each is emitted as its own Arrow batch."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            yield from (
                pa.RecordBatch.from_pylist([row], arrow_schema) for row in func(batches)
            )

    return frame.mapInArrow(process_partition, schema)


def _compute_bin_edges(rows: DataFrame, max_bins: int) -> DataFrame:
    """Compute the inclusive upper edge of every bin except the last, per model and feature."""
    feature_window = Window.partitionBy("model_id", "feature")
    weighted_midrank = (
        F.sum("mass").over(feature_window.orderBy("value")) - F.col("mass") / 2
    )
    quantile_bin = F.floor(
        weighted_midrank * max_bins / F.sum("mass").over(feature_window)
    )
    return (
        rows.select("model_id", "weight", F.posexplode("x").alias("feature", "value"))
        .where("value IS NOT NULL")
        .groupBy("model_id", "feature", "value")
        .agg(F.sum("weight").alias("mass"))
        .withColumn(
            "bin_no",
            F.when(
                F.count("*").over(feature_window) > max_bins, quantile_bin
            ).otherwise(F.col("value")),
        )
        .withColumn(
            "ends_bin",
            F.lead("bin_no").over(feature_window.orderBy("value")) > F.col("bin_no"),
        )
        .where("ends_bin")
        .groupBy("model_id", "feature")
        .agg(F.sort_array(F.collect_list("value")).alias("cuts"))
    )


def _build_forest(
    bin_edges: list[np.ndarray], trees: list[_TreeState], params: TreeSettings
) -> Forest:
    splits_by_tree = (map(np.concatenate, zip(*tree.levels)) for tree in trees)
    splits = Splits(*map(np.stack, zip(*splits_by_tree)))
    leaves = np.stack([tree.leaves for tree in trees])
    return HistogramLayout(list(map(len, bin_edges))).as_forest(
        bin_edges, splits, leaves, params
    )


def _grow_forest_batch(
    examples: DataFrame,
    models: DataFrame,
    params: TreeSettings,
    state_store: IterationStateStore,
) -> list[Record]:
    """Train forests for a bounded batch of models, growing every model's current tree by one level per pass."""
    spark = examples.sparkSession
    model_specs = models.selectExpr(
        "model_id", "random_seed", "size(features) AS width", "shards"
    ).collect()
    training_df = get_training_rows(
        examples, models.drop("shards"), DATASET_KEYS
    ).selectExpr(
        "model_id",
        "pmod(ticket, shards) AS shard",
        "CAST(slice(x, 1, size(features)) AS array<float>) AS x",
        "target AS y",
        "weight",
        f"pmod(ticket, {SAMPLING_HASH_RANGE}) AS ticket",
        "exp(intercept) AS mean",
    )
    num_partitions = max(
        partitions_for_cores(spark), sum(spec.shards for spec in model_specs)
    )
    training_df = materialize(
        training_df.repartition(
            num_partitions, "model_id", "shard"
        ).sortWithinPartitions("model_id")
    )
    bin_edges = {
        spec.model_id: [np.zeros(0, np.float32)] * spec.width for spec in model_specs
    }
    for model_id, feature, edges in _compute_bin_edges(
        training_df, params.max_bins
    ).collect():
        bin_edges[model_id][feature] = np.array(edges, np.float32)
    subsamples = {
        spec.model_id: zip(*draw_tree_subsamples(spec.random_seed, spec.width, params))
        for spec in model_specs
    }

    block_schema, histogram_schema, split_schema = map(
        StructType.fromDDL, (_BLOCK_SCHEMA, _HISTOGRAM_SCHEMA, _SPLIT_SCHEMA)
    )
    make_pass_state = partial(
        _PassState, spark.sparkContext.broadcast(bin_edges), params=params
    )
    blocks_df = state_store.store(
        _map_partition_records(training_df, make_pass_state({}).pack, block_schema),
        "blocks-0",
    )
    trees_by_model, num_checkpointed = {model_id: [] for model_id in bin_edges}, 0

    def get_pass_state() -> _PassState:
        return make_pass_state(
            {
                model_id: trees[num_checkpointed:]
                for model_id, trees in trees_by_model.items()
            }
        )

    for tree_idx in range(params.trees):
        if tree_idx == num_checkpointed + TREES_PER_REWRITE:
            # Alternate between two directories so a long run keeps only two copies of its blocks.
            updated_df = _map_partition_records(
                blocks_df, get_pass_state().catch_up, block_schema
            )
            blocks_df, num_checkpointed = (
                state_store.store(
                    updated_df, f"blocks-{tree_idx // TREES_PER_REWRITE % 2}"
                ),
                tree_idx,
            )
        for model_id, trees in trees_by_model.items():
            trees.append(_TreeState(*next(subsamples[model_id])))
        for level in range(params.max_depth):
            pass_state = get_pass_state()
            splits_by_model = {model_id: [] for model_id in trees_by_model}
            histograms_df = _map_partition_records(
                blocks_df, pass_state.histograms, histogram_schema
            )
            by_node_df = histograms_df.repartition(
                min(partitions_for_cores(spark), len(trees_by_model) << level),
                "model_id",
                "node",
            )
            for split in _map_partition_records(
                by_node_df.sortWithinPartitions("model_id", "node"),
                pass_state.choose,
                split_schema,
            ).collect():
                splits_by_model[split.model_id].append(split.asDict())
            for model_id, trees in trees_by_model.items():
                trees[-1] = trees[-1].deepened(splits_by_model[model_id])
    forests = {
        model_id: _build_forest(bin_edges[model_id], trees, params)
        for model_id, trees in trees_by_model.items()
    }
    return [
        {"model_id": model_id} | forest.as_columns()
        for model_id, forest in forests.items()
        if not forest.overflows
    ]


def train_levelwise(
    examples: DataFrame, models: DataFrame, params: TreeSettings
) -> DataFrame:
    """Train each model and append its forest columns. In both inputs, ``shards`` is the task count per dataset."""
    spark = examples.sparkSession
    forest_schema = StructType.fromDDL(_MODEL_FOREST_SCHEMA)
    state_store = IterationStateStore(spark, "boosting")
    pending_df = models = materialize(
        models.withColumn("model_id", F.monotonically_increasing_id())
    )
    forest_dfs = [spark.createDataFrame([], forest_schema)]
    while (
        model_batch := pending_df.select("model_id")
        .orderBy("model_id")
        .take(MODELS_AT_ONCE)
    ):
        in_batch = F.col("model_id") <= model_batch[-1].model_id
        with np.errstate(all="ignore"):
            forest_records = _grow_forest_batch(
                examples, pending_df.where(in_batch), params, state_store
            )
        batch_df = spark.createDataFrame(
            pa.Table.from_pylist(forest_records, to_arrow_schema(forest_schema))
        )
        forest_dfs.append(state_store.store(batch_df, f"forests-{len(forest_dfs)}"))
        pending_df = models.where(~in_batch)
    return shuffle_join(models, reduce(DataFrame.union, forest_dfs), ["model_id"]).drop(
        "model_id", "shards"
    )
