"""Train a forest for every hotel, dataset and fold.

Spark's built-in boosted trees support neither Poisson loss nor missing values, and fit one model per job.
Here, typical datasets are trained within a few tasks, and larger ones level by level across the
cluster. Both paths produce the same trees, and each trained forest is one DataFrame row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.models.folds import FOLD_KEYS, FOLD_SIZE_COLUMNS, SPLIT_ITER
from roomtide.models.metrics import MIN_PREDICTION
from roomtide.models.tasks import (
    TASK_COLUMN,
    TrainingExamples,
    Record,
    apply_to_groups,
    to_ddl,
    matrix,
    assign_task_ids,
    vector,
)
from roomtide.models.trees.compiled import GROW_FOREST, pack, register_java_udfs
from roomtide.models.trees.features import DATASET_KEYS
from roomtide.models.trees.forest import FOREST_SCHEMA
from roomtide.models.trees.histogram import (
    SAMPLING_HASH_RANGE,
    TrainingSet,
    grow_forests,
)
from roomtide.models.trees.levelwise import train_levelwise
from roomtide.operators.joins import shuffle_join
from roomtide.session import partitions_for_cores
from roomtide.settings import TreeSettings

MODEL_KEYS = [*FOLD_KEYS, "dataset_used", "with_flags"]
# Training and scoring partition folds identically, which avoids shuffling the forests between them.
FOLD_TASKS_PER_CORE = 12

# Approximate total number of feature values binned per call.
_MAX_BINNED_CELLS = 4_000_000
# The Python trainer batches models up to this many feature values; larger batches do not fit in the CPU cache.
_MAX_BATCH_CELLS = 300_000
_BATCH_TASKS_PER_CORE = 24


def build_model_specs(folds_df: DataFrame) -> DataFrame:
    """Build the training spec for each dataset fold, including its features, intercept and random seed."""
    return folds_df.selectExpr(
        *MODEL_KEYS,
        *FOLD_SIZE_COLUMNS,
        "dataset_rows",
        "test_dates",
        "slice(layout.feature, 1, plain_features + if(with_flags, flag_features, 0)) AS features",
        f"ln(greatest(target_mean, {MIN_PREDICTION})) AS intercept",
        f"{SPLIT_ITER} AS random_seed",
    )


def may_overflow(params: TreeSettings) -> Column:
    """Return an aggregate that is false if no forest can overflow on these rows, even at the maximum step size."""
    log_growth = params.max_delta_step * (params.learning_rate * params.trees + 1)
    log_sums = F.ln(2 * F.sum(F.col("target") + MIN_PREDICTION)) + log_growth
    return 2 * log_sums + math.log(2 / min(params.l2_penalty, 1)) >= math.log(
        np.finfo(np.float32).max
    )


def train_forests(
    examples: TrainingExamples, models: DataFrame, params: TreeSettings
) -> DataFrame:
    """Train each model on the examples outside its ``test_dates`` and append its forest columns.

    If all of a hotel's rows are model-ready, its two datasets are identical and are trained only once.
    Models whose sums overflow are dropped.
    """
    deduplicated_df = models.groupBy(models.drop("dataset_used").columns).agg(
        F.min("dataset_used").alias("dataset_used"),
        F.collect_list("dataset_used").alias("serves"),
    )
    forests_df = examples.fit(
        deduplicated_df,
        partial(_train_in_tasks, params=params),
        partial(train_levelwise, params=params),
    )
    return forests_df.withColumn("dataset_used", F.explode("serves")).drop("serves")


def _train_in_tasks(
    examples: DataFrame, models: DataFrame, params: TreeSettings
) -> DataFrame:
    """Bin each model's rows, repartition by fold, and train each model in the partition that also scores it."""
    spark = models.sparkSession
    if not register_java_udfs(spark):
        train = partial(_train_batch, params=params)
        return _apply_to_model_batches(
            train,
            examples,
            models,
            FOREST_SCHEMA,
            _MAX_BATCH_CELLS,
            _BATCH_TASKS_PER_CORE,
        )
    binned_df = _apply_to_model_batches(
        partial(_bin_training_sets, params=params),
        examples,
        models,
        "binned binary",
        _MAX_BINNED_CELLS,
        2,
    )
    by_fold_df = binned_df.repartition(
        partitions_for_cores(spark, FOLD_TASKS_PER_CORE), *FOLD_KEYS
    )
    return by_fold_df.select(
        *models.columns, F.inline(F.call_udf(GROW_FOREST, "binned"))
    )


def _apply_to_model_batches(
    func: Callable[[pa.Table, list[Record]], list[Record]],
    examples: DataFrame,
    models: DataFrame,
    added_columns_ddl: str,
    cells_per_batch: int,
    tasks_per_core: int,
) -> DataFrame:
    """Apply ``func`` to batches of each dataset's models. Small models share a task; large ones get their own."""
    dataset_window = Window.partitionBy(*DATASET_KEYS, "with_flags")
    sized_df = models.withColumn(
        "cells", F.sum(F.col("dataset_rows") * F.size("features")).over(dataset_window)
    )
    num_batches = F.ceil(F.col("cells") / cells_per_batch)
    batched_df = sized_df.withColumn(
        "stack",
        F.row_number().over(dataset_window.orderBy("seed", "fold")) % num_batches,
    )
    batched_df = assign_task_ids(
        batched_df, [*DATASET_KEYS, "with_flags", "stack"], F.col("cells") / num_batches
    )
    task_examples_df = shuffle_join(
        examples, batched_df.select(*DATASET_KEYS, TASK_COLUMN).distinct(), DATASET_KEYS
    )
    return apply_to_groups(
        func,
        task_examples_df,
        batched_df,
        [TASK_COLUMN],
        f"{to_ddl(models)}, {added_columns_ddl}",
        tasks_per_core,
    )


def _iter_training_sets(
    examples: pa.Table, models: list[Record]
) -> Iterator[TrainingSet]:
    examples = examples.sort_by([(name, "ascending") for name in ("ticket", "target")])
    stay_dates, y, weight, sampling_hash = (
        vector(examples[n]) for n in ("stay_date", "target", "weight", "ticket")
    )
    x = matrix(examples["x"])[:, : len(models[0]["features"])]
    for model in models:
        is_train = ~np.isin(stay_dates, model["test_dates"])
        init_args = model["random_seed"], model["intercept"]
        yield TrainingSet(
            x[is_train],
            y[is_train],
            weight[is_train],
            sampling_hash[is_train] % SAMPLING_HASH_RANGE,
            *init_args,
        )


def _bin_training_sets(
    examples: pa.Table, models: list[Record], params: TreeSettings
) -> list[Record]:
    return [
        model | {"binned": pack(data, params)}
        for model, data in zip(models, _iter_training_sets(examples, models))
    ]


def _train_batch(
    examples: pa.Table, models: list[Record], params: TreeSettings
) -> list[Record]:
    forests = grow_forests(list(_iter_training_sets(examples, models)), params)
    return [
        model | forest.as_columns()
        for model, forest in zip(models, forests)
        if not forest.overflows
    ]
