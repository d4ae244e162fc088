"""Handing groups of bounded size to numerical code in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roomtide
from roomtide.operators.joins import salted_join
from roomtide.session import materialize, partitions_for_cores

Record = dict[str, Any]
Fitter = Callable[[DataFrame, DataFrame], DataFrame]

TASK_COLUMN = "task"

# Task code travels with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(roomtide)


def to_ddl(frame: DataFrame) -> str:
    """A frame's columns as DDL text."""
    return ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix, with NaN for null."""
    return vector(column.combine_chunks().flatten()).reshape(len(column), -1)


def vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Values as a numpy array, with dates as day numbers."""
    numbers = values.cast("int32") if pa.types.is_date(values.type) else values
    return numbers.to_numpy(zero_copy_only=False)


def _to_vectors(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of a column, converted in one go."""
    lists = column.combine_chunks()
    values = vector(lists.values)
    offsets = lists.offsets.to_pylist()
    return [values[start:end] for start, end in pairwise(offsets)]


def _to_records(table: pa.Table) -> list[Record]:
    """A table's rows as dictionaries whose arrays are vectors."""
    columns = [
        _to_vectors(column) if pa.types.is_list(column.type) else column.to_pylist()
        for column in table.columns
    ]
    return [dict(zip(table.column_names, row)) for row in zip(*columns)]


def assign_task_ids(models: DataFrame, keys: Sequence[str], cost: Column) -> DataFrame:
    """Give the models of each key a ``task`` number of their own, which is lower the higher the key's cost.

    Dealt out by that number, long groups start first and share no partition while there are enough.
    """
    lanes = partitions_for_cores(models.sparkSession)
    lane = F.pmod(F.xxhash64(*keys), lanes)
    turn = F.dense_rank().over(Window.partitionBy(lane).orderBy(cost.desc(), *keys)) - 1
    return models.withColumn(TASK_COLUMN, (turn * lanes + lane).cast("int"))


def apply_to_groups(
    function: Callable[[pa.Table, list[Record]], pa.Table | list[Record]],
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    schema: str,
    tasks_per_core: int,
) -> DataFrame:
    """Call ``function`` with the rows and the models of every key that has both.

    The caller must have chosen the keys so that a key's rows are bounded.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def call(left: pa.Table, right: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            result = (
                function(left, _to_records(right)) if len(left) and len(right) else []
            )
        if isinstance(result, list):
            return pa.Table.from_pylist(result, arrow_schema)
        return result.select(arrow_schema.names).cast(arrow_schema)

    tasks = partitions_for_cores(rows.sparkSession, tasks_per_core)
    left, right = (
        (
            side.repartitionById(tasks, TASK_COLUMN)
            if list(keys) == [TASK_COLUMN]
            else side.repartition(tasks, *keys)
        )
        for side in (rows.toDF(*rows.columns), models.toDF(*models.columns))
    )
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(call, result_type)
    )


def aggregate_duplicates(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Merge the rows of a key that agree in date, ``features`` and target into one weighted row.

    Its ticket depends on date and features alone, not on line numbers, targets or row order.
    """
    return (
        rows.groupBy(*keys, "stay_date", *features, "target")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("ticket", F.xxhash64("stay_date", *features))
    )


class TrainingExamples:
    """Training rows with a feature vector ``x``, stored once, with the size of each key measured.

    ``tasks_needed`` aggregates a key's rows into the number of tasks that they would fill.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], tasks_needed: Column):
        self.keys = list(keys)
        self.rows = materialize(rows)
        sizes = self.rows.groupBy(*keys).agg(
            F.ceil(tasks_needed).cast("int").alias("shards")
        )
        self.large_keys = sizes.where("shards > 1")

    @cached_property
    def all_fit_in_a_task(self) -> bool:
        """Whether no key needs more than one task."""
        return self.large_keys.isEmpty()

    def fit(
        self, models: DataFrame, in_one_task: Fitter, across_tasks: Fitter
    ) -> DataFrame:
        """Fit the models of each key in one task if its rows fit there, and else across tasks.

        ``across_tasks`` finds the number of tasks in the column ``shards`` of both its inputs.
        """
        if self.all_fit_in_a_task:
            return in_one_task(self.rows, models)
        rows = salted_join(
            self.rows, self.large_keys, self.keys, F.col("ticket"), "left"
        )
        sides = rows, models.join(self.large_keys, self.keys, "left")
        small = in_one_task(
            *(side.where("shards IS NULL").drop("shards") for side in sides)
        )
        return small.unionByName(
            across_tasks(*(side.where("shards > 1") for side in sides))
        )
