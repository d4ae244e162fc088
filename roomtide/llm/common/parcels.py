"""Shuffle millions of small records by packing them into a few rows.

A message is a row holding all of one task's records for one target partition, ``part``, with each field
packed into a binary column. Spark shuffles messages as ordinary rows, which avoids per-record overhead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from roomtide.llm.common.arrays import (
    lengths_to_offsets,
    make_structured_array,
    mark_run_starts,
)
from roomtide.llm.common.frames import releasing_memory
from roomtide.llm.common.texts import to_binary_array, flatten
from roomtide.session import partitions_for_cores

# Maximum number of source partitions that can send the same key to one target partition.
FAN_IN = 1 << 14

_PARTITIONS_PER_TASK = 16


class ShuffleStage(NamedTuple):
    """A shuffle over ``parts`` partitions that co-locates equal keys within each group of ``reach`` adjacent ones."""

    parts: int
    reach: int

    def address(self, source_partition: int, hashes: np.ndarray) -> np.ndarray:
        """Return each key's target partition within the source partition's group."""
        group_start = source_partition - source_partition % self.reach
        return group_start + (
            hashes % min(self.reach, self.parts - group_start)
        ).astype(np.int64)


def route(num_partitions: int, fan_in: int = FAN_IN) -> list[ShuffleStage]:
    """Plan shuffle stages over progressively larger partition groups, the last spanning all partitions.

    If equal keys are merged after each stage, a partition receives at most ``fan_in`` records per key,
    even for a key present in every partition.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    stages = [ShuffleStage(num_partitions, fan_in)]
    while stages[-1].reach < num_partitions:
        stages.append(ShuffleStage(num_partitions, stages[-1].reach * fan_in))
    return stages


def get_target_partition(messages: pa.Table) -> int:
    """Return the id of the partition that received these messages."""
    return messages["part"][0].as_py()


def schema(*dtypes: np.dtype, payload: bool = False) -> str:
    """Return the DDL schema for messages holding records of the given dtypes."""
    names = [name for dtype in dtypes for name in dtype.names] + ["payload"] * payload
    return ", ".join(["part int", *(f"`{name}` binary" for name in names)])


def pack(
    partition_ids: np.ndarray,
    records: np.ndarray,
    payloads: Sequence[bytes] | None = None,
) -> pa.Table:
    """Pack records and optional payloads into one message per partition, preserving order within each."""
    order = np.argsort(partition_ids, kind="stable")
    offsets = np.append(
        np.flatnonzero(mark_run_starts(partition_ids[order])), len(order)
    )
    columns = {"part": pa.array(partition_ids[order[offsets[:-1]]], pa.int32())}
    for name in records.dtype.names:
        columns[name] = to_binary_array(
            records[name][order].tobytes(), offsets * records.dtype[name].itemsize
        )
    if payloads is not None:
        sorted_payloads = [payloads[index] for index in order.tolist()]
        columns["payload"] = to_binary_array(
            b"".join(sorted_payloads),
            lengths_to_offsets(list(map(len, sorted_payloads)))[offsets],
        )
    return pa.table(columns)


def unpack_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack messages into a structured array of records, in message order."""
    fields = {
        name: np.frombuffer(flatten(messages[name])[0], dtype[name])
        for name in dtype.names
    }
    return make_structured_array(dtype, **fields)


def group_by_partition(frame: DataFrame, num_partitions: int) -> GroupedData:
    """Group rows by ``part``, distributing these logical partitions evenly across tasks."""
    num_tasks = max(
        partitions_for_cores(frame.sparkSession),
        math.ceil(num_partitions / _PARTITIONS_PER_TASK),
    )
    return frame.repartitionById(num_tasks, "part").toDF(*frame.columns).groupBy("part")


def apply_per_partition(
    messages: DataFrame,
    num_partitions: int,
    function: Callable[[pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Call ``function`` once per logical partition with all of its messages."""
    return group_by_partition(messages, num_partitions).applyInArrow(
        lambda table: releasing_memory()(function)(table), result_schema
    )
