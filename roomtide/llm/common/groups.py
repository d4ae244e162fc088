"""Find group boundaries in sorted streams and rank rows within groups of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FAN_IN = 16


def group_heads(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal ``keys``. Keys must be non-null."""
    is_group_start = np.arange(len(table)) == 0
    for key in keys:
        is_group_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_group_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int = 50_000
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables of about ``target_rows`` rows without splitting a group."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            table = pa.Table.from_batches(buffer)
            last_group_start = np.flatnonzero(group_heads(table, keys))[-1]
            buffer = table[last_group_start:].to_batches()
            buffered_rows = buffered_rows - last_group_start
            if last_group_start:
                yield table[:last_group_start]
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def top_k_per_group(
    rows: DataFrame, key: str, order_by: Sequence[Column], k: int, max_rows: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``, given at most ``max_rows`` distinct rows.

    Groups are salted into buckets, and each bucket's top rows are re-ranked in progressively fewer buckets,
    so no task has to sort an entire large group.
    """
    columns = rows.columns
    num_buckets = math.ceil(max_rows / k)
    while True:
        num_buckets = max(1, math.ceil(num_buckets / _FAN_IN))
        window = Window.partitionBy(
            key, F.pmod(F.xxhash64(*columns), num_buckets)
        ).orderBy(*order_by)
        rows = rows.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        if num_buckets == 1:
            return rows
