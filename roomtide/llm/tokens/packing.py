"""Best-two-fit bin packing (Friesen and Langston 1991) of document chunks into training sequences.

Chunks of equal length are interchangeable, so the whole corpus is packed at once from its length
histogram. The plan is a list of *patterns*, each repeated while enough chunks remain, and its size
depends only on the capacity. Spark then ranks the chunks of each length and joins them to their slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.common.arrays import lengths_to_offsets
from roomtide.session import materialize, partitions_for_cores

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Use enough small groups for hash partitioning to balance the tasks.
_GROUPS_PER_TASK = 64
# At most 2 * _MAX_GROUPS + capacity group counts are collected and broadcast.
_MAX_GROUPS = 250_000


def _fill_greedily(remaining: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly take the longest chunk that fits, updating ``remaining`` in place."""
    selected = []
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        copies = min(int(remaining[length]), free_space // length)
        remaining[length] -= copies
        free_space -= copies * length
        selected += [length] * copies
    return selected


def _find_best_fit_pair(remaining: np.ndarray, space: int) -> list[int]:
    """Return the two remaining lengths that best fill ``space``, if any. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(remaining[:space])
    longer = lengths[np.searchsorted(lengths, space - lengths, "right") - 1]
    feasible = (lengths + longer <= space) & (
        (lengths < longer) | (lengths == longer) & (remaining[lengths] > 1)
    )
    if not feasible.any():
        return []
    best = np.argmax(feasible * ((lengths + longer) * space + lengths))
    return [int(longer[best]), int(lengths[best])]


def plan_patterns(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each pattern's chunk lengths, longest first, and the number of sequences that use it.

    A sequence is filled greedily. While it has multiple chunks and free space, its shortest chunk
    is replaced by two unpacked chunks if they fill the available space better.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        lengths = _fill_greedily(remaining, capacity)
        while len(lengths) > 1 and (free_space := capacity - sum(lengths)):
            pair = _find_best_fit_pair(remaining, free_space + lengths[-1])
            if sum(pair) <= lengths[-1]:
                break
            remaining[lengths.pop()] += 1
            np.subtract.at(remaining, pair, 1)
            lengths = sorted(lengths + pair, reverse=True)
        required = Counter(lengths)
        repeats = min(
            int(remaining[length]) // copies for length, copies in required.items()
        )
        np.subtract.at(remaining, lengths, repeats)
        yield lengths, repeats + 1


def _build_slot_table(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, mapping a range of chunk ranks to sequences and offsets."""
    rows, ranks, sequence_id = [], Counter(), 0
    for lengths, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def compute_salt_counts(histogram: dict[int, int], groups: int) -> dict[int, int]:
    """Return the salt count per length, sizing each group for at most ``1 / groups`` of the rows and tokens."""
    num_rows = sum(histogram.values())
    num_tokens = sum(length * count for length, count in histogram.items())
    return {
        length: math.ceil(groups * max(n / num_rows, n * length / num_tokens))
        for length, n in histogram.items()
    }


def _compute_group_offsets(counts: pa.Table) -> pa.Table:
    """For each ``length`` and ``salt``, compute ``before``: the number of same-length chunks with a lower salt."""
    counts = counts.sort_by([("length", "ascending"), ("salt", "ascending")])
    lengths = counts["length"].to_numpy()
    starts = lengths_to_offsets(counts["count"].to_numpy())[:-1]
    return counts.drop_columns("count").append_column(
        "before", [starts - starts[lengths.searchsorted(lengths)]]
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    Existing columns with those names are replaced; all others pass through. Duplicate rows get separate
    slots, and empty input gives empty output. Each length is salted in proportion to its share of the data
    before ranking, so full-length chunks, which may be most of the rows, do not cause task skew.
    Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    rows = materialize(
        chunks.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    slots = spark.createDataFrame(_build_slot_table(histogram, capacity))

    salt_counts = compute_salt_counts(
        histogram, min(_GROUPS_PER_TASK * partitions_for_cores(spark), _MAX_GROUPS)
    )
    salts_by_length = F.expr(
        f"array({', '.join(str(salt_counts.get(length, 1)) for length in range(capacity + 1))})"
    )
    rows = rows.withColumn("ticket", F.xxhash64("row"))
    rows = rows.withColumn("salt", F.pmod("ticket", salts_by_length[F.col("length")]))
    group_offsets = spark.createDataFrame(
        _compute_group_offsets(rows.groupBy("length", "salt").count().toArrow())
    )

    rank_in_group = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("ticket")) - 1
    )
    return (
        rows.join(F.broadcast(group_offsets), ["length", "salt"])
        .withColumn("rank", F.col("before") + rank_in_group)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    ids_sql = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids_sql, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
