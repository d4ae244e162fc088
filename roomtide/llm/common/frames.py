"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.operators.joins import shuffle_join
from roomtide.session import apply_defaults, materialize, partitions_for_cores

Batches = Iterator[pa.RecordBatch]

MAX_BROADCAST_KEYS = 1_000_000

_BLOOM_FILTER_CELLS = 1 << 20
_ROW_BYTES = 64
_BATCH_BYTES = 4 << 20
_ROWS_PER_SLICE = 256


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null texts become empty strings."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a compact, non-null join key that distinguishes rows with the same id but different text."""
    text_hash = F.xxhash64(F.coalesce(text_column, F.lit("")))
    return F.struct(
        F.col(id_column).cast("long").alias("id"), text_hash.alias("text_hash")
    ).alias("row_key")


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` marked as ``kept`` in ``keep_flags``.

    Only rejected or duplicated keys are joined to the documents. These keys are counted first and broadcast
    if there are few enough, which avoids shuffling the texts for the join.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.where("NOT kept OR rows > 1"))
    num_keys, num_duplicate_keys = affected_keys.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()
    join_hint = "broadcast" if num_keys <= MAX_BROADCAST_KEYS else "merge"
    keyed_rows = docs.select(
        row_key(id_column, text_column), F.struct("*").alias("row")
    )
    retained_rows = keyed_rows.join(affected_keys.hint(join_hint), "row_key", "anti")
    if num_duplicate_keys:
        duplicates = keyed_rows.join(
            affected_keys.where("kept").hint(join_hint), "row_key", "semi"
        )
        retained_rows = retained_rows.union(duplicates.dropDuplicates(["row_key"]))
    return retained_rows.select("row.*")


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``lookup_keys``, plus some false positives, without shuffling them.

    Each lookup key sets two bits in a Bloom filter, stored as a table of bounded size so it can be broadcast.
    Beyond roughly ten million keys the filter saturates and the false positive rate climbs.
    """
    hash_expr = f"xxhash64({key})"
    cell = F.expr(f"shiftrightunsigned({hash_expr}, 12) % {_BLOOM_FILTER_CELLS}").alias(
        "cell"
    )
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63))"
    )
    bloom_filter = lookup_keys.groupBy(cell).agg(F.bit_or(bitmask).alias("bits"))
    probed = rows.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return probed.where(bitmask.bitwiseAND(F.col("bits")) == bitmask).select(
        rows.columns
    )


def join_skewed_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle. An
    aggregate does not, so it is materialised first.
    """
    return shuffle_join(rows, materialize(aggregate), keys, how)


def estimate_partitions(
    docs: DataFrame, text_column: str, partition_bytes: int
) -> tuple[int, int]:
    """Return the partition count (at least one per task) and mean partition size (at most ``partition_bytes``)."""
    row_bytes = (
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + _ROW_BYTES
    )
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    num_partitions = max(
        partitions_for_cores(docs.sparkSession),
        math.ceil(total_bytes / partition_bytes),
    )
    return num_partitions, total_bytes // num_partitions


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused Arrow memory afterwards, so reused workers do not hold their peak allocation across stages."""
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, lowering the session's batch size limit unless the user has set one.

    At Spark's default of 64 MB, off-heap copies of a batch use hundreds of megabytes per task.
    """

    def process_partition(batches: Batches) -> Batches:
        with releasing_memory():
            yield from function(batches)

    apply_defaults(
        frame.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    )
    return frame.mapInArrow(process_partition, schema)


def map_rows(
    frame: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as dictionaries, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch.slice(offset, _ROWS_PER_SLICE)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_SLICE)
        )
        rows, buffered_bytes = [], 0
        for row in function(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            rows.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else _ROW_BYTES
                for value in row.values()
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(frame, process_partition, schema)
