"""Partition a corpus into blocks of a few megabytes that can send and receive records as packed messages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import merge_spans, make_structured_array, sum_segments
from roomtide.llm.common.frames import estimate_partitions, releasing_memory
from roomtide.llm.common.texts import Texts

BLOCK_BYTES = 4 << 20
SPAN_DTYPE = np.dtype([("start", "u4"), ("end", "u4")])
_SPAN_REMOVAL_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, "
    "kept_bytes binary, text string"
)


class Block:
    """A single block within a task. ``texts`` holds the rows with a non-null id, sorted by id and text."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["part"][0].as_py()
        self.ids = self.rows["doc_id"].drop_null().to_numpy()
        self.texts = Texts(self.rows["text"][: len(self.ids)])


def pack_span_messages(
    block_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Pack text spans into messages for the blocks that contain them."""
    return parcels.pack(
        block_ids, make_structured_array(SPAN_DTYPE, start=starts, end=ends)
    )


def _remove_spans(block: Block, spans: np.ndarray, min_span: int) -> pa.Table:
    texts = block.texts
    # Shift each text by its index so spans from adjacent texts are not merged.
    shift = texts.owners(spans["start"])
    starts, ends = merge_spans(spans["start"] + shift, spans["end"] + shift)
    meets_min_span = ends - starts >= min_span
    shifted_offsets = texts.offsets + np.arange(len(texts) + 1)
    text_indices = np.searchsorted(shifted_offsets, starts[meets_min_span], "right") - 1
    starts, ends = (
        bounds[meets_min_span] - shifted_offsets[text_indices]
        for bounds in (starts, ends)
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(block.rows) + 1))

    utf8_texts = block.rows["text"].to_pylist()
    kept_bytes = [text or b"" for text in utf8_texts]
    original_sizes = list(map(len, kept_bytes))
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        segments = [
            kept_bytes[row][start:end]
            for start, end in zip([0, *ends[row_spans]], [*starts[row_spans], None])
        ]
        kept_bytes[row] = b"".join(segments)
        utf8_texts[row] = "".join(
            segment.decode(errors="ignore") for segment in segments
        ).encode()
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": pa.array(original_sizes, pa.int64()),
            "n_removed": sum_segments(ends - starts, span_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "text": pa.array(utf8_texts, pa.binary()).view(pa.string()),
            "others": block.rows["others"],
        }
    )


class TextBlocks:
    """Documents hash-partitioned into blocks by id.

    Within a query, Spark shuffles the texts once and reuses that shuffle for every pass over the blocks.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.count, self.mean_bytes = estimate_partitions(
            docs, text_column, block_bytes
        )
        # Alias input columns by position to avoid name collisions.
        self._names = {f"_{index}": name for index, name in enumerate(docs.columns)}
        self._text = f"_{docs.columns.index(text_column)}"
        doc_id = F.col(f"_{docs.columns.index(id_column)}").cast("long")
        block_id = F.pmod(
            F.xxhash64(F.coalesce(doc_id, F.xxhash64(self._text))), self.count
        )
        self._rows = docs.toDF(*self._names).select(
            block_id.cast("int").alias("part"),
            doc_id.alias("doc_id"),
            F.col(self._text).cast("binary").alias("text"),
            F.struct(*(field for field in self._names if field != self._text)).alias(
                "others"
            ),
        )

    def visit(self, function: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``function`` to each block."""
        return parcels.apply_per_partition(
            self._rows, self.count, lambda rows: function(Block(rows)), schema
        )

    def visit_with(
        self,
        messages: DataFrame,
        function: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` and apply ``function`` to each block and its messages."""
        cogrouped = parcels.group_by_partition(self._rows, self.count).cogroup(
            parcels.group_by_partition(messages, self.count)
        )
        return cogrouped.applyInArrow(
            lambda rows, block_messages: releasing_memory()(function)(
                Block(rows), block_messages
            ),
            schema,
        )

    def cut(self, spans: DataFrame, min_span: int = 1) -> DataFrame:
        """Merge the spans from ``pack_span_messages`` and remove those at least ``min_span`` bytes long.

        Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the byte spans), ``kept_bytes`` (the exact
        remaining bytes) and ``document`` (the full input row with the remaining text) for every row.
        In ``document``, partially removed characters are dropped and null texts stay null.
        """
        schema = StructType.fromDDL(_SPAN_REMOVAL_SCHEMA).add(
            self._rows.schema["others"]
        )
        rows = self.visit_with(
            spans,
            lambda block, messages: _remove_spans(
                block, parcels.unpack_records(messages, SPAN_DTYPE), min_span
            ),
            schema,
        )
        columns = (
            F.col("text" if field == self._text else f"others.{field}").alias(name)
            for field, name in self._names.items()
        )
        return rows.withColumn("document", F.struct(*columns)).drop("text", "others")
