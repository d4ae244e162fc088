"""Exact substring deduplication with suffix arrays.

A *window* is the substring of ``min_length`` bytes at some position, and its *anchor* (minimizer) is the
third of it with the lowest hash. Equal windows have equal anchors, so the corpus's suffix array can be
partitioned by anchor into shards that are built independently. Adjacent windows usually share an anchor
and are shuffled together as one *run*.

1. Each block counts its anchors. A run whose anchor is unique in the corpus has no duplicates and is kept.
2. Hot anchors, which are frequent enough to skew a shard, are split: each of their windows becomes a run
   anchored on all its bytes, and the new anchors are counted in a second pass.
3. The remaining runs are shuffled to their shards, which sort the suffixes and report every window that
   equals an earlier one. Each block deduplicates its runs first, so a passage that appears in a third of
   the corpus is shuffled only once per block.
4. Each block removes the spans that the shards report.

With many blocks, counts and runs are pre-aggregated across neighbouring blocks in intermediate shuffle
stages, so the data one task receives for such a passage does not grow with the corpus.

Hashes are used only for partitioning. Duplicates are always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    make_structured_array,
    mark_run_starts,
    sliding_min,
)
from roomtide.llm.common.blocks import (
    BLOCK_BYTES,
    SPAN_DTYPE,
    Block,
    TextBlocks,
    pack_span_messages,
)
from roomtide.llm.common.texts import Texts, to_binary_array, flatten
from roomtide.llm.dedup.suffix_array import mark_duplicate_starts

_RUN_DTYPE = np.dtype([("anchor", "u8"), ("start", "i8"), ("windows", "i8")])
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u8"), ("sender", "i4"), ("runs", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "?")])
_EMITTED_RUN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("block", "i4"), ("start", "u4"), ("size", "u4"), ("copy", "?")]
)
_FORWARDED_RUN_DTYPE = np.dtype([*_EMITTED_RUN_DTYPE.descr, ("anchor", "u8")])

# Anchors are selected one stride at a time so that a position and a hash can be packed into 32 bits.
_STRIDE = 30_000
_SECTION_BYTES = 200 * _STRIDE
_POSITION_MASK = np.uint32(0xFFFF)


def _find_anchored_runs(
    texts: Texts, length: int, offset: int, out_of_bounds: np.ndarray
) -> np.ndarray:
    """Group the windows from ``offset`` into runs by anchor, skipping those that extend past their text."""
    width = max(8, length // 24 * 8)
    num_windows = len(out_of_bounds)
    num_positions = num_windows + length - width
    words = texts.eights[offset : offset + num_positions + width - 8] * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = words[:num_positions] * GOLDEN_GAMMA
    for shift in range(8, width, 8):
        hashes += words[shift : shift + num_positions]
        hashes *= GOLDEN_GAMMA
    packed = (hashes >> 32).astype(np.uint32) & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint32
    )
    anchors = sliding_min(packed, length - width + 1) & _POSITION_MASK
    anchors[out_of_bounds] = _POSITION_MASK
    starts = np.flatnonzero(mark_run_starts(anchors))
    counts = np.diff(starts, append=num_windows)[~out_of_bounds[starts]]
    starts = starts[~out_of_bounds[starts]]
    return make_structured_array(
        _RUN_DTYPE,
        anchor=mix64(hashes[anchors[starts]]),
        start=offset + starts,
        windows=counts,
    )


def _iter_run_sections(texts: Texts, length: int) -> Iterator[np.ndarray]:
    """Yield all runs in ``texts``, processing a few megabytes of text at a time."""
    tail_lengths = np.diff(texts.offsets).clip(max=length - 1)
    out_of_bounds = np.zeros(texts.size, bool)
    out_of_bounds[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = True
    out_of_bounds = out_of_bounds[: 1 - length]
    for section_start in range(0, len(out_of_bounds), _SECTION_BYTES):
        strides = range(
            section_start,
            min(section_start + _SECTION_BYTES, len(out_of_bounds)),
            _STRIDE,
        )
        yield np.concatenate(
            [
                _find_anchored_runs(texts, length, i, out_of_bounds[i : i + _STRIDE])
                for i in strides
            ]
        )


class _BlockRuns:
    """A block's distinct runs, intact (``whole``) or split (``dissolved``), and its local duplicates (``copies``)."""

    def __init__(self, texts: Texts, length: int, crowded: np.ndarray):
        self._texts, self._length = texts, length
        intact_runs, split_runs, duplicates = (
            [np.empty(0, _RUN_DTYPE)] for _ in range(3)
        )
        for section in _iter_run_sections(texts, length):
            runs, duplicate_runs = self._fold(section)
            is_hot = np.isin(runs["anchor"], crowded)
            starts = concat_ranges(runs["start"][is_hot], runs["windows"][is_hot])
            anchors = texts.hash_spans(starts, starts + length)
            windows, duplicate_windows = self._fold(
                make_structured_array(
                    _RUN_DTYPE, anchor=anchors, start=starts, windows=1
                )
            )
            intact_runs.append(runs[~is_hot])
            split_runs.append(windows)
            duplicates += [duplicate_runs, duplicate_windows]
        self.whole, self.dissolved, self.copies = map(
            np.concatenate, (intact_runs, split_runs, duplicates)
        )

    def bytes_of(self, runs: np.ndarray) -> Iterator[bytes]:
        """Return the bytes covered by each run's windows."""
        return self._texts.slices(
            runs["start"], runs["start"] + runs["windows"] + self._length - 1
        )

    def _fold(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split runs into first occurrences and duplicates, merging adjacent duplicates."""
        codes = pa.array(runs["anchor"]).dictionary_encode().indices.to_numpy()
        is_candidate = np.bincount(codes)[codes] > 1
        seen: set[bytes] = set()
        is_duplicate = np.zeros(len(runs), bool)
        is_duplicate[is_candidate] = [
            run in seen or seen.add(run) for run in self.bytes_of(runs[is_candidate])
        ]
        starts, ends = merge_spans(
            runs["start"][is_duplicate], (runs["start"] + runs["windows"])[is_duplicate]
        )
        return runs[~is_duplicate], make_structured_array(
            _RUN_DTYPE, start=starts, windows=ends - starts
        )


def _pack_anchor_counts(
    sender: int, anchors: np.ndarray, run_counts: np.ndarray, leg: parcels.ShuffleStage
) -> pa.Table:
    records = make_structured_array(
        _ANCHOR_COUNT_DTYPE,
        anchor=anchors,
        sender=sender,
        runs=run_counts.clip(max=np.iinfo(_ANCHOR_COUNT_DTYPE["runs"]).max),
    )
    return parcels.pack(leg.address(sender, anchors), records)


def _count_anchors(
    block: Block, runs: np.ndarray, leg: parcels.ShuffleStage
) -> pa.Table:
    return _pack_anchor_counts(
        block.number, *np.unique(runs["anchor"], return_counts=True), leg
    )


def _find_shared_anchors(
    counts_df: DataFrame, stages: list[parcels.ShuffleStage], hot_threshold: float
) -> DataFrame:
    """Return each sender's anchors that have multiple runs, flagging those with more than ``hot_threshold``.

    ``counts_df`` is addressed for the first of ``stages``. Partial sums are aggregated through the remaining
    stages, and the results are propagated back along the same route.
    """
    num_shards = stages[0].parts
    remaining_stages = stages[1:]

    def classify_anchors(mail: pa.Table) -> pa.Table:
        counts = parcels.unpack_records(mail, _ANCHOR_COUNT_DTYPE)
        _, group_ids = np.unique(counts["anchor"], return_inverse=True)
        totals = np.bincount(group_ids, counts["runs"])[group_ids]
        counts = counts[totals > 1]
        totals = totals[totals > 1]
        return parcels.pack(
            counts["sender"],
            make_structured_array(
                _SHARED_ANCHOR_DTYPE,
                anchor=counts["anchor"],
                crowded=totals > hot_threshold,
            ),
        )

    def sum_counts(mail: pa.Table) -> pa.Table:
        counts = parcels.unpack_records(mail, _ANCHOR_COUNT_DTYPE)
        anchors, group_ids = np.unique(counts["anchor"], return_inverse=True)
        return _pack_anchor_counts(
            parcels.get_target_partition(mail),
            anchors,
            np.bincount(group_ids, counts["runs"]),
            remaining_stages[0],
        )

    def propagate_results(mail: pa.Table, results: pa.Table) -> pa.Table:
        counts = parcels.unpack_records(mail, _ANCHOR_COUNT_DTYPE)
        shared = parcels.unpack_records(results, _SHARED_ANCHOR_DTYPE)
        indices = pc.index_in(counts["anchor"], pa.array(shared["anchor"]))
        return parcels.pack(
            counts["sender"][np.asarray(indices.is_valid())],
            shared[indices.drop_null().to_numpy()],
        )

    if not remaining_stages:
        return parcels.apply_per_partition(
            counts_df,
            num_shards,
            classify_anchors,
            parcels.schema(_SHARED_ANCHOR_DTYPE),
        )
    results_df = _find_shared_anchors(
        parcels.apply_per_partition(
            counts_df, num_shards, sum_counts, parcels.schema(_ANCHOR_COUNT_DTYPE)
        ),
        remaining_stages,
        hot_threshold,
    )
    cogrouped = parcels.group_by_partition(counts_df, num_shards).cogroup(
        parcels.group_by_partition(results_df, num_shards)
    )
    return cogrouped.applyInArrow(
        propagate_results, parcels.schema(_SHARED_ANCHOR_DTYPE)
    )


def _route_runs(
    sender: int, records: np.ndarray, texts: Iterable[bytes], leg: parcels.ShuffleStage
) -> pa.Table:
    """Route runs by anchor with their bytes. Known duplicates come last and are routed by block with no payload."""
    payloads = [*texts, *[b""] * np.count_nonzero(records["copy"])]
    partition_ids = np.where(
        records["copy"], records["block"], leg.address(sender, records["anchor"])
    )
    return parcels.pack(
        partition_ids, records[list(_get_run_dtype(leg).names)], payloads
    )


def _get_run_dtype(leg: parcels.ShuffleStage) -> np.dtype:
    """Return the run dtype for a shuffle stage. The anchor is included only if another stage follows."""
    return _FORWARDED_RUN_DTYPE if leg.reach < leg.parts else _EMITTED_RUN_DTYPE


def _emit_runs(
    block: Block, shared: np.ndarray, length: int, leg: parcels.ShuffleStage
) -> pa.Table:
    """Emit a block's candidate duplicate runs and its known local duplicates."""
    block_runs = _BlockRuns(block.texts, length, shared["anchor"][shared["crowded"]])
    runs = np.concatenate([block_runs.whole, block_runs.dissolved])
    runs = runs[np.asarray(pc.is_in(runs["anchor"], pa.array(shared["anchor"])))]
    all_runs = np.concatenate([runs, block_runs.copies])
    is_duplicate = np.arange(len(all_runs)) >= len(runs)
    records = make_structured_array(
        _FORWARDED_RUN_DTYPE,
        anchor=all_runs["anchor"],
        doc_id=block.ids[block.texts.owners(all_runs["start"])],
        block=block.number,
        start=all_runs["start"],
        size=all_runs["windows"] + length - 1,
        copy=is_duplicate,
    )
    return _route_runs(block.number, records, block_runs.bytes_of(runs), leg)


def _unpack_runs(
    mail: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the runs and their payloads, both in corpus order, and the known duplicates."""
    records = parcels.unpack_records(mail, dtype)
    runs = records[~records["copy"]]
    duplicates = records[records["copy"]]
    order = np.lexsort((runs["start"], runs["doc_id"]))
    payloads = to_binary_array(
        flatten(mail["payload"])[0], lengths_to_offsets(runs["size"])
    )
    return runs[order], payloads.take(order), duplicates


def _forward_runs(mail: pa.Table, leg: parcels.ShuffleStage) -> pa.Table:
    """Forward runs to the next stage, marking all but the first occurrence of each as duplicates."""
    runs, payloads, duplicates = _unpack_runs(mail, _FORWARDED_RUN_DTYPE)
    _, first_indices = np.unique(
        payloads.dictionary_encode().indices.to_numpy(), return_index=True
    )
    new_duplicates = np.delete(runs, first_indices)
    new_duplicates["copy"] = True
    records = np.concatenate([runs[first_indices], new_duplicates, duplicates])
    return _route_runs(
        parcels.get_target_partition(mail),
        records,
        payloads.take(first_indices).to_pylist(),
        leg,
    )


def _find_shard_duplicates(mail: pa.Table, length: int) -> pa.Table:
    """Concatenate a shard's runs in corpus order, sort their suffixes, and return the duplicate spans."""
    runs, payloads, duplicates = _unpack_runs(mail, _EMITTED_RUN_DTYPE)
    text, offsets = flatten(payloads)
    starts = concat_ranges(offsets[:-1], runs["size"] - (length - 1)).astype(np.int32)
    boundaries = np.flatnonzero(
        np.diff(
            mark_duplicate_starts(text, starts, length), prepend=False, append=False
        )
    )
    run_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
    block_shifts = runs["start"][run_indices] - offsets[run_indices]
    return pack_span_messages(
        np.concatenate([runs["block"][run_indices], duplicates["block"]]),
        np.concatenate([boundaries[::2] + block_shifts, duplicates["start"]]),
        np.concatenate(
            [
                boundaries[1::2] + block_shifts + length - 1,
                duplicates["start"] + duplicates["size"],
            ]
        ),
    )


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = parcels.FAN_IN,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document. Substrings never
    span documents, may overlap their earlier occurrence, and are matched against the original input. Each input
    row produces one row of :meth:`TextBlocks.cut`, whose ``document`` holds all other columns, whatever their names.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Rows with the same id
    are ordered by text, so a duplicate row is deduplicated against its first occurrence. Rows with a null id
    are excluded from matching and returned unchanged. A task holds one block, or a single longer text.
    ``block_bytes`` and ``fan_in`` affect only partitioning, not the result.
    """
    if not 8 <= min_length <= _STRIDE:
        raise ValueError(f"min_length must be between 8 and {_STRIDE} bytes.")
    blocks = TextBlocks(docs, id_column, text_column, block_bytes)
    num_shards = blocks.count
    hot_threshold = max(2, blocks.mean_bytes // (2 * min_length))
    first_stage, *remaining_stages = stages = parcels.route(num_shards, fan_in)

    def count_runs(block: Block) -> pa.Table:
        return _count_anchors(
            block,
            _BlockRuns(block.texts, min_length, np.empty(0, "u8")).whole,
            first_stage,
        )

    def count_split_runs(block: Block, mail: pa.Table) -> pa.Table:
        shared = parcels.unpack_records(mail, _SHARED_ANCHOR_DTYPE)
        hot_anchors = shared["anchor"][shared["crowded"]]
        runs = (
            _BlockRuns(block.texts, min_length, hot_anchors).dissolved
            if len(hot_anchors)
            else np.empty(0, _RUN_DTYPE)
        )
        return _count_anchors(block, runs, first_stage)

    def emit_block_runs(block: Block, mail: pa.Table) -> pa.Table:
        return _emit_runs(
            block,
            parcels.unpack_records(mail, _SHARED_ANCHOR_DTYPE),
            min_length,
            first_stage,
        )

    count_schema = parcels.schema(_ANCHOR_COUNT_DTYPE)
    anchors_df = _find_shared_anchors(
        blocks.visit(count_runs, count_schema), stages, hot_threshold
    )
    windows_df = _find_shared_anchors(
        blocks.visit_with(anchors_df, count_split_runs, count_schema), stages, np.inf
    )
    runs_df = blocks.visit_with(
        anchors_df.union(windows_df),
        emit_block_runs,
        parcels.schema(_get_run_dtype(first_stage), payload=True),
    )
    for stage in remaining_stages:
        runs_df = parcels.apply_per_partition(
            runs_df,
            num_shards,
            partial(_forward_runs, leg=stage),
            parcels.schema(_get_run_dtype(stage), payload=True),
        )
    spans_df = parcels.apply_per_partition(
        runs_df,
        num_shards,
        lambda mail: _find_shard_duplicates(mail, min_length),
        parcels.schema(SPAN_DTYPE),
    )
    return blocks.cut(spans_df)
