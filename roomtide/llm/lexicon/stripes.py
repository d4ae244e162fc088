"""Exact n-gram counts using the stripes pattern (Lin and Dyer 2010): each prefix maps to its next-word counts.

Each task builds partial stripes from its texts, which are then shuffled by prefix and summed per word.
Prefixes grow by one word per pass, starting from the empty prefix. Each pass uses the previous pass's
results for two optimizations, neither of which affects the counts:

- Apriori pruning: a phrase can be frequent only if the subphrases without its first and without its last
  word are. A Bloom filter of the frequent phrases avoids creating stripes or entries for the rest.
- Skew handling: the stripe of a hot prefix is as large as the vocabulary, so it is sharded by next word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.common.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    sum_segments,
)
from roomtide.llm.common.frames import Batches, map_batches, estimate_partitions
from roomtide.llm.common.groups import group_heads
from roomtide.llm.common.texts import Texts, to_binary_array, flatten, split_batches
from roomtide.session import IterationStateStore

# Punctuation and line breaks delimit both phrases and words; spaces and tabs delimit only words.
_PHRASE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_WORD, _BLANK, _END = range(3)
_BYTE_CLASSES = bytes(
    _END if byte in _PHRASE_ENDS else _BLANK if byte in _BLANKS else _WORD
    for byte in range(256)
)

# Broadcast size limits: 32 MB for the Bloom filter and 16 MB for the hot prefixes.
MAX_FILTER_CELLS = 1 << 22
MAX_HOT_PREFIXES = 1 << 20
_PHRASES_PER_CELL = 4
_SHARDS_PER_TASK = 16
_TASK_TEXT_BYTES = 128 << 20
_BATCH_TEXT_BYTES = 4 << 20

_STRIPE_KEY = ["lang", "prefix", "shard"]
# For the shuffle, a stripe's space-terminated words are packed into one binary value and its counts into another.
_PACKED_SCHEMA = (
    "lang binary, prefix binary, shard long, total long, words binary, counts binary"
)
_MERGED_SCHEMA = "lang binary, prefix binary, total long, next array<struct<word: binary, count: long>>"


def _dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _hash_values(values: pa.Array) -> np.ndarray:
    texts = Texts(values)
    return texts.hash_spans(texts.offsets[:-1], texts.offsets[1:])


class _TokenizedBatch:
    """A batch's dictionary-encoded tokens, each with its language and the tokens left in its segment (``room``)."""

    def __init__(self, batch: pa.RecordBatch):
        texts = Texts(
            pc.binary_join_element_wise(batch["text"], b"", b"\n"), lower=True
        )
        byte_classes = np.frombuffer(
            texts.raw.translate(_BYTE_CLASSES), np.uint8, texts.size
        )
        in_word = byte_classes == _WORD
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        self.ids, self.words = _dictionary_encode(
            to_binary_array(
                texts.bytes[in_word].tobytes(), lengths_to_offsets(ends - starts)
            )
        )
        self.word_hashes = _hash_values(self.words)
        doc_lang_ids, self.langs = _dictionary_encode(batch["lang"])
        self.lang_ids = np.repeat(
            doc_lang_ids, np.diff(np.searchsorted(starts, texts.offsets))
        )
        segment_ends = np.searchsorted(starts, np.flatnonzero(byte_classes == _END))
        self.room = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all phrases of ``size`` words. Hashes include the language."""
        positions = np.flatnonzero(self.room >= size)
        hashes = _hash_values(self.langs)[self.lang_ids[positions]]
        for i in range(size):
            hashes = hashes * GOLDEN_GAMMA + self.word_hashes[self.ids[positions + i]]
        return positions, mix64(hashes)


def _compute_bloom_bits(
    hashes: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and the mask of three bits for each phrase hash."""
    one = np.uint64(1)
    bits = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 32) * np.uint64(cells) >> 32).view(np.int64), bits.view(np.int64)


class _PrefixFilter(NamedTuple):
    """Bloom filter of frequent prefixes, with the shard counts for their stripes."""

    cells: np.ndarray
    hot_hashes: np.ndarray
    hot_shards: np.ndarray
    least_shards: int = 1

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        cell, bits = _compute_bloom_bits(hashes, len(self.cells))
        return self.cells[cell] & bits == bits

    def shards(self, hashes: np.ndarray) -> np.ndarray:
        return lookup_sorted(
            self.hot_hashes, self.hot_shards, hashes.view(np.int64)
        ).clip(min=self.least_shards)


def _build_prefix_filter(
    phrases_df: DataFrame, size: int, tasks: int
) -> _PrefixFilter | None:
    """Build a prefix filter from the given frequent phrases, or return None if there are none."""
    num_phrases, num_occurrences = phrases_df.selectExpr(
        "count(*)", "sum(count)"
    ).first()
    if not num_phrases:
        return None
    cells = np.zeros(
        min(MAX_FILTER_CELLS, num_phrases // _PHRASES_PER_CELL + 1), np.int64
    )
    num_cells = len(cells)
    shard_size = num_occurrences // min(MAX_HOT_PREFIXES, tasks * _SHARDS_PER_TASK) + 1

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            _, hashes = _TokenizedBatch(batch).phrases(size)
            columns = [
                hashes.view(np.int64),
                *_compute_bloom_bits(hashes, num_cells),
                batch["shards"],
            ]
            yield pa.record_batch(columns, ["hash", "cell", "bits", "shards"])

    def hash_prefixes(df: DataFrame) -> DataFrame:
        return map_batches(
            df, hash_batches, "hash long, cell long, bits long, shards long"
        )

    prefixes_df = phrases_df.selectExpr(
        "lang", "phrase AS text", f"count DIV {shard_size} + 1 AS shards"
    )
    cell_bits = (
        hash_prefixes(prefixes_df)
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    hot_prefixes = (
        hash_prefixes(prefixes_df.filter("shards > 1"))
        .select("hash", "shards")
        .toArrow()
        .sort_by("hash")
    )
    return _PrefixFilter(
        cells, hot_prefixes["hash"].to_numpy(), hot_prefixes["shards"].to_numpy()
    )


def _pack_stripes(
    keys: pa.Table, boundaries: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Pack entries into one row per stripe. Consecutive ``boundaries`` delimit each stripe's entries."""
    word_bytes, offsets = flatten(pc.binary_join_element_wise(words, b"", b" "))
    keys = keys.append_column("words", to_binary_array(word_bytes, offsets[boundaries]))
    return keys.append_column(
        "counts", to_binary_array(counts.tobytes(), boundaries * counts.itemsize)
    )


def _count_batch(words: _TokenizedBatch, size: int, guide: _PrefixFilter) -> pa.Table:
    """Compute one batch's stripes for prefixes of ``size`` words."""
    positions, hashes = words.phrases(size)
    is_candidate = guide.may_be_frequent(hashes)
    positions = positions[is_candidate]
    hashes = hashes[is_candidate]
    vocab_size = len(words.words)
    prefix_ids = words.lang_ids[positions]
    for i in range(size):
        prefix_ids, _ = _dictionary_encode(
            prefix_ids * vocab_size + words.ids[positions + i]
        )
    representatives = np.zeros(prefix_ids.max(initial=-1) + 1, np.int64)
    representatives[prefix_ids] = np.arange(len(positions))

    # An occurrence that cannot start a longer frequent phrase gets word id -1 and counts only toward the total.
    can_extend = (words.room[positions] > size) & (
        (np.diff(positions, append=-1) == 1) | (size == 0)
    )
    next_word_ids = np.where(
        can_extend, words.ids.take(positions + size, mode="clip"), -1
    )
    shard_counts = guide.shards(hashes[representatives])
    stripe_offsets = lengths_to_offsets(shard_counts)
    stripe_ids = stripe_offsets[prefix_ids] + can_extend * (
        words.word_hashes.view(np.int64)[next_word_ids] % shard_counts[prefix_ids]
    )
    entries, counts = np.unique(
        stripe_ids * (vocab_size + 1) + next_word_ids + 1, return_counts=True
    )
    entry_stripes, entry_words = np.divmod(entries, vocab_size + 1)

    boundaries = np.append(
        np.flatnonzero(mark_run_starts(entry_stripes)), len(entry_stripes)
    )
    unique_stripes = entry_stripes[boundaries[:-1]]
    stripe_prefixes = np.searchsorted(stripe_offsets, unique_stripes, "right") - 1
    starts = positions[representatives[stripe_prefixes]]
    sizes = np.full(len(unique_stripes), size)
    prefix_words = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes),
        words.words.take(words.ids[concat_ranges(starts, sizes)]),
    )
    keys = {
        "lang": words.langs.take(words.lang_ids[starts]),
        "prefix": pc.binary_join(prefix_words, b" "),
        "shard": unique_stripes - stripe_offsets[stripe_prefixes],
        "total": sum_segments(counts, boundaries),
    }
    valid_indices = np.flatnonzero(entry_words)
    return _pack_stripes(
        pa.table(keys),
        np.searchsorted(valid_indices, boundaries),
        words.words.take(entry_words[valid_indices] - 1),
        counts[valid_indices],
    )


def _count_partition(batches: Batches, size: int, guide: Broadcast) -> Batches:
    for batch in split_batches(batches, target_bytes=_BATCH_TEXT_BYTES):
        yield from _count_batch(_TokenizedBatch(batch), size, guide.value).to_batches()


def _merge_stripes(
    stripes: pa.Table,
) -> tuple[pa.Table, np.ndarray, pa.Array, np.ndarray]:
    """Sum the word counts of adjacent stripes with the same key, returning the arguments for ``_pack_stripes``."""
    is_group_start = group_heads(stripes, _STRIPE_KEY)
    totals = np.add.reduceat(
        stripes["total"].to_numpy(), np.flatnonzero(is_group_start)
    )
    packed_counts, offsets = flatten(stripes["counts"])
    counts = np.frombuffer(packed_counts, np.int64)
    word_ids, words = _dictionary_encode(
        pc.split_pattern(pa.array([flatten(stripes["words"])[0]]), b" ").values[:-1]
    )
    stripe_ids = np.repeat(
        np.cumsum(is_group_start) - 1, np.diff(offsets) // counts.itemsize
    )
    entries, inverse = np.unique(
        stripe_ids * len(words) + word_ids, return_inverse=True
    )
    sums = np.zeros(len(entries), np.int64)
    np.add.at(sums, inverse, counts)
    entry_stripes, entry_words = np.divmod(entries, max(len(words), 1))
    keys = (
        stripes.select(_STRIPE_KEY)
        .filter(is_group_start)
        .append_column("total", [totals])
    )
    return (
        keys,
        np.searchsorted(entry_stripes, np.arange(len(keys) + 1)),
        words.take(entry_words),
        sums,
    )


def merge_stripes(batches: Batches, min_count: int) -> Iterator[pa.RecordBatch]:
    """Merge packed stripes that are sorted by key, keeping entries with a count of at least ``min_count``.

    Only the last merged stripe of each batch is carried over, so any number of stripes can share a key.
    """

    def finalize_stripes(
        keys: pa.Table, boundaries: np.ndarray, words: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        frequent = np.flatnonzero(counts >= min_count)
        entries = pa.StructArray.from_arrays(
            [words.take(frequent), counts[frequent]], ["word", "count"]
        )
        return keys.drop_columns("shard").append_column(
            "next",
            pa.ListArray.from_arrays(np.searchsorted(frequent, boundaries), entries),
        )

    pending = []
    for batch in split_batches(batches, "words"):
        keys, boundaries, words, counts = _merge_stripes(
            pa.Table.from_batches([*pending, batch])
        )
        last_start = boundaries[-2]
        pending = (
            _pack_stripes(
                keys[-1:],
                boundaries[-2:] - last_start,
                words[last_start:],
                counts[last_start:],
            )
            .cast(batch.schema)
            .to_batches()
        )
        yield from finalize_stripes(keys, boundaries, words, counts)[:-1].to_batches()
    if pending:
        yield from finalize_stripes(
            *_merge_stripes(pa.Table.from_batches(pending))
        ).to_batches()


def explode_stripes(stripes_df: DataFrame) -> DataFrame:
    """Explode stripes into one row per entry, with ``lang``, ``phrase``, ``size`` in words, and ``count``."""
    return stripes_df.selectExpr("lang", "prefix", "size", "inline(next)").selectExpr(
        "lang",
        "if(size = 0, word, concat(prefix, binary(' '), word)) AS phrase",
        "size + 1 AS size",
        "count",
    )


def count_stripes(texts_df: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Compute and store stripes from binary ``lang`` and ``text`` columns, for phrases of up to ``max_words`` words.

    Each row has a ``lang``, a ``prefix`` of ``size`` words, its ``total`` occurrences and the ``next`` words that
    follow it at least ``min_count`` times. The result includes every prefix that occurs at least ``min_count``
    times, plus a few rarer ones. A hot prefix is split across several rows whose totals must be summed.
    """
    spark = texts_df.sparkSession
    state, (num_partitions, _) = IterationStateStore(
        spark, "stripes"
    ), estimate_partitions(texts_df, "text", _TASK_TEXT_BYTES)
    prefix_filter = _PrefixFilter(
        np.array([-1]), np.zeros(0, np.int64), np.zeros(0, np.int64), num_partitions
    )
    stripes_df = None
    for size in range(max_words):
        broadcast_filter = spark.sparkContext.broadcast(prefix_filter)
        partial_df = map_batches(
            texts_df,
            partial(_count_partition, size=size, guide=broadcast_filter),
            _PACKED_SCHEMA,
        )
        sorted_df = partial_df.repartition(
            num_partitions, *_STRIPE_KEY
        ).sortWithinPartitions("prefix", "lang", "shard")
        merged_df = map_batches(
            sorted_df, partial(merge_stripes, min_count=min_count), _MERGED_SCHEMA
        )
        level_df = state.store(merged_df, str(size)).withColumn("size", F.lit(size))
        broadcast_filter.unpersist()
        stripes_df = level_df if stripes_df is None else stripes_df.union(level_df)
        if size + 1 == max_words or not (
            prefix_filter := _build_prefix_filter(
                explode_stripes(level_df), size + 1, num_partitions
            )
        ):
            break
    return stripes_df
