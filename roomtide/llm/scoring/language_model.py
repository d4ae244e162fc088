"""An n-gram language model backed by log-frequency Bloom filters.

All n-grams in the training texts are counted, without pruning, and range-partitioned by hash into *shards*.
Each shard holds a Bloom filter and the exact unigram counts used for the add-one baseline. If the model's
measured size is small enough, it is broadcast and scoring needs no shuffle. A larger model stays distributed,
and text blocks look up their distinct n-grams through a shuffle. Both strategies produce identical scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    make_structured_array,
    mark_run_starts,
    sum_segments,
)
from roomtide.llm.common.blocks import Block, TextBlocks
from roomtide.llm.common.frames import (
    select_id_and_text,
    map_batches,
    estimate_partitions,
)
from roomtide.llm.common.texts import Texts, split_batches
from roomtide.llm.scoring.bloom import build_filter, expected_counts, probe_levels
from roomtide.llm.scoring.tallies import pack_counts, unpack_counts
from roomtide.session import materialize_and_drop_shuffles, release_scratch

# Broadcast threshold for the Bloom filter; the exact word counts are limited to half this size.
MAX_BROADCAST_BYTES = 256 << 20
ORDER = 3
SMOOTHING = 30.0

_END_TOKEN_HASH = GOLDEN_GAMMA
_COUNT_BATCH_BYTES = 8 << 20
_FETCH_BYTES = 6 << 20
# Word counts are stored in one byte; the overflow for the few more frequent words is stored separately.
_MAX_UINT8_COUNT = 255
_EXCESS_DTYPE = np.dtype([("word", "u8"), ("excess", "i8")])
_LEVEL_DTYPE = np.dtype([("level", "u1")])
_EXACT_COUNT_DTYPE = np.dtype([("exact", "i8")])
_COUNTS_SCHEMA = "part int, words binary, grams binary"
_SHARD_SCHEMA = (
    "part int, cells binary, words binary, counts binary, excess binary, tokens long"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _NGrams:
    """N-gram hashes for a text column: ``keys[n]`` hashes the ``n + 1`` tokens ending at each position.

    Each text ends with an end token and is treated as following one, so each array in ``keys`` starts
    with an extra entry for that leading token.
    """

    def __init__(self, column: pa.Array, order: int):
        words, word_offsets = Texts(column, lower=True).words()
        self.sizes = np.diff(word_offsets) + 1
        self.keys = [np.insert(words, word_offsets, _END_TOKEN_HASH)]
        for _ in range(1, order):
            self.keys.append(
                mix64(np.roll(self.keys[-1], 1) * GOLDEN_GAMMA + self.keys[0])
            )
        # Number of context tokens available to each token within its own text.
        self.context = concat_ranges(np.ones_like(self.sizes), self.sizes)

    def longer_grams(self) -> np.ndarray:
        """Return the keys of all n-grams with at least two tokens."""
        keys = (
            keys[1:][self.context >= context_length]
            for context_length, keys in enumerate(self.keys)
            if context_length
        )
        return np.concatenate([np.empty(0, np.uint64), *keys])


def _get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each key to a shard by its high 32 bits; the low 32 bits are its fingerprint within the shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _to_shard_fingerprints(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's shard id and fingerprint into one integer. The filters identify keys by these alone."""
    return _get_shard_ids(keys, num_shards) << 32 | keys.astype(np.uint32)


def _pack_counts(
    words: np.ndarray,
    word_counts: np.ndarray | int,
    ngrams: np.ndarray,
    ngram_counts: np.ndarray | int,
    num_shards: int,
) -> pa.Table:
    """Serialize sorted word keys and n-gram shard fingerprints with their counts, grouped by shard."""
    packed_tables = (
        pack_counts(_get_shard_ids(words, num_shards), words, word_counts, "words"),
        pack_counts(ngrams >> 32, ngrams.astype(np.uint32), ngram_counts, "grams"),
    )
    return pa.concat_tables(packed_tables, promote_options="default")


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(group_ids, counts).astype(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, target_bytes=_COUNT_BATCH_BYTES):
        chunks = [
            _NGrams(sub_batch["text"], order) for sub_batch in split_batches([batch])
        ]
        words, word_counts = np.unique(
            np.concatenate([chunk.keys[0][1:] for chunk in chunks]), return_counts=True
        )
        keys = np.concatenate([chunk.longer_grams() for chunk in chunks])
        ngrams, ngram_counts = np.unique(
            _to_shard_fingerprints(keys, num_shards), return_counts=True
        )
        yield from _pack_counts(
            words, word_counts, ngrams, ngram_counts, num_shards
        ).to_batches()


def _build_shard(mail: pa.Table) -> pa.Table:
    words, counts = _sum_by_key(*unpack_counts(mail["words"], "u8"))
    ngrams, ngram_counts = unpack_counts(mail["grams"], "u4")
    fingerprints = np.concatenate([words.astype(np.uint32), ngrams])
    cells = build_filter(
        *_sum_by_key(fingerprints, np.concatenate([counts, ngram_counts]))
    )
    excess = make_structured_array(
        _EXCESS_DTYPE, word=words, excess=counts - _MAX_UINT8_COUNT
    )[counts > _MAX_UINT8_COUNT]
    arrays = {
        "cells": cells,
        "words": words,
        "counts": counts.clip(max=_MAX_UINT8_COUNT).astype("u1"),
        "excess": excess,
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"part": mail["part"][:1], **packed, "tokens": [int(counts.sum())]})


def _load_shards(rows: Iterable, num_shards: int) -> dict[str, np.ndarray]:
    """Load shard rows, already sorted by ``part``, into flat arrays. Missing shards share one empty cell."""
    cells = bytearray(8)
    words = bytearray()
    counts = bytearray()
    excess = bytearray()
    starts = np.zeros(num_shards, np.int64)
    sizes = np.ones(num_shards, np.int64)
    for row in rows:
        starts[row["part"]], sizes[row["part"]] = (
            len(cells) // 8,
            len(row["cells"]) // 8,
        )
        cells += row["cells"]
        words += row["words"]
        counts += row["counts"]
        excess += row["excess"]
    return {
        "cells": np.frombuffer(cells, "u8"),
        "words": np.frombuffer(words, "u8"),
        "counts": np.frombuffer(counts, "u1"),
        "excess": np.frombuffer(excess, _EXCESS_DTYPE),
        "starts": starts,
        "sizes": sizes,
    }


def _pieces(rows: Iterable) -> Iterator[list]:
    """Group shard rows into chunks of a few megabytes, each sorted by ``part``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += len(row["cells"]) + len(row["words"])
        if chunk_bytes >= _FETCH_BYTES:
            yield sorted(chunk, key=itemgetter("part"))
            chunk, chunk_bytes = [], 0
    if chunk:
        yield sorted(chunk, key=itemgetter("part"))


def _probe_shards(
    shard_arrays: dict[str, np.ndarray], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter level and, if it is a word, its exact count."""
    shard_ids = _get_shard_ids(keys, len(shard_arrays["starts"]))
    levels = probe_levels(
        shard_arrays["cells"],
        keys.astype(np.uint32),
        shard_arrays["starts"][shard_ids],
        shard_arrays["sizes"][shard_ids],
    )
    excess = lookup_sorted(
        shard_arrays["excess"]["word"], shard_arrays["excess"]["excess"], keys
    )
    return (
        levels,
        lookup_sorted(shard_arrays["words"], shard_arrays["counts"], keys) + excess,
    )


def _serve_lookups(mail: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the n-gram levels and word counts requested by each block, in request order."""
    shard_arrays = _load_shards((row | {"part": 0} for row in shard.to_pylist()), 1)
    ngrams, ngram_block_ids = unpack_counts(mail["grams"], "u4")
    words, word_block_ids = unpack_counts(mail["words"], "u8")
    levels = parcels.pack(
        ngram_block_ids,
        make_structured_array(
            _LEVEL_DTYPE, level=_probe_shards(shard_arrays, ngrams.astype(np.uint64))[0]
        ),
    )
    exact_counts = parcels.pack(
        word_block_ids,
        make_structured_array(
            _EXACT_COUNT_DTYPE, exact=_probe_shards(shard_arrays, words)[1]
        ),
    )
    responses = pa.concat_tables([levels, exact_counts], promote_options="default")
    return responses.append_column(
        "shard", mail["part"].take(np.zeros(len(responses), np.int64))
    )


@dataclass(frozen=True)
class _Scorer:
    """Converts counts to log probabilities; ``mass`` is the denominator of the add-one estimate."""

    order: int
    mass: int
    smoothing: float

    def score(
        self, batches: Iterable[pa.RecordBatch], lookup: Lookup
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams = _NGrams(batch["text"], self.order)
            keys, key_indices = np.unique(np.stack(ngrams.keys), return_inverse=True)
            levels, exact_counts = lookup(keys)
            exact_counts = exact_counts[key_indices[0, 1:]]
            offsets = lengths_to_offsets(ngrams.sizes)
            probabilities = self._probabilities(
                expected_counts(levels)[key_indices], ngrams.context
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ngrams.sizes,
                "n_known": sum_segments(exact_counts > 0, offsets),
                "base_score": sum_segments(
                    np.log10((exact_counts + 1) / self.mass), offsets
                ),
                "score": sum_segments(np.log10(probabilities), offsets),
            }
            yield pa.record_batch(columns)

    def _probabilities(
        self, counts: np.ndarray, context_lengths: np.ndarray
    ) -> np.ndarray:
        probabilities = ((counts[0, 1:] + 1) / self.mass).clip(max=1)
        for length in range(1, self.order):
            history_counts = counts[length - 1, :-1]
            # An n-gram cannot be more frequent than its subsequences; this cap removes most false positives.
            ngram_counts = counts[length, 1:] = np.minimum(
                counts[length, 1:], np.minimum(history_counts, counts[length - 1, 1:])
            )
            prior_weight = self.smoothing * np.sqrt(history_counts + 1)
            smoothed = (ngram_counts + prior_weight * probabilities) / (
                history_counts + prior_weight
            )
            probabilities = np.where(context_lengths >= length, smoothed, probabilities)
        return probabilities


@dataclass(frozen=True)
class LanguageModel:
    """A model's materialized shards, with its number of training ``tokens`` and distinct ``words``."""

    table: DataFrame
    shards: int
    order: int
    tokens: int
    words: int
    filter_bytes: int
    word_bytes: int

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        smoothing: float = SMOOTHING,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for every input row.

        ``base_score`` uses exact word counts with add-one smoothing. ``score`` reads every count from the
        Bloom filter and interpolates: ``P(w | h) = (c(h, w) + s * P(w | shorter h)) / (c(h) + s)``, where the
        weight ``s = smoothing * sqrt(c(h) + 1)`` grows like the history's number of distinct continuations.

        A null or empty text is scored as just the end token. Rows with a null or duplicate id are scored
        normally, long texts are never truncated, and no other column is read.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        scorer = _Scorer(self.order, self.tokens + self.words + 1, smoothing)
        if max(self.filter_bytes, 2 * self.word_bytes) > max_broadcast_bytes:
            return self._score_by_shuffle(texts, scorer)
        lookup = self._broadcast()
        return map_batches(
            texts, lambda batches: scorer.score(batches, lookup), _SCORES_SCHEMA
        )

    def _broadcast(self) -> Lookup:
        """Broadcast the model and return a lookup function for sorted keys.

        The model is broadcast in chunks, so only the workers hold all of it in memory.
        """
        sc = self.table.sparkSession.sparkContext
        num_shards = self.shards
        chunks = [
            (
                [row["part"] for row in rows],
                sc.broadcast(_load_shards(rows, num_shards)),
            )
            for rows in _pieces(self.table.toLocalIterator())
        ]

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            levels, exact_counts = np.zeros((2, len(keys)), np.int64)
            shard_offsets = np.searchsorted(
                _get_shard_ids(keys, num_shards), np.arange(num_shards + 1)
            )
            for shard_ids, broadcast_arrays in chunks:
                indices = concat_ranges(
                    shard_offsets[shard_ids], np.diff(shard_offsets)[shard_ids]
                )
                levels[indices], exact_counts[indices] = _probe_shards(
                    broadcast_arrays.value, keys[indices]
                )
            return levels, exact_counts

        return lookup

    def _score_by_shuffle(self, texts: DataFrame, scorer: _Scorer) -> DataFrame:
        """Score texts by shuffling lookup requests to the model's shards.

        Requests reuse the packed count format, with the requesting block's number in the count field.
        Responses preserve request order, so they omit the keys.
        """
        blocks = TextBlocks(texts, "doc_id", "text")
        num_shards = self.shards

        def get_lookup_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
            keys = _NGrams(block.rows["text"], scorer.order).keys
            words = np.sort(keys[0])
            fingerprints = np.sort(
                _to_shard_fingerprints(np.concatenate(keys), num_shards)
            )
            return (
                words[mark_run_starts(words)],
                fingerprints[mark_run_starts(fingerprints)],
            )

        def build_requests(block: Block) -> pa.Table:
            words, fingerprints = get_lookup_keys(block)
            return _pack_counts(
                words, block.number, fingerprints, block.number, num_shards
            )

        def score_block(block: Block, mail: pa.Table) -> pa.Table:
            (words, fingerprints), sorted_responses = get_lookup_keys(
                block
            ), mail.sort_by("shard")
            levels = parcels.unpack_records(sorted_responses, _LEVEL_DTYPE)["level"]
            exact_counts = parcels.unpack_records(sorted_responses, _EXACT_COUNT_DTYPE)[
                "exact"
            ]

            def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                return lookup_sorted(
                    fingerprints, levels, _to_shard_fingerprints(keys, num_shards)
                ), lookup_sorted(words, exact_counts, keys)

            return pa.Table.from_batches(scorer.score(block.rows.to_batches(), lookup))

        cogrouped = parcels.group_by_partition(
            blocks.visit(build_requests, _COUNTS_SCHEMA), num_shards
        ).cogroup(parcels.group_by_partition(self.table, num_shards))
        responses = cogrouped.applyInArrow(
            _serve_lookups,
            f"{parcels.schema(_LEVEL_DTYPE, _EXACT_COUNT_DTYPE)}, shard int",
        )
        return blocks.visit_with(responses, score_block, _SCORES_SCHEMA)


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    text_column: str = "text",
    shard_text_bytes: int = 8 << 20,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in all texts and store the counts in Bloom filters.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end token. Tokens are identified
    by a 64-bit hash. Every row is counted, including duplicates, and a null text is treated as empty. Tasks
    pre-aggregate their counts, so a frequent word is shuffled only once per few megabytes. An empty table
    produces an empty model that scores every text as 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    texts = docs.select(F.col(text_column).alias("text"))
    num_shards, _ = estimate_partitions(
        texts, "text", shard_text_bytes // max(1, order - 1)
    )
    counts = map_batches(
        texts, lambda batches: _count_ngrams(batches, order, num_shards), _COUNTS_SCHEMA
    )
    # Drop the shuffle files: they are larger than the model and would still be on disk when it is broadcast.
    table = materialize_and_drop_shuffles(
        parcels.apply_per_partition(counts, num_shards, _build_shard, _SHARD_SCHEMA)
    )
    release_scratch(docs.sparkSession)
    word_bytes_expr = "sum(length(words) + length(counts) + length(excess))"
    size_exprs = (
        "sum(tokens)",
        "sum(length(counts))",
        "sum(length(cells))",
        word_bytes_expr,
    )
    return LanguageModel(
        table,
        num_shards,
        order,
        *(size or 0 for size in table.selectExpr(*size_exprs).first()),
    )


def select_smoothing(
    docs: DataFrame,
    candidates: Sequence[float] = (3, 10, 30, 100, 300),
    order: int = ORDER,
    text_column: str = "text",
) -> float:
    """Return the candidate with the highest held-out likelihood on a 90/10 train/validation split.

    Texts are split by hash, so duplicates stay in the same split. Ties, as on empty input, go to the first
    candidate.
    """
    texts = docs.select(
        F.xxhash64(text_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    model = fit_language_model(texts.filter("doc_id % 10 <> 0"), order)

    def compute_log_likelihood(smoothing: float) -> float:
        return (
            model.score(texts.filter("doc_id % 10 = 0"), smoothing=smoothing)
            .agg(F.sum("score"))
            .first()[0]
            or 0
        )

    return max(candidates, key=compute_log_likelihood)
