"""Tokenise documents and split long ones into chunks for sequence packing."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roomtide.llm.common.arrays import lengths_to_offsets, concat_ranges
from roomtide.llm.common.frames import select_id_and_text, map_batches, releasing_memory
from roomtide.llm.common.texts import to_binary_array, flatten, split_batches
from roomtide.llm.tokens.words import TOKEN_ID_DTYPE, SPLIT_PATTERN, WordEncoder

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Rank-based merging is quadratic in word length, and its split regex fails on long whitespace runs.
_MAX_RANK_ENCODING_LENGTH = 1000

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))


def derive_equivalent_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks, or None unless they are guaranteed to produce the same ids.

    The guarantee holds for plain byte-level BPE whose ids are in merge order and whose tokens all encode to themselves.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    special_tokens = {token["content"] for token in config["added_tokens"]}
    ids = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [ids["".join(pair).replace(" ", "")] for pair in model["merges"]]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if (
        len(ids) != 256 + len(merged_ids)
        or merged_ids != sorted(merged_ids)
        or any(len(tokenize(t)) != 1 for t in ids)
    ):
        return None
    return {
        token.translate(_CHAR_TO_BYTE).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }


def _make_column_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Callable[[pa.Array], pa.Array]:
    """Build a per-word tiktoken encoder (10x faster) from ``ranks``, or fall back to the Hugging Face tokenizer."""

    @cache
    def load_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_fallback(text: str) -> bytes:
        return _pack_ids(load_tokenizer().encode(text, add_special_tokens=False).ids)

    if ranks is None:
        return lambda column: pa.array(map(encode_fallback, column.to_pylist()))
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_word(word: str) -> bytes:
        return (
            _pack_ids(encoding.encode_ordinary(word))
            if len(word) <= _MAX_RANK_ENCODING_LENGTH
            else encode_fallback(word)
        )

    return WordEncoder(lambda words: list(map(encode_word, words))).encode


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_into_chunks(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    packed, offsets = flatten(encoded)
    ids = np.insert(
        np.frombuffer(packed, TOKEN_ID_DTYPE),
        offsets[1:] // TOKEN_ID_DTYPE.itemsize,
        end_id,
    )
    sizes = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
    counts = -(-sizes // capacity)
    doc_index = np.repeat(np.arange(len(sizes)), counts)
    chunk_index = concat_ranges(np.zeros_like(counts), counts)
    ends = sizes[doc_index] - (counts[doc_index] - 1 - chunk_index) * capacity
    lengths = ends.clip(max=capacity)
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": ends - lengths,
    }
    chunks = to_binary_array(
        ids.tobytes(), lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(columns | {"length": lengths, "ids": chunks})


@releasing_memory()
def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into the fewest chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, its ``start`` and ``length`` in the document, and its
    packed ``ids``. Only a document's first chunk can be shorter than ``capacity``. Null or empty text yields
    only the end id, and special token strings are encoded as ordinary text. Rows are processed independently,
    even with null or duplicate ids, and no other columns are read. A text, or an unbroken run within it, can
    be any length that fits in one task.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": (tokenizer_json, derive_equivalent_ranks(tokenizer_json))}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Store the encoder on the worker's copy of the broadcast so later tasks reuse its word cache.
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = _make_column_encoder(
                *broadcast.value["vocabulary"]
            )
        for batch in split_batches(batches):
            yield _split_into_chunks(
                batch["doc_id"],
                broadcast.value["encode"](batch["text"]),
                capacity,
                end_id,
            )

    return map_batches(
        select_id_and_text(docs, id_column, text_column),
        tokenize_and_chunk,
        _CHUNK_SCHEMA,
    )
