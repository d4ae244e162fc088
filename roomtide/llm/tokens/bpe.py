"""Byte-level BPE encoding and decoding for text and token id columns. Neither requires a shuffle."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomtide.llm.common.frames import Batches, select_id_and_text, map_batches
from roomtide.llm.common.texts import to_binary_array, flatten, split_batches
from roomtide.llm.tokens.splitting import split_pattern
from roomtide.llm.tokens.transducer import Transducer
from roomtide.llm.tokens.utf8 import IncrementalUtf8Decoder
from roomtide.llm.tokens.words import TOKEN_ID_DTYPE, WordEncoder

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_BATCH_BYTES = 4 << 20
_DECODE_CHUNK_TOKENS = 512


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte.")
    return ranks


def _make_word_encoder(
    ranks: dict[bytes, int], ascii_pattern: re.Pattern, unicode_pattern: re.Pattern
) -> WordEncoder:
    transducer = Transducer(ranks)

    def encode_words(words: list[str]) -> list[bytes]:
        matches = [
            tuple((ascii_pattern if word.isascii() else unicode_pattern).findall(word))
            for word in words
        ]
        pretokens_by_word = pa.array(matches, pa.list_(pa.binary()))
        pretokens = pretokens_by_word.values.dictionary_encode()
        encoded = pa.array(
            transducer.encode_all(pretokens.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        ids, offsets = flatten(encoded.take(pretokens.indices))
        return (
            to_binary_array(ids, offsets[pretokens_by_word.offsets.to_numpy()])
            .to_numpy(False)
            .tolist()
        )

    return WordEncoder(encode_words)


def _make_batch_encoder(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[Batches], Batches]:
    broadcast_state = spark.sparkContext.broadcast(
        {"ranks": ranks, "patterns": (split_pattern(0x7F), split_pattern())}
    )

    def encode(batches: Batches) -> Batches:
        # Cache the encoder on the worker's copy of the broadcast so later tasks reuse its transducer states.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _make_word_encoder(
                broadcast_state.value["ranks"], *broadcast_state.value["patterns"]
            )
        for batch in split_batches(batches, target_bytes=_BATCH_BYTES):
            ids = broadcast_state.value["encoder"].encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode


def _decode_column(column: pa.Array, vocab: pa.Array) -> Iterator[str]:
    packed_ids, offsets = flatten(column)
    token_bytes, token_offsets = flatten(
        vocab.take(np.frombuffer(packed_ids, TOKEN_ID_DTYPE).clip(max=len(vocab) - 1))
    )
    decoder = IncrementalUtf8Decoder()
    for token_start, token_end in zip(
        offsets[:-1] // TOKEN_ID_DTYPE.itemsize, offsets[1:] // TOKEN_ID_DTYPE.itemsize
    ):
        chunk_offsets = [
            *token_offsets[token_start:token_end:_DECODE_CHUNK_TOKENS].tolist(),
            token_offsets[token_end],
        ]
        yield "".join(
            [
                decoder.feed(token_bytes[start:end])
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ]
        ) + decoder.finish()


def _make_batch_decoder(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[Batches], Batches]:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    vocab = [
        tokens_by_rank.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
        for rank in range(max(tokens_by_rank) + 2)
    ]
    broadcast_vocab = spark.sparkContext.broadcast(pa.array(vocab, pa.large_binary()))

    def decode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            yield batch.append_column(
                "text",
                pa.array(
                    _decode_column(batch["ids"], broadcast_vocab.value), pa.string()
                ),
            )

    return decode


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every input row, returning ``doc_id`` and ``ids`` (packed little-endian uint32 values).

    There are no special tokens: their strings are encoded as ordinary text. A null or empty text produces no
    ids. Runtime is linear in the text length, even for a megabyte without a space. Null and duplicate document
    ids pass through, and no other column is read.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return map_batches(
        texts, _make_batch_encoder(docs.sparkSession, ranks), _ENCODED_SCHEMA
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every input row.

    Null ``ids`` decode to an empty string. Unknown token ids and invalid UTF-8 decode to U+FFFD.
    """
    return map_batches(
        encoded.select("doc_id", "ids"),
        _make_batch_decoder(encoded.sparkSession, ranks),
        _DECODED_SCHEMA,
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`encode_texts` and then :func:`decode_ids`, using one Python worker per task instead of two."""
    encode = _make_batch_encoder(docs.sparkSession, ranks)
    decode = _make_batch_decoder(docs.sparkSession, ranks)
    return map_batches(
        select_id_and_text(docs, id_column, text_column),
        lambda batches: decode(encode(batches)),
        _DECODED_SCHEMA,
    )
