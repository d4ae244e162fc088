"""Encode text word by word, so that repeated words are encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from roomtide.llm.common.texts import Texts, to_binary_array, flatten

# Pre-tokenisation pattern for byte-level BPE: no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are serialised as a single binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_IS_WORD_START = np.array([value not in _WHITESPACE_LEAD_BYTES for value in range(256)])
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return a vocabulary's path on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Apply a byte-level encoder to each distinct word, caching results until the cache is full.

    Text is split before each space that is followed by non-whitespace. The byte-level BPE pattern always
    splits there and never looks across that boundary, so the ids match those from encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> pa.Array:
        """Return each text's packed token ids, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
        texts = Texts(column)
        is_boundary = np.zeros(texts.size + 1, bool)
        spaces = np.flatnonzero(texts.bytes[:-1] == ord(" "))
        is_boundary[spaces] = _IS_WORD_START[texts.bytes[spaces + 1]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(texts.raw, boundaries).dictionary_encode()
        encoded = pa.array(
            self._encode_distinct(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        ids, offsets = flatten(encoded.take(words.indices))
        return to_binary_array(ids, offsets[np.searchsorted(boundaries, texts.offsets)])

    def _encode_distinct(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            misses,
            self._encode_words([words[i].decode(errors="replace") for i in misses]),
        ):
            encoded[i] = ids
            if (
                len(cache) < _MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                cache[words[i]] = ids
        return encoded
