"""Store a batch of texts in one byte buffer for vectorized tokenization and hashing with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roomtide.llm.common.arrays import GOLDEN_GAMMA, mix64, mark_run_starts

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column, treating nulls as empty."""
    array = column.cast(pa.large_binary()).fill_null(b"")
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_fixed_binary_array(values: np.ndarray) -> pa.Array:
    """Convert fixed-width byte strings to Arrow, which sorts and compares them faster than numpy."""
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(values.itemsize), len(values), [None, data])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in ``column``, plus at most one long row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            mark_run_starts(np.cumsum(lengths, dtype=np.int64) // target_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``.

    Nulls are treated as empty strings. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        raw, self.offsets = flatten(column)
        self.size = len(raw)
        self.raw = (raw.lower() if lower else raw) + bytes(8)
        self.bytes = np.frombuffer(self.raw, np.uint8, self.size)
        # Overlapping view that reads the eight bytes at each position as a little-endian uint64.
        self.eights = np.ndarray(self.size + 1, "<u8", self.raw, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the bytes of each span."""
        raw = self.raw
        return (
            raw[start:end] for start, end in zip(starts.copy().data, ends.copy().data)
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each span."""
        lengths = ends - starts
        prefixes = self.eights[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        hashes = mix64(prefixes ^ lengths.astype(np.uint64) * GOLDEN_GAMMA)
        active = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ self.eights[starts[active] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            active = active[remaining > 8]
        long_spans = np.flatnonzero(lengths > _LONG_SPAN)
        hashes[long_spans] = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                self.slices(starts[long_spans], ends[long_spans]),
            ),
            "u8",
        )
        return hashes

    def words(
        self, byte_classes: bytes = _IS_WORD_BYTE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return the word hashes and each text's offset into them.

        A word is a run of bytes in the same nonzero class. By default, texts are split on ASCII whitespace.
        """
        classes = np.frombuffer(
            self.raw.translate(byte_classes), np.uint8, self.size + 1
        )
        boundaries = mark_run_starts(classes)
        boundaries[self.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        word_indices = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_indices]
        return self.hash_spans(starts, boundaries[word_indices + 1]), np.searchsorted(
            starts, self.offsets
        )
