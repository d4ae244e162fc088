"""Compact serialization of sorted hashes and their counts for shuffling.

Hashes do not compress, but the deltas between sorted hashes are small, and most counts are 1. Keys are therefore
delta-encoded, deltas and counts are split into byte planes, and each plane is compressed as a separate block
with its own entropy coding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from roomtide.llm.common.arrays import make_structured_array, mark_run_starts


def _entry_dtype(key_dtype: np.dtype | str) -> np.dtype:
    return np.dtype([("gap", key_dtype), ("count", "u4")])


def pack_counts(
    partition_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray | int, column: str
) -> pa.Table:
    """Pack keys and counts into ``column``, one row per ``part``. The input must be sorted by partition and key."""
    starts = np.flatnonzero(mark_run_starts(partition_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    entries = make_structured_array(_entry_dtype(keys.dtype), gap=deltas, count=counts)
    byte_planes = np.ascontiguousarray(
        entries.view(np.uint8).reshape(-1, entries.itemsize).T
    )
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        stream = compressor.compressobj(int(end - start) * len(byte_planes))
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in byte_planes[:, start:end]
        ]
        payloads.append(b"".join(blocks) + stream.flush())
    return pa.table(
        {
            "part": pa.array(partition_ids[starts], pa.int32()),
            column: pa.array(payloads, pa.binary()),
        }
    )


def unpack_counts(
    column: pa.ChunkedArray, key_dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into keys and counts, concatenated in row order. Nulls are skipped."""
    entry_dtype = _entry_dtype(key_dtype)
    decompressor = zstandard.ZstdDecompressor()
    keys = [np.empty(0, key_dtype)]
    counts = [np.empty(0, entry_dtype["count"])]
    for payload in column.drop_null().to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            entry_dtype.itemsize, -1
        )
        entries = byte_planes.T.flatten().view(entry_dtype)
        keys.append(entries["gap"].cumsum(dtype=key_dtype))
        counts.append(entries["count"])
    return np.concatenate(keys), np.concatenate(counts)
