"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed wherever the hash is a
local minimum within ``radius`` bytes on either side. A boundary depends only on the few dozen bytes
around it, so chunking is position-independent and an insertion affects only the chunks it touches.
The first occurrence of each digest is kept. Large corpora are pre-aggregated across neighbouring
blocks, so a passage that appears in every block does not cause partition skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import (
    generate_hash_constants,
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
from roomtide.llm.common.texts import Texts, to_fixed_binary_array

# The 16-bit hash shifts by one bit per byte, so its window is the last 16 bytes.
GEAR_TABLE = generate_hash_constants(256).astype(np.uint16)
_HASH_WINDOW_BYTES = 16
_MAX_CHUNK_RADII = 8

_CHUNK_DTYPE = np.dtype(
    [
        ("digest", "S16"),
        ("doc_id", "i8"),
        ("block", "i4"),
        ("start", "u4"),
        ("size", "u2"),
        ("copy", "?"),
    ]
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte using recursive doubling."""
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def _align_to_char_boundaries(texts: Texts, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (texts.bytes[positions] & 0xC0 == 0x80)
    return positions


def find_chunk_boundaries(texts: Texts, radius: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset of the last chunk.

    Chunks average ``2 * radius + 1`` bytes and never split a character or span two texts. A region
    with no local hash minimum, such as a run of one letter, is split every ``8 * radius`` bytes.
    """
    hashes = gear_hashes(texts.bytes)
    window_mins = sliding_min(hashes, radius)
    centres = hashes[radius:-radius]
    is_local_min = (centres < window_mins[: len(centres)]) & (
        centres <= window_mins[radius + 1 :]
    )
    candidates = np.flatnonzero(is_local_min) + radius
    text_idx = texts.owners(candidates)
    in_bounds = (
        candidates - radius - _HASH_WINDOW_BYTES >= texts.offsets[text_idx]
    ) & (candidates + radius < texts.offsets[text_idx + 1])
    boundaries = np.sort(
        np.concatenate(
            [_align_to_char_boundaries(texts, candidates[in_bounds]), texts.offsets]
        )
    )
    boundaries = boundaries[mark_run_starts(boundaries)]

    max_chunk_bytes = _MAX_CHUNK_RADII * radius
    n_splits = (np.diff(boundaries) - 1) // max_chunk_bytes
    forced_boundaries = np.repeat(
        boundaries[:-1], n_splits
    ) + max_chunk_bytes * concat_ranges(np.ones_like(n_splits), n_splits)
    return np.sort(
        np.concatenate(
            [boundaries, _align_to_char_boundaries(texts, forced_boundaries)]
        )
    )


def _flag_duplicate_digests(digests: np.ndarray) -> np.ndarray:
    """Return a mask of the digests that already appeared earlier in the array."""
    # Dictionary codes are assigned in order of first occurrence, so only a new digest raises the running maximum.
    return ~mark_run_starts(
        np.maximum.accumulate(
            to_fixed_binary_array(digests).dictionary_encode().indices.to_numpy()
        )
    )


def _route_chunks(
    chunks: np.ndarray, source_partition: int, leg: parcels.ShuffleStage
) -> pa.Table:
    """Partition chunks by digest, except known duplicates, which are partitioned by block number."""
    hashes = np.frombuffer(chunks["digest"].tobytes(), "<u8")[::2]
    return parcels.pack(
        np.where(
            chunks["copy"], chunks["block"], leg.address(source_partition, hashes)
        ),
        chunks,
    )


def _emit_chunks(block: Block, radius: int, leg: parcels.ShuffleStage) -> pa.Table:
    boundaries = find_chunk_boundaries(block.texts, radius)
    starts = boundaries[:-1]
    digests = b"".join(
        map(xxhash.xxh3_128_digest, block.texts.slices(starts, boundaries[1:]))
    )
    chunks = make_structured_array(
        _CHUNK_DTYPE,
        digest=np.frombuffer(digests, "S16"),
        doc_id=block.ids[block.texts.owners(starts)],
        block=block.number,
        start=starts,
        size=np.diff(boundaries),
    )
    chunks["copy"] = _flag_duplicate_digests(chunks["digest"])
    return _route_chunks(chunks, block.number, leg)


def _mark_duplicate_chunks(mail: pa.Table) -> np.ndarray:
    chunks = parcels.unpack_records(mail, _CHUNK_DTYPE)
    chunks = chunks[np.lexsort((chunks["start"], chunks["doc_id"]))]
    chunks["copy"] |= _flag_duplicate_digests(chunks["digest"])
    return chunks


def _forward_chunks(mail: pa.Table, leg: parcels.ShuffleStage) -> pa.Table:
    return _route_chunks(
        _mark_duplicate_chunks(mail), parcels.get_target_partition(mail), leg
    )


def _find_duplicate_spans(mail: pa.Table) -> pa.Table:
    chunks = _mark_duplicate_chunks(mail)
    duplicates = chunks[chunks["copy"]]
    return pack_span_messages(
        duplicates["block"],
        duplicates["start"],
        duplicates["start"] + duplicates["size"],
    )


def remove_repeated_chunks(
    docs: DataFrame,
    radius: int = 16,
    min_span: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = parcels.FAN_IN,
) -> DataFrame:
    """Remove runs of duplicate chunks, matched by 128-bit digest, that cover at least ``min_span`` bytes.

    Shorter runs are treated as common phrases and kept, as is about one chunk at each end of a duplicate
    passage. The first occurrence, ordered by document id and then offset, is also kept. Returns one row
    per input row in the schema of :meth:`TextBlocks.cut`, with all other columns nested in ``document``
    regardless of their names.

    Null text is treated as empty. Rows with the same id are ordered by text, so a duplicate row has its
    text removed in favour of the first copy. Rows with a null id pass through unchanged. Each task holds
    one block or one oversized text. ``block_bytes`` and ``fan_in`` affect partitioning, not results.
    """
    if not 4 <= radius <= 4096:
        raise ValueError("radius must be between 4 and 4096 bytes.")
    blocks = TextBlocks(docs, id_column, text_column, block_bytes)
    n_partitions = blocks.count
    first_stage, *remaining_stages = parcels.route(n_partitions, fan_in)
    chunks = blocks.visit(
        partial(_emit_chunks, radius=radius, leg=first_stage),
        parcels.schema(_CHUNK_DTYPE),
    )
    for stage in remaining_stages:
        chunks = parcels.apply_per_partition(
            chunks,
            n_partitions,
            partial(_forward_chunks, leg=stage),
            parcels.schema(_CHUNK_DTYPE),
        )
    return blocks.cut(
        parcels.apply_per_partition(
            chunks, n_partitions, _find_duplicate_spans, parcels.schema(SPAN_DTYPE)
        ),
        min_span,
    )
