"""Word vectors learned by random indexing (Kanerva et al. 2000), with per-document pooling.

Every word has a fixed, sparse *index vector* with a few +1 and -1 entries. Its *context vector* is the
sum of its neighbours' index vectors over the whole corpus, so words in similar contexts get similar vectors.
Words are hashed into a fixed number of buckets, which fixes the size of the table at 8 MB.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import generate_hash_constants, make_structured_array
from roomtide.llm.common.frames import Batches, map_batches
from roomtide.llm.common.texts import Texts, split_batches
from roomtide.session import partitions_for_cores

HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
NUM_FEATURES = 2 * EMBEDDING_DIM + 3
_NONZEROS = 4
# The minimum slice count ensures that an offset within a slice fits in 16 bits.
_MIN_SLICES, _MAX_SLICES = 32, 4096
_PARTIAL_SUM_DTYPE = np.dtype([("place", "u2"), ("value", "i4")])


def _classify_byte(byte: bytes) -> int:
    """Classify a byte so that alphanumerics, punctuation and newlines form separate words. Case is preserved."""
    if byte.isspace():
        return 3 if byte == b"\n" else 0
    return 1 if byte.isalnum() or not byte.isascii() else 2


_BYTE_CLASSES = bytes(_classify_byte(bytes([value])) for value in range(256))


def _hash_to_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = Texts(column).words(_BYTE_CLASSES)
    return (hashes & np.uint64(HASH_BUCKETS - 1)).view(np.int64), offsets


def _build_sparse_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero entries in each bucket's index vector, one per segment."""
    random_bits = generate_hash_constants(_NONZEROS * HASH_BUCKETS, seed=3).reshape(
        _NONZEROS, HASH_BUCKETS
    )
    segment_size = EMBEDDING_DIM // _NONZEROS
    positions = (random_bits % segment_size).astype(
        np.int32
    ) + segment_size * np.arange(_NONZEROS, dtype=np.int32)[:, None]
    return positions, np.where(random_bits >> 63, 1, -1).astype(np.int32)


def _compute_partial_context_sums(batches: Batches, slices: int) -> Batches:
    """Compute one task's partial context vectors. A left neighbour's index vector is added in reverse.

    The sums use a dimension-major layout, so each pass stays within a segment that fits in the CPU cache.
    Only nonzero sums are emitted, keyed by their slice of the table.
    """
    positions, signs = _build_sparse_index_vectors()
    dim_offsets = positions.astype(np.int64) * HASH_BUCKETS
    sums = np.zeros(EMBEDDING_DIM * HASH_BUCKETS, np.int32)
    for batch in split_batches(batches):
        buckets, offsets = _hash_to_buckets(batch["text"])
        has_previous = np.ones(len(buckets) + 1, bool)
        has_previous[offsets] = False
        left = buckets[has_previous[1:]]
        right = buckets[has_previous[:-1]]
        last_dim_indices = right + (EMBEDDING_DIM - 1) * HASH_BUCKETS
        for dim_offset, sign in zip(dim_offsets, signs):
            np.add.at(sums, dim_offset.take(right) + left, sign.take(right))
            np.add.at(sums, last_dim_indices - dim_offset.take(left), sign.take(left))
    nonzero_indices = np.flatnonzero(sums)
    slice_ids, slice_offsets = np.divmod(nonzero_indices, len(sums) // slices)
    yield from parcels.pack(
        slice_ids.astype(np.int16),
        make_structured_array(
            _PARTIAL_SUM_DTYPE, place=slice_offsets, value=sums[nonzero_indices]
        ),
    ).to_batches()


def _merge_partial_sums(batches: Batches, slices: int) -> Batches:
    """Aggregate partial sums by slice in a single streaming pass."""
    totals = defaultdict(
        lambda: np.zeros(EMBEDDING_DIM * HASH_BUCKETS // slices, np.int64)
    )
    for packed_row in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        partial_sums = parcels.unpack_records(packed_row, _PARTIAL_SUM_DTYPE)
        totals[packed_row["part"][0].as_py()][partial_sums["place"]] += partial_sums[
            "value"
        ]
    for slice_id, total in totals.items():
        yield pa.record_batch(
            {"part": [slice_id], "sums": [total.astype(np.float32).tobytes()]}
        )


def _l2_normalize(vectors: np.ndarray) -> None:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)[:, None]


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Learn a unit vector per bucket, weighting its context vector over ``texts`` and its index vector equally."""
    num_tasks = partitions_for_cores(texts.sparkSession)
    slices = min(max(1 << num_tasks.bit_length(), _MIN_SLICES), _MAX_SLICES)
    partial_sums = map_batches(
        texts.select("text"),
        partial(_compute_partial_context_sums, slices=slices),
        parcels.schema(_PARTIAL_SUM_DTYPE),
    )
    partitioned_sums = partial_sums.repartitionById(min(num_tasks, slices), "part")
    table = np.zeros((slices, EMBEDDING_DIM * HASH_BUCKETS // slices), np.float32)
    for slice_id, sums in map_batches(
        partitioned_sums,
        partial(_merge_partial_sums, slices=slices),
        "part long, sums binary",
    ).collect():
        table[slice_id] = np.frombuffer(sums, np.float32)
    vectors = np.ascontiguousarray(table.reshape(EMBEDDING_DIM, HASH_BUCKETS).T)
    has_context = vectors.any(axis=1, keepdims=True)
    _l2_normalize(vectors)
    # Subtract the mean: every word co-occurs with the most frequent words, so that component carries no signal.
    np.subtract(
        vectors,
        vectors.sum(axis=0, dtype=float) / max(has_context.sum(), 1),
        out=vectors,
        where=has_context,
    )
    _l2_normalize(vectors)
    positions, signs = _build_sparse_index_vectors()
    vectors[np.arange(HASH_BUCKETS), positions] += signs / np.sqrt(_NONZEROS)
    _l2_normalize(vectors)
    return vectors


def pool_word_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text. A text with no words gets all zeros.

    The features are the mean and standard deviation of the text's word vectors, the L2 norm of that mean,
    the mean cosine similarity of adjacent words, and the ratio of distinct words to total words.
    """
    buckets, offsets = _hash_to_buckets(column)
    features = np.zeros((len(column), NUM_FEATURES), np.float32)
    for row in np.flatnonzero(np.diff(offsets)):
        words = buckets[offsets[row] : offsets[row + 1]]
        unique_words, counts = np.unique(words, return_counts=True)
        word_vectors = vectors.take(unique_words, axis=0)
        weights = (counts / len(words)).astype(np.float32)
        mean, cosine_sum = weights @ word_vectors, 0.0
        for start in range(0, len(words), HASH_BUCKETS):
            chunk = vectors.take(words[start : start + HASH_BUCKETS + 1], axis=0)
            cosine_sum += np.vdot(chunk[1:], chunk[:-1])
        features[row, :EMBEDDING_DIM] = mean
        features[row, EMBEDDING_DIM:-3] = np.sqrt(
            (weights @ word_vectors**2 - mean**2).clip(min=0)
        )
        features[row, -3:] = (
            np.sqrt(mean @ mean),
            cosine_sum / len(words),
            len(unique_words) / len(words),
        )
    return features
