"""Near-duplicate detection using min-max hash LSH with exact Jaccard verification.

Candidate pairs are never materialized. Each LSH bucket selects its most connected document as the
*pivot*, and buckets with the same pivot form a *candidate group*. The group covers every candidate pair
in those buckets while storing each text once. A task clusters a group on its full shingle sets and
emits one edge per document.

A group too large for one task is hash-partitioned into *tiles*, with the pivot replicated to each. This
resolves a near-duplicate cluster of any size in linear time. Documents still not connected to the pivot
are compared across tile pairs, unless the number of shingles unique to them within the group rules out
a match. This pruning avoids comparing the many documents that only share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import mix64, lengths_to_offsets, make_structured_array
from roomtide.llm.common.components import connected_components
from roomtide.llm.common.frames import (
    select_id_and_text,
    join_skewed_aggregate,
    filter_kept_rows,
    map_batches,
    map_rows,
    estimate_partitions,
    bloom_prefilter,
    row_key,
)
from roomtide.llm.common.texts import split_batches
from roomtide.llm.dedup.shingles import (
    band_pairs_needed,
    cluster_similar_sets,
    compute_lsh_buckets,
    compute_shingle_sets,
)
from roomtide.operators.joins import shuffle_join
from roomtide.session import materialize, partitions_for_cores

_SHINGLE_DTYPE = np.dtype([("shingle", "u8"), ("member", "i8"), ("alone", "?")])
_UNIQUE_COUNT_DTYPE = np.dtype([("member", "i8"), ("private", "u4")])
_SHARD_TEXT_BYTES = 8 << 20
# Per-document overhead added to the shingle count when sizing tiles, which also bounds the rows per tile.
_ROW_WEIGHT = 200


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and sizing parameters for near-duplicate detection.

    ``miss_rate`` is the probability that two documents exactly at ``threshold`` share no bucket. It is
    much lower for more similar pairs. ``tile_shingles`` only controls how work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-7
    tile_shingles: int = 100_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and miss_rate must be between 0 and 1, and shingle_words positive."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that matches do not depend on floating-point rounding."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def tiles(self) -> Column:
        """Aggregate expression for the number of tiles a group of documents needs."""
        return F.ceil(
            F.sum(F.col("n_shingles") + _ROW_WEIGHT) / self.tile_shingles
        ).alias("tiles")


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute the shingle count, shingle set digest and LSH buckets for each row."""
    band_pairs = band_pairs_needed(
        settings.threshold, settings.band_rows, settings.miss_rate
    )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            buckets = compute_lsh_buckets(
                hashes, offsets, band_pairs, settings.band_rows
            )
            columns = {
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "set_digest": list(
                    map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                ),
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_offsets([2 * band_pairs] * len(batch)), buckets.ravel()
                ),
            }
            yield pa.record_batch(columns)

    key_type = texts.schema["row_key"].dataType.simpleString()
    return map_batches(
        texts,
        compute_batch_signatures,
        f"row_key {key_type}, n_shingles long, set_digest binary, buckets array<long>",
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``pivot``, ``row_key`` and ``n_shingles`` for each member of each candidate group."""
    entries = distinct_sets.select("row_key.id", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        join_skewed_aggregate(entries, shared_buckets, ["bucket"])
        .groupBy("id")
        .agg(F.sum("count").alias("reach"), F.collect_set("bucket").alias("buckets"))
    ).select("id", "reach", F.explode("buckets").alias("bucket"))
    pivots = candidates.groupBy("bucket").agg(
        F.expr("max(struct(reach, id)).id AS pivot")
    )
    memberships = (
        join_skewed_aggregate(candidates, pivots, ["bucket"])
        .select("pivot", "id")
        .distinct()
    )
    set_sizes = distinct_sets.select("row_key.id", "row_key", "n_shingles")
    return materialize(shuffle_join(memberships, set_sizes, ["id"]).drop("id"))


def _link_tiles(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Cluster documents within each ``pivot`` and ``tile``; ``with_pivot`` rows start in the same cluster.

    Returns each row with the ``root`` of its cluster in the tile. Text is retained only for ``open`` rows.
    """

    def cluster_partition(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for (pivot, _), group in groupby(sorted_rows, itemgetter("pivot", "tile")):
            rows = list(group)
            shingle_sets = compute_shingle_sets(
                pa.array([row["text"] for row in rows]), settings.shingle_words
            )
            labels = np.array(
                [pivot if row["with_pivot"] else row["doc_id"] for row in rows]
            )
            roots = cluster_similar_sets(*shingle_sets, labels, settings.ratio).tolist()
            for row, root in zip(rows, roots):
                text = row["text"] if row["open"] else None
                yield row | {"root": root, "with_pivot": root == roots[0], "text": text}

    tiles = (
        members.select(
            "pivot", "tile", "doc_id", "n_shingles", "with_pivot", "open", "text"
        )
        .repartition(partitions_for_cores(members.sparkSession), "pivot", "tile")
        .sortWithinPartitions("pivot", "tile", F.desc("with_pivot"))
    )
    schema = "pivot long, doc_id long, n_shingles long, root long, with_pivot boolean, text binary"
    return map_rows(tiles, cluster_partition, schema)


def _count_unique_shingles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Count the shingles unique to each ``member`` within its candidate group, omitting members with none."""
    n_partitions, _ = estimate_partitions(members, "text", _SHARD_TEXT_BYTES)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, target_bytes=_SHARD_TEXT_BYTES // 2):
            hashes, offsets = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            pivots, member_ids = (
                np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("pivot", "member")
            )
            keys, first_idx, counts = np.unique(
                hashes ^ mix64(pivots.view("u8")), True, return_counts=True
            )
            records = make_structured_array(
                _SHINGLE_DTYPE,
                shingle=keys,
                member=member_ids[first_idx],
                alone=counts == 1,
            )
            yield from parcels.pack(keys % n_partitions, records).to_batches()

    def compute_partial_counts(messages: pa.Table) -> pa.Table:
        records = parcels.unpack_records(messages, _SHINGLE_DTYPE)
        _, first_idx, counts = np.unique(records["shingle"], True, return_counts=True)
        singletons = records[first_idx[counts == 1]]
        member_ids, unique_counts = np.unique(
            singletons["member"][singletons["alone"]], return_counts=True
        )
        return parcels.pack(
            member_ids % n_partitions,
            make_structured_array(
                _UNIQUE_COUNT_DTYPE, member=member_ids, private=unique_counts
            ),
        )

    def sum_partial_counts(messages: pa.Table) -> pa.Table:
        partial_counts = parcels.unpack_records(messages, _UNIQUE_COUNT_DTYPE)
        member_ids, member_idx = np.unique(
            partial_counts["member"], return_inverse=True
        )
        return pa.table(
            {
                "member": member_ids,
                "private": np.bincount(member_idx, partial_counts["private"]).astype(
                    np.int64
                ),
            }
        )

    shingles = map_batches(
        members.select("pivot", "member", "text"),
        emit_shingles,
        parcels.schema(_SHINGLE_DTYPE),
    )
    partial_counts = parcels.apply_per_partition(
        shingles,
        n_partitions,
        compute_partial_counts,
        parcels.schema(_UNIQUE_COUNT_DTYPE),
    )
    return parcels.apply_per_partition(
        partial_counts, n_partitions, sum_partial_counts, "member long, private long"
    )


def _build_tile_pairs(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Replicate each member of a large candidate group to every tile pair where it could find a new match.

    Unique (``private``) shingles cannot be in any intersection, so two sets can match only if their
    ``slack`` values sum to at least zero. Members are split into four classes (``side``) by the sign of
    their slack and whether they are already connected to the pivot. Each class is tiled separately.
    """
    numerator = settings.ratio.numerator
    denominator = settings.ratio.denominator
    members = members.withColumn("member", F.xxhash64("pivot", "doc_id", "text"))
    candidates = materialize(
        shuffle_join(
            members, _count_unique_shingles(members, settings), ["member"], "left"
        )
        .fillna({"private": 0})
        .filter(f"{denominator} * (n_shingles - private) >= {numerator} * n_shingles")
        .withColumn(
            "slack",
            F.expr(
                f"{denominator - numerator} * n_shingles - {denominator + numerator} * private"
            ),
        )
        .withColumn("side", F.expr("2 * int(with_pivot) + int(slack >= 0)"))
    )
    side_stats = (
        candidates.groupBy("pivot", "side", "with_pivot")
        .agg(settings.tiles, F.max("slack").alias("slack"))
        .groupBy("pivot")
        .agg(F.expr("collect_list(struct(side, with_pivot, tiles, slack)) AS sides"))
    )
    own_tile_expr = (
        "4 * pmod(member, filter(sides, s -> s.side = side)[0].tiles) + side"
    )
    eligible_sides_expr = (
        "filter(sides, s -> NOT (s.with_pivot AND with_pivot) AND s.slack + slack >= 0)"
    )
    other_tiles_expr = f"flatten(transform({eligible_sides_expr}, s -> sequence(s.side, 4 * s.tiles - 1, 4)))"
    return (
        join_skewed_aggregate(candidates, side_stats, ["pivot"])
        .selectExpr(
            "*", f"{own_tile_expr} AS own", f"explode({other_tiles_expr}) AS other"
        )
        .selectExpr(
            "*",
            "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
            "false AS open",
        )
    )


def _find_verified_edges(
    texts: DataFrame, distinct_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges that connect, directly or transitively, every similar pair sharing an LSH bucket."""
    tiles_expr = "if(row_key.id = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(row_key), tiles)))"
    candidates = _build_candidate_groups(distinct_sets, settings)
    with_tile_counts = join_skewed_aggregate(
        candidates, candidates.groupBy("pivot").agg(settings.tiles), ["pivot"]
    )
    members = (
        shuffle_join(
            with_tile_counts,
            bloom_prefilter(texts, candidates, "row_key.id"),
            ["row_key"],
        )
        .selectExpr(
            "*",
            "row_key.id AS doc_id",
            "row_key.id = pivot AS with_pivot",
            f"explode({tiles_expr}) AS tile",
        )
        .withColumn("open", F.expr("tiles > 1 AND (tile = 0 OR NOT with_pivot)"))
    )
    clustered = materialize(_link_tiles(members, settings))
    edges = clustered.select("doc_id", "root")
    large_groups = clustered.filter("text IS NOT NULL")
    unmatched = large_groups.filter("NOT with_pivot")
    if unmatched.isEmpty():
        return edges
    unresolved_groups = materialize(
        join_skewed_aggregate(
            large_groups, unmatched.select("pivot").distinct(), ["pivot"]
        )
    )
    return edges.union(
        _link_tiles(_build_tile_pairs(unresolved_groups, settings), settings).select(
            "doc_id", "root"
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets meet the Jaccard similarity threshold, directly or transitively.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster), ``kept``
    (whether the row has that id) and ``row_key`` for each input row; other columns are not read. Words are
    split on ASCII whitespace. Every edge is verified against the full sets of 64-bit shingle hashes.

    A text that is null or has no words has an empty set and matches nothing. Rows with the same id are
    treated as one document, which can match through any of its texts. Rows with a null id are excluded
    from matching: they are kept and have no component. Identical sets are deduplicated before the search.
    Texts are never truncated, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_column, text_column).select(
        row_key(), F.col("text").cast("binary")
    )
    signatures = materialize(_compute_signatures(texts, settings))
    searchable = signatures.filter("n_shingles > 0 AND row_key.id IS NOT NULL")
    distinct_sets = materialize(
        searchable.groupBy("set_digest")
        .agg(F.expr("min(struct(row_key, n_shingles, buckets)) AS first"))
        .select("set_digest", "first.*")
    )
    identical_set_edges = shuffle_join(
        searchable.selectExpr("set_digest", "row_key.id AS doc_id"),
        distinct_sets.selectExpr("set_digest", "row_key.id AS root"),
        ["set_digest"],
    ).drop("set_digest")
    components = connected_components(
        identical_set_edges.union(_find_verified_edges(texts, distinct_sets, settings))
    )
    nodes = signatures.selectExpr("row_key.id AS node", "n_shingles", "row_key")
    return shuffle_join(nodes, components, ["node"], "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
        "row_key",
    )


def drop_near_copies(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all columns; duplicate rows appear once."""
    groups = find_near_duplicates(docs, settings, id_column, text_column)
    return filter_kept_rows(docs, groups, id_column, text_column)
