"""Exact deduplication using a tree merge of sorted digest runs.

Each of the ``fan_in ** n_rounds`` leaf partitions sorts its digests into a run. In each round, groups of
``fan_in`` neighbouring runs are range-partitioned into ``fan_in`` digest ranges, shuffled and merged.
Each digest is therefore aggregated along its own binomial tree, no task holds more than about one
leaf's worth of data, and a text with a billion duplicates takes only one entry per run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.common import parcels
from roomtide.llm.common.arrays import make_structured_array, mark_run_starts
from roomtide.llm.common.frames import (
    select_id_and_text,
    filter_kept_rows,
    bloom_prefilter,
    row_key,
)
from roomtide.llm.common.texts import to_fixed_binary_array, flatten
from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.session import materialize, partitions_for_cores

_ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("witness", "i8"), ("rank", "i8"), ("rows", "i8")]
)
_HASHES = ["unhex(sha2(text, 256)) AS digest", "xxhash64(text) AS witness"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest."""


def _normalize_text(fold_case: bool) -> Column:
    return F.translate("text", _UPPER, _UPPER.lower()) if fold_case else F.col("text")


def merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into one run with the minimum rank and total row count per digest.

    Entries with the same digest must also match on ``witness``, an independent hash of the text.
    Otherwise :class:`DigestCollisionError` is raised.
    """
    # numpy's stable string sort is a merge sort that takes advantage of presorted runs.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_group_start = mark_run_starts(entries["digest"])
    if (mark_run_starts(entries["witness"]) & ~is_group_start).any():
        raise DigestCollisionError("Texts with one digest have different witnesses.")
    merged = entries[is_group_start]
    starts = np.flatnonzero(is_group_start)
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    merged["rows"] = np.add.reduceat(entries["rows"], starts)
    return merged


def _route_to_parents(
    run: np.ndarray, part: int, level: int, leaves: int, fan_in: int
) -> pa.Table:
    """Range-partition a run by digest and route each range to its parent partition at the next level."""
    n_ranges = fan_in ** (level + 1)
    nodes_per_range = leaves // n_ranges
    range_ids = (
        np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64) * n_ranges
        >> 32
    )
    return parcels.pack(
        range_ids * nodes_per_range + part % (nodes_per_range * fan_in) // fan_in, run
    )


def _find_duplicate_digests(
    entries: DataFrame, min_leaves: float, fan_in: int
) -> DataFrame:
    """Return ``digest``, minimum ``rank`` and total ``rows`` for each digest that occurs more than once."""
    n_rounds = next(depth for depth in range(1, 32) if fan_in**depth >= min_leaves)
    leaves = fan_in**n_rounds
    schema = parcels.schema(_ENTRY_DTYPE)

    def sort_leaf(rows: pa.Table) -> pa.Table:
        digests = np.frombuffer(flatten(rows["digest"])[0], "S32")
        run = merge_sorted_runs(
            make_structured_array(
                _ENTRY_DTYPE,
                digest=digests,
                witness=rows["witness"],
                rank=rows["rank"],
                rows=1,
            )
        )
        return _route_to_parents(run, rows["part"][0].as_py(), 0, leaves, fan_in)

    def merge_level(messages: pa.Table, level: int) -> pa.Table:
        run = merge_sorted_runs(parcels.unpack_records(messages, _ENTRY_DTYPE))
        return _route_to_parents(
            run, messages["part"][0].as_py(), level, leaves, fan_in
        )

    def merge_root(messages: pa.Table) -> pa.Table:
        run = merge_sorted_runs(parcels.unpack_records(messages, _ENTRY_DTYPE))
        run = run[run["rows"] > 1]
        digests = to_fixed_binary_array(run["digest"]).cast(pa.binary())
        return pa.table({"digest": digests, "rank": run["rank"], "rows": run["rows"]})

    leaf_entries = entries.withColumn(
        "part", F.pmod(F.xxhash64("rank", "digest"), leaves).cast("int")
    )
    runs = parcels.apply_per_partition(leaf_entries, leaves, sort_leaf, schema)
    for level in range(1, n_rounds):
        runs = parcels.apply_per_partition(
            runs,
            leaves,
            lambda messages, level=level: merge_level(messages, level),
            schema,
        )
    return parcels.apply_per_partition(
        runs, leaves, merge_root, "digest binary, rank long, rows long"
    )


def _verify_duplicates(texts: DataFrame, groups: DataFrame, fold_case: bool) -> None:
    """Compare each duplicate byte for byte with the kept text, prefiltering to avoid shuffling other texts.

    Each group is salted into about ``sqrt(group_size)`` buckets, and the kept text is replicated to each.
    """
    duplicate_groups = (
        groups.filter("group_size > 1")
        .withColumn("shares", F.floor(F.sqrt("group_size")))
        .drop("doc_id")
    )
    candidates = bloom_prefilter(texts, groups.filter("group_size > 1"), "doc_id")
    members = shuffle_join(
        candidates.select(row_key(), _normalize_text(fold_case).alias("text")),
        duplicate_groups,
        ["row_key"],
    )
    duplicates = members.filter("NOT kept").selectExpr(
        "text_sha256", "pmod(xxhash64(row_key), shares) AS share", "text"
    )
    originals = members.filter("kept").selectExpr(
        "text_sha256", "explode(sequence(0, shares - 1)) AS share", "text AS original"
    )
    if (
        shuffle_join(duplicates, originals, ["text_sha256", "share"])
        .filter("text <> original")
        .count()
    ):
        raise DigestCollisionError("Texts with one digest differ.")


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 4,
    run_rows: int = 500_000,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts and ``keep`` the row with the 'smallest' or 'largest' id in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each
    input row; other columns are not read. ``fold_case`` lowercases ASCII letters first. The merge matches
    on 320 bits of hashes. ``compare_texts`` then verifies each group byte for byte, which shuffles the
    duplicate texts.

    Null text is treated as empty. Duplicate rows are all counted, but only one is kept. A row with a null
    id forms its own group with a null ``keep_id``, and is kept unless it duplicates another null-id row.
    Texts are never truncated, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    # The merge keeps the minimum rank. Bitwise NOT reverses the order, and applying it again restores the id.
    rank_transform = F.col if keep == "smallest" else F.bitwise_not
    texts = select_id_and_text(docs, id_column, text_column)
    normalized = texts.select(
        "doc_id", row_key(), _normalize_text(fold_case).alias("text")
    )
    fingerprints = materialize(normalized.selectExpr("doc_id", "row_key", *_HASHES))
    entries = fingerprints.filter("doc_id IS NOT NULL").select(
        "digest", "witness", rank_transform("doc_id").alias("rank")
    )
    duplicate_digests = _find_duplicate_digests(
        entries,
        max(partitions_for_cores(docs.sparkSession), fingerprints.count() / run_rows),
        fan_in,
    )

    has_duplicates = F.expr("doc_id IS NOT NULL AND rows IS NOT NULL")
    keep_id = F.when(has_duplicates, rank_transform("rank")).otherwise(F.col("doc_id"))
    is_first = (
        F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("row_key"))
        == 1
    )
    groups = materialize(
        salted_join(
            fingerprints, duplicate_digests, ["digest"], F.xxhash64("doc_id"), "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.when(has_duplicates, F.col("rows")).otherwise(1).alias("group_size"),
            (keep_id.eqNullSafe(F.col("doc_id")) & is_first).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )
    )
    if compare_texts:
        _verify_duplicates(texts, groups, fold_case)
    return groups


def drop_exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    groups = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_kept_rows(docs, groups, id_column, text_column)
