"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import queries, sql
from roomtide.llm.common import frames
from roomtide.llm.common.components import connected_components
from roomtide.llm.dedup import exact
from roomtide.llm.dedup.exact import (
    DigestCollisionError,
    drop_exact_copies,
    find_exact_duplicates,
    merge_sorted_runs,
)
from roomtide.llm.dedup.near import (
    NearDuplicateSettings,
    drop_near_copies,
    find_near_duplicates,
)
from roomtide.llm.dedup.shingles import compute_lsh_buckets, compute_shingle_sets
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    sort_rows,
    mutate,
    random_text,
    collect_sorted_tuples,
    split_words,
)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def reference_near_duplicates(rows, width, threshold):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in rows
    ]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]
    roots = reference_connected_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_exact_duplicate_groups_match_reference(spark, keep, pick, fan_in):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *["hot"] * 200,
        *["x" * 2_000_000] * 2,
    ]
    rows = list(enumerate(texts + [f"Text {n % 150}" for n in range(400)], -100))
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(
            hashlib.sha256(ascii_lower(text).encode()).hexdigest(), []
        ).append(doc_id)
    expected = [
        (i, pick(ids), len(ids), i == pick(ids), digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), keep, fan_in=fan_in
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_deduplicates_repeated_rows_and_excludes_null_ids_from_groups(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "A"), (None, "a"), (None, "a")],
    )
    deduplicated_df = drop_exact_copies(docs_df, fold_case=False)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, "A"),
        (None, "a"),
    ]


def test_merge_sorted_runs_raises_on_digest_collision():
    entry_dtype = [("digest", "S32"), ("witness", "i8"), ("rank", "i8"), ("rows", "i8")]
    runs = np.array([(b"a", 1, 5, 2), (b"b", 2, 9, 1), (b"a", 1, 3, 1)], entry_dtype)
    assert merge_sorted_runs(runs).tolist() == [(b"a", 1, 3, 3), (b"b", 2, 9, 1)]
    runs["witness"][2] = 7
    with pytest.raises(DigestCollisionError):
        merge_sorted_runs(runs)


def test_detects_single_text_mismatch_in_large_group_when_all_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(
        exact, "_HASHES", ["unhex(sha2(left(text, 3), 256)) AS digest", "0L AS witness"]
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(
            make_documents_df(
                spark, list(enumerate(["hot"] * 70 + ["hotter"] + ["hot"] * 70))
            )
        )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    candidate_ids = {
        row.id
        for row in frames.bloom_prefilter(df, df.filter("id % 10 = 0"), "id").collect()
    }
    assert (
        candidate_ids >= set(range(-50_000, 50_000, 10)) and len(candidate_ids) < 10_100
    )


def test_connected_components_handles_long_paths_and_large_stars(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (-1, -2),
        (-1, -2),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(result_df, "node", "root") == sort_rows(
        item for item in roots.items() if item[0] != item[1]
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    words = [f"w{n}" for n in range(400)]
    hashes, offsets = compute_shingle_sets(
        pa.array([" ".join(words[:300]), " ".join(words[100:])]), 1
    )
    left, right = compute_lsh_buckets(hashes, offsets, band_pairs=3000, band_rows=1)
    assert (left == right).reshape(-1, 2).mean(axis=0) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(3, 0.85, 100_000), (5, 0.8, 1500)]
)
def test_near_duplicate_groups_match_all_pairs_reference(
    spark, width, threshold, tile_shingles
):
    base_text = random_text(1, 150)
    shared_prefix = random_text(2, 90)
    edit_chain = [random_text(3, 150)]
    for step in range(25):
        edit_chain.append(mutate(edit_chain[-1], step, 2))
    outliers = [mutate(base_text, n, 5 + n % 3) for n in range(200, 230)]
    distinct_words = [f"n{n}" for n in range(19 + width)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *[base_text] * 20,
        *(mutate(base_text, n, 1 + n % 4) for n in range(90)),
        *outliers,
        *(mutate(text, n, 1) for n, text in enumerate(outliers[:15], 300)),
        *(f"{shared_prefix} {random_text(n, 5 + n % 40)}" for n in range(400, 480)),
        *edit_chain,
        *(
            " ".join(distinct_words[: len(distinct_words) - trim])
            for trim in (0, round(20 - 20 * threshold))
        ),
        random_text(4, 60_000),
        random_text(4, 58_000),
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        (900, random_text(5, 40)),
        (900, random_text(5, 40)),
        (900, edit_chain[3]),
        (None, base_text),
    ]
    settings = NearDuplicateSettings(width, threshold, tile_shingles=tile_shingles)
    result_df = find_near_duplicates(make_documents_df(spark, rows), settings)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(rows, width, threshold)


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_preserves_schema_for_empty_input(spark, drop):
    docs_df = make_documents_df(spark, [])
    deduplicated_df = drop(docs_df)
    assert (deduplicated_df.dtypes, deduplicated_df.count()) == (docs_df.dtypes, 0)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DUPLICATE_GROUPS),
        (queries.minhash_dedup, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_queries_match_reference_sql(spark, small_tables, query, statement):
    assert_same_rows(query(spark, small_tables), run_sql(statement, small_tables))
