"""Tests for the Voronoi top-k join against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from roomtide.llm import nearest, queries, sql
from roomtide.llm.nearest import compute_distance_bounds, quantise, top_inner_products
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, collect_sorted_tuples, add_clashing_columns


def make_vectors_df(spark, rows):
    return add_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def reference_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "scale"), [(20, 1), (1000, 200_003)], ids=["clusters", "large and even"]
)
def test_top_k_matches_reference_with_tiling_and_pruning(spark, spread, scale):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 4))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(12, size=1500)] + rng.normal(0, spread, (1500, 4))
    ).astype(int) * scale
    points[::3], points[7], points[8] = points[0], 0, 0
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        5,
        tile_queries=30,
        tile_rows=200,
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        reference_top_k(rows[::7], rows, 5)
    )


def test_distance_bounds_prune_most_vectors_without_false_negatives():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors = np.vstack([points[:200], np.zeros(3)])
    pivots = 0.9 * points[-30:]
    scores = query_vectors @ points.T
    distances = np.linalg.norm(points[:, None] - pivots, axis=2)
    thresholds = np.sort(scores)[:, -10]
    is_candidate = (
        distances.min(axis=1)
        >= compute_distance_bounds(query_vectors, thresholds, pivots)[
            :, distances.argmin(axis=1)
        ]
    )
    assert (
        is_candidate[scores >= thresholds[:, None]].all() and is_candidate.mean() < 0.15
    )


def test_routing_limits_candidates_per_query_group_on_clustered_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    original_route = nearest._TopKJoin.route
    routed_dfs = []
    points = rng.normal(size=(40, 64))[rng.integers(40, size=20_000)] + rng.normal(
        0, 0.5, (20_000, 64)
    )
    points = (points * 1024).astype(np.int64)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "vector": list(points)})
    )
    monkeypatch.setattr(
        nearest._TopKJoin,
        "route",
        lambda *args: routed_dfs.extend(original_route(*args)) or routed_dfs,
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, tile_queries=50
    ).orderBy("query_id", "rank")
    scores = points[::20].astype(float) @ points.T
    scores[range(1000), range(0, 20_000, 20)] = -np.inf
    assert [row.score for row in result_df.collect()] == np.sort(scores)[
        :, :-11:-1
    ].ravel().tolist()
    queries_df, candidates_df = routed_dfs
    assert candidates_df.count() / queries_df.select(
        "group"
    ).distinct().count() < 0.15 * len(points)


def test_large_norm_vectors_raise_only_when_a_returned_score_overflows(spark):
    def find_neighbours(k, *embeddings):
        raw_df = spark.createDataFrame(
            list(enumerate(embeddings)), "vec_id long, embedding array<float>"
        )
        vectors_df = raw_df.select(
            "vec_id", quantise("embedding", 1024).alias("vector")
        )
        return collect_sorted_tuples(
            top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k),
            "rank",
            "vec_id",
            "score",
        )

    embeddings = [1.0, 0.0], [0.5, 0.5], [3e6, 0.0], [0.25, 1e30], [-1e30, 0.0]
    assert find_neighbours(3, *embeddings) == [
        (1, 2, 3_145_728_000_000),
        (2, 1, 524_288),
        (3, 3, 262_144),
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        find_neighbours(4, *embeddings)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, -0.3]), (1, [0.5]), (2, []), (3, [0.1, 0.1, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    raw_df = spark.createDataFrame(
        valid_rows + invalid_rows + valid_rows[:1],
        "vec_id long, embedding array<float>",
    )
    vectors_df = raw_df.select("vec_id", quantise("embedding", 1024).alias("vector"))
    rows = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in valid_rows]
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df), "*"
    ) == sort_rows(reference_top_k(rows, rows, 10))
    assert top_inner_products(vectors_df, make_vectors_df(spark, [])).count() == 0
    assert top_inner_products(make_vectors_df(spark, []), vectors_df).count() == 0


def test_query_matches_reference_sql(spark, small_tables):
    assert_same_rows(
        queries.nearest_vectors(spark, small_tables),
        run_sql(sql.NEAREST_VECTORS, small_tables),
    )
