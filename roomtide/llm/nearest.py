"""Exact top-k inner-product search, as a Voronoi k-nearest-neighbour join (Lu et al. 2012).

Adding one coordinate projects all vectors onto the unit sphere, where a higher inner product means a shorter
distance (Bachrach et al. 2014). Queries and data are then assigned to the cells of their nearest pivots.
Each query first searches its own cell, which gives an upper bound on the distance to its k-th neighbour. These
bounds are aggregated per group of neighbouring cells, and a vector is replicated only to the groups whose
bounds it satisfies. Each group is processed in tiles of bounded size, with exact integer scores. Pivots and
bounds only prune the search; they never change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roomtide.llm.common.arrays import concat_ranges, mark_run_starts
from roomtide.operators.joins import shuffle_join
from roomtide.session import materialize, partitions_for_cores

# Tolerance, well above the rounding error of a distance on the unit sphere.
_MARGIN = 1e-6
_LLOYD_STEPS = 3
_SAMPLES_PER_PIVOT = 16
# Pivots with fewer sampled rows are dropped: their cells would be too small to bound their queries.
_MIN_ROWS_PER_PIVOT = 6
_ROWS_PER_SLICE = 512
_EXACT_IN_DOUBLE = 2.0**52
_EXACT_IN_LONG = 2.0**62
# Sentinels: the minimum long marks a missing neighbour, and +/- the maximum long marks an overflowed score.
_NO_SCORE, _TOO_LARGE = -(2**63), 2**63 - 1
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise(vector_column: str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, stored exactly as a double; non-finite values become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        floored = F.when(
            F.abs(scaled) < _EXACT_IN_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(scaled)
        return F.when(F.abs(value) < math.inf, floored)

    return F.transform(vector_column, quantise_component)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    dtype = (
        "long"
        if isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        else "double"
    )
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{dtype}>").alias("vector"),
    ).withColumn(
        "norm", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    )
    deduplicated_df = (
        vectors_df.dropna()
        .groupBy("id")
        .agg(F.expr("max(struct(vector, norm)) AS row"))
    )
    norm = F.when(F.col("row.norm") < math.inf, F.col("row.norm")).otherwise(
        F.raise_error("A vector is too long.")
    )
    return deduplicated_df.select("id", "row.vector", norm.alias("norm"))


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(squared_distances.clip(min=0))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere, given the maximum dimension ``width`` and data norm ``radius``."""

    width: int
    radius: float

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        lists = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        padded = np.zeros(
            len(lists) * self.width, lists.type.value_type.to_pandas_dtype()
        )
        padded[
            concat_ranges(
                np.arange(len(lists)) * self.width, lists.value_lengths().to_numpy()
            )
        ] = lists.flatten()
        return padded.reshape(len(lists), self.width)

    def data_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Project queries. A zero query stays at the origin, equidistant from all data, as all its scores tie."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([vectors / norms.clip(min=1), np.zeros(len(vectors))])


def _choose_pivots(
    data_df: DataFrame, sphere: _SphereProjection, num_pivots: int
) -> np.ndarray:
    sample = (
        data_df.orderBy(F.xxhash64("id"))
        .limit(num_pivots * _SAMPLES_PER_PIVOT)
        .select("vector")
        .toArrow()
    )
    points = sphere.data_points(sphere.matrix(sample["vector"]))
    pivots = points[:num_pivots]
    for _ in range(_LLOYD_STEPS):
        blocks = np.array_split(points, _SAMPLES_PER_PIVOT)
        cells = np.concatenate(
            [_pairwise_distances(block, pivots).argmin(axis=1) for block in blocks]
        )
        cell_sizes = np.bincount(cells)
        retained_cells = np.flatnonzero(
            cell_sizes >= min(_MIN_ROWS_PER_PIVOT, cell_sizes.max())
        )
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in retained_cells]
        )
    return pivots


def _assign_cells(
    df: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, is_query_side: bool
) -> DataFrame:
    """Assign each row to the ``cell`` of its nearest pivot and record its ``distance`` to that pivot."""
    project = sphere.query_points if is_query_side else sphere.data_points

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                chunk = batch.slice(start, _ROWS_PER_SLICE)
                distances = _pairwise_distances(
                    project(sphere.matrix(chunk["vector"])), pivots
                )
                assignments = {
                    "cell": distances.argmin(axis=1),
                    "distance": distances.min(axis=1),
                }
                yield pa.record_batch(
                    {"id": chunk["id"], "vector": chunk["vector"], **assignments}
                )

    schema = f"id long, vector {dict(df.dtypes)['vector']}, cell long, distance double"
    return materialize(df.select("id", "vector").mapInArrow(assign_partition, schema))


def group_cells(
    pivots: np.ndarray, query_counts: pa.Table, tile_queries: int
) -> pa.Table:
    """Assign each query cell a ``group`` by greedily merging neighbouring cells until they fill a query tile."""
    cells = query_counts["cell"].to_numpy()
    cell_sizes = query_counts["count"].to_numpy()
    groups = np.zeros_like(cells)
    pending = np.argsort(cells)
    while len(pending):
        pending = pending[
            np.argsort(
                _pairwise_distances(pivots[cells[pending[:1]]], pivots[cells[pending]])[
                    0
                ],
                kind="stable",
            )
        ]
        num_cells = max(
            1, np.searchsorted(np.cumsum(cell_sizes[pending]), tile_queries, "right")
        )
        groups[pending[:num_cells]], pending = cells[pending[0]], pending[num_cells:]
    return pa.table({"cell": cells, "group": groups})


def compute_distance_bounds(
    points: np.ndarray, min_scores: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return, per query and cell, the minimum pivot distance a vector needs to reach the query's minimum score.

    The bound is infinite if the whole cell can be pruned. A vector's inner product with a query exceeds its
    pivot's by at most its distance to that pivot, and an entire cell lies beyond the bisecting hyperplane
    between its pivot and the query's pivot.
    """
    distances = _pairwise_distances(points, pivots)
    min_scores = min_scores[:, None] - _MARGIN
    search_radii = np.sqrt(
        ((points**2).sum(axis=1, keepdims=True) + 1 - 2 * min_scores).clip(0, 4)
    )
    pivot_gaps = _pairwise_distances(pivots[distances.argmin(axis=1)], pivots) + _MARGIN
    is_pruned = (
        distances**2 - distances.min(axis=1, keepdims=True) ** 2
        > 2 * pivot_gaps * search_radii + _MARGIN
    )
    return np.where(
        is_pruned,
        np.inf,
        np.maximum(min_scores - points @ pivots.T, distances - search_radii) - _MARGIN,
    )


def _aggregate_distance_bounds(
    batches: Iterator[pa.RecordBatch], sphere: _SphereProjection, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's ``least_distance`` bound for each query group and unpruned data cell."""
    bounds = np.full((len(pivots), len(pivots)), np.inf)
    for chunk in (
        batch.slice(i, _ROWS_PER_SLICE)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_SLICE)
    ):
        vectors = sphere.matrix(chunk["vector"])
        min_scores = chunk["floor"].to_numpy() / (
            np.linalg.norm(vectors, axis=1).clip(min=1) * sphere.radius
        )
        np.minimum.at(
            bounds,
            chunk["group"].to_numpy(),
            compute_distance_bounds(sphere.query_points(vectors), min_scores, pivots),
        )
    groups, cells = np.nonzero(bounds < np.inf)
    yield pa.record_batch(
        {"group": groups, "cell": cells, "least_distance": bounds[groups, cells]}
    )


def _compute_exact_scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute all inner products with the fastest numeric type that is exact for these vector norms."""
    score_bound = np.linalg.norm(queries, axis=1).max(initial=1) * np.linalg.norm(
        data, axis=1
    ).max(initial=1)
    if score_bound < _EXACT_IN_LONG:
        dtype = float if score_bound < _EXACT_IN_DOUBLE else np.int64
        return (queries.astype(dtype) @ data.astype(dtype).T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(data).T)
        .clip(-_TOO_LARGE, _TOO_LARGE)
        .astype(np.int64)
    )


def _find_tile_top_k(
    queries: pa.Table,
    data: pa.Table,
    sphere: _SphereProjection,
    pivots: np.ndarray,
    k: int,
    exclude_own: bool,
) -> pa.Table:
    """Return each query's top ``k`` within a tile, pruning cells that cannot improve its current results."""
    data = data.sort_by([("cell", "ascending"), ("id", "ascending")])
    query_ids = queries["id"].to_numpy()
    vectors = sphere.matrix(queries["vector"])
    # A score is `scale` times an inner product on the sphere.
    scale = np.linalg.norm(vectors, axis=1) * sphere.radius
    points = sphere.query_points(vectors)
    best_scores, best_ids = np.full((2, len(queries), k), _NO_SCORE)

    cells = data["cell"].to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(cells) | (np.arange(len(cells)) % _ROWS_PER_SLICE == 0)
    )
    for start, end in zip(starts, [*starts[1:], len(cells)]):
        block = data[start:end]
        upper_bounds = scale * (
            points @ pivots[cells[start]] + block["distance"].to_numpy().max() + _MARGIN
        )
        active = np.flatnonzero(
            (upper_bounds >= best_scores[:, -1]) | (best_scores[:, -1] == _NO_SCORE)
        )
        scores = _compute_exact_scores(vectors[active], sphere.matrix(block["vector"]))
        ids = block["id"].to_numpy()
        if exclude_own:
            scores[query_ids[active, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= best_scores[active, -1]
        active = active[can_improve]
        scores = scores[can_improve]
        all_ids = np.hstack([best_ids[active], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([best_scores[active], scores])
        top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
        best_ids[active], best_scores[active] = (
            np.take_along_axis(arr, top_k, 1) for arr in (all_ids, all_scores)
        )
    is_valid = best_scores != _NO_SCORE
    columns = {
        "query_id": query_ids[is_valid.nonzero()[0]],
        "vec_id": best_ids[is_valid],
        "score": best_scores[is_valid],
    }
    return pa.table(columns)


@dataclass(frozen=True)
class _TopKJoin:
    """Top-k join over queries and data that have already been assigned to cells."""

    sphere: _SphereProjection
    pivots: np.ndarray
    k: int
    exclude_own: bool
    tile_queries: int
    tile_rows: int

    def solve(self, queries_df: DataFrame, data_df: DataFrame) -> DataFrame:
        """Return each query's ranked top ``k`` among the data rows in its ``group``."""
        spark = data_df.sparkSession
        tile_keys = ("group", "query_tile", "data_tile")
        combined_df = queries_df.selectExpr("group", "true AS asks").union(
            data_df.selectExpr("group", "false")
        )
        tile_counts = combined_df.groupBy("group").agg(
            F.expr(f"ceil(count_if(asks) / {self.tile_queries}) AS query_tiles"),
            F.expr(f"ceil(count_if(NOT asks) / {self.tile_rows}) AS data_tiles"),
        )
        tile_counts = tile_counts.where("query_tiles > 0 AND data_tiles > 0").toArrow()
        tile_counts_df = F.broadcast(spark.createDataFrame(tile_counts))
        num_partitions = max(
            partitions_for_cores(spark),
            int(np.dot(tile_counts["query_tiles"], tile_counts["data_tiles"])) // 8,
        )

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            tiled_df = df.join(tile_counts_df, "group").selectExpr(
                f"pmod(xxhash64(id), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
                *("group", "id", "vector", "cell", "distance"),
            )
            return (
                tiled_df.toDF(*tiled_df.columns)
                .repartition(num_partitions, *tile_keys)
                .groupBy(*tile_keys)
            )

        cogrouped = group_by_tile(queries_df, "query", "data").cogroup(
            group_by_tile(data_df, "data", "query")
        )
        search_args = self.sphere, self.pivots, self.k, self.exclude_own
        candidates_df = cogrouped.applyInArrow(
            lambda left, right: _find_tile_top_k(left, right, *search_args),
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= self.k)

    def route(
        self, queries_df: DataFrame, data_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each query a ``group`` and replicate each data vector to every group that may need it."""
        cell_top_k_df = self.solve(
            *(df.withColumn("group", F.col("cell")) for df in (queries_df, data_df))
        )
        min_scores_df = cell_top_k_df.where(F.col("rank") == self.k).selectExpr(
            "query_id AS id", "double(score) AS floor"
        )
        groups = group_cells(
            self.pivots, queries_df.groupBy("cell").count().toArrow(), self.tile_queries
        )
        queries_df = queries_df.join(
            F.broadcast(data_df.sparkSession.createDataFrame(groups)), "cell"
        )
        bounded_queries_df = shuffle_join(
            queries_df, min_scores_df, ["id"], "left"
        ).fillna({"floor": -math.inf})
        bounds_df = bounded_queries_df.mapInArrow(
            partial(_aggregate_distance_bounds, sphere=self.sphere, pivots=self.pivots),
            "group long, cell long, least_distance double",
        )
        routes_df = materialize(
            bounds_df.groupBy("group", "cell").agg(
                F.min("least_distance").alias("least_distance")
            )
        )
        return queries_df, data_df.join(F.broadcast(routes_df), "cell").where(
            "distance >= least_distance"
        )


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_own: bool = True,
    max_pivots: int = 1024,
    tile_queries: int = 4096,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Vectors are integer-valued arrays; see :func:`quantise`. Ties go to the smaller id, and a query with fewer
    than ``k`` candidates returns them all. ``exclude_own`` skips the data row with the query's id. At most
    ``max_pivots`` pivots are fitted, on a sample of 16 rows per pivot; this also bounds the data collected
    or broadcast. Cells of any size are hash-partitioned into tiles by id.

    Rows with a null id, vector or vector component are dropped. Scores are exact regardless of vector
    magnitude. The job fails if a top-k score overflows a long, or if a vector's norm exceeds 1e154. Shorter
    arrays are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    An empty input returns no rows, and only the id and vector columns are read.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data_df.sparkSession
    queries_df, data_df = (
        materialize(_select_valid_vectors(df, id_column, vector_column))
        for df in (queries_df, data_df)
    )
    num_rows, width, max_norm = data_df.selectExpr(
        "count(*)", "max(size(vector))", "max(norm)"
    ).first()
    if not num_rows or queries_df.isEmpty():
        return spark.createDataFrame([], _RESULT_SCHEMA)
    sphere = _SphereProjection(width, max(1.0, max_norm))
    pivots = _choose_pivots(data_df, sphere, min(max_pivots, math.isqrt(num_rows)))
    queries_df = _assign_cells(
        queries_df.withColumn("vector", F.slice("vector", 1, width)),
        sphere,
        pivots,
        True,
    )
    # Use smaller tiles for small inputs to keep every core busy.
    rows_per_tile = min(
        tile_rows, max(_ROWS_PER_SLICE, num_rows // partitions_for_cores(spark))
    )
    top_k_join = _TopKJoin(sphere, pivots, k, exclude_own, tile_queries, rows_per_tile)
    top_k_df = top_k_join.solve(
        *top_k_join.route(queries_df, _assign_cells(data_df, sphere, pivots, False))
    )
    valid_score = F.when(F.abs("score") < _TOO_LARGE, F.col("score"))
    return top_k_df.withColumn(
        "score", valid_score.otherwise(F.raise_error("A score does not fit 64 bits."))
    )
