"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roomtide.operators.joins import shuffle_join
from roomtide.session import IterationStateStore


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher node to the lower, dropping self-loops and duplicates."""
    return (
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .filter("high > low")
        .distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge list.

    The root is the smallest node in the component, and a node's parent is its lowest neighbour. Each iteration
    redirects a node's parent edge to its grandparent, and its other edges to the parents of their endpoints
    (Liu and Tarjan 2019), so path lengths halve and the edge count never grows. Skew from high-degree nodes is
    limited to aggregations and joins that adaptive query execution (AQE) can split. Each iteration is
    checkpointed to survive executor loss.
    """
    state = IterationStateStore(input_edges.sparkSession, "components")
    edges = state.store(_canonicalize_edges(input_edges.toDF("a", "b")), "edges-0")
    iteration, changed = 0, not edges.isEmpty()
    while changed:
        iteration += 1
        parents = state.store(
            edges.groupBy("high").agg(F.min("low").alias("parent")),
            f"parents-{iteration % 2}",
        )
        change_metrics = Observation()
        updated_edges = (
            shuffle_join(
                shuffle_join(edges, parents, ["high"]),
                parents.toDF("low", "next"),
                ["low"],
                "left",
            )
            .observe(
                change_metrics,
                F.expr("count_if(low <> parent OR next IS NOT NULL) AS edges"),
            )
            .selectExpr(
                "if(low = parent, high, parent) AS a", "coalesce(next, low) AS b"
            )
        )
        edges = state.store(
            _canonicalize_edges(updated_edges), f"edges-{iteration % 2}"
        )
        changed = change_metrics.get["edges"] > 0
    return edges.selectExpr("high AS node", "low AS root")
