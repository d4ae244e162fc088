"""Learning curves and own-price response curves from held-out predictions.

Both curves reuse already trained forests. Scoring returns all curve points for a row in one array,
and Spark partially aggregates them by fold before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.stats import stddev_or_zero
from roomtide.functions.text import LOG_OWN_PRICE
from roomtide.models.metrics import METRICS, score
from roomtide.models.trees.apply import Scenario
from roomtide.models.trees.features import DATASET_KEYS
from roomtide.models.trees.train import MODEL_KEYS
from roomtide.operators.joins import salted_join

PRICE_CHANGE_PERCENTS = (-20, -10, -5, 5, 10, 20)


def learning_curve_points(trees: int, step: int) -> list[int]:
    """Return the tree counts to evaluate: multiples of ``step`` starting at 0, plus the full forest."""
    if step < 1:
        raise ValueError("A learning curve needs at least one tree between its points.")
    return [*range(0, trees, step), trees]


def build_tree_count_scenarios(tree_counts: Sequence[int]) -> list[Scenario]:
    """Build one truncated-forest scenario per count. With counts ascending from 0, each tree is traversed once."""
    return [Scenario(trees=count) for count in tree_counts]


def learning_curve(scored_df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
    """Average fold metrics per dataset and tree count, for rows scored with ``build_tree_count_scenarios``.

    ``is_best`` marks the lowest mean deviance, with ties broken by fewest trees. It is selected on the test
    rows, so it shows where overfitting begins, but its metrics are optimistically biased.
    """
    points_df = scored_df.select(
        *MODEL_KEYS,
        "target",
        "weight",
        F.posexplode("variants").alias("place", "prediction"),
    )
    # Sort before summing so that the points of a flat curve tie exactly, regardless of fold order.
    total_deviance = F.expr(
        "aggregate(sort_array(collect_list(poisson_deviance)), 0D, (a, b) -> a + b) AS total"
    )
    rank_window = Window.partitionBy(DATASET_KEYS).orderBy("total", "trees")
    return (
        score(points_df, [*MODEL_KEYS, "place"])
        .groupBy(*DATASET_KEYS, F.lit(list(tree_counts))[F.col("place")].alias("trees"))
        .agg(
            F.count("*").alias("folds"),
            *(F.avg(name).alias(name) for name in METRICS),
            total_deviance,
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .drop("total")
    )


def price_curve_points(percents: Sequence[int]) -> list[int]:
    """Return the distinct percentage price changes in ascending order, including the 0% baseline."""
    if any(percent <= -100 for percent in percents):
        raise ValueError("A price cannot fall by 100 percent or more.")
    return sorted({0, *percents})


def add_own_price(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``own_price``, which is null unless the price varies within the dataset and is therefore a feature."""
    positions_df = datasets.select(
        *DATASET_KEYS,
        F.array_position("layout.feature", LOG_OWN_PRICE).cast("int").alias("place"),
    )
    joined_df = salted_join(df, positions_df, DATASET_KEYS, F.col("ticket"))
    return joined_df.selectExpr(*df.columns, "exp(get(x, place - 1)) AS own_price")


def select_rows_with_own_price(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``own_price`` and keep the rows where it is not null."""
    return add_own_price(df, datasets).filter("own_price IS NOT NULL")


def build_price_scenarios(percents: Sequence[int]) -> list[Scenario]:
    """Build one scenario per percentage change in own price, holding the other features constant."""
    return [
        Scenario(feature=LOG_OWN_PRICE, shift=math.log1p(percent / 100))
        for percent in percents
    ]


def price_response(scored_df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute mean predicted pickup and revenue per row, by dataset and ``price_percent``.

    Expects rows scored with ``build_price_scenarios``. Results are averaged over folds. Both indexes are relative
    to the baseline price, and ``elasticity`` is the log pickup index divided by the log price ratio.
    Predictions are constant outside the training price range, and the response is underestimated for
    hotels that raise prices when demand is strong (price endogeneity).
    """
    baseline_idx = percents.index(0)
    points_df = scored_df.selectExpr(
        *MODEL_KEYS,
        "weight",
        "own_price",
        f"variants[{baseline_idx}] AS before",
        "posexplode(variants) AS (place, after)",
    )
    per_fold_df = (
        points_df.groupBy(
            *MODEL_KEYS, F.lit(list(percents))[F.col("place")].alias("price_percent")
        )
        .agg(
            F.expr("sum(weight * after) / sum(weight) AS pickup"),
            F.expr("sum(weight * after * own_price) / sum(weight) AS revenue"),
            F.expr(
                "try_divide(sum(weight * after), sum(weight * before)) AS pickup_index"
            ),
            F.expr(
                "try_divide(sum(weight * after * own_price), sum(weight * before * own_price)) AS revenue_index"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"{name} * (1 + price_percent / 100)")
                for name in ("revenue", "revenue_index")
            }
        )
        .withColumn(
            "elasticity",
            F.expr("try_divide(ln(pickup_index), log1p(price_percent / 100))"),
        )
    )
    return per_fold_df.groupBy(*DATASET_KEYS, "price_percent").agg(
        F.count("*").alias("folds"),
        *(
            F.avg(name).alias(name)
            for name in (
                "pickup",
                "revenue",
                "pickup_index",
                "revenue_index",
                "elasticity",
            )
        ),
        F.when(F.count("elasticity") > 0, stddev_or_zero("elasticity")).alias(
            "sd_elasticity"
        ),
    )
