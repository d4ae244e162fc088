"""Evaluation metrics for holdout predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ["mae", "rmse", "poisson_deviance", "wape", "bias"]
# Predictions are clipped to this lower bound before scoring to keep the deviance finite.
MIN_PREDICTION = 1e-9


def score(
    predictions_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``METRICS`` per key from ``target``, ``prediction`` and ``weight``, plus any extra aggregates."""
    metric_exprs = {
        "mae": "sum(weight * abs(p - target)) / sum(weight)",
        "rmse": "sqrt(sum(weight * (p - target) * (p - target)) / sum(weight))",
        "poisson_deviance": (
            "2 * sum(weight * (if(target > 0, target * ln(target / p), 0) - target + p)) / sum(weight)"
        ),
        "wape": "try_divide(sum(weight * abs(p - target)), sum(weight * target))",
        "bias": "sum(weight * (p - target)) / sum(weight)",
    }
    return (
        predictions_df.withColumn("p", F.greatest("prediction", F.lit(MIN_PREDICTION)))
        .groupBy(*keys)
        .agg(
            *(F.expr(f"{metric_exprs[name]} AS {name}") for name in METRICS),
            *extra_aggs,
        )
    )
