"""Cluster-robust standard errors, clustered by stay date.

Model-based standard errors treat a stay date's eight decision days as independent, but shocks such as events or
weather affect them all, so those errors are underestimated. The sandwich estimator (Liang and Zeger, 1986) assumes
only that stay dates are independent, and does not require the family's variance function to be correct.

Both of its matrices are sums, so Spark can aggregate them over any number of rows. Only their product, about
20 x 20, is computed in Python.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.models.folds import get_training_rows
from roomtide.models.glm.design import DESIGN_KEYS, term_indices
from roomtide.models.glm.inference import Z_95
from roomtide.models.glm.ridge import FIT_KEYS, linear_predictor
from roomtide.operators.joins import shuffle_join
from roomtide.session import materialize
from roomtide.settings import GlmSettings


def sandwich_standard_errors(
    information: np.ndarray, scatter: np.ndarray, origin: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Compute standard errors from the information and cluster score scatter matrices of terms centred on ``origin``."""
    scale = np.sqrt(information.diagonal())
    back_transform = np.eye(len(origin))
    back_transform[0] -= origin
    bread = back_transform @ (
        np.linalg.pinv(information / np.outer(scale, scale), hermitian=True)
        / np.outer(scale, scale)
    )
    return np.sqrt(
        np.einsum("ij,jk,ik->i", bread, scatter, bread).clip(min=0)
        * num_clusters
        / (num_clusters - 1)
    )


def _sum_per_term_sql(template: str, settings: GlmSettings) -> str:
    """Build SQL for an array of the sums of ``template`` at each term index. Entries past the last term are null."""
    return f"array({', '.join(f'sum({template.format(i)})' for i in term_indices(settings))})"


def _sum_outer_products(vectors: DataFrame, settings: GlmSettings) -> DataFrame:
    """For each fit, count the ``vectors`` and sum the ``mass``-weighted outer products of ``v`` into ``matrix``."""
    return (
        vectors.selectExpr(*FIT_KEYS, "v", "mass", "posexplode(v) AS (place, value)")
        .where("value IS NOT NULL")
        .groupBy(*FIT_KEYS, "place")
        .agg(
            F.count("*").alias("vectors"),
            F.expr(_sum_per_term_sql("mass * value * get(v, {})", settings)).alias(
                "line"
            ),
        )
        .groupBy(FIT_KEYS)
        .agg(
            F.max("vectors").alias("vectors"),
            F.expr(
                "array_compact(flatten(sort_array(collect_list(struct(place, line))).line)) AS matrix"
            ),
        )
    )


def clustered_coefficients(
    rows: DataFrame, fits: DataFrame, settings: GlmSettings
) -> DataFrame:
    """Return each unpenalised fit's coefficients with ``std_error``, p-value and 95% CI clustered by stay date.

    ``inflation`` is the ratio of ``std_error`` to the model-based ``plain_std_error``. The clustered statistics
    are null if the sums overflow, or if ``nights`` does not exceed the number of terms, in which case the scatter
    matrix is singular and would understate the errors.
    """

    @F.pandas_udf("std_error array<double>, pvalue array<double>")
    def compute_clustered_stats(sums: pd.DataFrame) -> pd.DataFrame:
        def compute_fit_stats(beta, origin, information, scatter, num_clusters):
            if (
                num_clusters <= len(beta)
                or not np.isfinite([information, scatter]).all()
            ):
                return None, None
            std_error = sandwich_standard_errors(
                information.reshape(len(beta), -1),
                scatter.reshape(len(beta), -1),
                origin,
                num_clusters,
            )
            return std_error, [
                math.erfc(scaled_z) for scaled_z in abs(beta / std_error) / math.sqrt(2)
            ]

        with np.errstate(all="ignore"):
            return pd.DataFrame(
                [compute_fit_stats(*fit) for fit in sums.itertuples(index=False)],
                columns=["std_error", "pvalue"],
            )

    # Centre the terms on one of the design's own rows to avoid precision loss when prices are nearly identical.
    origins = rows.groupBy(DESIGN_KEYS).agg(
        F.expr("transform(min(x), (value, place) -> value * sign(place)) AS origin")
    )
    fits = materialize(shuffle_join(fits, origins, DESIGN_KEYS))
    fitted = (
        get_training_rows(rows, fits.drop("terms", "std_error", "pvalue"), DESIGN_KEYS)
        .withColumn("mean", F.exp(linear_predictor(settings)))
        .selectExpr(
            *FIT_KEYS,
            "stay_date",
            f"array({', '.join(f'get(x, {i}) - get(origin, {i})' for i in term_indices(settings))}) AS v",
            "weight * mean / (1 + dispersion * mean) AS mass",
            "weight * (target - mean) / (1 + dispersion * mean) AS residual",
        )
    )
    scores = fitted.groupBy(*FIT_KEYS, "stay_date").agg(
        F.expr(_sum_per_term_sql("residual * v[{}]", settings)).alias("v")
    )
    information = _sum_outer_products(fitted, settings).selectExpr(
        *FIT_KEYS, "matrix AS information"
    )
    scatter = _sum_outer_products(scores.withColumn("mass", F.lit(1.0)), settings).toDF(
        *FIT_KEYS, "nights", "scatter"
    )
    return (
        shuffle_join(fits, shuffle_join(information, scatter, FIT_KEYS), FIT_KEYS)
        .withColumn(
            "errors",
            compute_clustered_stats(
                F.struct("beta", "origin", "information", "scatter", "nights")
            ),
        )
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .selectExpr(
            *FIT_KEYS,
            "nights",
            "term",
            "beta[place] AS beta",
            "std_error[place] AS plain_std_error",
            "errors.std_error[place] AS std_error",
            "errors.pvalue[place] AS pvalue",
        )
        .selectExpr(
            "*",
            f"beta - {Z_95}D * std_error AS ci_low",
            f"beta + {Z_95}D * std_error AS ci_high",
            "try_divide(std_error, plain_std_error) AS inflation",
        )
    )
