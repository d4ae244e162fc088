"""Pooled Poisson price model for the whole portfolio, with a fixed effect (demand level) per hotel.

A row's mean is ``hotel_level * exp(beta . x)``. Given the shared ``beta``, a hotel's optimal level is its total
demand divided by its total ``exp(beta . x)``. The levels are therefore profiled out, and Newton's method optimises
only the few shared coefficients, regardless of hotel count. Each iteration is one aggregation by hotel. Map-side
aggregation reduces even the largest hotel before the shuffle, and the driver collects only portfolio totals.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.errors import InputError
from roomtide.functions.calendar import lead_time_dummies, seasonal_terms
from roomtide.functions.stats import sorted_percentile
from roomtide.models.glm import newton
from roomtide.models.glm.design import FIXED_TERMS

LOG_MARKET_PRICE = "log_median_comp_price"
TERMS = [*FIXED_TERMS[1:], LOG_MARKET_PRICE]

_TERM_PAIRS = list(combinations_with_replacement(TERMS, 2))


def build_pooled_rows(df: DataFrame) -> DataFrame:
    """Build one column per term for rows that have an own price, a lead time and a competitor price."""
    median_price = sorted_percentile(F.sort_array("comp_prices.price"), 0.5)
    term_exprs = [
        F.ln("own_price_selected"),
        *lead_time_dummies().values(),
        *seasonal_terms().values(),
        F.ln(median_price),
    ]
    term_cols = (
        expr.cast("double").alias(name) for name, expr in zip(TERMS, term_exprs)
    )
    complete_df = df.filter(
        "own_price_selected IS NOT NULL AND dba IS NOT NULL AND comp_count_available > 0"
    )
    return complete_df.select(
        "line_id", "hotel_id", "stay_date", "dba", "target", *term_cols
    )


def price_effect(beta: np.ndarray) -> Column:
    """Return ``exp(beta . x)``, a row's expected demand as a multiple of its hotel's level."""
    return F.expr(
        f"exp({' + '.join(f'{value!r}D * {name}' for value, name in zip(beta.tolist(), TERMS))})"
    )


def _mean_derivatives(
    train_df: DataFrame, beta: np.ndarray, observed: np.ndarray, row_count: int
) -> np.ndarray:
    """Return the mean negative profile log-likelihood (up to a constant), its gradient and its Hessian.

    Each hotel contributes its demand times the effect-weighted mean and covariance of its terms.
    """
    moments = [
        f"try_divide(sum(effect * {name}), sum(effect))"
        for name in [*TERMS, *map(" * ".join, _TERM_PAIRS)]
    ]
    hotel_stats_df = (
        train_df.withColumn("effect", price_effect(beta))
        .groupBy("hotel_id")
        .agg(
            *map(
                F.expr,
                [
                    "sum(target) AS demand",
                    "sum(effect) AS effect",
                    f"array({', '.join(moments)}) AS m",
                ],
            )
        )
    )
    means = {name: f"m[{idx}]" for idx, name in enumerate(TERMS)}
    covariances = (
        f"m[{idx}] - {means[a]} * {means[b]}"
        for idx, (a, b) in enumerate(_TERM_PAIRS, len(TERMS))
    )
    totals_df = (
        hotel_stats_df.filter("demand > 0")
        .selectExpr(
            "demand",
            f"posexplode(array({', '.join(['ln(effect)', *means.values(), *covariances])}))",
        )
        .groupBy("pos")
        .agg(F.expr("sum(demand * coalesce(col, double('nan')))"))
    )
    averages = np.array([total for _, total in sorted(totals_df.collect())]) / row_count
    loss, expected, upper_triangle = np.split(averages, [1, 1 + len(TERMS)])
    hessian = np.zeros((len(TERMS), len(TERMS)))
    hessian[np.triu_indices(len(TERMS))] = hessian.T[np.triu_indices(len(TERMS))] = (
        upper_triangle
    )
    return np.concatenate(
        [loss - observed @ beta, expected - observed, hessian.ravel()]
    )


def fit_pooled(train_df: DataFrame, penalty: float) -> np.ndarray:
    """Return the ``beta`` that minimises the mean negative log-likelihood plus ``penalty / 2 * ||beta||^2``.

    Hotel levels are not penalised. If there is no demand, all coefficients are 0.
    """
    if not penalty > 0:
        raise ValueError("penalty must be above 0")
    observed_exprs = (f"avg(target * {name})" for name in TERMS)
    row_count, total_demand, *observed = train_df.selectExpr(
        "count(*)", "sum(target)", *observed_exprs
    ).first()
    start = np.zeros((1, len(TERMS)))
    if not total_demand:
        return start[0]
    state = newton.SolverState(
        start, np.array([np.inf]), start, np.array([newton.RUNNING]), start, start + 1
    )
    for _ in range(newton.MAX_STEPS):
        with np.errstate(all="ignore"):
            derivatives = _mean_derivatives(
                train_df, state.trial[0], np.array(observed), row_count
            )
            state = newton.take_newton_step(
                state, derivatives[None], np.array([penalty])
            )
        if state.status[0] != newton.RUNNING:
            break
    if state.status[0] != newton.CONVERGED:
        raise InputError(
            "The pooled model overflows; look for absurd targets or prices."
        )
    return state.beta[0]


def estimate_hotel_levels(train_df: DataFrame, beta: np.ndarray) -> DataFrame:
    """Return each hotel's ``train_rows`` and the ``hotel_level`` that equates total predicted and observed demand."""
    level = F.when(
        F.sum("target") > 0, F.try_divide(F.sum("target"), F.sum(price_effect(beta)))
    ).otherwise(0.0)
    return train_df.groupBy("hotel_id").agg(
        F.count("*").alias("train_rows"), level.alias("hotel_level")
    )
