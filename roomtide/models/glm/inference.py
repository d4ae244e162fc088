"""Inference for unpenalised GLMs: coefficients, significance and goodness of fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.special import log_gamma
from roomtide.functions.stats import stddev_or_zero
from roomtide.functions.text import LOG_OWN_PRICE
from roomtide.models.folds import FOLD_SIZE_COLUMNS, get_training_rows
from roomtide.models.glm.design import DESIGN_KEYS, FIXED_TERMS
from roomtide.models.glm.fit import try_fit_glms
from roomtide.models.glm.ridge import FIT_KEYS, build_problems, linear_predictor
from roomtide.models.ranking import top_lists
from roomtide.models.tasks import TrainingExamples
from roomtide.settings import GlmSettings

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def fit_maximum_likelihood(
    examples: TrainingExamples, folds_df: DataFrame
) -> DataFrame:
    """Fit an unpenalised GLM per fold. Failed fits report the reason in ``outcome``."""
    return try_fit_glms(examples, build_problems(folds_df, F.lit([0.0])))


def _confidence_interval(estimate_col: str) -> list[Column]:
    margin = Z_95 * F.col("std_error")
    return [
        (F.col(estimate_col) - margin).alias("ci_low"),
        (F.col(estimate_col) + margin).alias("ci_high"),
    ]


def coefficients(fits_df: DataFrame) -> DataFrame:
    """Return the estimate, standard error, p-value and 95% confidence interval per fit and term."""
    stat_cols = "beta", "std_error", "pvalue"
    terms = F.inline(F.arrays_zip("terms", *stat_cols)).alias("term", *stat_cols)
    return fits_df.select(*FIT_KEYS, terms).select("*", *_confidence_interval("beta"))


def summarize_coefficients(coefficients_df: DataFrame) -> DataFrame:
    """Aggregate coefficient statistics and sign consistency across folds, per hotel, model and term."""
    sign_consistency_sql = "try_divide(greatest(count_if(beta > 0), count_if(beta < 0)), count_if(beta != 0))"
    return coefficients_df.groupBy("hotel_id", "model", "term").agg(
        F.count("*").alias("folds"),
        F.avg("beta").alias("beta_mean"),
        stddev_or_zero("beta").alias("beta_sd"),
        F.avg("pvalue").alias("pvalue_mean"),
        F.median("pvalue").alias("pvalue_median"),
        F.avg("ci_low").alias("ci_low_mean"),
        F.avg("ci_high").alias("ci_high_mean"),
        F.expr(sign_consistency_sql).alias("sign_consistency"),
    )


def select_top_terms(summary_df: DataFrame) -> DataFrame:
    """Return each hotel's top terms by absolute mean coefficient, overall and among price terms."""
    keys = ["hotel_id", "model"]
    stat_cols = ["folds", "beta_mean", "beta_sd", "pvalue_mean", "sign_consistency"]
    ranked_df = top_lists(summary_df, keys, "term", F.abs("beta_mean"))
    return ranked_df.select(*keys, "list_name", "term", "rank_no", *stat_cols)


def compute_elasticities(fits_df: DataFrame) -> DataFrame:
    """Return each fit's own-price elasticity and cross-price elasticity (sum of competitor coefficients).

    The model is log-log, so these coefficients give the percent change in demand per 1% change in price.
    """
    own_price_idx = FIXED_TERMS.index(LOG_OWN_PRICE)
    num_fixed = len(FIXED_TERMS)
    cross_elasticity_sql = (
        f"aggregate(slice(beta, {num_fixed + 1}, size(beta)), 0D, (a, b) -> a + b)"
    )
    estimates_df = fits_df.selectExpr(
        "hotel_id",
        "train_rows AS nobs",
        f"size(beta) - {num_fixed} AS competitors",
        f"beta[{own_price_idx}] AS elasticity",
        f"std_error[{own_price_idx}] AS std_error",
        f"if(size(beta) > {num_fixed}, {cross_elasticity_sql}, NULL) AS cross_elasticity",
    )
    return estimates_df.select(
        *estimates_df.columns[:-1],
        *_confidence_interval("elasticity"),
        "cross_elasticity",
    )


def _log_likelihood(log_mean_sql: str) -> Column:
    """Return the per-row log-likelihood for a log mean, omitting terms that depend only on the target."""
    cost_sql = f"nvl2(spread, (target + 1 / spread) * log1p(spread * exp({log_mean_sql})), exp({log_mean_sql}))"
    return F.expr(f"target * {log_mean_sql} - {cost_sql}")


def diagnostics(
    examples_df: DataFrame,
    fits_df: DataFrame,
    penalties_df: DataFrame,
    settings: GlmSettings,
) -> DataFrame:
    """Compute deviance, pseudo R-squared and information criteria for each fit on its training rows.

    Rows are pre-aggregated by target value, so log-gamma is evaluated only a few times per fit.
    """
    fits_df = fits_df.selectExpr(
        "*", "nullif(dispersion, 0) AS spread", "size(beta) AS k"
    )
    group_cols = [*FIT_KEYS, *FOLD_SIZE_COLUMNS, "spread", "k"]
    target = F.col("target")
    dispersion = F.col("spread")
    weight = F.col("weight")
    negbin_term = (
        log_gamma(target + 1 / dispersion)
        - log_gamma(1 / dispersion)
        + target * F.ln(dispersion)
    )
    constant = F.coalesce(negbin_term, F.lit(0.0)) - log_gamma(target + 1)
    saturated = F.coalesce(_log_likelihood("ln(target)"), F.lit(0.0))
    return (
        get_training_rows(examples_df, fits_df, DESIGN_KEYS)
        .withColumn("link", linear_predictor(settings))
        .groupBy(*group_cols, "target_mean", "target")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * _log_likelihood("link")).alias("fitted"),
        )
        .groupBy(group_cols)
        .agg(
            F.sum(2 * (weight * saturated - F.col("fitted"))).alias("deviance"),
            F.sum(2 * weight * (saturated - _log_likelihood("ln(target_mean)"))).alias(
                "null_deviance"
            ),
            F.sum(weight * (saturated + constant)).alias("best"),
        )
        .join(penalties_df, FIT_KEYS)
        .selectExpr(
            *FIT_KEYS,
            "train_rows AS nobs",
            "test_rows",
            "alpha_selected",
            "spread AS nb_dispersion_used",
            "deviance",
            "null_deviance",
            "1 - try_divide(deviance, null_deviance) AS deviance_r2",
            "1 - try_divide(best - deviance / 2, best - null_deviance / 2) AS mcfadden_r2",
            "2 * (k - best) + deviance AS aic",
            "deviance - (train_rows - k) * ln(train_rows) AS bic",
        )
    )
