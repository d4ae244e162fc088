"""Ridge GLMs for prediction: penalty tuning and holdout evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.models.folds import FOLD_KEYS, FOLD_SIZE_COLUMNS, get_test_rows, split
from roomtide.models.glm.design import DESIGN_KEYS, estimate_dispersion, term_indices
from roomtide.models.glm.fit import try_fit_glms, fit_glms
from roomtide.models.metrics import score
from roomtide.models.tasks import TrainingExamples
from roomtide.settings import GlmSettings, SplitRule

POISSON, NEGBIN = FAMILIES = ("poisson", "negbin")
FIT_KEYS = [*FOLD_KEYS, "model"]

_PROBLEM_COLUMNS = [
    *FIT_KEYS,
    *FOLD_SIZE_COLUMNS,
    "design",
    "terms",
    "nights",
    "test_dates",
    "target_mean",
]


def expand_by_family(folds_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Explode each fold into one row per ``model`` family."""
    return folds_df.withColumn("model", F.explode(F.lit(list(families))))


def build_problems(folds_df: DataFrame, alphas: Column) -> DataFrame:
    """Build the ``fit_glms`` input, estimating dispersion from each fold's own training nights."""
    dispersion = F.when(F.col("model") == NEGBIN, estimate_dispersion()).otherwise(0.0)
    return folds_df.select(
        *_PROBLEM_COLUMNS, dispersion.alias("dispersion"), alphas.alias("alphas")
    )


def penalty_grid(settings: GlmSettings) -> Column:
    """Return the distinct penalties as an array literal in ascending order."""
    return F.lit(sorted({float(alpha) for alpha in settings.penalties}))


def linear_predictor(settings: GlmSettings) -> Column:
    """Return the dot product of ``x`` and ``beta``, unrolled so that Spark can use code generation."""
    products = (
        f"coalesce(get(x, {idx}) * get(beta, {idx}), 0)"
        for idx in term_indices(settings)
    )
    return F.expr(" + ".join(products))


def compute_coefficient_paths(
    examples: TrainingExamples, folds_df: DataFrame, settings: GlmSettings
) -> DataFrame:
    """Compute the regularisation path: each term's coefficient at each penalty."""
    grid = penalty_grid(settings)
    return fit_glms(examples, build_problems(folds_df, grid)).select(
        *FIT_KEYS,
        F.array_position(grid, F.col("alpha")).cast("int").alias("alpha_no"),
        "alpha",
        F.inline(F.arrays_zip("terms", "beta")).alias("term", "beta"),
    )


def penalty_search(
    examples: TrainingExamples,
    folds_df: DataFrame,
    split_rule: SplitRule,
    settings: GlmSettings,
) -> DataFrame:
    """Cross-validate each penalty on inner folds of the training nights and flag the best as ``selected``.

    The penalty with the lowest MAE is selected. Ties and folds too small to split use the lowest penalty.
    """
    grid = penalty_grid(settings)
    inner_seed = F.expr(f"seed + fold + if(model = '{NEGBIN}', 100, 0)")
    inner_folds_df = split(folds_df, split_rule, inner_seed, "inner_fold").filter(
        "usable"
    )
    cv_scores_df = (
        fit_glms(examples, build_problems(inner_folds_df, grid), keep=FIT_KEYS)
        .groupBy(*FIT_KEYS, "alpha")
        .agg(
            F.count("*").cast("int").alias("inner_folds"),
            F.avg("test_mae").alias("inner_mae"),
        )
    )
    rank_window = Window.partitionBy(FIT_KEYS).orderBy(
        F.asc_nulls_last("inner_mae"), "alpha"
    )
    return (
        folds_df.select(*FIT_KEYS, F.posexplode(grid).alias("place", "alpha"))
        .join(cv_scores_df, [*FIT_KEYS, "alpha"], "left")
        .select(
            *FIT_KEYS,
            (F.col("place") + 1).alias("alpha_no"),
            "alpha",
            F.coalesce("inner_folds", F.lit(0)).alias("inner_folds"),
            "inner_mae",
            (F.row_number().over(rank_window) == 1).alias("selected"),
        )
    )


def tuned_attempts(examples: TrainingExamples, tuned_folds_df: DataFrame) -> DataFrame:
    """Fit each fold with its ``alpha_selected``. Failed fits report the reason in ``outcome``."""
    fits_df = try_fit_glms(
        examples, build_problems(tuned_folds_df, F.array("alpha_selected"))
    )
    return fits_df.withColumnRenamed("alpha", "alpha_selected")


def holdout(
    examples: TrainingExamples, fits_df: DataFrame, settings: GlmSettings
) -> DataFrame:
    """Score tuned fits on their complete test rows."""
    test_df = get_test_rows(examples.rows, fits_df, DESIGN_KEYS)
    predictions_df = test_df.withColumn("prediction", F.exp(linear_predictor(settings)))
    return score(
        predictions_df, [*FIT_KEYS, *FOLD_SIZE_COLUMNS, "dispersion", "alpha_selected"]
    )
