"""Diagnostics for reviewing the models before they are used for pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.text import LOG_OWN_PRICE
from roomtide.jobs.output import publish
from roomtide.models.folds import HOTEL_KEYS
from roomtide.models.glm.ridge import POISSON
from roomtide.models.trees.features import MODEL_READY
from roomtide.operators.joins import shuffle_join
from roomtide.plans.models import FoldPlan, GlmPlan, TreePlan
from roomtide.session import materialize, run_concurrently
from roomtide.settings import ModelSettings


def price_evidence(
    hotels: DataFrame,
    coefficients: DataFrame,
    price_response: DataFrame,
    learning_curve: DataFrame,
) -> DataFrame:
    """Return each hotel's own-price elasticity from the Poisson GLM and the tree model, with a ``verdict``.

    Demand 'falls' or 'rises' with price if the clustered confidence interval excludes zero and the tree elasticity
    has the same sign. Otherwise the verdict is 'unclear', or 'unmeasured' if either estimate is missing.
    ``best_trees`` is the tree count that minimises the learning curve. Both estimates use rows with an own price.
    """
    is_model_ready = F.col("dataset_used") == MODEL_READY
    own_price_coefficients = coefficients.filter(
        (F.col("model") == POISSON) & (F.col("term") == LOG_OWN_PRICE)
    )
    for metrics in (
        own_price_coefficients.selectExpr(
            *HOTEL_KEYS, "beta AS glm_elasticity", "ci_low", "ci_high"
        ),
        price_response.filter(is_model_ready)
        .groupBy(HOTEL_KEYS)
        .agg(F.avg("elasticity").alias("tree_elasticity")),
        learning_curve.filter(is_model_ready & F.col("is_best")).selectExpr(
            *HOTEL_KEYS, "trees AS best_trees"
        ),
    ):
        hotels = shuffle_join(hotels, metrics, HOTEL_KEYS, "left")
    verdict = (
        F.when(F.expr("ci_high IS NULL OR tree_elasticity IS NULL"), "unmeasured")
        .when(F.expr("ci_high < 0 AND tree_elasticity < 0"), "falls")
        .when(F.expr("ci_low > 0 AND tree_elasticity > 0"), "rises")
        .otherwise("unclear")
    )
    return hotels.withColumn("verdict", verdict)


def run_model_review(
    lines: DataFrame, output_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Write the model review reports and return the per-hotel elasticity summary.

    The reports are the clustered coefficients, the price response and learning curves, and the elasticity summary.
    The tree ensembles are trained once for both curves. The run summary counts hotels by verdict.
    """
    spark = lines.sparkSession
    fold_plan = FoldPlan(lines, settings)
    glm_plan = GlmPlan(fold_plan, whole_history=True)
    tree_plan = TreePlan(fold_plan)
    coefficients, curves = run_concurrently(
        spark,
        [
            lambda: materialize(glm_plan.clustered_coefficients.drop("seed", "fold")),
            tree_plan.both_curves,
        ],
    )
    learning_curve, price_response = map(materialize, curves)
    elasticity_summary = materialize(
        price_evidence(
            fold_plan.rows.select(HOTEL_KEYS).distinct(),
            coefficients,
            price_response,
            learning_curve,
        )
    )
    reports = {
        "clustered_coefficients": coefficients,
        "price_response": price_response,
        "learning_curve": learning_curve,
        "price_evidence": elasticity_summary,
    }
    publish(
        spark,
        output_dir,
        settings,
        {},
        reports,
        elasticity_summary.groupBy("verdict").agg(F.count("*").alias("hotels")),
    )
    return elasticity_summary
