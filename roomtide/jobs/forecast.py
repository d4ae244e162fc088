"""Train and save per-hotel demand models, and use them to forecast later stay dates."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import build_lead_time_array
from roomtide.models.baseline import with_lead_time_mean
from roomtide.models.comparison import BASELINE
from roomtide.models.folds import HOTEL_KEYS
from roomtide.models.glm.design import with_term_vector
from roomtide.models.glm.ridge import POISSON, linear_predictor
from roomtide.models.model_input import parse_unlabelled_lines
from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.plans.models import FoldPlan, GlmPlan
from roomtide.session import materialize
from roomtide.settings import ModelSettings
from roomtide.sources.csv_tables import write_csv_by_hotel
from roomtide.sources.tables import read_parquet, write_parquet

LAST_TRAINING_NIGHT = date(2026, 1, 31)
MODELS = "demand_models"
PREDICTIONS = "predictions"

_MODEL_SCHEMA = (
    "hotel_id string, means array<double>, target_mean double, tokens array<string>, terms array<string>, "
    "beta array<double>, alpha_selected double"
)


def train_models(
    model_input: DataFrame,
    model_folder: str,
    training_cutoff: date = LAST_TRAINING_NIGHT,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on stay dates through ``training_cutoff`` and overwrite the model table with one row per hotel.

    Each row holds the mean pickup by lead time and overall. For hotels with enough complete rows, it also
    holds the competitors, terms, coefficients and tuned penalty of a ridge Poisson regression. The table
    is empty if no hotel in scope has training data.
    """
    fold_plan = FoldPlan(model_input, replace(settings, stay_end=training_cutoff))
    if fold_plan.parsed.isEmpty():
        return write_parquet(
            model_input.sparkSession.createDataFrame([], _MODEL_SCHEMA),
            model_folder,
            MODELS,
        )
    glm_plan = GlmPlan(fold_plan, [POISSON], whole_history=True)
    regressions = shuffle_join(
        glm_plan.tuned, glm_plan.fold_terms.select("hotel_id", "tokens"), HOTEL_KEYS
    )
    means = fold_plan.rows.groupBy(HOTEL_KEYS).agg(
        build_lead_time_array("avg(target) FILTER (WHERE dba = {lead})").alias("means"),
        F.avg("target").alias("target_mean"),
    )
    model_params = regressions.select(
        "hotel_id", "tokens", "terms", "beta", "alpha_selected"
    )
    return write_parquet(
        shuffle_join(means, model_params, HOTEL_KEYS, "left"), model_folder, MODELS
    )


def predict_demand(
    model_input: DataFrame,
    model_folder: str,
    output: str,
    training_cutoff: date = LAST_TRAINING_NIGHT,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Score stay dates after ``training_cutoff`` with the saved models and write one CSV per hotel.

    Input rows do not need a target. Uses the regression if the hotel has one and the row has all its features,
    and otherwise falls back to the baseline. Hotels without a saved model get model 'none' and a null prediction.
    """
    scoring_df = parse_unlabelled_lines(model_input, settings).filter(
        F.col("stay_date") > training_cutoff
    )
    models = read_parquet(model_input.sparkSession, model_folder, MODELS)
    use_regression = F.expr("beta IS NOT NULL AND is_complete")
    model_name = (
        F.when(use_regression, POISSON)
        .when(F.isnotnull("target_mean"), BASELINE)
        .otherwise("none")
    )
    prediction = F.when(
        use_regression, F.exp(linear_predictor(settings.glm))
    ).otherwise(F.col("prediction"))
    joined_df = with_term_vector(
        salted_join(scoring_df, models, HOTEL_KEYS, F.xxhash64("line_id"), "left")
    )
    predictions = materialize(
        with_lead_time_mean(joined_df).select(
            "line_id",
            "hotel_id",
            "stay_date",
            "dba",
            model_name.alias("model"),
            F.when(use_regression, F.col("alpha_selected")).alias("alpha_selected"),
            prediction.alias("prediction"),
        )
    )
    write_csv_by_hotel(predictions, output, PREDICTIONS)
    return predictions
