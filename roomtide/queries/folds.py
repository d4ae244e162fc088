"""Queries for the model input, its cross-validation folds and the baseline model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.models import baseline
from roomtide.models.folds import FOLD_KEYS, FOLD_SIZE_COLUMNS, SPLIT_ITER
from roomtide.models.model_input import require_rows
from roomtide.plans.models import FoldPlan


def model_input_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported model input as typed columns, keeping rows in the modelling window with a valid target."""
    return require_rows(FoldPlan.from_folder(spark, data_dir).parsed)


def stay_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout fold assigned to each hotel and stay date, per seed."""
    folds = FoldPlan.from_folder(spark, data_dir).all_folds
    return folds.select(*FOLD_KEYS, F.inline("test_nights")).selectExpr(
        "hotel_id",
        "seed",
        "stay_date",
        "fold",
        f"{SPLIT_ITER} AS split_iter",
        "row_count",
    )


def fold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's train and test sizes and whether it is large enough to use."""
    return FoldPlan.from_folder(spark, data_dir).all_folds.selectExpr(
        *FOLD_KEYS,
        *FOLD_SIZE_COLUMNS,
        "bigint(size(nights)) AS train_dates",
        "bigint(size(test_nights)) AS test_dates",
        "usable",
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout demand using the hotel's mean pickup at the same lead time."""
    plan = FoldPlan.from_folder(spark, data_dir)
    return baseline.predict(plan.rows, plan.folds).selectExpr(
        "line_id", *FOLD_KEYS, "target AS actual", "prediction", "used_fallback"
    )


def baseline_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's five holdout error metrics per hotel and fold."""
    return FoldPlan.from_folder(spark, data_dir).baseline_holdout


def secondary_target_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance of both targets per fold, with baseline metrics for the bookings target."""
    return FoldPlan.from_folder(spark, data_dir).secondary_diagnostics
