"""Feature importance for the boosted trees, based on split gain and Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.stats import stddev_or_zero
from roomtide.models.folds import FOLD_KEYS
from roomtide.models.ranking import top_lists
from roomtide.models.trees.features import DATASET_KEYS

_FIT_KEYS = [*FOLD_KEYS, "dataset_used"]


def compute_gain_importance(models: DataFrame, forests: DataFrame) -> DataFrame:
    """Compute the split count and mean gain per model and feature. Both are 0 for unused features."""
    split_stats_df = (
        forests.select(
            *_FIT_KEYS, F.inline(F.arrays_zip("feature", "gain")).alias("place", "gain")
        )
        .filter("gain > 0")
        .groupBy(*_FIT_KEYS, "place")
        .agg(F.count("*").alias("splits"), F.avg("gain").alias("gain"))
    )
    features_df = models.select(
        *_FIT_KEYS, F.posexplode("features").alias("place", "feature")
    )
    return (
        features_df.join(split_stats_df, [*_FIT_KEYS, "place"], "left")
        .fillna(0, ["splits", "gain"])
        .drop("place")
    )


def gain_summary(per_fold_df: DataFrame) -> DataFrame:
    """Rank each dataset's features by mean gain across folds."""
    rank_window = Window.partitionBy(DATASET_KEYS).orderBy(
        F.desc("mean_gain"), "feature"
    )
    return (
        per_fold_df.groupBy(*DATASET_KEYS, "feature")
        .agg(
            F.count("*").alias("folds"),
            F.avg("gain").alias("mean_gain"),
            stddev_or_zero("gain").alias("sd_gain"),
            F.avg("splits").alias("mean_splits"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
    )


def row_contributions(explained_df: DataFrame) -> DataFrame:
    """Explode each explained prediction into one row per ``feature`` with its ``contribution``."""
    pairs = F.inline(F.arrays_zip("features", "contributions")).alias(
        "feature", "contribution"
    )
    return explained_df.select("*", pairs).drop("features", "contributions")


def fold_contributions(contributions_df: DataFrame) -> DataFrame:
    """Compute the mean absolute contribution per model and feature, and its share of the model's total."""
    model_total = F.sum("mean_abs_shap").over(Window.partitionBy(_FIT_KEYS))
    return (
        contributions_df.groupBy(*_FIT_KEYS, "feature")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs("contribution")).alias("mean_abs_shap"),
        )
        .withColumn("shap_share", F.try_divide("mean_abs_shap", model_total))
    )


def contribution_summary(per_fold_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of contributions across folds, per dataset and feature."""
    return per_fold_df.groupBy(*DATASET_KEYS, "feature").agg(
        F.count("*").alias("folds"),
        F.avg("mean_abs_shap").alias("mean_abs_shap"),
        stddev_or_zero("mean_abs_shap").alias("sd_abs_shap"),
        F.avg("shap_share").alias("shap_share"),
        stddev_or_zero("shap_share").alias("sd_shap_share"),
    )


def select_top_features(summary_df: DataFrame) -> DataFrame:
    """Select each dataset's top features by mean absolute Shapley value, overall and among price features."""
    return top_lists(
        summary_df, DATASET_KEYS, "feature", F.col("mean_abs_shap")
    ).select(
        *DATASET_KEYS,
        "list_name",
        "rank_no",
        "feature",
        "folds",
        "mean_abs_shap",
        "shap_share",
    )
