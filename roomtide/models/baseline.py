"""Baseline model for comparison: predict a hotel's mean pickup at the same lead time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import build_lead_time_array
from roomtide.models.folds import (
    FOLD_KEYS,
    FOLD_SIZE_COLUMNS,
    HOTEL_KEYS,
    get_test_rows,
)
from roomtide.models.metrics import score
from roomtide.settings import SplitRule


def predict(
    rows: DataFrame, folds: DataFrame, keys: Sequence[str] = tuple(HOTEL_KEYS)
) -> DataFrame:
    """Return each fold's test rows with the baseline ``prediction``.

    Rows whose lead time is null or unseen in training fall back to the overall training
    mean and are flagged with ``used_fallback``.
    """
    model_columns = list(
        dict.fromkeys(
            [*keys, *FOLD_KEYS, *FOLD_SIZE_COLUMNS, "target_mean", "test_dates"]
        )
    )
    lead_time_filter = "FILTER (WHERE dba = {lead})"
    means = (
        rows.groupBy(*keys, "stay_date")
        .agg(
            build_lead_time_array(f"sum(weight * target) {lead_time_filter}").alias(
                "totals"
            ),
            build_lead_time_array(f"sum(weight) {lead_time_filter}").alias("counts"),
        )
        .join(folds.select(model_columns).hint("merge"), list(keys))
        .filter("NOT array_contains(test_dates, stay_date)")
        .groupBy(model_columns)
        .agg(
            build_lead_time_array("sum(totals[{lead}]) / sum(counts[{lead}])").alias(
                "means"
            )
        )
    )
    return with_lead_time_mean(get_test_rows(rows, means, keys))


def with_lead_time_mean(rows: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``used_fallback`` to rows already joined to their model's ``means``."""
    return rows.selectExpr(
        "*",
        "coalesce(means[dba], target_mean) AS prediction",
        "means[dba] IS NULL AS used_fallback",
    )


def holdout(
    rows: DataFrame, folds: DataFrame, keys: Sequence[str] = tuple(HOTEL_KEYS)
) -> DataFrame:
    """Compute the baseline's holdout error metrics for each fold."""
    return score(predict(rows, folds, keys), [*FOLD_KEYS, *FOLD_SIZE_COLUMNS])


def summarize_target_balance(
    rows: DataFrame, folds: DataFrame, rule: SplitRule
) -> DataFrame:
    """Compute both targets' train and test means per fold, and whether the secondary target can be scored."""
    in_test = "array_contains(test_dates, stay_date)"
    split_filters = {
        "train": f"FILTER (WHERE NOT {in_test})",
        "test": f"FILTER (WHERE {in_test})",
    }
    min_rows = {"train": rule.min_train_rows, "test": rule.min_test_rows}
    scorable = " AND ".join(
        f"sum(secondary_count) {split_filters[s]} >= {min_rows[s]}"
        for s in split_filters
    )
    return (
        rows.groupBy("hotel_id", "stay_date")
        .agg(
            F.sum("target").alias("primary_total"),
            F.count("target").alias("primary_count"),
            F.sum("secondary").alias("secondary_total"),
            F.count("secondary").alias("secondary_count"),
        )
        .join(folds.hint("merge"), "hotel_id")
        .groupBy(*FOLD_KEYS, *FOLD_SIZE_COLUMNS, "test_dates")
        .agg(
            *(
                F.expr(
                    f"try_divide(sum({t}_total) {filter_sql}, sum({t}_count) {filter_sql}) AS {split}_{t}_mean"
                )
                for t in ("primary", "secondary")
                for split, filter_sql in split_filters.items()
            ),
            F.expr(scorable).alias("scorable"),
        )
    )


def secondary_diagnostics(rows: DataFrame, balance: DataFrame) -> DataFrame:
    """Return a 'means' row per fold and, if scorable, a 'metrics' row for the secondary-target baseline."""
    labelled = rows.filter("secondary IS NOT NULL").withColumn(
        "target", F.col("secondary")
    )
    folds = balance.filter("scorable").withColumnRenamed(
        "train_secondary_mean", "target_mean"
    )
    stat_columns = balance.drop(*FOLD_KEYS, "test_dates", "scorable").columns
    metrics = (
        f"{name} AS secondary_{name}"
        for name in ["mae", "wape", "bias", "poisson_deviance"]
    )
    return balance.selectExpr(
        *FOLD_KEYS, "'means' AS row_kind", *stat_columns
    ).unionByName(
        holdout(labelled, folds).selectExpr(
            *FOLD_KEYS, "'metrics' AS row_kind", *metrics
        ),
        allowMissingColumns=True,
    )
