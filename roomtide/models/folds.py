"""Cross-validation folds grouped by stay date, so no date appears in both the training and test sets.

Folds are computed from *calendars*: one row per hotel, with a ``nights`` array of row counts and sums
per stay date. A calendar's size is bounded by the stay window, regardless of the hotel's row count.

Model rows have a ``target``, a ``weight`` (the number of source rows they represent) and a ``ticket``
(a hash used to distribute a hotel's rows across tasks).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.session import partitions_for_cores
from roomtide.settings import SplitRule

HOTEL_KEYS = ["hotel_id"]
FOLD_KEYS = ["hotel_id", "seed", "fold"]
FOLD_SIZE_COLUMNS = ["train_rows", "test_rows"]
SPLIT_ITER = "seed * 100 + fold"


def build_calendars(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with a ``nights`` array of aggregates sorted by stay date."""
    totals = {
        "row_count": "weight",
        "total": "weight * target",
        "squares": "weight * target * target",
    }
    return (
        rows.groupBy(*keys, "stay_date")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .repartition(partitions_for_cores(rows.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("stay_date", *totals))).alias("nights")
        )
    )


def _assign_shuffled_folds(night_count: Column, seed: Column, num_folds: int) -> Column:
    """Assign nights to folds of near-equal size using a seeded Mersenne Twister shuffle."""

    @F.pandas_udf("array<int>")
    def assign_folds(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        rng, assignments = np.random.RandomState(), {}
        for count, seed_value in set(zip(counts, seeds)):
            rng.seed(seed_value)
            fold_ids = np.sort(np.arange(count, dtype=np.int32) % num_folds) + 1
            assignments[count, seed_value] = fold_ids[rng.permutation(count).argsort()]
        return pd.Series([assignments[key] for key in zip(counts, seeds)])

    return assign_folds(night_count, seed)


def with_train_test_split(
    folds: DataFrame,
    rule: SplitRule,
    held_out: str = "array_contains(test_dates, night.stay_date)",
) -> DataFrame:
    """Split ``nights`` into training and test sets, count their rows and flag ``usable`` folds.

    ``held_out`` is a SQL predicate on a ``night`` at index ``i``. In the output, ``nights`` holds the
    training set, summarised by ``target_mean`` and ``target_variance``; the test set is in
    ``test_nights`` and ``test_dates``.
    """
    splits_sql = f"filter(nights, (night, i) -> NOT ({held_out})), filter(nights, (night, i) -> {held_out})"
    sum_args = {
        "train_rows": "train_nights.row_count, 0L",
        "test_rows": "test_nights.row_count, 0L",
        "total": "train_nights.total, 0D",
        "squares": "train_nights.squares, 0D",
    }
    derived_columns = {
        "nights": "train_nights",
        "test_dates": "test_nights.stay_date",
        "target_mean": "try_divide(total, train_rows)",
        "target_variance": "try_divide(abs(squares - try_divide(total * total, train_rows)), train_rows - 1)",
        "usable": f"train_rows >= {rule.min_train_rows} AND test_rows >= {rule.min_test_rows}",
    }
    # A generator evaluates the split once; a projection would be re-evaluated in every downstream filter.
    return (
        folds.selectExpr(
            "*", f"inline(array(struct({splits_sql}))) AS (train_nights, test_nights)"
        )
        .withColumns(
            {
                name: F.expr(f"aggregate({args}, (a, b) -> a + b)")
                for name, args in sum_args.items()
            }
        )
        .withColumns({name: F.expr(sql) for name, sql in derived_columns.items()})
        .drop("train_nights", "total", "squares")
    )


def split(
    calendar: DataFrame, rule: SplitRule, seed: Column, fold_column: str = "fold"
) -> DataFrame:
    """Return one row per calendar and fold (1-based), dropping calendars with fewer nights than folds."""
    folds = (
        calendar.where(F.size("nights") >= rule.folds)
        .withColumn("dealt", _assign_shuffled_folds(F.size("nights"), seed, rule.folds))
        .withColumn(fold_column, F.expr(f"explode(sequence(1, {rule.folds}))"))
    )
    return with_train_test_split(folds, rule, f"dealt[i] = {fold_column}").drop("dealt")


def restrict_folds(
    folds: DataFrame, subsets: DataFrame, keys: Sequence[str], rule: SplitRule
) -> DataFrame:
    """Apply existing folds to the calendars of row subsets, keeping the folds that remain usable."""
    return (
        with_train_test_split(shuffle_join(folds, subsets, keys), rule)
        .where("usable")
        .drop("test_nights")
    )


def get_test_rows(rows: DataFrame, folds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each fold's test rows. Including stay date in the join key spreads large hotels across tasks."""
    test_nights = folds.withColumn("stay_date", F.explode("test_dates")).drop(
        "test_dates"
    )
    return shuffle_join(rows, test_nights, [*keys, "stay_date"])


def get_training_rows(
    rows: DataFrame, folds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each row once per fold whose training set includes its stay date."""
    return salted_join(rows, folds, keys, F.col("ticket")).where(
        "NOT array_contains(test_dates, stay_date)"
    )
