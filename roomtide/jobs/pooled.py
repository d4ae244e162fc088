"""Fit, persist and evaluate the pooled price model, used for hotels with too little data for their own model."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.text import LOG_OWN_PRICE
from roomtide.jobs.forecast import LAST_TRAINING_NIGHT
from roomtide.jobs.output import skipped_hotels
from roomtide.models.folds import HOTEL_KEYS
from roomtide.models.glm.pooled import (
    LOG_MARKET_PRICE,
    TERMS,
    fit_pooled,
    estimate_hotel_levels,
    build_pooled_rows,
    price_effect,
)
from roomtide.models.metrics import score
from roomtide.models.model_input import hotels_in_scope, parse_lines
from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.session import materialize, run_concurrently
from roomtide.settings import ModelSettings
from roomtide.sources.csv_tables import write_csv, write_csv_by_hotel
from roomtide.sources.tables import read_parquet, write_parquet

PENALTY = 0.0001
COEFFICIENTS, LEVELS, PREDICTIONS, SCORES = (
    f"pooled_{name}" for name in ("terms", "levels", "predictions", "scores")
)


def predict_pooled(rows: DataFrame, model_dir: str) -> DataFrame:
    """Apply the saved model to the output of ``build_pooled_rows``, dropping hotels it was not trained on."""
    spark = rows.sparkSession
    beta = dict(read_parquet(spark, model_dir, COEFFICIENTS).collect())
    prediction = F.col("hotel_level") * price_effect(
        np.array([beta[name] for name in TERMS])
    )
    joined = salted_join(
        rows, read_parquet(spark, model_dir, LEVELS), HOTEL_KEYS, F.xxhash64("line_id")
    )
    return joined.select(
        "line_id",
        "hotel_id",
        "stay_date",
        "dba",
        "target",
        prediction.alias("prediction"),
    )


def run_pooled_model(
    lines: DataFrame,
    output_dir: str,
    last_training_night: date = LAST_TRAINING_NIGHT,
    penalty: float = PENALTY,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit the model on nights up to ``last_training_night``, save it, and evaluate it on later nights.

    Writes the shared coefficients, per-hotel levels, test set predictions, scores, and a report of hotels
    without training rows, overwriting any previous output. Returns the scores, with one row per hotel that
    has training rows. Error metrics are null for hotels without test rows.
    """
    spark = lines.sparkSession
    rows = materialize(
        build_pooled_rows(
            parse_lines(lines, settings).withColumnRenamed(
                settings.primary_target, "target"
            )
        )
    )
    is_train = F.col("stay_date") <= last_training_night
    beta = fit_pooled(rows.filter(is_train), penalty)
    write_parquet(
        spark.createDataFrame(pa.table({"term": TERMS, "beta": beta})).coalesce(1),
        output_dir,
        COEFFICIENTS,
    )
    levels = write_parquet(
        estimate_hotel_levels(rows.filter(is_train), beta), output_dir, LEVELS
    )

    predictions = materialize(predict_pooled(rows.filter(~is_train), output_dir))
    test_metrics = score(
        predictions.withColumn("weight", F.lit(1)),
        HOTEL_KEYS,
        F.count("*").alias("test_rows"),
    )
    scores = materialize(
        shuffle_join(levels, test_metrics, HOTEL_KEYS, "left").select(
            "hotel_id",
            "train_rows",
            F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
            "hotel_level",
            F.lit(beta[TERMS.index(LOG_OWN_PRICE)]).alias("elasticity"),
            F.lit(beta[TERMS.index(LOG_MARKET_PRICE)]).alias("cross_elasticity"),
            "mae",
            "poisson_deviance",
        )
    )
    untrained_hotels = skipped_hotels(
        hotels_in_scope(lines, settings), levels, "no_training_rows"
    )
    writes = [
        partial(write_csv_by_hotel, predictions, output_dir, PREDICTIONS),
        partial(write_csv, scores, output_dir, SCORES),
        partial(write_csv, untrained_hotels, output_dir, "reports/skipped_hotels"),
    ]
    run_concurrently(spark, writes)
    return scores
