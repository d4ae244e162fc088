"""Model features derived from the as-of panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.calendar import lead_time_dummies, seasonal_terms
from roomtide.functions.lead_times import (
    DECISION_DAY_KEY,
    NIGHT_KEY,
    explode_decision_days,
)
from roomtide.functions.text import LOG_OWN_PRICE, OWN_PRICE_MISSING, to_column_token
from roomtide.operators.panels import OWN_PRICE_LABELS
from roomtide.settings import BOOKINGS_TARGET, MAX_LEAD_TIME, ROOMS_TARGET

SPOT_CHECK_ROWS = 100


def build_model_features(panel_df: DataFrame) -> DataFrame:
    """Build targets, log price, lead-time dummies and seasonal terms for every panel row.

    Net demand is excluded because cancellations are not yet known on the decision day.
    """
    return panel_df.select(
        *DECISION_DAY_KEY,
        F.col("lead_time").alias("dba"),
        (F.col("lead_time") / MAX_LEAD_TIME).alias("dba_norm_7"),
        *(dummy.alias(name) for name, dummy in lead_time_dummies("lead_time").items()),
        "total_rooms",
        "own_price_selected",
        F.ln("own_price_selected").alias(LOG_OWN_PRICE),
        *OWN_PRICE_LABELS,
        "comp_count_available",
        F.weekday("stay_date").alias("stay_dow"),
        F.month("stay_date").alias("stay_month"),
        *(term.alias(name) for name, term in seasonal_terms().items()),
        F.isnull("own_price_selected").cast("int").alias(OWN_PRICE_MISSING),
        F.col("gross_rooms_pickup").alias(ROOMS_TARGET),
        F.col("gross_bookings").alias(BOOKINGS_TARGET),
    )


def competitor_features(clipped_series_df: DataFrame) -> DataFrame:
    """Build the price, log price and missing flag per panel row and retained competitor, in long format."""
    nights_df = clipped_series_df.withColumn("token", to_column_token("series_id"))
    return explode_decision_days(nights_df, "clipped_price").selectExpr(
        *NIGHT_KEY,
        "lead_time",
        "series_id AS competitor_id",
        "token",
        "clipped_price AS comp_price_raw",
        "ln(clipped_price) AS log_comp_price_raw",
        "int(clipped_price IS NULL) AS is_missing",
    )


def filter_model_ready(features_df: DataFrame) -> DataFrame:
    """Keep rows usable by price models: those with an own price, a valid target and at least one competitor."""
    return features_df.filter(
        f"own_price_selected IS NOT NULL AND {ROOMS_TARGET} >= 0 AND comp_count_available >= 1"
    )


def select_spot_check_rows(
    features_df: DataFrame, rows_per_hotel: int = SPOT_CHECK_ROWS
) -> DataFrame:
    """Select each hotel's earliest rows for manual review, numbered by ``row_no``."""
    hotel_window = Window.partitionBy("hotel_id").orderBy("stay_date", "decision_date")
    return features_df.withColumn("row_no", F.row_number().over(hotel_window)).filter(
        F.col("row_no") <= rows_per_hotel
    )
