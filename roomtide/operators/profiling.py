"""Validation and profiling of the raw feeds, recommended before building a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.stats import is_valid_price

ACCEPTED = "ok"

# Validation rules per feed, in evaluation order. Each maps a failure reason to the condition a row must meet.
_KEY_RULES = {
    "no_hotel": "hotel_id IS NOT NULL",
    "no_stay_date": "stay_date IS NOT NULL",
}
_RATE_RULES = _KEY_RULES | {
    "no_created_at": "created_at IS NOT NULL",
    "bad_price": "price > 0 AND price < double('infinity')",
}
_RULES = {
    "reservations": _KEY_RULES | {"no_booked_at": "booked_at IS NOT NULL"},
    "rate_amounts": _RATE_RULES,
    "ota_rates": _RATE_RULES,
    "inventories": _KEY_RULES | {"inactive": "is_active", "no_rooms": "total_qty > 0"},
}

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# HyperLogLog sketches use 2 ** 14 registers, for a standard error below one percent.
_SKETCH_BITS = 14


def with_validation_result(feed: DataFrame, table_name: str) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule the row fails, or 'ok'."""
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in _RULES[table_name].items()
    )
    return feed.withColumn(
        "verdict", F.expr(f"CASE {' '.join(cases)} ELSE '{ACCEPTED}' END")
    )


def count_validation_results(validation_results: DataFrame) -> DataFrame:
    """Count rows and distinct hotels per ``source_table`` and ``verdict``."""
    table_row_count = F.sum("row_count").over(Window.partitionBy("source_table"))
    return (
        validation_results.groupBy("source_table", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("hotel_id").alias("hotel_count"),
        )
        .withColumn("row_pct", 100.0 * F.col("row_count") / table_row_count)
    )


def summarize_quote_prices(quotes: DataFrame) -> DataFrame:
    """Compute each competitor's quote count, price range and approximate 1st, 50th and 99th percentiles."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "price", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        quotes.filter(
            "hotel_id IS NOT NULL AND stay_date IS NOT NULL AND created_at IS NOT NULL"
        )
        .filter(is_valid_price(F.col("price")))
        .groupBy(F.col("hotel_id").alias("competitor_id"))
        .agg(
            F.count("*").alias("quotes"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def estimate_booking_coverage(versions: DataFrame) -> DataFrame:
    """Estimate distinct counts of bookings, booked nights and dates, per hotel and for the portfolio.

    Distinct values are scoped to a hotel, so the portfolio totals are sums of the per-hotel counts.
    """
    sketch_inputs = {
        "bookings": F.col("reservation_id"),
        "booked_nights": F.xxhash64("reservation_id", "stay_date"),
        "stay_dates": F.unix_date("stay_date"),
        "decision_dates": F.unix_date("decision_date"),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in sketch_inputs.items()
    )
    count_cols = ["row_count", *sketch_inputs]
    return (
        versions.filter("reservation_id IS NOT NULL")
        .groupBy("hotel_id")
        .agg(F.count("*").alias("row_count"), *estimates)
        .rollup("hotel_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr(
            "nvl2(hotel_id, 'hotel', 'portfolio') AS grain",
            "coalesce(hotel_id, 'ALL') AS hotel_id",
            *count_cols,
        )
    )
