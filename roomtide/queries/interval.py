"""Queries for the interval panel and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.lead_times import DECISION_DAY_KEY, NIGHT_KEY
from roomtide.jobs.exports import export_interval_by_hotel
from roomtide.jobs.interval import run_interval_job
from roomtide.operators import night_features, prices, reservations
from roomtide.plans.interval import IntervalPlan
from roomtide.session import new_work_dir
from roomtide.sources.tables import Sources


def _build_plan(
    spark: SparkSession, data_dir: str, with_rooms: bool = True
) -> IntervalPlan:
    return IntervalPlan(Sources.from_folder(spark, data_dir), with_rooms=with_rooms)


def demand_uncancelled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uncancelled bookings and rooms by stay date and booking date, for all lead times."""
    bookings = _build_plan(spark, data_dir).bookings
    return reservations.aggregate_demand_by_day(
        bookings, reservations.UNCANCELLED_MEASURES
    )


def cumulative_pickup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative bookings and rooms over the week before each booked stay date."""
    plan = _build_plan(spark, data_dir)
    pickup_curve = reservations.build_pickup_curve(
        plan.demand, plan.settings.decision_start
    )
    return pickup_curve.select(*DECISION_DAY_KEY, *reservations.CURVE_MEASURES)


def own_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's lowest active price per stay date and decision day."""
    return prices.explode_interval_prices(
        _build_plan(spark, data_dir).own_prices
    ).selectExpr(
        *NIGHT_KEY, "decision_date", "price AS own_price", "live AS live_rates"
    )


def competitor_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's mean active price per stay date and decision day."""
    return prices.explode_interval_prices(
        _build_plan(spark, data_dir).competitor_prices
    ).selectExpr(
        "competitor_id",
        "stay_date",
        "decision_date",
        "price AS comp_price",
        "live AS live_quotes",
    )


def competitor_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, median and trimmed mean of competitor prices per hotel, stay date and decision day."""
    return prices.explode_market_measures(_build_plan(spark, data_dir).market)


def interval_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, running totals, own and market prices and rooms per booked stay date and decision day."""
    return _build_plan(spark, data_dir).panel


def interval_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual competitor prices used in each long panel row's market statistics."""
    return _build_plan(spark, data_dir).panel_competitor_prices


def interval_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per booked stay date with a column per measure and lead time, targets and missing flags."""
    return night_features.build_wide_panel(_build_plan(spark, data_dir).panel)


def interval_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level, spread and trend of prices and demand over the week before each booked stay date."""
    return night_features.build_window_features(
        _build_plan(spark, data_dir, with_rooms=False).panel
    )


def interval_portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel count, row count and typical missing-price rate for an interval run."""
    return _build_plan(spark, data_dir, with_rooms=False).quality_portfolio


def interval_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hotel's long panel as a CSV with a column per competitor, and summarize those columns."""
    output_dir = output_dir or new_work_dir(spark, "interval-by-hotel")
    return export_interval_by_hotel(Sources.from_folder(spark, data_dir), output_dir)


def interval_panel_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long, wide and feature tables as gzipped CSV, and return each hotel's quality summary."""
    output_dir = output_dir or new_work_dir(spark, "interval")
    return run_interval_job(
        Sources.from_folder(spark, data_dir), output_dir, compress=True
    )
