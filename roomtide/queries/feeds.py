"""Queries that run directly on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs.validation import run_validation
from roomtide.operators import profiling
from roomtide.operators.hotels import get_active_hotels, parse_competitor_listings
from roomtide.operators.inventory import rooms_by_night
from roomtide.operators.reservations import get_booking_versions
from roomtide.session import new_work_dir
from roomtide.sources.tables import Sources


def competitor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each active hotel's competitors from its JSON settings, with a token safe for column names."""
    return parse_competitor_listings(
        get_active_hotels(Sources.from_folder(spark, data_dir)["hotels"])
    )


def inventory_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms on sale, sold and remaining, plus occupancy, per hotel and stay date."""
    return rooms_by_night(Sources.from_folder(spark, data_dir)["inventories"])


def source_row_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the source rows that the panels would silently drop, and count them by reason."""
    output_dir = output_dir or new_work_dir(spark, "validation")
    return run_validation(Sources.from_folder(spark, data_dir), output_dir)


def approx_quote_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and outlier bounds of each competitor's full quote history."""
    return profiling.summarize_quote_prices(
        Sources.from_folder(spark, data_dir)["ota_rates"]
    )


def approx_booking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of bookings, booked nights and dates, per hotel and for the portfolio."""
    reservations = Sources.from_folder(spark, data_dir)["reservations"]
    return profiling.estimate_booking_coverage(get_booking_versions(reservations))
