"""Deduplicate booking versions and aggregate them into demand per night and decision day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import (
    NIGHT_KEY,
    build_lead_time_array,
    explode_decision_days,
)
from roomtide.functions.stats import is_valid_price
from roomtide.settings import LEAD_TIMES, MAX_LEAD_TIME

# reservation_id comes first because it is the most selective key, so sort comparisons end early.
BOOKED_NIGHT_KEYS = ["reservation_id", "stay_date", "hotel_id"]
# Status codes of bookings that do not result in a stay.
LOST_STATUSES = ("Canceled", "NoShow")

# SQL expression for one booking's contribution to each demand measure.
PAID_MEASURES = {
    "gross_bookings": "1",
    "gross_rooms_pickup": "coalesce(number_of_rooms, 0)",
    "net_bookings": "if(is_live, 1, 0)",
    "net_rooms_pickup": "if(is_live, coalesce(number_of_rooms, 0), 0)",
}
UNCANCELLED_MEASURES = {
    "gross_bookings": "1",
    "rooms_pickup": "coalesce(number_of_rooms, 0)",
}
_RUNNING_TOTALS = {
    "cumulative_bookings": "gross_bookings",
    "cumulative_rooms": "rooms_pickup",
}
CURVE_MEASURES = [*UNCANCELLED_MEASURES, *_RUNNING_TOTALS]

_VERSION_FIELDS = ["decision_date", "number_of_rooms", "is_paid", "is_live"]


def get_booking_versions(reservations: DataFrame) -> DataFrame:
    """Return versions with a hotel, stay date and booking time, adding ``is_paid`` and ``is_live`` flags."""
    is_live = F.col("canceled_at").isNull() & ~F.col("status_code").isin(*LOST_STATUSES)
    return reservations.filter(
        "hotel_id IS NOT NULL AND stay_date IS NOT NULL AND booked_at IS NOT NULL"
    ).withColumns(
        {
            "decision_date": F.to_date("booked_at"),
            "is_paid": is_valid_price(F.col("price")).eqNullSafe(True),
            "is_live": is_live.eqNullSafe(True),
        }
    )


def version_rank() -> Column:
    """Return the sort key for a booked night's versions: update time (nulls rank as latest), then row ID."""
    return F.struct(
        F.col("pms_updated_at").isNull().alias("undated"), "pms_updated_at", "row_uid"
    )


def get_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each booked night, along with any ``extra_aggs``.

    Uses an aggregation rather than a window, so a key with many versions is reduced to one row
    per input partition before the shuffle, and the same code runs on streaming DataFrames.
    """
    fields = [
        name for name in [*_VERSION_FIELDS, "status_code"] if name in versions.columns
    ]
    latest_version = F.max(F.struct(version_rank().alias("rank"), *fields)).alias(
        "newest"
    )
    return (
        versions.groupBy(BOOKED_NIGHT_KEYS)
        .agg(latest_version, *extra_aggs)
        .select("*", "newest.rank.pms_updated_at", "newest.rank.row_uid", "newest.*")
        .drop("newest", "rank")
    )


def _with_lead_time(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("lead_time", F.datediff("stay_date", "decision_date"))


def filter_paid_bookings(latest_versions: DataFrame) -> DataFrame:
    """Keep paid bookings with a lead time from 0 to ``MAX_LEAD_TIME``, including cancelled ones."""
    return _with_lead_time(latest_versions).filter(
        f"is_paid AND lead_time BETWEEN 0 AND {MAX_LEAD_TIME}"
    )


def filter_uncancelled_bookings(latest_versions: DataFrame) -> DataFrame:
    """Keep live bookings made on or before their stay date, including unpaid ones."""
    return _with_lead_time(latest_versions).filter("is_live AND lead_time >= 0")


def aggregate_demand_by_day(bookings: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Aggregate demand per night and decision day, omitting days without bookings."""
    return bookings.groupBy(*NIGHT_KEY, "decision_date", "lead_time").agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in measures.items())
    )


def aggregate_demand_by_night(
    bookings: DataFrame, measures: dict[str, str]
) -> DataFrame:
    """Aggregate demand per booked night, with each measure as an array indexed by lead time."""
    return bookings.groupBy(NIGHT_KEY).agg(
        *(
            build_lead_time_array(f"sum(if(lead_time = {{lead}}, {sql}, 0))").alias(
                name
            )
            for name, sql in measures.items()
        )
    )


def build_pickup_curve(
    nights: DataFrame, decision_start: date, *extra_measures: str
) -> DataFrame:
    """Explode uncancelled demand to decision days from ``decision_start`` on, with running totals per night.

    The totals start at the maximum lead time and exclude earlier bookings.
    """
    running_totals = {
        name: build_lead_time_array(
            " + ".join(
                f"if({day} >= {{lead}}, {daily_col}[{day}], 0)" for day in LEAD_TIMES
            )
        )
        for name, daily_col in _RUNNING_TOTALS.items()
    }
    decision_days = explode_decision_days(
        nights.withColumns(running_totals), *CURVE_MEASURES, *extra_measures
    )
    return decision_days.filter(F.col("decision_date") >= decision_start)
