"""Queries that replay a stored feed through the streaming tables and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.session import new_work_dir
from roomtide.sources.tables import Sources
from roomtide.streaming.prices import LiveCompetitorLows, LiveMarket, LiveOwnPrices
from roomtide.streaming.reservations import LiveDemand, LiveReservations


def stream_latest_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each booked night, handling late and duplicate versions."""
    live_table = LiveReservations(spark, new_work_dir(spark, "live-reservations"))
    return live_table.replay(Sources.from_folder(spark, data_dir)).select(
        "row_uid",
        "hotel_id",
        "reservation_id",
        "stay_date",
        "decision_date",
        "number_of_rooms",
        "status_code",
        "is_live",
    )


def stream_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net pickup, retracting counts when bookings are cancelled, repriced or redated."""
    live_table = LiveDemand(spark, new_work_dir(spark, "live-demand"))
    return live_table.replay(Sources.from_folder(spark, data_dir))


def stream_competitor_daily_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's lowest price per stay date and observation date, updated as quotes arrive."""
    live_table = LiveCompetitorLows(spark, new_work_dir(spark, "live-competitor-lows"))
    return live_table.replay(Sources.from_folder(spark, data_dir))


def stream_own_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the own price as of each decision day, corrected for late-arriving rates."""
    live_table = LiveOwnPrices(spark, new_work_dir(spark, "live-own-prices"))
    return live_table.replay(Sources.from_folder(spark, data_dir))


def stream_competitor_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, median and trimmed mean of each hotel's competitor prices, updated as quotes arrive."""
    sources = Sources.from_folder(spark, data_dir)
    return LiveMarket(
        spark, new_work_dir(spark, "live-market"), sources["hotels"]
    ).replay(sources)
