"""Queries for the as-of panel, its intermediate tables and its exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.lead_times import DECISION_DAY_KEY, explode_decision_days
from roomtide.jobs import exports, incremental
from roomtide.jobs.hotel_files import export_hotel_files, verify_hotel_files
from roomtide.jobs.preprocessing import run_preprocessing
from roomtide.operators import features, prices, reservations
from roomtide.operators.hotels import fan_out_to_hotels
from roomtide.operators.on_books import rooms_on_books
from roomtide.plans.asof import AsOfPlan
from roomtide.session import materialize, new_work_dir
from roomtide.settings import BOOKINGS_TARGET, ROOMS_TARGET, PanelSettings
from roomtide.sources.csv_tables import write_csv, write_csv_by_hotel
from roomtide.sources.tables import Sources

_SERIES_DAY_KEYS = ["hotel_id", "kind", "series_id", "stay_date", "lead_time"]


def _build_plan(spark: SparkSession, data_dir: str) -> AsOfPlan:
    return AsOfPlan(Sources.from_folder(spark, data_dir))


def latest_reservation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and the version count of each booked night in the stay window."""
    version_count = F.count_distinct("row_uid").alias("versions")
    return reservations.get_latest_versions(
        _build_plan(spark, data_dir).versions, version_count
    ).select(
        "row_uid",
        "hotel_id",
        "reservation_id",
        "stay_date",
        "decision_date",
        "number_of_rooms",
        "status_code",
        "is_paid",
        "is_live",
        "versions",
    )


def demand_gross_net_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid bookings and rooms by stay date and booking date, gross and net of cancellations."""
    return reservations.aggregate_demand_by_day(
        _build_plan(spark, data_dir).bookings, reservations.PAID_MEASURES
    )


def inventory_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per on-sale stay date and decision day, so days without bookings are included."""
    return explode_decision_days(_build_plan(spark, data_dir).nights).select(
        *DECISION_DAY_KEY, "total_rooms"
    )


def own_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest own price observed on or before each decision day of a stay date."""
    daily_prices = prices.explode_observed_prices(
        _build_plan(spark, data_dir).own_prices
    )
    return daily_prices.selectExpr(
        *DECISION_DAY_KEY, "observed_date", "price AS own_price"
    )


def competitor_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observed price per hotel, competitor and stay date as of each decision day."""
    plan = _build_plan(spark, data_dir)
    daily_prices = prices.explode_observed_prices(
        fan_out_to_hotels(plan.competitor_prices, plan.listings)
    )
    return daily_prices.selectExpr(
        "hotel_id",
        "competitor_id",
        *DECISION_DAY_KEY[1:],
        "observed_date",
        "price AS comp_price_raw",
    )


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill own and competitor prices from earlier stay dates at the same lead time."""
    daily_prices = explode_decision_days(
        _build_plan(spark, data_dir).filled_series, "price", "source_stay_date"
    )
    return daily_prices.select(*_SERIES_DAY_KEYS, "price", "source_stay_date")


def sparse_competitor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each hotel's competitors have enough prices after forward fill to stay in the panel."""
    return _build_plan(spark, data_dir).competitor_screen


def price_outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip forward-filled own and retained competitor prices to each series' 1st and 99th percentiles."""
    daily_prices = explode_decision_days(
        _build_plan(spark, data_dir).clipped_series, "price", "clipped_price"
    )
    return daily_prices.filter("price IS NOT NULL").select(
        *_SERIES_DAY_KEYS, "price", "lower_bound", "upper_bound", "clipped_price"
    )


def pickup_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return room pickup and the as-of own price per stay date and decision day, without filling or clipping."""
    return _build_plan(spark, data_dir).pickup_panel


def asof_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and forward-filled, screened, clipped prices per on-sale stay date and decision day."""
    return _build_plan(spark, data_dir).panel


def model_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets, log price, lead-time dummies and seasonal terms for each panel row."""
    return _build_plan(spark, data_dir).model_input


def competitor_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, log price and missing-price flag per panel row and retained competitor."""
    return _build_plan(spark, data_dir).competitor_features


def export_model_ready_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model-input rows that are valid for price models and return their main columns."""
    plan = _build_plan(spark, data_dir)
    plan.compute_once("panel")
    model_ready_rows = features.filter_model_ready(plan.model_input)
    write_csv_by_hotel(
        model_ready_rows,
        output_dir or new_work_dir(spark, "model-ready"),
        "model_ready",
    )
    return model_ready_rows.select(
        *DECISION_DAY_KEY,
        "total_rooms",
        "own_price_selected",
        "log_own_price_selected",
        "comp_count_available",
        ROOMS_TARGET,
        BOOKINGS_TARGET,
    )


def export_model_input_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hotel's first 100 model-input rows for spot checks and return their main columns."""
    sample_rows = materialize(
        features.select_spot_check_rows(_build_plan(spark, data_dir).model_input)
    )
    write_csv(
        sample_rows, output_dir or new_work_dir(spark, "first-rows"), "first_rows"
    )
    return sample_rows.select(
        "hotel_id",
        "row_no",
        "stay_date",
        "decision_date",
        "lead_time",
        "own_price_selected",
        "comp_count_available",
        ROOMS_TARGET,
        BOOKINGS_TARGET,
    )


def competitor_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write competitor prices as one CSV per hotel with hotel-specific columns, and summarize those columns."""
    output_dir = output_dir or new_work_dir(spark, "wide-by-hotel")
    return exports.export_by_hotel(Sources.from_folder(spark, data_dir), output_dir)


def all_hotels_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all hotels' model input with the union of their competitor columns, and list those columns."""
    output_dir = output_dir or new_work_dir(spark, "wide-stacked")
    return exports.export_stacked(Sources.from_folder(spark, data_dir), output_dir)


def hotel_wide_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hotel's panel, model input and model-ready rows as gzipped files, pivoted by competitor."""
    output_dir = output_dir or new_work_dir(spark, "hotel-files")
    return export_hotel_files(
        Sources.from_folder(spark, data_dir), output_dir, compress=True
    )


def verify_hotel_export_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hotel's full gzipped export and verify every file against the checksum recorded at write time."""
    output_dir = output_dir or new_work_dir(spark, "hotel-files")
    export_hotel_files(Sources.from_folder(spark, data_dir), output_dir, compress=True)
    return verify_hotel_files(spark, output_dir)


def rooms_on_books_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time rooms on the books for each decision day, alongside the retrospective count."""
    plan = _build_plan(spark, data_dir)
    return rooms_on_books(plan.nights, plan.versions)


def asof_panel_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel, the model input and the quality reports as gzipped CSV, and return each hotel's summary."""
    output_dir = output_dir or new_work_dir(spark, "preprocessing")
    return run_preprocessing(
        Sources.from_folder(spark, data_dir), output_dir, compress=True
    )


def panel_window_extension_job(
    spark: SparkSession, data_dir: str, initial_stay_end: date = date(2025, 12, 31)
) -> DataFrame:
    """Store the panel up to ``initial_stay_end``, extend it to the default window and report the changed rows."""
    sources = Sources.from_folder(spark, data_dir)
    store = incremental.get_panel_store(spark, new_work_dir(spark, "panel"))
    incremental.refresh_panel(sources, store, PanelSettings(stay_end=initial_stay_end))
    return incremental.extend_panel(sources, store, PanelSettings())
