"""Panel size and completeness metrics per hotel, per lead time and for the portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.stats import percent_where
from roomtide.operators.panels import OWN_PRICE_LABELS
from roomtide.operators.reservations import PAID_MEASURES
from roomtide.settings import MAX_LEAD_TIME, PanelSettings


def summarize_asof_by_hotel(panel: DataFrame) -> DataFrame:
    """Summarize the size, booking sparsity and price completeness of each hotel's as-of panel."""
    competitor_count = F.col("comp_count_available")
    is_complete = F.isnotnull("own_price_selected") & (competitor_count >= 1)
    summary = panel.groupBy("hotel_id", *OWN_PRICE_LABELS).agg(
        F.count("*").alias("rows_ls_panel"),
        F.count_if(F.col("lead_time") == 0).alias("stay_dates"),
        F.count_distinct("decision_date").alias("decision_dates"),
        percent_where(F.col("gross_rooms_pickup") == 0).alias("zero_booking_rows_pct"),
        *(F.avg(measure).alias(f"mean_target_{measure}") for measure in PAID_MEASURES),
        percent_where(F.isnull("own_price_selected")).alias(
            "own_price_selected_missing_pct"
        ),
        percent_where(competitor_count == 0).alias("comp_no_quote_pct"),
        percent_where(competitor_count >= 1).alias("comp_ge1_pct"),
        percent_where(competitor_count >= 2).alias("comp_ge2_pct"),
        percent_where(is_complete).alias("complete_price_rows_pct"),
        F.count_if(is_complete).alias("complete_price_rows"),
        F.count("*").alias("model_input_rows"),
    )
    return summary.select(*summary.drop(*OWN_PRICE_LABELS).columns, *OWN_PRICE_LABELS)


def summarize_asof_by_lead_time(panel: DataFrame) -> DataFrame:
    """Summarize booking sparsity and price completeness per hotel and lead time."""
    return panel.groupBy("hotel_id", "lead_time").agg(
        F.count("*").alias("row_count"),
        percent_where(F.col("gross_rooms_pickup") == 0).alias("zero_booking_pct"),
        percent_where(F.isnull("own_price_selected")).alias(
            "own_price_selected_missing_pct"
        ),
        percent_where(F.col("comp_count_available") == 0).alias("comp_no_quote_pct"),
        F.avg("gross_rooms_pickup").alias("mean_target_gross_rooms_pickup"),
        F.avg("gross_bookings").alias("mean_target_gross_bookings"),
    )


def summarize_asof_portfolio(
    hotel_summary: DataFrame, settings: PanelSettings
) -> DataFrame:
    """Aggregate ``summarize_asof_by_hotel`` output to one row, weighted by row count; empty if there are no hotels."""

    def weighted_avg(name: str) -> Column:
        return F.sum(F.col(name) * F.col("rows_ls_panel")) / F.sum("rows_ls_panel")

    pct_cols = [
        "zero_booking_rows_pct",
        "own_price_selected_missing_pct",
        "comp_no_quote_pct",
        "complete_price_rows_pct",
    ]
    complete_rows = F.sum("complete_price_rows")
    total_rows = F.sum("model_input_rows")
    return hotel_summary.agg(
        F.count("*").alias("hotels_processed"),
        F.sum("rows_ls_panel").alias("rows_ls_panel_total"),
        F.sum("stay_dates").alias("stay_dates_total"),
        total_rows.alias("model_input_rows_total"),
        complete_rows.alias("model_ready_rows_total"),
        (100.0 * complete_rows / total_rows).alias("model_ready_rows_pct_total"),
        *(weighted_avg(name).alias(f"weighted_{name}") for name in pct_cols),
        weighted_avg("mean_target_gross_rooms_pickup").alias(
            "target_mean_gross_rooms_pickup"
        ),
        weighted_avg("mean_target_gross_bookings").alias("target_mean_gross_bookings"),
        F.lit(settings.stay_end).alias("stay_date_end_applied"),
        F.lit(settings.realized_cutoff).alias("realized_cutoff_applied"),
        F.lit(settings.stay_start).alias("decision_date_start_applied"),
        F.lit(settings.price_start).alias("price_created_at_start_applied"),
    ).filter("hotels_processed > 0")


def summarize_interval_by_hotel(
    panel: DataFrame, quoted_listings: DataFrame
) -> DataFrame:
    """Summarize the size and missing prices of each hotel's interval panel.

    ``quoted_listings`` holds the listed competitors with at least one price, which gives the maximum
    competitor count per row. Nights are only truncated from the longest lead time down, so every
    night has lead time 0, and a night with ``MAX_LEAD_TIME`` has all lead times.
    """
    quoted_counts = quoted_listings.groupBy("hotel_id").agg(
        F.count("*").alias("quoted")
    )
    is_stay_date = F.col("lead_time") == 0
    return (
        panel.groupBy("hotel_id")
        .agg(
            F.count("*").alias("rows_long"),
            F.count_if(is_stay_date).alias("nights"),
            F.count_if(F.col("lead_time") == MAX_LEAD_TIME).alias("full_nights"),
            F.avg("comp_count_available").alias("priced"),
            percent_where(F.isnull("own_price")).alias("own_price_missing_long_pct"),
            percent_where(F.col("comp_count_available") == 0).alias(
                "comp_median_missing_long_pct"
            ),
            F.avg(F.when(is_stay_date, F.col("gross_bookings"))).alias(
                "avg_target_bookings_dba0"
            ),
        )
        .join(quoted_counts, "hotel_id", "left")
        .selectExpr(
            "hotel_id",
            "rows_long",
            "nights AS rows_wide",
            "nights AS rows_features",
            "own_price_missing_long_pct",
            "100 * (1 - priced / quoted) AS comp_raw_missing_long_pct",
            "comp_median_missing_long_pct",
            "100 * full_nights / nights AS full_dba0_7_label_coverage_pct",
            "avg_target_bookings_dba0",
        )
    )


def summarize_interval_portfolio(
    hotels: DataFrame, hotel_summary: DataFrame
) -> DataFrame:
    """Aggregate ``summarize_interval_by_hotel`` output to one row, weighting the hotels in scope equally."""
    count_cols = ["rows_long", "rows_wide", "rows_features"]
    pct_cols = ["own_price_missing_long_pct", "comp_median_missing_long_pct"]
    return hotels.join(hotel_summary, "hotel_id", "left").agg(
        F.count("*").alias("hotels_in_scope"),
        F.count("rows_long").alias("hotels_with_rows"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        *(F.avg(name).alias(f"{name}_avg") for name in pct_cols),
    )
