"""Per-night features from the interval panel: measures pivoted by lead time, and final-week summary statistics.

Both aggregate the long panel by night. The panel is already partitioned on that key, so
neither requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY
from roomtide.settings import LEAD_TIMES, MAX_LEAD_TIME

_PRICE_MEASURES = ["own_price", "comp_median", "comp_trimmed_mean_20"]
_DEMAND_MEASURES = ["gross_bookings", "rooms_pickup"]
_PIVOT_MEASURES = [
    *_DEMAND_MEASURES,
    *_PRICE_MEASURES,
    "comp_count_available",
    "rooms_available",
    "total_rooms",
    "occupancy",
    "cumulative_bookings",
    "cumulative_rooms",
]


def _measure_at_lead_sql(measure: str, lead: int) -> str:
    return f"max(if(lead_time = {lead}, {measure}, NULL))"


def _wide_columns() -> dict[str, str]:
    pivot_columns = {
        f"{m}_dba{lead}": _measure_at_lead_sql(m, lead)
        for m in _PIVOT_MEASURES
        for lead in LEAD_TIMES
    }
    targets = {
        "target_bookings_dba0": _measure_at_lead_sql("gross_bookings", 0),
        "target_bookings_window_sum_0_7": "sum(gross_bookings)",
        "target_rooms_pickup_window_sum_0_7": "sum(rooms_pickup)",
    }
    missing_flags = {
        f"{m}_dba{lead}_is_missing": f"int({_measure_at_lead_sql(m, lead)} IS NULL)"
        for m in _PRICE_MEASURES
        for lead in LEAD_TIMES
    }
    return pivot_columns | targets | missing_flags


def _summary_columns() -> dict[str, str]:
    columns = {}
    for measure in [*_PRICE_MEASURES, *_DEMAND_MEASURES]:
        delta_sql = f"double({_measure_at_lead_sql(measure, 0)} - {_measure_at_lead_sql(measure, MAX_LEAD_TIME)})"
        columns |= {
            f"{measure}_mean_0_7": f"avg({measure})",
            f"{measure}_std_0_7": f"stddev_samp({measure})",
            f"{measure}_min_0_7": f"double(min({measure}))",
            f"{measure}_max_0_7": f"double(max({measure}))",
            f"{measure}_dba0_minus_dba7": delta_sql,
            f"{measure}_slope_7_to_0": f"{delta_sql} / {MAX_LEAD_TIME}",
        }
    return columns | {
        "own_to_comp_mean_ratio_0_7": "try_divide(avg(own_price), avg(comp_median))",
        "own_minus_comp_mean_0_7": "avg(own_price) - avg(comp_median)",
    }


def _aggregate_by_night(panel_df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return panel_df.groupBy(NIGHT_KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in columns.items())
    )


def build_wide_panel(panel_df: DataFrame) -> DataFrame:
    """Pivot to one ``<measure>_dba<lead>`` column per lead time, and add targets and missing-price flags."""
    return _aggregate_by_night(panel_df, _wide_columns())


def build_window_features(panel_df: DataFrame) -> DataFrame:
    """Compute summary statistics and trends for prices and demand over the week leading up to each night."""
    return _aggregate_by_night(panel_df, _summary_columns())


def build_wide_features(panel_df: DataFrame) -> DataFrame:
    """Return the columns of ``build_wide_panel`` followed by those of ``build_window_features``."""
    return _aggregate_by_night(panel_df, _wide_columns() | _summary_columns())
