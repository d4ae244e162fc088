"""Assemble the long-format panels.

Every input has one row per hotel and stay date, so the joins share the same
partitioning and the join key is unique on both sides.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import (
    DECISION_DAY_KEY,
    NIGHT_KEY,
    explode_decision_days,
)
from roomtide.operators.joins import shuffle_join
from roomtide.operators.prices import MARKET_MEASURES, with_market_measures
from roomtide.operators.reservations import (
    CURVE_MEASURES,
    PAID_MEASURES,
    build_pickup_curve,
)

# Own-price labels by column: (label if the hotel has any own price, fallback label otherwise).
OWN_PRICE_LABELS = {
    "own_price_selected_type": ("bar", "avg"),
    "own_price_selection_reason": (
        "bar_min_roomtype_intraday_avg",
        "tie_break_smoother_avg",
    ),
}


def _left_join_by_night(nights_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: shuffle_join(left, right, NIGHT_KEY, "left"),
        other_dfs,
        nights_df,
    )


def assemble_pickup_panel(
    rooms_df: DataFrame, demand_df: DataFrame, own_prices_df: DataFrame
) -> DataFrame:
    """Build one row per night on sale and decision day, with room pickup and the raw own price."""
    pickup_columns = ["gross_rooms_pickup", "net_rooms_pickup"]
    daily_df = explode_decision_days(
        _left_join_by_night(rooms_df, demand_df, own_prices_df),
        *pickup_columns,
        "price",
    )
    return daily_df.selectExpr(
        *DECISION_DAY_KEY, "total_rooms", *pickup_columns, "price AS own_price"
    ).fillna(0, pickup_columns)


def assemble_asof_panel(
    rooms_df: DataFrame,
    demand_df: DataFrame,
    own_clipped_df: DataFrame,
    competitor_counts_df: DataFrame,
) -> DataFrame:
    """Build one row per night on sale and decision day, with gross and net demand and cleaned prices.

    The own price is the best available rate ('bar'), the lowest across room types. A hotel whose
    series has no clip bounds has no price data and gets the fallback labels.
    """
    count_columns = [*PAID_MEASURES, "comp_count_available"]
    daily_df = explode_decision_days(
        _left_join_by_night(rooms_df, demand_df, own_clipped_df, competitor_counts_df),
        *count_columns,
        "clipped_price",
    )
    has_price = F.col("lower_bound").isNotNull()
    return daily_df.select(
        *DECISION_DAY_KEY,
        "total_rooms",
        *PAID_MEASURES,
        F.col("clipped_price").alias("own_price_selected"),
        "comp_count_available",
        *(
            F.when(has_price, label).otherwise(fallback_label).alias(name)
            for name, (label, fallback_label) in OWN_PRICE_LABELS.items()
        ),
    ).fillna(0, count_columns)


def assemble_interval_panel(
    demand_df: DataFrame,
    own_prices_df: DataFrame,
    market_df: DataFrame,
    rooms_df: DataFrame | None,
    decision_start: date,
) -> DataFrame:
    """Build one row per booked night and decision day, with cumulative demand, unimputed prices and current inventory."""
    nights_df = _left_join_by_night(
        demand_df, own_prices_df.selectExpr(*NIGHT_KEY, "price AS own_price"), market_df
    )
    columns = [*DECISION_DAY_KEY, *CURVE_MEASURES, "own_price", *MARKET_MEASURES]
    if rooms_df is not None:
        nights_df = _left_join_by_night(nights_df, rooms_df)
        columns = columns + rooms_df.drop(*NIGHT_KEY).columns
    return with_market_measures(
        build_pickup_curve(nights_df, decision_start, "own_price", "market")
    ).select(columns)
