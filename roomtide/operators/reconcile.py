"""Reconciliation of the as-of and interval panels, and provenance of the as-of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY, explode_decision_days
from roomtide.operators.joins import shuffle_join


def reconcile_demand(
    paid_demand: DataFrame, uncancelled_demand: DataFrame
) -> DataFrame:
    """Compare paid and uncancelled bookings per hotel and stay month, over decision days that have either."""
    uncancelled_counts = uncancelled_demand.selectExpr(
        *NIGHT_KEY, "gross_bookings AS uncancelled"
    )
    count_cols = ["gross_bookings", "net_bookings", "uncancelled"]
    gross = F.sum("gross_bookings")
    net = F.sum("net_bookings")
    return (
        explode_decision_days(
            paid_demand.join(uncancelled_counts, NIGHT_KEY, "full"), *count_cols
        )
        .fillna(0, count_cols)
        .filter("gross_bookings > 0 OR uncancelled > 0")
        .groupBy("hotel_id", F.trunc("stay_date", "month").alias("stay_month"))
        .agg(
            F.count("*").alias("cells"),
            gross.alias("paid_gross_bookings"),
            net.alias("paid_net_bookings"),
            F.sum("uncancelled").alias("uncancelled_bookings"),
            F.count_if(F.col("net_bookings") != F.col("uncancelled")).alias(
                "differing_cells"
            ),
            F.try_divide(gross - net, gross).alias("lost_share"),
        )
    )


def reconcile_price_methods(
    nights: DataFrame, interval_prices: DataFrame, observed_prices: DataFrame
) -> DataFrame:
    """Compare the coverage and values of interval and last observed own prices, per hotel and lead time."""
    joined = shuffle_join(
        nights,
        interval_prices.selectExpr(*NIGHT_KEY, "price AS live"),
        NIGHT_KEY,
        "left",
    )
    joined = shuffle_join(
        joined,
        observed_prices.selectExpr(*NIGHT_KEY, "price AS observed"),
        NIGHT_KEY,
        "left",
    )
    has_live = F.isnotnull("live")
    has_observed = F.isnotnull("observed")
    abs_diff = F.abs(F.col("live") - F.col("observed"))
    return (
        explode_decision_days(joined, "live", "observed")
        .groupBy("hotel_id", "lead_time")
        .agg(
            F.count_if(has_live & has_observed).alias("both_rows"),
            F.count_if(has_live & ~has_observed).alias("interval_only_rows"),
            F.count_if(~has_live & has_observed).alias("asof_only_rows"),
            F.count_if(~has_live & ~has_observed).alias("neither_rows"),
            F.count_if(abs_diff > 0).alias("differing_rows"),
            F.avg(abs_diff).alias("mean_abs_gap"),
            F.max(abs_diff).alias("max_abs_gap"),
        )
    )


def summarize_price_provenance(filled_series: DataFrame) -> DataFrame:
    """Count fresh, carried, borrowed and missing prices per hotel, ``kind`` and lead time.

    A price is fresh if it was observed on the decision day, carried if it was observed earlier,
    and borrowed if it was forward-filled from another night.
    """
    age_days = F.col("observed_lead") - F.col("lead_time")
    fill_distance_days = F.nullif(F.datediff("stay_date", "source_stay_date"), F.lit(0))
    return (
        explode_decision_days(filled_series, "observed_lead", "source_stay_date")
        .groupBy("hotel_id", "kind", "lead_time")
        .agg(
            F.count_if(age_days == 0).alias("fresh_rows"),
            F.count_if(age_days > 0).alias("carried_rows"),
            F.count(fill_distance_days).alias("borrowed_rows"),
            F.count_if(F.isnull("source_stay_date")).alias("missing_rows"),
            F.avg(age_days).alias("mean_age_days"),
            F.max(fill_distance_days).alias("max_borrow_days"),
        )
    )
