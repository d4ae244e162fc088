"""Compute each night's price per decision day, from validity intervals or from observations.

Own rates and competitor quotes have the same structure, so every operator here accepts either. Each
is a single aggregation with a fixed-size buffer: partial aggregation reduces even a heavily skewed
hotel to night-level rows before the shuffle, and the same code runs on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import (
    NIGHT_KEY,
    build_lead_time_array,
    explode_decision_days,
)
from roomtide.functions.pairs import pack_pair, unpack_pair
from roomtide.functions.stats import (
    is_valid_price,
    sorted_percentile,
    sorted_trimmed_mean,
)
from roomtide.settings import LEAD_TIMES, MAX_LEAD_TIME, PanelSettings

MARKET_MEASURES = ["comp_count_available", "comp_median", "comp_trimmed_mean_20"]


def filter_valid_rates(rates: DataFrame, created_from: date) -> DataFrame:
    """Keep rates with a hotel, a stay date and a valid price, created on or after ``created_from``."""
    return rates.filter("hotel_id IS NOT NULL AND stay_date IS NOT NULL").filter(
        (F.col("created_at") >= created_from) & is_valid_price(F.col("price"))
    )


def filter_rates_in_lookback(rates: DataFrame, settings: PanelSettings) -> DataFrame:
    """Keep valid rates in the as-of panel's stay window, created since the start of its price lookback."""
    in_window = F.col("stay_date").between(settings.stay_start, settings.stay_end)
    return filter_valid_rates(rates, settings.observed_from).filter(in_window)


def rename_hotel_to_competitor(prices: DataFrame) -> DataFrame:
    """Rename ``hotel_id`` to ``competitor_id``, since it identifies the competitor in the competitor feed."""
    return prices.withColumnRenamed("hotel_id", "competitor_id")


def aggregate_daily_min_prices(rates: DataFrame) -> DataFrame:
    """Compute the minimum ``price`` and number of ``quotes`` per night and observation day."""
    return rates.groupBy(
        *NIGHT_KEY, F.to_date("created_at").alias("observed_date")
    ).agg(F.min("price").alias("price"), F.count("*").alias("quotes"))


def get_last_observed_prices(rates: DataFrame) -> DataFrame:
    """Return one row per night with the as-of ``price`` at each lead time and its ``observed_lead``.

    The as-of price is the minimum price of the latest observation day on or before the decision day.
    Each night therefore needs only the daily minimum for lead times below ``MAX_LEAD_TIME`` and the
    minimum (lead, price) pair over all earlier days. This takes a single hash aggregation of valid
    rates, with no join, window or sort.
    """
    recent_leads = range(MAX_LEAD_TIME)
    daily_min_exprs = [
        f"min(price) FILTER (WHERE ahead = {lead}) AS price_{lead}"
        for lead in recent_leads
    ]
    earlier_min_expr = f"min({pack_pair('ahead', 'price')}) FILTER (WHERE ahead >= {MAX_LEAD_TIME}) AS earlier"
    observed_exprs = {
        f"ahead_{lead}": f"nvl2(price_{lead}, {lead}, NULL)" for lead in recent_leads
    }
    (
        observed_exprs[f"ahead_{MAX_LEAD_TIME}"],
        observed_exprs[f"price_{MAX_LEAD_TIME}"],
    ) = unpack_pair("earlier")

    def carry_forward(measure: str) -> Column:
        columns = [f"{measure}_{lead}" for lead in LEAD_TIMES]
        return F.array(*(F.coalesce(*columns[lead:]) for lead in LEAD_TIMES))

    return (
        rates.withColumn("ahead", F.datediff("stay_date", F.to_date("created_at")))
        .filter("ahead >= 0")
        .groupBy(NIGHT_KEY)
        .agg(*map(F.expr, [*daily_min_exprs, earlier_min_expr]))
        .withColumns({name: F.expr(sql) for name, sql in observed_exprs.items()})
        .select(
            *NIGHT_KEY,
            carry_forward("price").alias("price"),
            carry_forward("ahead").alias("observed_lead"),
        )
    )


def explode_observed_prices(nights: DataFrame) -> DataFrame:
    """Explode ``get_last_observed_prices`` output to decision days with a price, adding ``observed_date``."""
    return (
        explode_decision_days(nights, "price", "observed_lead")
        .filter("price IS NOT NULL")
        .withColumn("observed_date", F.date_sub("stay_date", "observed_lead"))
    )


def aggregate_interval_prices(rates: DataFrame, agg_func: str) -> DataFrame:
    """Aggregate ``price`` with ``agg_func`` (e.g. 'min') and count ``live`` rates, as lead time arrays per night.

    A rate is live from its creation date through its last update date, or through its stay date
    if the interval is still open. On the day of a change, both the old and the new rate are live.
    """
    live_filter = "FILTER (WHERE {lead} BETWEEN last_lead AND first_lead)"
    return (
        rates.selectExpr(
            *NIGHT_KEY,
            "price",
            f"least(datediff(stay_date, to_date(created_at)), {MAX_LEAD_TIME}) AS first_lead",
            "greatest(datediff(stay_date, to_date(updated_at)), 0) AS last_lead",
        )
        .filter("last_lead <= first_lead")
        .groupBy(NIGHT_KEY)
        .agg(
            build_lead_time_array(f"{agg_func}(price) {live_filter}").alias("price"),
            build_lead_time_array(f"count(*) {live_filter}").alias("live"),
        )
    )


def explode_interval_prices(nights: DataFrame) -> DataFrame:
    """Explode ``aggregate_interval_prices`` output to decision days with at least one live rate."""
    return explode_decision_days(nights, "price", "live").filter("price IS NOT NULL")


def aggregate_market_prices(
    routed_prices: DataFrame, keys: Sequence[str] = tuple(NIGHT_KEY)
) -> DataFrame:
    """Collect competitor prices per hotel and night into ``market``, sorted ascending for each lead time.

    Each group has one entry per competitor, so its size is bounded by the hotel's competitor list.
    Nulls are encoded as NaN, which Spark can remove with codegen; removing nulls needs an interpreted lambda.
    """
    lead_prices = (
        F.expr(f"coalesce(price[{lead}], double('NaN')) AS lead_{lead}")
        for lead in LEAD_TIMES
    )
    market = build_lead_time_array(
        "sort_array(array_remove(prices.lead_{lead}, double('NaN')))"
    )
    return (
        routed_prices.groupBy(*keys)
        .agg(F.collect_list(F.struct(*lead_prices)).alias("prices"))
        .select(*NIGHT_KEY, market.alias("market"))
    )


def with_market_measures(decision_days: DataFrame) -> DataFrame:
    """Replace each decision day's ``market`` prices with their count, median and 20% trimmed mean."""
    market = F.col("market")
    return decision_days.withColumns(
        {
            "comp_count_available": F.coalesce(F.array_size(market), F.lit(0)),
            "comp_median": sorted_percentile(market, 0.5),
            "comp_trimmed_mean_20": sorted_trimmed_mean(market, 20),
        }
    ).drop("market")


def explode_market_measures(market_nights: DataFrame) -> DataFrame:
    """Return the market measures for each decision day with at least one competitor price."""
    decision_days = explode_decision_days(market_nights, "market").filter(
        "size(market) > 0"
    )
    return with_market_measures(decision_days).select(
        *NIGHT_KEY, "decision_date", *MARKET_MEASURES
    )
