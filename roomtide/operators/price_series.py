"""Price series cleaning: forward filling, sparse competitor filtering and outlier clipping.

A series holds either a hotel's own prices or the prices of one of its competitors. It has one row
per night on sale, so its size is bounded by the stay window regardless of the number of source
rates. All steps group by the series keys and therefore share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY, build_lead_time_array
from roomtide.functions.stats import sorted_percentile
from roomtide.operators.joins import shuffle_join
from roomtide.settings import LEAD_TIMES

SERIES_KEYS = ["hotel_id", "series_id"]


def build_own_series(nights: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join the hotel's own prices to each night on sale."""
    return shuffle_join(
        nights.selectExpr(*NIGHT_KEY, "hotel_id AS series_id"),
        prices,
        NIGHT_KEY,
        "left",
    )


def build_competitor_series(
    nights: DataFrame, listings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build one row per night on sale and listed competitor, with that competitor's prices if any.

    Prices are joined on competitor and night, which distributes a widely listed competitor across
    partitions. The join key uses the epoch day instead of the date to force a shuffle on both sides,
    which adaptive query execution needs to split the skewed partitions of such a competitor.
    """
    competitor_nights = shuffle_join(
        nights.select(NIGHT_KEY), listings.drop("token"), ["hotel_id"]
    )
    competitor_nights, prices = (
        df.withColumn("day", F.unix_date("stay_date"))
        for df in (competitor_nights, prices)
    )
    series = shuffle_join(
        competitor_nights, prices.drop("stay_date"), ["competitor_id", "day"], "left"
    )
    return series.drop("day").withColumnRenamed("competitor_id", "series_id")


def forward_fill(series: DataFrame, enabled: bool = True) -> DataFrame:
    """Fill nulls in ``price`` from the nearest earlier night with a price at the same lead time.

    ``source_stay_date`` records the source night of each price; ``unfilled_price`` keeps the input.
    """
    frame_start = "UNBOUNDED PRECEDING" if enabled else "CURRENT ROW"
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY stay_date ROWS {frame_start})"
    price_sql = "unfilled_price[{lead}]"
    return series.withColumnRenamed("price", "unfilled_price").withColumns(
        {
            "price": build_lead_time_array(f"last({price_sql}) {window_sql}"),
            "source_stay_date": build_lead_time_array(
                f"last(nvl2({price_sql}, stay_date, NULL)) {window_sql}"
            ),
        }
    )


def _count_missing_days(price_col: str) -> Column:
    return F.expr(
        " + ".join(f"int({price_col}[{lead}] IS NULL)" for lead in LEAD_TIMES)
    )


def _is_dense(
    missing_days: Column, total_days: Column, max_missing_share: float
) -> Column:
    return missing_days / total_days <= max_missing_share


def screen(filled_series: DataFrame, max_missing_share: float) -> DataFrame:
    """Count missing days per series before and after filling; flag series within the threshold as ``kept``."""
    total_days = F.col("panel_rows")
    missing_days = F.col("missing_after")
    return (
        filled_series.groupBy(SERIES_KEYS)
        .agg(
            (F.count("*") * len(LEAD_TIMES)).alias("panel_rows"),
            F.sum(_count_missing_days("unfilled_price")).alias("missing_before"),
            F.sum(_count_missing_days("price")).alias("missing_after"),
        )
        .withColumn("missing_pct", 100.0 * missing_days / total_days)
        .withColumn("kept", _is_dense(missing_days, total_days, max_missing_share))
    )


def drop_sparse_series(filled_series: DataFrame, max_missing_share: float) -> DataFrame:
    """Drop series that exceed ``max_missing_share``, using the same rule as ``screen``."""
    series_window = Window.partitionBy(SERIES_KEYS)
    missing_days = F.sum(_count_missing_days("price")).over(series_window)
    total_days = F.count("*").over(series_window) * len(LEAD_TIMES)
    is_dense = _is_dense(missing_days, total_days, max_missing_share)
    return filled_series.withColumn("kept", is_dense).filter("kept").drop("kept")


def clip_outliers(
    filled_series: DataFrame, percentiles: tuple[float, float]
) -> DataFrame:
    """Add each series' exact percentile bounds and ``clipped_price``, the price clipped to those bounds."""
    lower, upper = (
        sorted_percentile(F.col("prices"), percentile) for percentile in percentiles
    )
    clip_sql = "nvl2(price[{lead}], least(greatest(price[{lead}], lower_bound), upper_bound), NULL)"
    return (
        filled_series.groupBy(SERIES_KEYS)
        .agg(F.collect_list(F.struct("stay_date", "price")).alias("nights"))
        .withColumn("prices", F.sort_array(F.array_compact(F.flatten("nights.price"))))
        .select(
            *SERIES_KEYS,
            "nights",
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )
        .select(*SERIES_KEYS, F.inline("nights"), "lower_bound", "upper_bound")
        .withColumn("clipped_price", build_lead_time_array(clip_sql))
    )


def count_priced_series_by_night(series: DataFrame) -> DataFrame:
    """Count the series with a price per hotel and night, as the lead time array ``comp_count_available``."""
    counts = build_lead_time_array("int(count(price[{lead}]))")
    return series.groupBy(NIGHT_KEY).agg(counts.alias("comp_count_available"))
