"""Live tables over the streams of own rates and competitor quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.lead_times import DECISION_DAY_KEY, NIGHT_KEY
from roomtide.operators import prices
from roomtide.operators.hotels import (
    get_active_hotels,
    parse_competitor_listings,
    fan_out_to_hotels,
)
from roomtide.operators.price_series import build_competitor_series
from roomtide.session import materialize
from roomtide.settings import IntervalSettings, PanelSettings
from roomtide.sources.keyed_table import FILE_NO, KeyedTable, repartition_by_stay_date
from roomtide.streaming.live_table import LiveTable, commit_batch

_COMPETITOR_NIGHT_KEY = ["competitor_id", "stay_date"]


class LiveCompetitorLows(LiveTable):
    """Minimum price and quote count per competitor, stay date and observation date."""

    feed = "ota_rates"
    keys = [*_COMPETITOR_NIGHT_KEY, "observed_date"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PanelSettings = PanelSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        min_prices_df = prices.aggregate_daily_min_prices(
            prices.filter_rates_in_lookback(feed_df, self.settings)
        )
        return prices.rename_hotel_to_competitor(min_prices_df).withColumnRenamed(
            "price", "comp_price_obs"
        )


class LiveOwnPrices(LiveTable):
    """Each hotel's own price as of each decision date. Late-arriving rates update the affected dates."""

    feed = "rate_amounts"
    keys = [*NIGHT_KEY, "lead_time"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PanelSettings = PanelSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        last_prices_df = prices.get_last_observed_prices(
            prices.filter_rates_in_lookback(feed_df, self.settings)
        )
        daily_prices_df = prices.explode_observed_prices(last_prices_df)
        return daily_prices_df.selectExpr(
            *DECISION_DAY_KEY, "observed_date", "price AS own_price"
        )


class LiveMarket(LiveTable):
    """Count, median and trimmed mean of each hotel's competitor prices per decision date.

    The state holds running means per competitor, not per hotel, so a quote is counted once regardless
    of how many hotels track that competitor. A median cannot be updated incrementally, so the hotel
    stay dates affected by a micro-batch are recomputed from the stored competitor prices.
    """

    feed = "ota_rates"
    keys = [*NIGHT_KEY, "decision_date"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hotels: DataFrame,
        settings: IntervalSettings = IntervalSettings(),
    ):
        super().__init__(spark, folder)
        self.table.is_dealt = True
        self.settings = settings
        self.listings = materialize(
            parse_competitor_listings(get_active_hotels(hotels)).drop("token")
        )
        self.competitor_prices = KeyedTable(
            spark, f"{folder}/competitor_prices", _COMPETITOR_NIGHT_KEY
        )

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        quotes_df = prices.filter_valid_rates(feed_df, self.settings.price_start)
        return prices.rename_hotel_to_competitor(
            prices.aggregate_interval_prices(quotes_df, "avg")
        ).drop("live")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.competitor_prices, batch_df, batch_id)
        changes_df = self.competitor_prices.changes(batch_id)
        affected_df = (
            fan_out_to_hotels(changes_df, self.listings).select(NIGHT_KEY).distinct()
        )
        stay_dates_df = materialize(changes_df.select("stay_date").distinct())
        stored_df = self.competitor_prices.read_matching(
            stay_dates_df.hint("broadcast")
        )
        series_df = (
            build_competitor_series(affected_df, self.listings, stored_df)
            .filter("price IS NOT NULL")
            .select(*NIGHT_KEY, "price")
        )
        market_df = prices.aggregate_market_prices(
            repartition_by_stay_date(series_df, NIGHT_KEY), [*NIGHT_KEY, FILE_NO]
        )
        self.table.commit(prices.explode_market_measures(market_df), batch_id)
