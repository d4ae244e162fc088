"""The production as-of panel: nights on sale, paid demand and last observed prices.

The price steps are order-dependent: look up, forward fill, drop sparse series, clip outliers, count.
Dropping sparse series and clipping use statistics computed over the whole stay window.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY
from roomtide.operators import (
    coverage,
    features,
    panels,
    price_series,
    prices,
    quality,
    reservations,
)
from roomtide.operators.inventory import rooms_by_night
from roomtide.plans.base import PanelPlan
from roomtide.settings import PanelSettings
from roomtide.sources.tables import Sources


def _union_with_kind(own_series: DataFrame, competitor_series: DataFrame) -> DataFrame:
    return own_series.withColumn("kind", F.lit("own")).unionByName(
        competitor_series.withColumn("kind", F.lit("competitor"))
    )


class AsOfPlan(PanelPlan):
    """Defines all tables of the as-of panel, from the sources to the quality reports."""

    def __init__(self, sources: Sources, settings: PanelSettings = PanelSettings()):
        super().__init__(sources, settings)
        self.in_window = F.col("stay_date").between(
            settings.stay_start, settings.stay_end
        )

    @cached_property
    def nights(self) -> DataFrame:
        """Nights on sale for the hotels in scope."""
        rooms = rooms_by_night(self.sources["inventories"].filter(self.in_window))
        return rooms.join(self.hotels, "hotel_id", "left_semi").select(
            *NIGHT_KEY, "total_rooms"
        )

    @cached_property
    def versions(self) -> DataFrame:
        """All booking versions for nights in the stay window."""
        return reservations.get_booking_versions(self.sources["reservations"]).filter(
            self.in_window
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """Deduplicated paid bookings. An unpaid latest version supersedes older paid versions."""
        latest_versions = reservations.get_latest_versions(
            self.versions.drop("status_code")
        )
        return reservations.filter_paid_bookings(latest_versions)

    @cached_property
    def demand(self) -> DataFrame:
        """Gross and net demand per hotel and night."""
        return reservations.aggregate_demand_by_night(
            self.bookings, reservations.PAID_MEASURES
        )

    @cached_property
    def own_prices(self) -> DataFrame:
        """Last observed own prices per hotel and night."""
        rates = prices.filter_rates_in_lookback(
            self.sources["rate_amounts"], self.settings
        )
        return prices.get_last_observed_prices(rates)

    @cached_property
    def competitor_prices(self) -> DataFrame:
        """Last observed prices per competitor and night, computed once for all hotels that list the competitor."""
        rates = prices.filter_rates_in_lookback(
            self.sources["ota_rates"], self.settings
        )
        return prices.rename_hotel_to_competitor(prices.get_last_observed_prices(rates))

    @cached_property
    def own_filled(self) -> DataFrame:
        """Forward-filled own price series over the nights on sale."""
        series = price_series.build_own_series(self.nights, self.own_prices)
        return price_series.forward_fill(series, self.settings.fill_prices)

    @cached_property
    def competitors_filled(self) -> DataFrame:
        """Forward-filled price series of all listed competitors."""
        series = price_series.build_competitor_series(
            self.nights, self.listings, self.competitor_prices
        )
        return price_series.forward_fill(
            self.by_hotel(series), self.settings.fill_prices
        )

    @cached_property
    def filled_series(self) -> DataFrame:
        """Union of the forward-filled own and competitor series, labelled by ``kind``."""
        return _union_with_kind(self.own_filled, self.competitors_filled)

    @cached_property
    def competitor_screen(self) -> DataFrame:
        """Missing price counts per listed competitor, and whether it meets the completeness threshold."""
        completeness = price_series.screen(
            self.competitors_filled, self.settings.max_missing_share
        )
        return completeness.withColumnRenamed("series_id", "competitor_id")

    @cached_property
    def competitors_kept(self) -> DataFrame:
        """Forward-filled competitor series that meet the completeness threshold."""
        return price_series.drop_sparse_series(
            self.competitors_filled, self.settings.max_missing_share
        )

    @cached_property
    def own_clipped(self) -> DataFrame:
        """Own series with outliers clipped."""
        return price_series.clip_outliers(
            self.own_filled, self.settings.clip_percentiles
        )

    @cached_property
    def competitors_clipped(self) -> DataFrame:
        """Retained competitor series with outliers clipped."""
        return price_series.clip_outliers(
            self.competitors_kept, self.settings.clip_percentiles
        )

    @cached_property
    def clipped_series(self) -> DataFrame:
        """Union of the own and retained competitor series after clipping, labelled by ``kind``."""
        return _union_with_kind(self.own_clipped, self.competitors_clipped)

    @cached_property
    def competitor_counts(self) -> DataFrame:
        """Counts of retained competitors with a price, per hotel and night."""
        return price_series.count_priced_series_by_night(self.competitors_kept)

    @cached_property
    def pickup_panel(self) -> DataFrame:
        """Pickup and own price by decision day, without forward filling or clipping."""
        return panels.assemble_pickup_panel(self.nights, self.demand, self.own_prices)

    @cached_property
    def panel(self) -> DataFrame:
        """The as-of panel in long format."""
        return panels.assemble_asof_panel(
            self.nights, self.demand, self.own_clipped, self.competitor_counts
        )

    @cached_property
    def model_input(self) -> DataFrame:
        """Features and targets for each panel row."""
        return features.build_model_features(self.panel)

    @cached_property
    def competitor_features(self) -> DataFrame:
        """Competitor price features that accompany the model input."""
        return features.competitor_features(self.competitors_clipped)

    @cached_property
    def quality_by_hotel(self) -> DataFrame:
        """Quality metrics, one row per hotel in the panel."""
        return quality.summarize_asof_by_hotel(self.panel)

    @cached_property
    def quality_portfolio(self) -> DataFrame:
        """Single-row quality summary for the whole run."""
        return quality.summarize_asof_portfolio(self.quality_by_hotel, self.settings)

    @cached_property
    def coverage_by_row(self) -> DataFrame:
        """Coverage per panel row: competitors with a price out of all listed competitors."""
        return coverage.coverage_by_row(
            self.nights, self.competitor_counts, self.listings
        )

    @cached_property
    def coverage_by_competitor(self) -> DataFrame:
        """Coverage per listed competitor: rows with a price out of all panel rows."""
        return coverage.coverage_by_competitor(self.competitor_screen)
