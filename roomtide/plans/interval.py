"""The interval panel: booked nights, uncancelled demand, and prices from validity intervals.

Prices are not imputed. The price stays null on days that no interval covers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import DECISION_DAY_KEY, NIGHT_KEY
from roomtide.functions.text import to_column_token
from roomtide.operators import panels, prices, quality, reservations
from roomtide.operators.hotels import fan_out_to_hotels
from roomtide.operators.inventory import rooms_by_night
from roomtide.operators.joins import shuffle_join
from roomtide.plans.base import PanelPlan
from roomtide.settings import IntervalSettings
from roomtide.sources.tables import Sources


class IntervalPlan(PanelPlan):
    """Defines all tables of the interval panel, from the sources to the quality reports.

    If ``with_rooms`` is false, the panel has no inventory columns and the inventories table is not required.
    """

    def __init__(
        self,
        sources: Sources,
        settings: IntervalSettings = IntervalSettings(),
        with_rooms: bool = True,
    ):
        super().__init__(sources, settings)
        self.with_rooms = with_rooms

    @cached_property
    def bookings(self) -> DataFrame:
        """Deduplicated uncancelled bookings. Versions booked before ``decision_start`` are ignored, even if newer."""
        versions = reservations.get_booking_versions(self.sources["reservations"]).drop(
            "status_code"
        )
        versions = versions.filter(F.col("booked_at") >= self.settings.decision_start)
        return reservations.filter_uncancelled_bookings(
            reservations.get_latest_versions(versions)
        )

    @cached_property
    def demand(self) -> DataFrame:
        """Demand per hotel and night, for every night booked at any lead time."""
        return reservations.aggregate_demand_by_night(
            self.bookings, reservations.UNCANCELLED_MEASURES
        )

    @cached_property
    def nights(self) -> DataFrame:
        """Demand per night, filtered to the hotels in scope."""
        return self.demand.join(self.hotels, "hotel_id", "left_semi")

    @cached_property
    def own_prices(self) -> DataFrame:
        """Minimum live prices across room types, per hotel and night."""
        rates = prices.filter_valid_rates(
            self.sources["rate_amounts"], self.settings.price_start
        )
        return prices.aggregate_interval_prices(rates, "min")

    @cached_property
    def competitor_prices(self) -> DataFrame:
        """Mean live prices across channels, per competitor and night."""
        rates = prices.filter_valid_rates(
            self.sources["ota_rates"], self.settings.price_start
        )
        return prices.rename_hotel_to_competitor(
            prices.aggregate_interval_prices(rates, "avg")
        )

    @cached_property
    def quoted_listings(self) -> DataFrame:
        """Listed competitors with a price on at least one day."""
        return self.listings.join(
            self.competitor_prices.select("competitor_id").distinct(), "competitor_id"
        )

    @cached_property
    def routed_prices(self) -> DataFrame:
        """Competitor prices fanned out to each hotel that lists the competitor."""
        return fan_out_to_hotels(self.competitor_prices, self.listings)

    @cached_property
    def market(self) -> DataFrame:
        """Competitor prices collected per hotel and night."""
        return prices.aggregate_market_prices(self.routed_prices)

    @cached_property
    def panel(self) -> DataFrame:
        """The interval panel in long format."""
        rooms = rooms_by_night(self.sources["inventories"]) if self.with_rooms else None
        return panels.assemble_interval_panel(
            self.nights,
            self.own_prices,
            self.market,
            rooms,
            self.settings.decision_start,
        )

    @cached_property
    def panel_competitor_nights(self) -> DataFrame:
        """``routed_prices`` filtered to the nights in the panel."""
        return shuffle_join(self.routed_prices, self.nights, NIGHT_KEY, "left_semi")

    @cached_property
    def panel_competitor_prices(self) -> DataFrame:
        """Individual competitor prices used to compute each panel row's market measures."""
        nights = self.panel_competitor_nights
        return (
            prices.explode_interval_prices(
                nights.withColumn("token", to_column_token("competitor_id"))
            )
            .filter(F.col("decision_date") >= self.settings.decision_start)
            .selectExpr(
                *DECISION_DAY_KEY, "competitor_id", "token", "price AS comp_price"
            )
        )

    @cached_property
    def quality_by_hotel(self) -> DataFrame:
        """Quality metrics, one row per hotel in the panel."""
        return quality.summarize_interval_by_hotel(self.panel, self.quoted_listings)

    @cached_property
    def quality_portfolio(self) -> DataFrame:
        """Single-row quality summary for the whole run."""
        return quality.summarize_interval_portfolio(self.hotels, self.quality_by_hotel)
