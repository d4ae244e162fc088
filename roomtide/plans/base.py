"""Base classes for all plans and for the two panel plans."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.hotels import get_active_hotels, parse_competitor_listings
from roomtide.operators.joins import shuffle_join
from roomtide.plans.scope import select_hotels
from roomtide.session import materialize, run_concurrently, partitions_for_rows
from roomtide.settings import LEAD_TIMES, IntervalSettings, PanelSettings
from roomtide.sources.tables import Sources


class Plan:
    """A DAG of tables, each defined lazily on first access."""

    def compute_once(self, *table_names: str) -> None:
        """Materialize the named tables so that tables defined afterwards reuse the results."""
        dfs = [getattr(self, name) for name in table_names]
        actions = [partial(materialize, df) for df in dfs]
        for name, df in zip(
            table_names, run_concurrently(dfs[0].sparkSession, actions)
        ):
            setattr(self, name, df)


class PanelPlan(Plan):
    """Base plan that restricts a panel run to the hotels in scope."""

    nights: DataFrame

    def __init__(self, sources: Sources, settings: PanelSettings | IntervalSettings):
        self.settings = settings
        self.sources = select_hotels(sources, settings.hotels, settings.strict_hotels)

    @cached_property
    def hotels(self) -> DataFrame:
        """The active hotels in scope."""
        return get_active_hotels(self.sources["hotels"])

    @cached_property
    def listings(self) -> DataFrame:
        """The competitors listed by the hotels in scope."""
        return parse_competitor_listings(self.hotels)

    @cached_property
    def hotel_tasks(self) -> int:
        """Partition count sized for one row per hotel, night, decision day and listed competitor."""
        night_counts = self.nights.groupBy("hotel_id").count()
        row_count = (
            shuffle_join(night_counts, self.listings, ["hotel_id"], "left")
            .agg(F.sum("count"))
            .first()[0]
        )
        return partitions_for_rows(
            self.sources.spark, (row_count or 0) * len(LEAD_TIMES)
        )

    def by_hotel(self, df: DataFrame) -> DataFrame:
        """Repartition by hotel so that per-hotel transformations and file writes need no further shuffle."""
        return df.repartition(self.hotel_tasks, "hotel_id")
