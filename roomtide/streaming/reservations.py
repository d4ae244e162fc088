"""Live tables over the stream of reservation versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY
from roomtide.operators.reservations import (
    BOOKED_NIGHT_KEYS,
    PAID_MEASURES,
    get_booking_versions,
    get_latest_versions,
    aggregate_demand_by_day,
    filter_paid_bookings,
)
from roomtide.session import materialize
from roomtide.settings import PanelSettings
from roomtide.sources.keyed_table import KeyedTable
from roomtide.streaming.live_table import LiveTable, commit_batch


class LiveReservations(LiveTable):
    """The latest version of each booked night, regardless of arrival order."""

    feed = "reservations"
    keys = BOOKED_NIGHT_KEYS

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        return get_latest_versions(get_booking_versions(feed_df))


class LiveDemand(LiveTable):
    """Gross and net pickup per stay date and decision date.

    A new version can remove a booking from a decision date, so counts are not additive. The latest
    versions are kept in a separate table, from which the stay dates affected by a micro-batch are
    recomputed. Only rows whose counts changed are upserted, and rows with no remaining bookings are deleted.
    """

    feed = "reservations"
    keys = [*NIGHT_KEY, "decision_date"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PanelSettings = PanelSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.versions = KeyedTable(spark, f"{folder}/versions", BOOKED_NIGHT_KEYS)

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        in_window = F.col("stay_date").between(
            self.settings.stay_start, self.settings.stay_end
        )
        return get_latest_versions(
            get_booking_versions(feed_df).filter(in_window).drop("status_code")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.versions, batch_df, batch_id)
        affected_df = materialize(
            self.versions.changes(batch_id).select(NIGHT_KEY).distinct()
        )
        bookings_df = filter_paid_bookings(self.versions.read_matching(affected_df))
        demand_df = aggregate_demand_by_day(bookings_df, PAID_MEASURES)
        if self.table.last_commit() >= 0:
            counts = F.struct(*PAID_MEASURES)
            join_keys = [*self.keys, "lead_time"]
            stored_df = self.table.read_matching(affected_df).select(
                *join_keys, counts.alias("stored")
            )
            demand_df = (
                demand_df.join(stored_df, join_keys, "full")
                .filter(~counts.eqNullSafe(F.col("stored")))
                .drop("stored")
            )
        self.table.commit(demand_df, batch_id, deleted=F.isnull("gross_bookings"))
