"""Incremental table updates that write only changed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY
from roomtide.operators.reservations import (
    BOOKED_NIGHT_KEYS,
    get_booking_versions,
    get_latest_versions,
    version_rank,
)
from roomtide.plans.asof import AsOfPlan
from roomtide.plans.scope import filter_sources_by_hotel
from roomtide.session import materialize
from roomtide.settings import PanelSettings
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.tables import Sources

PANEL_KEY = [*NIGHT_KEY, "lead_time"]
# Own prices that differ by no more than this are reported as unchanged.
_PRICE_TOLERANCE = 1e-6


def get_panel_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the as-of panel."""
    return KeyedTable(spark, path, PANEL_KEY)


def get_reservation_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the latest version of each booked night."""
    return KeyedTable(spark, path, BOOKED_NIGHT_KEYS)


def refresh_panel(
    sources: Sources,
    store: KeyedTable,
    settings: PanelSettings = PanelSettings(),
    hotels: DataFrame | None = None,
) -> None:
    """Recompute the panel and apply the resulting upserts and deletes in a single commit.

    If ``hotels`` (with a ``hotel_id`` column) or ``settings.hotels`` is set, only those hotels are rebuilt
    and replaced. Hotels are independent of each other, so their rows match those of a full refresh.
    """
    plan = AsOfPlan(
        sources if hotels is None else filter_sources_by_hotel(sources, hotels),
        settings,
    )
    if store.last_commit() < 0:
        store.commit(plan.panel)
        return
    existing_df = store.read()
    if settings.hotels:
        hotels = plan.hotels
    if hotels is not None:
        existing_df = existing_df.join(hotels, "hotel_id", "left_semi")
    value_struct = F.struct(*plan.panel.drop(*PANEL_KEY).columns)
    changes_df = (
        plan.panel.select(*PANEL_KEY, value_struct.alias("new"))
        .join(
            existing_df.select(*PANEL_KEY, value_struct.alias("old")), PANEL_KEY, "full"
        )
        .filter("new IS DISTINCT FROM old")
    )
    store.commit(
        changes_df.select(*PANEL_KEY, "new.*"), deleted=F.isnull("decision_date")
    )


def extend_panel(
    sources: Sources, store: KeyedTable, settings: PanelSettings
) -> DataFrame:
    """Refresh the stored panel for a new stay window and return its rows with a ``change_type`` column.

    Historical rows can also change, because screening and clipping are computed over the whole window.
    """
    previous_df = store.read().selectExpr(
        *PANEL_KEY,
        "own_price_selected AS previous_own_price",
        "comp_count_available AS previous_comp_count",
    )
    refresh_panel(sources, store, settings)
    change_type = f"""CASE
        WHEN previous_comp_count IS NULL THEN 'inserted'
        WHEN previous_comp_count != comp_count_available
          OR isnull(previous_own_price) != isnull(own_price_selected)
          OR abs(previous_own_price - own_price_selected) > {_PRICE_TOLERANCE} THEN 'updated'
        ELSE 'unchanged' END"""
    return (
        store.read()
        .join(previous_df.hint("merge"), PANEL_KEY, "left")
        .selectExpr(
            *PANEL_KEY,
            "gross_rooms_pickup",
            "own_price_selected",
            "previous_own_price",
            "comp_count_available",
            "previous_comp_count",
            f"{change_type} AS change_type",
        )
    )


def rerun_changed_hotels(
    sources: Sources,
    store: KeyedTable,
    since: datetime,
    settings: PanelSettings = PanelSettings(),
) -> DataFrame:
    """Rebuild the stored panel for hotels with reservations updated at or after ``since``.

    Returns one row per stored hotel: whether it was rebuilt, and its net rooms before and after.
    """
    is_new = F.col("pms_updated_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")
    new_versions = sources["reservations"].filter(is_new & F.isnotnull("hotel_id"))
    if settings.hotels:
        new_versions = new_versions.filter(F.col("hotel_id").isin(*settings.hotels))
    changed_hotels = materialize(new_versions.select("hotel_id").distinct())
    stats_before = (
        store.read()
        .groupBy("hotel_id")
        .agg(F.sum("net_rooms_pickup").alias("net_rooms_before"))
    )
    if not changed_hotels.isEmpty():
        refresh_panel(sources, store, settings, changed_hotels)
    stats_after = (
        store.read()
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("panel_rows"),
            F.sum("net_rooms_pickup").alias("net_rooms_after"),
            F.avg("own_price_selected").alias("mean_own_price"),
            F.avg("comp_count_available").alias("mean_comp_count"),
        )
    )
    return (
        stats_after.join(stats_before, "hotel_id", "left")
        .join(changed_hotels.withColumn("changed", F.lit(True)), "hotel_id", "left")
        .selectExpr(
            "hotel_id",
            "changed IS NOT NULL AS rerun",
            "panel_rows",
            "net_rooms_before",
            "net_rooms_after",
            "mean_own_price",
            "mean_comp_count",
        )
    )


def merge_reservations(store: KeyedTable, extract: DataFrame, extract_no: int) -> None:
    """Upsert a ``reservations`` extract into the table of current versions.

    A row is replaced only by a higher-ranked version, so the merge is idempotent and ignores stale
    extracts. ``inserted_by`` records the extract that first inserted a booked night, and ``writes``
    counts the merges that wrote it.
    """
    incoming_df = get_latest_versions(get_booking_versions(extract))
    if store.last_commit() < 0:
        store.commit(
            incoming_df.withColumns(
                {"inserted_by": F.lit(extract_no), "writes": F.lit(1)}
            )
        )
        return
    existing_df = store.read_matching(
        extract.select(BOOKED_NIGHT_KEYS).distinct()
    ).select(*BOOKED_NIGHT_KEYS, "inserted_by", "writes", version_rank().alias("rank"))
    join_condition = F.expr(
        " AND ".join(f"new.{key} <=> old.{key}" for key in BOOKED_NIGHT_KEYS)
    )
    store.commit(
        incoming_df.alias("new")
        .join(existing_df.hint("merge").alias("old"), join_condition, "left")
        .filter(F.isnull("old.rank") | (version_rank() > F.col("old.rank")))
        .select(
            "new.*",
            F.coalesce("old.inserted_by", F.lit(extract_no)).alias("inserted_by"),
            (F.coalesce("old.writes", F.lit(0)) + 1).alias("writes"),
        )
    )
