"""Interval job that writes long, wide and feature tables without price imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomtide.errors import EmptyRunError
from roomtide.jobs.output import publish, skipped_hotels
from roomtide.operators.hotels import require_active_hotels
from roomtide.operators.night_features import build_wide_features, build_wide_panel
from roomtide.plans.interval import IntervalPlan
from roomtide.session import release_scratch
from roomtide.settings import IntervalSettings
from roomtide.sources.tables import Sources


def run_interval_job(
    sources: Sources,
    output: str,
    settings: IntervalSettings = IntervalSettings(),
    compress: bool = False,
) -> DataFrame:
    """Write the long, wide and feature tables, gzipped if ``compress``, and return per-hotel quality metrics."""
    plan = IntervalPlan(sources, settings)
    require_active_hotels(plan.hotels)
    plan.compute_once("nights", "competitor_prices", "listings")
    release_scratch(sources.spark)
    plan.compute_once("panel")
    plan.compute_once("quality_by_hotel")
    if plan.quality_by_hotel.isEmpty():
        raise EmptyRunError(
            "No hotel in scope has uncancelled bookings since the decision start."
        )
    plan.panel = plan.by_hotel(plan.panel)
    plan.panel_competitor_nights = plan.by_hotel(plan.panel_competitor_nights)
    publish(
        sources.spark,
        output,
        settings,
        by_hotel={
            "long_competitor_prices": plan.panel_competitor_prices,
            "features": build_wide_features(plan.panel),
            "wide": build_wide_panel(plan.panel),
            "long": plan.panel,
        },
        reports={
            "reports/quality_by_hotel": plan.quality_by_hotel,
            "reports/skipped_hotels": skipped_hotels(
                plan.hotels, plan.quality_by_hotel, "no_demand"
            ),
        },
        portfolio=plan.quality_portfolio,
        compress=compress,
        hotel_tasks=plan.hotel_tasks,
    )
    return plan.quality_by_hotel
