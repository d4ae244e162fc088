"""Data quality reports for the as-of panel and reconciliations against the interval panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import coverage, quality, reconcile
from roomtide.plans.asof import AsOfPlan
from roomtide.plans.interval import IntervalPlan
from roomtide.sources.tables import Sources


def _build_plan(spark: SparkSession, data_dir: str) -> AsOfPlan:
    return AsOfPlan(Sources.from_folder(spark, data_dir))


def qa_by_hotel_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking sparsity and price completeness per hotel and lead time."""
    return quality.summarize_asof_by_lead_time(_build_plan(spark, data_dir).panel)


def qa_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize as-of panel size and quality across the portfolio, weighting hotels by row count."""
    return _build_plan(spark, data_dir).quality_portfolio


def compset_coverage_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hotel's listed competitors that have a price for each panel row."""
    return _build_plan(spark, data_dir).coverage_by_row


def compset_coverage_by_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed competitor's coverage of the hotel's final panel, with a reason label."""
    return _build_plan(spark, data_dir).coverage_by_competitor


def compset_coverage_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's listed competitors by coverage reason to identify broken competitor sets."""
    return coverage.count_coverage_reasons(
        _build_plan(spark, data_dir).coverage_by_competitor
    )


def price_provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count panel prices by provenance and report their staleness.

    A price is newly observed, carried forward, filled from an earlier stay date, or missing.
    """
    return reconcile.summarize_price_provenance(
        _build_plan(spark, data_dir).filled_series
    )


def demand_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand labels of the as-of and interval panels per hotel and month."""
    plan = _build_plan(spark, data_dir)
    return reconcile.reconcile_demand(
        plan.demand, IntervalPlan(plan.sources).demand.filter(plan.in_window)
    )


def own_price_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare own prices from validity intervals with as-of own prices, per hotel and lead time."""
    plan = _build_plan(spark, data_dir)
    interval_prices = IntervalPlan(plan.sources).own_prices
    return reconcile.reconcile_price_methods(
        plan.nights, interval_prices, plan.own_prices
    )
