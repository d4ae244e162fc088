"""Tests for the physical plan properties that panel queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from roomtide.models.folds import get_test_rows
from roomtide.operators.joins import salted_join
from roomtide.operators.price_series import build_competitor_series
from roomtide.plans.asof import AsOfPlan
from roomtide.queries import asof, interval
from roomtide.session import materialize
from roomtide.settings import PanelSettings
from roomtide.sources.tables import Sources


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (asof.own_price_asof, 1),
        (interval.own_price_interval, 1),
        (asof.pickup_price_panel, 4),
        (interval.interval_long_panel, 8),
        (interval.interval_wide_panel, 8),
    ],
)
def test_panels_run_in_jvm_and_reuse_partitioning(
    spark, small_tables, explain, query, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", explain(query(spark, small_tables)), re.MULTILINE
    )
    assert operators.count("Exchange") == shuffles
    assert not [
        op
        for op in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
    ]


def test_asof_prices_use_hash_aggregate_without_sort(spark, small_tables, explain):
    plan = explain(asof.own_price_asof(spark, small_tables))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_holdout_rows_join_folds_on_hotel_and_stay_date(spark, explain):
    df = spark.range(100).selectExpr(
        "string(id % 2) AS hotel_id", "date_from_unix_date(int(id)) AS stay_date"
    )
    folds_df = df.groupBy("hotel_id").agg(
        F.array(F.min("stay_date"), F.max("stay_date")).alias("test_dates")
    )
    holdout_df = get_test_rows(df, folds_df, ["hotel_id"])
    plan = explain(holdout_df)
    assert re.search(r"Left keys \[2\]: \[hotel_id#\d+, stay_date#\d+\]", plan)
    assert (
        "salt" not in plan and "array_contains" not in plan and holdout_df.count() == 4
    )


def test_only_hotel_ids_are_broadcast(spark, small_tables, explain):
    plan = explain(asof.asof_long_panel(spark, small_tables))
    broadcast_inputs = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert broadcast_inputs and all(
        re.fullmatch(r"hotel_id#\d+", columns) for columns in broadcast_inputs
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_tables, explain):
    plan = explain(
        AsOfPlan(
            Sources.from_folder(spark, odd_tables), PanelSettings(hotels=("inn",))
        ).panel
    )
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*stay_date.*)", plan)
    assert len(scans) >= 4
    for filters, columns in scans:
        assert "LessThanOrEqual(stay_date,2026-02-28)" in filters
        assert re.search(r"(EqualTo|In)\(hotel_id", filters)
        assert "room_type" not in columns and "channel" not in columns


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(300_000).selectExpr("id", "if(id < 299990, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.sql("SELECT 0L AS key, 'hot' AS label"),
        ["key"],
        F.col("id"),
        "left",
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("label"), F.sum("id"))
        .collect()
    )
    assert [sum(row[column] for row in partition_stats) for column in (1, 2)] == [
        300_000,
        299_990,
    ]
    assert max(row[1] for row in partition_stats) < 150_000


def test_aqe_splits_skewed_competitor_partition(spark, explain):
    session = spark.newSession()
    for option in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{option}", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hotels_df = session.range(50_000).selectExpr("string(id) AS hotel_id")
    stay_dates_df = hotels_df.selectExpr("*", "DATE '2025-07-01' AS stay_date")
    prices_df = session.sql(
        "VALUES ('tower', DATE '2025-07-01', 9), ('hut', DATE '2025-07-01', 1)"
    )
    prices_df = (
        prices_df.toDF("competitor_id", "stay_date", "price")
        .groupBy("competitor_id", "stay_date")
        .min()
    )
    listings_df = hotels_df.selectExpr(
        "*", "if(hotel_id = '0', 'hut', 'tower') AS competitor_id"
    )
    series_df = build_competitor_series(
        materialize(stay_dates_df), listings_df, prices_df
    )
    assert len(series_df.collect()) == 50_000
    assert "skew=true" in explain(series_df)
