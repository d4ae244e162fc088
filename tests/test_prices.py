"""Tests for price lookups, market statistics and price series cleaning."""

import numpy as np
import pyarrow as pa
import pytest

from roomtide.functions.pairs import pack_pair, unpack_pair
from roomtide.plans.asof import AsOfPlan
from roomtide.queries import asof, interval
from roomtide.settings import PanelSettings
from tests.builders import (
    day,
    make_hotel,
    make_rate,
    make_inventory,
    make_sources,
    write_tables,
)


def collect_by_lead_time(df, column):
    return {
        (row.stay_date - row.decision_date).days: row[column] for row in df.collect()
    }


def test_old_and_new_rates_are_both_valid_on_change_date(spark, tmp_path):
    rates = [
        make_rate(80.0, 20, 6),
        make_rate(120.0, 6, 5),
        make_rate(200.0, 1),
        make_rate(1.0, 2, 4),
        make_rate(1.0, -1),
    ]
    tables = write_tables(tmp_path, rate_amounts=rates, ota_rates=rates)
    min_prices = collect_by_lead_time(
        interval.own_price_interval(spark, tables), "own_price"
    )
    mean_prices = collect_by_lead_time(
        interval.competitor_price_interval(spark, tables), "comp_price"
    )
    assert min_prices == {7: 80, 6: 80, 5: 120, 1: 200, 0: 200}
    assert mean_prices == min_prices | {6: 100}


def test_asof_price_uses_latest_daily_minimum_without_lookahead(spark, tmp_path):
    rates = [
        make_rate(50.0, 5, 5),
        make_rate(90.0, 2, hour=1),
        make_rate(95.0, 2, hour=23),
        make_rate(10.0, -1),
    ]
    asof_df = asof.own_price_asof(spark, write_tables(tmp_path, rate_amounts=rates))
    assert collect_by_lead_time(asof_df, "own_price") == {
        5: 50,
        4: 50,
        3: 50,
        2: 90,
        1: 90,
        0: 90,
    }


def test_packed_pairs_preserve_sort_order_and_round_trip_losslessly(spark):
    rng = np.random.default_rng(0)
    powers = np.ldexp(1.0, np.arange(-1074, 1024))
    random_doubles = rng.integers(1, 0x7FF << 52, 3000).view(float)
    neighbours = np.nextafter(powers[1:], 0), np.nextafter(powers, np.inf)
    values = np.concatenate(
        [powers, *neighbours, random_doubles, [np.finfo(float).max, 99.99]]
    )
    pairs = pa.table(
        {
            "ahead": np.repeat([0, 1, 2**31 - 1], len(values)),
            "price": np.tile(values, 3),
        }
    )
    keys_df = spark.createDataFrame(pairs).selectExpr(
        f"{pack_pair('ahead', 'price')} AS key"
    )
    unpacked = keys_df.orderBy("key").selectExpr(*unpack_pair("key")).collect()
    assert list(map(tuple, unpacked)) == sorted(zip(*pairs.to_pydict().values()))


@pytest.mark.parametrize(
    ("prices", "median", "trimmed"),
    [([10, 20, 30, 100], 25, 40), ([1, 20, 20, 50, 9999], 20, 30)],
)
def test_trimmed_mean_drops_20_percent_from_each_tail(
    spark, tmp_path, prices, median, trimmed
):
    quotes = [
        make_rate(float(price), 0, hotel_id=str(index))
        for index, price in enumerate(prices)
    ]
    tables = write_tables(
        tmp_path, hotels=[make_hotel("inn", "012340")], ota_rates=quotes
    )
    (row,) = interval.competitor_market_stats(spark, tables).collect()
    assert row[3:] == (len(prices), median, trimmed)


def test_forward_fills_from_stay_dates_with_inventory_at_same_lead_time(
    spark, tmp_path
):
    rates = [make_rate(70.0, 0, night=day(1)), make_rate(500.0, night=day(2))]
    sources = make_sources(
        spark,
        tmp_path,
        rate_amounts=rates,
        inventories=[make_inventory(day(n)) for n in (0, 1, 9)],
    )

    def collect_non_null_prices(settings):
        rows = (
            AsOfPlan(sources, settings)
            .panel.filter("own_price_selected IS NOT NULL")
            .collect()
        )
        return {(row.stay_date, row.lead_time, row.own_price_selected) for row in rows}

    assert collect_non_null_prices(PanelSettings()) == {
        (day(1), 0, 70),
        (day(9), 0, 70),
    }
    assert collect_non_null_prices(PanelSettings(fill_prices=False)) == {
        (day(1), 0, 70)
    }


def test_keeps_competitor_with_exactly_half_of_prices_missing(spark, tmp_path):
    quotes = [
        make_rate(90.0, 7, None, "half", day(1)),
        make_rate(90.0, 6, None, "less", day(1)),
    ]
    tables = write_tables(
        tmp_path,
        hotels=[make_hotel("inn", ["half", "less", "never"])],
        inventories=[make_inventory(day(0)), make_inventory(day(1))],
        ota_rates=quotes,
    )
    rows = asof.sparse_competitor_screen(spark, tables).collect()
    actual = {row.competitor_id: (row.missing_after, row.kept) for row in rows}
    assert actual == {"half": (8, True), "less": (9, False), "never": (16, False)}


def test_clipping_uses_exact_percentiles_and_preserves_nulls(spark, tmp_path):
    prices = np.random.default_rng(0).lognormal(5, 1, 40)
    tables = write_tables(
        tmp_path,
        hotels=[make_hotel()],
        inventories=[make_inventory(day(offset)) for offset in range(40)],
        rate_amounts=[
            make_rate(price, 0, night=day(offset))
            for offset, price in enumerate(prices)
        ],
    )
    rows = asof.asof_long_panel(spark, tables).dropna().orderBy("stay_date").collect()
    expected = prices.clip(*np.percentile(prices, [1, 99]))
    assert [row.own_price_selected for row in rows] == pytest.approx(expected)


def test_panel_keeps_hotel_with_only_inventory(spark, tmp_path):
    panel_df = asof.asof_long_panel(
        spark,
        write_tables(tmp_path, hotels=[make_hotel()], inventories=[make_inventory()]),
    )
    assert [row[4:] for row in panel_df.collect()] == [
        (10, 0, 0, 0, 0, None, 0, "avg", "tie_break_smoother_avg")
    ] * 8
