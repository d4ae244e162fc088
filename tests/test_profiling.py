"""Tests that approximate statistics on raw feeds stay within their stated error bounds."""

import math

import numpy as np

from roomtide.queries import feeds
from tests.builders import make_booking, make_rate, write_tables
from tests.compare import collect_dicts, run_sql


def test_approx_quote_percentiles_are_within_rank_error_bound(spark, tmp_path):
    prices = {
        "many": np.random.default_rng(1).lognormal(5, 1, 30_000).round(),
        "one": np.array([80.0]),
    }
    quotes = [
        make_rate(price, hotel_id=hotel_id)
        for hotel_id, values in prices.items()
        for price in values
    ]
    quotes += [
        make_rate(price, hotel_id="one") for price in (math.nan, math.inf, 0.0, None)
    ]
    rows = feeds.approx_quote_clip_bounds(
        spark, write_tables(tmp_path, ota_rates=quotes)
    ).collect()
    assert len(rows) == len(prices)
    for row in rows:
        sorted_prices = np.sort(prices[row.competitor_id])
        assert (row.quotes, row.min_price, row.max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for quantile, estimate in zip((0.01, 0.5, 0.99), (row.p01, row.p50, row.p99)):
            ranks = math.floor((quantile - 0.001) * len(sorted_prices)) - 1, math.ceil(
                (quantile + 0.001) * len(sorted_prices)
            )
            lower_bound, upper_bound = sorted_prices.take(ranks, mode="clip")
            assert lower_bound <= estimate <= upper_bound


def test_approx_distinct_counts_are_within_five_percent(spark, small_tables):
    exact_sql = """
        SELECT coalesce(hotel_id, 'ALL') AS name, count(*) AS row_count,
            count(DISTINCT (hotel_id, reservation_id)) AS bookings,
            count(DISTINCT (hotel_id, reservation_id, stay_date)) AS booked_nights,
            count(DISTINCT (hotel_id, stay_date)) AS stay_dates,
            count(DISTINCT (hotel_id, booked_at::DATE)) AS decision_dates
        FROM reservations
        WHERE COLUMNS('hotel_id|reservation_id|stay_date|booked_at') IS NOT NULL
        GROUP BY ROLLUP (hotel_id)"""
    exact_counts = {row.pop("name"): row for row in run_sql(exact_sql, small_tables)}
    estimates = collect_dicts(feeds.approx_booking_coverage(spark, small_tables))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row["row_count"] == exact_counts[row["hotel_id"]]["row_count"]
        for column, expected in exact_counts[row["hotel_id"]].items():
            assert abs(row[column] - expected) <= max(3, expected / 20)


def test_hotel_named_all_does_not_collide_with_portfolio_rollup(spark, tmp_path):
    tables = write_tables(
        tmp_path, reservations=[make_booking(hotel_id="ALL"), make_booking()]
    )
    rows = {row[:3] for row in feeds.approx_booking_coverage(spark, tables).collect()}
    assert rows == {("hotel", "ALL", 1), ("hotel", "inn", 1), ("portfolio", "ALL", 2)}
