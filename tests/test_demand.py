"""Tests for reservation deduplication and the two demand definitions."""

import math
from datetime import date, datetime

from roomtide.queries import asof, interval
from tests.builders import days_before, make_booking, write_tables


def run_query(query, spark, folder, *bookings):
    return query(spark, write_tables(folder, reservations=list(bookings))).collect()


def test_deduplication_treats_null_timestamp_as_latest_and_breaks_ties_by_row_uid(
    spark, tmp_path
):
    versions = [
        make_booking(row_uid=1, reservation_id=1, pms_updated_at=None),
        make_booking(row_uid=2, reservation_id=1, pms_updated_at=days_before(0)),
        make_booking(row_uid=4, reservation_id=None),
        make_booking(row_uid=4, reservation_id=None),
        make_booking(row_uid=3, reservation_id=None),
        make_booking(
            row_uid=5, reservation_id=None, booked_at=None, pms_updated_at=None
        ),
        make_booking(row_uid=6, reservation_id=1, hotel_id="other"),
    ]
    rows = run_query(asof.latest_reservation_versions, spark, tmp_path, *versions)
    assert {row.row_uid: row.versions for row in rows} == {1: 2, 4: 2, 6: 1}


def test_unpaid_latest_version_supersedes_earlier_paid_version(spark, tmp_path):
    versions = [
        make_booking(reservation_id=reservation_id) for reservation_id in range(3)
    ]
    versions += [
        make_booking(
            reservation_id=reservation_id, price=price, pms_updated_at=days_before(1)
        )
        for reservation_id, price in enumerate([0.0, math.nan])
    ]
    (row,) = run_query(asof.demand_gross_net_daily, spark, tmp_path, *versions)
    assert row.gross_bookings == 1


def test_cancelled_bookings_count_toward_gross_but_not_net_demand(spark, tmp_path):
    gross_only = [{"status_code": s} for s in ("Canceled", "NoShow", None)] + [
        {"canceled_at": days_before(1)}
    ]
    active = [
        {"status_code": "canceled", "number_of_rooms": 3},
        {"number_of_rooms": None},
    ]
    out_of_window = [{"booked_at": days_before(8)}, {"booked_at": days_before(-1)}]
    (row,) = run_query(
        asof.demand_gross_net_daily,
        spark,
        tmp_path,
        *(make_booking(**c) for c in gross_only + active + out_of_window)
    )
    assert (row.gross_bookings, row.gross_rooms_pickup) == (6, 7)
    assert (row.net_bookings, row.net_rooms_pickup) == (2, 3)


def test_uncancelled_demand_ignores_versions_booked_before_decision_start(
    spark, tmp_path
):
    free_stay = make_booking(reservation_id=1, price=0.0)
    newer_version = make_booking(
        reservation_id=1, booked_at=datetime(2025, 6, 30), pms_updated_at=None
    )
    (row,) = run_query(
        interval.demand_uncancelled_daily, spark, tmp_path, free_stay, newer_version
    )
    assert (row.lead_time, row.gross_bookings) == (2, 1)


def test_cumulative_pickup_excludes_bookings_before_final_week(spark, tmp_path):
    bookings = [
        make_booking(booked_at=days_before(lead_time), number_of_rooms=2)
        for lead_time in (30, 7, 3, 3)
    ]
    rows = run_query(interval.cumulative_pickup_curve, spark, tmp_path, *bookings)
    rows.sort(key=lambda row: row.decision_date)
    assert [row.cumulative_bookings for row in rows] == [1, 1, 1, 1, 3, 3, 3, 3]
    assert rows[-1].cumulative_rooms == 6


def test_pickup_curve_begins_at_decision_start(spark, tmp_path):
    early_booking = make_booking(
        stay_date=date(2025, 7, 3), booked_at=datetime(2025, 7, 1)
    )
    rows = run_query(interval.cumulative_pickup_curve, spark, tmp_path, early_booking)
    assert sorted(row.lead_time for row in rows) == [0, 1, 2]
