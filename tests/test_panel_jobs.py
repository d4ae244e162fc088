"""Tests for panel job output files, reruns and failure handling."""

import json
import math
import re
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest

from roomtide.errors import EmptyRunError
from roomtide.jobs import exports, incremental
from roomtide.jobs.interval import run_interval_job
from roomtide.jobs.validation import run_validation
from roomtide.plans.models import FoldPlan
from roomtide.queries import asof
from roomtide.queries.sql import build_standalone_sql
from roomtide.sources.model_lines import read_wide_export
from roomtide.sources.schemas import FEEDS
from roomtide.sources.tables import Sources
from tests.brute_force import group_rows
from tests.builders import (
    days_before,
    make_booking,
    day,
    make_hotel,
    make_rate,
    make_inventory,
    make_sources,
)
from tests.compare import assert_same_rows, read_csv_rows, collect_dicts, run_sql

ROW_KEY = ("hotel_id", "stay_date", "lead_time")


@pytest.fixture(scope="module")
def sources(spark, odd_tables):
    return Sources.from_folder(spark, odd_tables)


def count_rows_by_hotel(folder):
    return Counter(row.get("hotel_id") for row in read_csv_rows(folder))


def test_interval_job_output_matches_summary(sources, tmp_path):
    summary = run_interval_job(sources, str(tmp_path)).collect()
    for table in ("long", "wide", "features"):
        assert count_rows_by_hotel(tmp_path / table) == {
            row.hotel_id: row[f"rows_{table}"] for row in summary
        }
    price_count = sum(
        int(row["comp_count_available"]) for row in read_csv_rows(tmp_path / "long")
    )
    assert len(read_csv_rows(tmp_path / "long_competitor_prices")) == price_count
    assert read_csv_rows(tmp_path / "reports/skipped_hotels") == [
        {"hotel_id": "no rows", "reason": "no_demand"}
    ]
    (portfolio,) = json.loads((tmp_path / "run_summary.json").read_text())["portfolio"]
    assert (
        portfolio["hotels_in_scope"]
        == portfolio["hotels_with_rows"] + 1
        == len(summary) + 1
    )


@pytest.mark.parametrize("job", [run_interval_job])
@pytest.mark.parametrize("status", ["active", "inactive"])
def test_empty_run_fails_before_writing(spark, tmp_path, job, status):
    with pytest.raises(EmptyRunError):
        job(
            make_sources(spark, tmp_path, hotels=[make_hotel(status=status)]),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_validation_accepts_or_quarantines_every_row(
    spark, sources, odd_rows, tmp_path
):
    counts = run_validation(sources, str(tmp_path)).collect()
    for table in FEEDS:
        rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/{table}.parquet")
        written_counts = Counter(row.verdict for row in rejected_df.collect())
        written_counts["ok"] = Sources.from_folder(spark, f"{tmp_path}/accepted")[
            table
        ].count()
        assert written_counts == {
            row.verdict: row.row_count for row in counts if row.source_table == table
        }
        assert written_counts.total() == len(odd_rows[table])


@pytest.fixture(scope="module")
def wide_cells(odd_tables):
    """Return the expected non-null competitor values, keyed by (row key, column).

    When competitors share a token, use the lowest competitor ID that has a price.
    """
    features = run_sql(build_standalone_sql("competitor_price_features"), odd_tables)
    cells = {}
    for key, rows in group_rows(
        sorted(features, key=lambda row: row["competitor_id"]), *ROW_KEY, "token"
    ):
        price = next(
            (row["comp_price_raw"] for row in rows if row["comp_price_raw"]), None
        )
        row_key = tuple(str(key[name]) for name in ROW_KEY)
        column = f"comp_price_raw__{key['token']}"
        cells[row_key, f"{column}_missing"] = float(price is None)
        if price:
            cells |= {
                (row_key, column): price,
                (row_key, f"log_{column}"): math.log(price),
            }
    return cells


def get_non_null_competitor_prices(rows):
    return {
        (tuple(str(row[name]) for name in ROW_KEY), column): float(value)
        for row in rows
        for column, value in row.items()
        if "comp_price_raw__" in column and value not in ("", None)
    }


def test_wide_export_has_per_hotel_columns_and_rows_sorted_by_date(
    sources, wide_cells, tmp_path
):
    columns = collect_dicts(
        exports.export_by_hotel(sources, str(tmp_path)).orderBy("column_no")
    )
    csv_rows = read_csv_rows(tmp_path)
    assert get_non_null_competitor_prices(csv_rows) == pytest.approx(wide_cells)
    assert len(list(tmp_path.rglob("*.csv"))) == len(group_rows(columns, "hotel_id"))
    for key, rows in group_rows(csv_rows, "hotel_id"):
        assert list(rows[0])[4::3] == [
            r["column_name"] for r in columns if r["hotel_id"] == key["hotel_id"]
        ]
        assert rows == sorted(
            rows, key=lambda row: (row["stay_date"], row["decision_date"])
        )


def test_interval_export_matches_panel_row_count_and_column_summary(
    sources, odd_tables, tmp_path
):
    columns = exports.export_interval_by_hotel(sources, str(tmp_path)).collect()
    csv_rows = read_csv_rows(tmp_path)
    assert len(csv_rows) == len(
        run_sql(build_standalone_sql("interval_long_panel"), odd_tables)
    )
    assert all(None not in row and None not in row.values() for row in csv_rows)
    for column in columns:
        cells = [
            row[column.column_name]
            for row in csv_rows
            if row["hotel_id"] == column.hotel_id
        ]
        assert len(cells) == column.line_count
        assert sum(float(cell or 0) for cell in cells) == pytest.approx(
            column.price_sum or 0
        )


def test_dense_stacked_export_is_null_in_other_hotels_columns(
    spark, sources, odd_tables, wide_cells, tmp_path
):
    columns = exports.export_stacked(sources, str(tmp_path), dense=True).collect()
    csv_rows = read_csv_rows(tmp_path)
    assert len(csv_rows) == len(
        run_sql(build_standalone_sql("inventory_scaffold"), odd_tables)
    )
    assert all(None not in row and None not in row.values() for row in csv_rows)
    assert get_non_null_competitor_prices(csv_rows) == pytest.approx(wide_cells)
    for column in columns:
        flag_counts = Counter(row[f"{column.column_name}_missing"] for row in csv_rows)
        assert (flag_counts["0"], flag_counts["1"], flag_counts[""]) == column[2:5]
    reloaded_df = read_wide_export(spark, f"{tmp_path}/model_input_wide").selectExpr(
        "inline(comp_prices)"
    )
    assert Counter(
        f"comp_price_raw__{cell.token}" for cell in reloaded_df.collect()
    ) == {column.column_name: column.priced_lines for column in columns}


def make_portfolio_sources(spark, folder, hotel_ids, competitor_ids):
    stay_date = make_inventory()["stay_date"]
    return make_sources(
        spark,
        folder,
        hotels=[make_hotel(hotel_id, competitor_ids) for hotel_id in hotel_ids],
        inventories=[make_inventory(stay_date, hotel_id) for hotel_id in hotel_ids],
        reservations=[make_booking(hotel_id=hotel_id) for hotel_id in hotel_ids],
        ota_rates=[
            make_rate(90.0, 20, None, competitor_id, stay_date)
            for competitor_id in competitor_ids
        ],
    )


@pytest.mark.parametrize(
    "export",
    [
        exports.export_by_hotel,
        exports.export_interval_by_hotel,
        partial(exports.export_stacked, dense=True),
    ],
)
def test_wide_exports_preserve_special_characters_in_hotel_ids(spark, tmp_path, export):
    # Synthetic IDs that exercise CSV quoting and escaping edge cases.
    hotel_ids = [
        "plain",
        "#1 Inn",
        "tab\there",
        ' #a\\b "c", ',
        "a\r\nb\x01",
        "line\nbreak\x02",
    ]
    export(
        make_portfolio_sources(spark, tmp_path, hotel_ids, ["rival"]), f"{tmp_path}/out"
    )
    csv_rows = read_csv_rows(tmp_path / "out")
    assert Counter(row["hotel_id"] for row in csv_rows) == dict.fromkeys(hotel_ids, 8)
    assert {list(row.values())[-1] for row in csv_rows} <= {"0", "90.0"}
    assert not list(tmp_path.rglob("*.txt"))
    reloaded_rows = read_wide_export(
        spark, str(next(tmp_path.rglob("*.csv")).parents[1])
    ).collect()
    assert Counter(row.hotel_id for row in reloaded_rows) == dict.fromkeys(hotel_ids, 8)


def test_stacked_schema_is_independent_of_competitor_count(spark, tmp_path):
    schemas = []
    for count in (3, 1100):
        folder = tmp_path / str(count)
        sources = make_portfolio_sources(
            spark, folder, ["inn"], [f"r{index}" for index in range(count)]
        )
        assert exports.export_stacked(sources, f"{folder}/out").count() == count
        schemas.append(spark.read.parquet(f"{folder}/out/model_input_wide").schema)
        wide_row = exports.read_stacked(spark, f"{folder}/out", ["r2", "other"]).first()
        assert wide_row[-6:] == (90, pytest.approx(math.log(90)), 0, None, None, None)
    assert schemas[0] == schemas[1]


def test_stacked_export_round_trips_all_competitor_columns(
    spark, sources, wide_cells, tmp_path
):
    exports.export_stacked(sources, str(tmp_path))
    assert get_non_null_competitor_prices(
        collect_dicts(exports.read_stacked(spark, str(tmp_path)))
    ) == pytest.approx(wide_cells)
    parsed_df = FoldPlan(read_wide_export(spark, f"{tmp_path}/model_input_wide")).parsed
    key_exprs = ["hotel_id", "string(stay_date)", "string(dba)"]
    quotes = parsed_df.selectExpr(*key_exprs, "inline(comp_prices)").collect()
    assert quotes and all(
        wide_cells[q[:3], f"comp_price_raw__{q.token}"] == q.price for q in quotes
    )


def test_window_extension_inserts_new_stay_dates_and_updates_existing_rows(
    spark, odd_tables
):
    rows = collect_dicts(asof.panel_window_extension_job(spark, odd_tables))
    columns = [
        *ROW_KEY,
        "gross_rooms_pickup",
        "own_price_selected",
        "comp_count_available",
    ]
    expected = run_sql(
        f"SELECT {', '.join(columns)} FROM ({build_standalone_sql('asof_long_panel')})",
        odd_tables,
    )
    assert_same_rows([{name: row[name] for name in columns} for row in rows], expected)
    for row in rows:
        price_changed = (
            abs((row["own_price_selected"] or 0) - (row["previous_own_price"] or 0))
            > 1e-6
        )
        is_updated = (
            price_changed or row["comp_count_available"] != row["previous_comp_count"]
        )
        change_type = "updated" if is_updated else "unchanged"
        assert row["change_type"] == (
            "inserted" if row["stay_date"] > date(2025, 12, 31) else change_type
        )
    assert len({row["change_type"] for row in rows}) == 3


def test_rerun_replaces_only_changed_hotels(spark, tmp_path):
    hotels = [make_hotel("inn"), make_hotel("other")]
    inventories = [
        make_inventory(day(offset), hotel_id)
        for hotel_id in ("inn", "other")
        for offset in (0, 1)
    ]
    store = incremental.get_panel_store(spark, f"{tmp_path}/store")
    incremental.refresh_panel(
        make_sources(spark, tmp_path / "old", hotels=hotels, inventories=inventories),
        store,
    )
    bookings = [
        make_booking(pms_updated_at=days_before(1)),
        make_booking(hotel_id="other", pms_updated_at=None),
    ]
    sources = make_sources(
        spark,
        tmp_path,
        hotels=hotels,
        inventories=inventories[::2],
        reservations=bookings,
    )

    assert (
        incremental.rerun_changed_hotels(sources, store, datetime(2030, 1, 1))
        .filter("rerun")
        .isEmpty()
    )
    assert store.last_commit() == 0
    summary = incremental.rerun_changed_hotels(sources, store, days_before(1)).collect()
    assert {row[:5] for row in summary} == {
        ("inn", True, 8, 0, 1),
        ("other", False, 16, 0, 0),
    }
    incremental.rerun_changed_hotels(sources, store, days_before(1))
    assert store.changes(store.last_commit()).isEmpty()


def test_merge_ignores_stale_and_duplicate_extracts(spark, tmp_path):
    store = incremental.get_reservation_store(spark, f"{tmp_path}/store")
    for batch_id, age_days in enumerate([9, 1, 5, 1]):
        version = make_booking(
            row_uid=age_days, reservation_id=None, pms_updated_at=days_before(age_days)
        )
        extract_df = make_sources(
            spark, tmp_path / str(batch_id), reservations=[version]
        )["reservations"]
        incremental.merge_reservations(store, extract_df, batch_id)
    assert [(r.row_uid, r.inserted_by, r.writes) for r in store.read().collect()] == [
        (1, 0, 2)
    ]
