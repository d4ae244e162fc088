"""Builders for small source tables used in tests. All hotels, bookings and prices are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from roomtide.sources.schemas import COLUMNS
from roomtide.sources.tables import Sources

STAY_DATE = date(2025, 8, 20)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    table: pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    for table, columns in COLUMNS.items()
}
_SCHEMAS["model_input"] = pa.schema(
    {"line_id": pa.int64()}
    | dict.fromkeys(["hotel_id", "stay_date", "decision_date", "dba"], pa.string())
    | dict.fromkeys(["own_price_selected", "own_price_selected_type"], pa.string())
    | {"comp_prices": pa.list_(pa.struct({"token": pa.string(), "price": pa.string()}))}
    | dict.fromkeys(["target_gross_rooms_pickup", "target_gross_bookings"], pa.string())
)
_ids = count(1)


def day(offset):
    """Return the date ``offset`` days after the default stay date."""
    return STAY_DATE + timedelta(offset)


def days_before(days, hour=12, night=STAY_DATE):
    """Return a timestamp at ``hour``, the given number of days before the stay date ``night``."""
    return datetime(night.year, night.month, night.day, hour) - timedelta(days)


def make_hotel(global_id="inn", competitors=(), status="active"):
    settings = json.dumps(
        {"competitors": [{"hotel_id": competitor_id} for competitor_id in competitors]}
    )
    return {"global_id": global_id, "status": status, "hotel_settings": settings}


def make_booking(**cells):
    row_uid = next(_ids)
    return {
        "row_uid": row_uid,
        "hotel_id": "inn",
        "reservation_id": row_uid,
        "stay_date": STAY_DATE,
        "booked_at": days_before(2),
        "number_of_rooms": 1,
        "price": 100.0,
        "status_code": "Reserved",
        "pms_updated_at": days_before(2),
    } | cells


def make_rate(
    price, created=10, updated=None, hotel_id="inn", night=STAY_DATE, hour=12
):
    """Build a rate row. ``created`` and ``updated`` are in days before the stay date."""
    return {
        "hotel_id": hotel_id,
        "stay_date": night,
        "created_at": days_before(created, hour, night),
        "updated_at": None if updated is None else days_before(updated, hour, night),
        "price": price,
    }


def make_inventory(night=STAY_DATE, hotel_id="inn", **cells):
    counts = {"total_qty": 10, "definitive_sold": 4, "definitive_availability": 6}
    return (
        {"hotel_id": hotel_id, "stay_date": night, "is_active": True} | counts | cells
    )


def line(**cells):
    return {
        "line_id": next(_ids),
        "hotel_id": "inn",
        "stay_date": "2025-08-20",
        "decision_date": "2025-08-18",
        "dba": "2",
        "own_price_selected": "100",
        "own_price_selected_type": "bar",
        "comp_prices": [],
        "target_gross_rooms_pickup": "1",
        "target_gross_bookings": "1",
    } | cells


def write_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _SCHEMAS[table]), path)


def write_tables(folder, **tables):
    """Write every table as Parquet and return the folder path. Omitted tables are written empty."""
    for table in _SCHEMAS:
        write_file(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_sources(spark, folder, **tables):
    return Sources.from_folder(
        spark, write_tables(folder, **({"hotels": [make_hotel()]} | tables))
    )


def _add_nulls_and_duplicates(rng, rows, keep=()):
    """Null out random values outside the ``keep`` columns, duplicate a sample of rows, and shuffle."""
    rows = [
        {
            name: None if name not in keep and rng.random() < 0.03 else v
            for name, v in row.items()
        }
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return rows


def make_edge_case_portfolio(seed=7):
    """Build the five source tables with unusual IDs, invalid prices, nulls, ties, duplicates and boundary dates."""
    rng = random.Random(seed)
    choice = rng.choice
    hotel_ids = ["inn", "Inn ", "b&b/1=2", 'Hôtel "Süd", A', "", "x" * 300, "closed"]
    comp_ids = [
        "r-1",
        "R 1",
        "霧",
        "雲",
        'a,"b"',
        "two\nlines",
        "late",
        "rare",
        "unquoted",
        "inn",
    ]
    hotels = [
        make_hotel(hotel_id, rng.sample(comp_ids, choice([0, 3, 8])))
        for hotel_id in hotel_ids[1:-1]
    ]
    hotels += [
        make_hotel("inn", comp_ids),
        make_hotel("closed", comp_ids, "active "),
        make_hotel("no rows", ["r-1"]),
    ]
    boundary_dates = [date(2025, 7, 1), date(2025, 12, 31), date(2026, 2, 28)]
    nights = [
        boundary + timedelta(offset)
        for boundary in boundary_dates
        for offset in range(-3, 9)
    ]

    def random_price():
        return choice(
            [
                *(float(rng.randint(60, 300)),) * 12,
                0.0,
                -5.0,
                math.nan,
                math.inf,
                9999.0,
            ]
        )

    def random_rates(ids, num_rows):
        day_offsets = [
            (choice([-1, *range(10), 40, 95]), choice([None, -2, *range(9)]))
            for _ in range(num_rows)
        ]
        return [
            make_rate(
                random_price(), *pair, choice(ids), choice(nights), choice([0, 9, 23])
            )
            for pair in day_offsets
        ]

    bookings = [
        make_booking(
            hotel_id=choice(["inn", "inn", *hotel_ids]),
            reservation_id=rng.randint(1, 5),
            stay_date=night,
            booked_at=days_before(rng.randint(-1, 10), choice([0, 23]), night),
            number_of_rooms=choice([1, 1, 2, 0, -1]),
            price=random_price(),
            canceled_at=choice([None] * 5 + [days_before(1, 8, night)]),
            status_code=choice(
                ["Reserved"] * 5 + ["Canceled", "NoShow", "canceled", ""]
            ),
            pms_updated_at=days_before(rng.randint(0, 3), 0, night),
        )
        for night in rng.choices(nights, k=2500)
    ]
    ota_rates = random_rates([*comp_ids[:6], "inn", "unlisted"], 1500) + random_rates(
        ["rare"], 3
    )
    ota_rates += [
        row for row in random_rates(["late"], 200) if row["stay_date"].year == 2026
    ]
    inventories = [
        make_inventory(
            choice(nights),
            choice(hotel_ids),
            is_active=rng.random() < 0.9,
            total_qty=choice([5, 8, 0, -1]),
        )
        for _ in range(900)
    ]
    full_coverage_id = 'Hôtel "Süd", A'
    hotels[hotel_ids.index(full_coverage_id) - 1] = make_hotel(
        full_coverage_id, ['a,"b"', "two\nlines"]
    )
    ota_rates += [
        make_rate(random_price(), 20, None, comp_id, night)
        for comp_id in comp_ids[4:6]
        for night in nights
    ]
    own_rates = random_rates(
        [hotel_id for hotel_id in hotel_ids if hotel_id != "Inn "], 700
    )
    own_rates += [
        make_rate(random_price(), 20, None, full_coverage_id, night) for night in nights
    ]
    inventories += [make_inventory(night, full_coverage_id) for night in nights]
    return {
        "hotels": hotels,
        "reservations": _add_nulls_and_duplicates(rng, bookings, keep=["row_uid"]),
        "rate_amounts": _add_nulls_and_duplicates(rng, own_rates),
        "ota_rates": _add_nulls_and_duplicates(rng, ota_rates),
        "inventories": _add_nulls_and_duplicates(rng, inventories),
    }


def make_demand_rows(
    hotel_id, num_nights, coverage=(), level=5.0, elasticity=-1.5, seed=1
):
    """Build model input rows with Poisson demand that decreases with own price and lead time.

    ``coverage`` gives, per competitor, the fraction of rows that have its price.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for offset in rng.choice(243, num_nights, replace=False).tolist():
        night = date(2025, 7, 1) + timedelta(offset)
        for lead_days in range(8):
            own_price, *comp_prices = np.round(
                100 * rng.lognormal(0, 0.25, 1 + len(coverage))
            ).tolist()
            pickup = rng.poisson(
                level * (own_price / 100) ** elasticity * 0.85**lead_days
            )
            comp_price_structs = [
                {
                    "token": f"rival_{index}",
                    "price": str(price) if rng.random() < fraction else "",
                }
                for index, (price, fraction) in enumerate(zip(comp_prices, coverage))
            ]
            rows.append(
                line(
                    hotel_id=hotel_id,
                    stay_date=str(night),
                    decision_date=str(night - timedelta(lead_days)),
                    dba=str(lead_days),
                    own_price_selected=str(own_price),
                    comp_prices=comp_price_structs,
                    target_gross_rooms_pickup=str(pickup),
                    target_gross_bookings=str(rng.binomial(pickup, 0.8)),
                )
            )
    return rows


def make_edge_case_model_input():
    """Build model input with one hotel per modelling edge case, plus nulls and duplicate rows."""
    rows = make_demand_rows(
        "many rivals", 60, [1, 1, 0.95, 0.95, 0.95, 0.95, 0.3], seed=1
    )
    rows += make_demand_rows("thin rivals", 70, [1, 0.5], level=1, seed=2)
    rows += make_demand_rows("borderline", 25, seed=3)
    rows += make_demand_rows("three nights", 3, [1], seed=4)
    rows += [
        row | {"own_price_selected": "90"}
        for row in make_demand_rows("fixed price", 30, seed=5)
    ]
    rows += [
        row | {"own_price_selected": ""}
        for row in make_demand_rows("no price", 30, [1], seed=6)
    ]
    rows += make_demand_rows("no demand", 30, level=0, seed=7)
    for dba in "03":
        rows += [
            row | {"target_gross_rooms_pickup": "0"} if row["dba"] == dba else row
            for row in make_demand_rows(f"idle at {dba}", 30, seed=8)
        ]
    return [
        row | {"line_id": next(_ids)}
        for row in _add_nulls_and_duplicates(random.Random(3), rows)
    ]
