"""Declared schemas of the source tables. Timestamps are timezone-naive."""

from __future__ import annotations

from roomtide.functions.calendar import LEAD_TIME_DUMMIES, SEASONAL_TERMS
from roomtide.functions.lead_times import DECISION_DAY_KEY, NIGHT_KEY
from roomtide.settings import BOOKINGS_TARGET, ROOMS_TARGET

COLUMNS: dict[str, dict[str, str]] = {
    "hotels": {"global_id": "string", "status": "string", "hotel_settings": "string"},
    "reservations": {
        "row_uid": "bigint",
        "hotel_id": "string",
        "reservation_id": "bigint",
        "stay_date": "date",
        "booked_at": "timestamp_ntz",
        "number_of_rooms": "int",
        "price": "double",
        "canceled_at": "timestamp_ntz",
        "status_code": "string",
        "pms_updated_at": "timestamp_ntz",
    },
    "rate_amounts": {
        "hotel_id": "string",
        "room_type": "string",
        "stay_date": "date",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "price": "double",
    },
    "ota_rates": {
        "hotel_id": "string",
        "channel": "string",
        "stay_date": "date",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "price": "double",
    },
    "inventories": {
        "hotel_id": "string",
        "room_type": "string",
        "stay_date": "date",
        "is_active": "boolean",
        "total_qty": "int",
        "definitive_sold": "int",
        "definitive_availability": "int",
    },
}

FEEDS = ["reservations", "rate_amounts", "ota_rates", "inventories"]


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


# Headers of the two CSV tables that preprocessing writes and modelling reads.
MODEL_INPUT_COLUMNS = [
    *DECISION_DAY_KEY,
    "dba",
    "dba_norm_7",
    *LEAD_TIME_DUMMIES,
    "total_rooms",
    "own_price_selected",
    "log_own_price_selected",
    "own_price_selected_type",
    "own_price_selection_reason",
    "comp_count_available",
    "stay_dow",
    "stay_month",
    *SEASONAL_TERMS,
    "own_price_selected_missing",
    ROOMS_TARGET,
    BOOKINGS_TARGET,
]
COMPETITOR_PRICE_COLUMNS = [
    *NIGHT_KEY,
    "lead_time",
    "competitor_id",
    "token",
    "comp_price_raw",
    "log_comp_price_raw",
    "is_missing",
]
