"""Point-in-time rooms on the books for each decision day, without look-ahead bias from later booking versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import (
    DECISION_DAY_KEY,
    NIGHT_KEY,
    build_lead_time_array,
    explode_decision_days,
)
from roomtide.operators.joins import shuffle_join
from roomtide.operators.reservations import BOOKED_NIGHT_KEYS, version_rank

# SQL templates for one booked night's contribution to each measure at a given lead time.
_MEASURES = {
    "bookings_on_books": "if(known[{lead}].is_live, 1, 0)",
    "rooms_on_books": "if(known[{lead}].is_live, known[{lead}].rooms, 0)",
    "hindsight_rooms": "if(newest.is_live AND newest.booked_lead >= {lead}, newest.rooms, 0)",
}


def rooms_on_books(nights_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Aggregate active bookings per night on sale and decision day, using only versions written by that day.

    ``hindsight_rooms`` counts the rooms booked by that day according to the latest versions. One aggregation reduces
    each booking to nine versions (one per lead time, plus the latest), which avoids exploding versions by day.
    """
    rooms = F.col("number_of_rooms").alias("rooms")
    booked_lead = F.datediff("stay_date", "decision_date").alias("booked_lead")
    known_lead = F.datediff(
        "stay_date", F.greatest("decision_date", F.to_date("pms_updated_at"))
    )
    version = F.struct(version_rank().alias("rank"), "is_live", rooms, booked_lead)
    totals_df = (
        versions_df.select(
            *BOOKED_NIGHT_KEYS, version.alias("version"), known_lead.alias("known_lead")
        )
        .groupBy(BOOKED_NIGHT_KEYS)
        .agg(
            build_lead_time_array(
                "max(version) FILTER (WHERE known_lead >= {lead})"
            ).alias("known"),
            F.max("version").alias("newest"),
        )
        .groupBy(NIGHT_KEY)
        .agg(
            *(
                build_lead_time_array(f"sum({template})").alias(name)
                for name, template in _MEASURES.items()
            )
        )
    )
    daily_df = explode_decision_days(
        shuffle_join(nights_df, totals_df, NIGHT_KEY, "left"), *_MEASURES
    ).fillna(0, list(_MEASURES))
    return daily_df.selectExpr(
        *DECISION_DAY_KEY,
        "total_rooms",
        *_MEASURES,
        "rooms_on_books / total_rooms AS occupancy_asof",
    )
