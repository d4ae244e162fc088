"""Helpers for converting panel data from night grain to decision-day grain.

A *night* row stores each measure as an array indexed by lead time; a *day* row represents one
stay date on one decision date. Joins, windows and shuffles run at night grain, which has one
eighth as many rows, and the arrays are exploded into day rows only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.settings import LEAD_TIMES

NIGHT_KEY = ["hotel_id", "stay_date"]
DECISION_DAY_KEY = [*NIGHT_KEY, "lead_time", "decision_date"]


def build_lead_time_array(template: str) -> Column:
    """Build an array column by substituting each lead time for ``{lead}`` in the SQL ``template``."""
    return F.expr(
        f"array({', '.join(template.format(lead=lead) for lead in LEAD_TIMES)})"
    )


def explode_decision_days(nights: DataFrame, *measure_cols: str) -> DataFrame:
    """Explode to one row per decision day, replacing each array in ``measure_cols`` with that day's element."""
    exploded_df = nights.withColumn(
        "lead_time", F.explode(build_lead_time_array("{lead}"))
    )
    return exploded_df.withColumns(
        {"decision_date": F.date_sub("stay_date", "lead_time")}
        | {name: F.get(name, "lead_time") for name in measure_cols}
    )
