"""Cyclical encodings of the stay date and dummy variables for lead time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.settings import LEAD_TIMES

# SQL date function and period for each cycle: ISO week, month, and weekday (Monday = 0).
_CYCLES = {"woy": ("weekofyear", 53), "month": ("month", 12), "dow": ("weekday", 7)}

SEASONAL_TERMS = [
    f"{trig_fn}_{cycle}" for cycle in _CYCLES for trig_fn in ("sin", "cos")
]
LEAD_TIME_DUMMIES = [f"dba_{lead}" for lead in LEAD_TIMES[1:]]


def seasonal_terms(date_col: str = "stay_date") -> dict[str, Column]:
    """Return sine and cosine encodings of week of year, month and weekday, keyed by column name."""
    return {
        f"{trig_fn}_{cycle}": F.expr(
            f"{trig_fn}(2 * pi() * {date_fn}({date_col}) / {period})"
        )
        for cycle, (date_fn, period) in _CYCLES.items()
        for trig_fn in ("sin", "cos")
    }


def lead_time_dummies(lead_time_col: str = "dba") -> dict[str, Column]:
    """One-hot encode lead time with 0 as the reference level. A null lead time yields nulls."""
    return {
        name: F.expr(f"int({lead_time_col} = {lead})")
        for lead, name in enumerate(LEAD_TIME_DUMMIES, start=1)
    }
