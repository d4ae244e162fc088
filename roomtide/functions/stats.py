"""Statistical helpers for aggregations and sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_price(value: Column) -> Column:
    """Check that a value is finite and positive. Spark orders NaN above infinity, so NaN is also invalid."""
    return (value > 0) & (value < float("inf"))


def percent_where(condition: Column) -> Column:
    """Return an aggregate for the percentage of rows matching ``condition``."""
    return F.avg(condition.cast("int")) * 100


def stddev_or_zero(col_name: str) -> Column:
    """Return an aggregate for the sample standard deviation, or 0 with fewer than two values."""
    return F.coalesce(F.stddev_samp(col_name), F.lit(0.0))


def rounded_mean(col_name: str) -> Column:
    """Return an aggregate for the mean as an integer, using half-even rounding."""
    return F.rint(F.avg(col_name)).cast("long")


def sorted_percentile(values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated percentile of an ascending array, or null if it is empty."""
    position = (F.size(values) - 1) * quantile
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def sorted_trimmed_mean(values: Column, percent: int) -> Column:
    """Return the mean of an ascending array after trimming ``percent`` from each end (count rounded down)."""
    trim_count = (F.size(values) * percent / 100).cast("int")
    retained_count = F.size(values) - 2 * trim_count
    total = F.aggregate(
        F.slice(values, trim_count + 1, retained_count),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.try_divide(total, retained_count)
