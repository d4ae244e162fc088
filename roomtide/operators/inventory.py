"""Room inventory per hotel and night."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY


def rooms_by_night(inventories_df: DataFrame) -> DataFrame:
    """Aggregate total, sold and available rooms and occupancy per night, across all room types on sale.

    The source is a current snapshot, so the figures do not reflect earlier decision days.
    """
    return (
        inventories_df.filter("hotel_id IS NOT NULL AND stay_date IS NOT NULL")
        .filter("is_active AND total_qty > 0")
        .groupBy(NIGHT_KEY)
        .agg(
            F.sum("total_qty").alias("total_rooms"),
            F.sum("definitive_sold").alias("rooms_sold"),
            F.sum("definitive_availability").alias("rooms_available"),
        )
        .withColumn("occupancy", F.col("rooms_sold") / F.col("total_rooms"))
    )
