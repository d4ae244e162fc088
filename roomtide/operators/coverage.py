"""Audits of competitor price coverage in each hotel's as-of panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.lead_times import NIGHT_KEY, explode_decision_days
from roomtide.functions.text import COMP_PRICE_PREFIX, to_column_token, add_affixes
from roomtide.operators.joins import shuffle_join

# Coverage reasons for competitors with a price on none, all or some of the panel rows.
NO_COVERAGE = "no_valid_quote_in_window_or_mapping_gap"
FULL_COVERAGE = "full_coverage"
PARTIAL_COVERAGE = "intermittent_quote_gaps"


def coverage_by_row(
    nights_df: DataFrame, competitor_counts_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Compare the number of competitors with a price to the number the hotel lists, for each panel row."""
    expected_df = listings_df.groupBy("hotel_id").agg(
        F.count("*").cast("int").alias("expected_comp_count")
    )
    joined_df = shuffle_join(nights_df, competitor_counts_df, NIGHT_KEY, "left").join(
        expected_df, "hotel_id", "left"
    )
    count_columns = ["comp_count_available", "expected_comp_count"]
    return (
        explode_decision_days(joined_df, "comp_count_available")
        .fillna(0, count_columns)
        .selectExpr(
            *NIGHT_KEY,
            "decision_date",
            *count_columns,
            "expected_comp_count - comp_count_available AS missing_comp_count",
            "try_divide(comp_count_available, expected_comp_count) AS comp_coverage_ratio",
        )
    )


def coverage_by_competitor(screened_df: DataFrame) -> DataFrame:
    """Report how many final panel rows have a price for each screened competitor (zero if it was dropped)."""
    available_rows = F.col("available_rows")
    panel_rows = F.col("panel_rows")
    reason = F.when(available_rows == 0, NO_COVERAGE).when(
        available_rows == panel_rows, FULL_COVERAGE
    )
    return screened_df.withColumn(
        "available_rows", F.expr("if(kept, panel_rows - missing_after, 0)")
    ).select(
        "hotel_id",
        "competitor_id",
        add_affixes(COMP_PRICE_PREFIX, to_column_token("competitor_id")).alias(
            "competitor_col"
        ),
        available_rows,
        (panel_rows - available_rows).alias("missing_rows"),
        (100.0 * (panel_rows - available_rows) / panel_rows).alias("missing_pct"),
        reason.otherwise(PARTIAL_COVERAGE).alias("coverage_reason"),
    )


def count_coverage_reasons(coverage_df: DataFrame) -> DataFrame:
    """Count each hotel's listed competitors by coverage reason."""
    return coverage_df.groupBy("hotel_id", "coverage_reason").agg(
        F.count("*").alias("competitors")
    )
