"""Validate the source feeds, separating rows the panels would use from rows they would reject."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.profiling import (
    ACCEPTED,
    count_validation_results,
    with_validation_result,
)
from roomtide.session import run_concurrently
from roomtide.sources.schemas import FEEDS
from roomtide.sources.tables import Sources, write_parquet


def run_validation(sources: Sources, output_dir: str) -> DataFrame:
    """Write each feed's valid rows to ``accepted`` and the rest to ``quarantine``; return counts of written rows."""
    validated = {
        table: with_validation_result(sources[table], table) for table in FEEDS
    }
    split_filters = {
        "accepted": F.col("verdict") == ACCEPTED,
        "quarantine": F.col("verdict") != ACCEPTED,
    }

    def write_split(table: str, split: str) -> DataFrame:
        written = write_parquet(
            validated[table].filter(split_filters[split]),
            f"{output_dir}/{split}",
            table,
        )
        return written.select(F.lit(table).alias("source_table"), "verdict", "hotel_id")

    results = run_concurrently(
        sources.spark,
        [
            partial(write_split, table, split)
            for split in split_filters
            for table in FEEDS
        ],
    )
    return count_validation_results(reduce(DataFrame.unionByName, results))
