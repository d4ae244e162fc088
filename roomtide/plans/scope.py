"""Filter the source tables to the hotels selected for a run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.errors import EmptyRunError
from roomtide.operators.hotels import (
    get_active_hotels,
    parse_competitor_listings,
    find_requested_hotels,
)
from roomtide.sources.tables import Sources

log = logging.getLogger(__name__)

# Maximum number of IDs pushed down to a single scan as a filter predicate.
MAX_PUSHED_IDS = 1000


def _make_id_filter(
    ids: DataFrame, ids_per_scan: int, max_scans: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Build an ID filter that uses predicate pushdown, falling back to a semi join if there are too many IDs."""
    distinct_ids = ids.toDF("wanted_id").dropna().distinct()
    collect_ids = cache(
        lambda: sorted(
            row.wanted_id for row in distinct_ids.take(ids_per_scan * max_scans + 1)
        )
    )

    def filter_by_ids(df: DataFrame, column: str) -> DataFrame:
        id_values = collect_ids()
        if len(id_values) > ids_per_scan * max_scans:
            return df.join(
                distinct_ids, F.col(column) == F.col("wanted_id"), "left_semi"
            )
        chunks = (
            [
                id_values[start : start + ids_per_scan]
                for start in range(0, len(id_values), ids_per_scan)
            ]
            if id_values
            else [[]]
        )
        return reduce(
            DataFrame.union, (df.filter(F.col(column).isin(chunk)) for chunk in chunks)
        )

    return filter_by_ids


def filter_sources_by_hotel(
    sources: Sources,
    hotel_ids: DataFrame,
    max_pushed_ids: int = MAX_PUSHED_IDS,
    max_scans: int = 1,
) -> Sources:
    """Filter the sources to the given hotels' rows and their listed competitors' quotes.

    A long ID list is split across up to ``max_scans`` scans, which helps when the source is indexed.
    """
    hotel_filter = _make_id_filter(hotel_ids, max_pushed_ids, max_scans)
    hotels = hotel_filter(sources["hotels"], "global_id")
    competitor_ids = parse_competitor_listings(get_active_hotels(hotels)).select(
        "competitor_id"
    )
    competitor_filter = _make_id_filter(competitor_ids, max_pushed_ids, max_scans)

    def read_filtered_table(table: str) -> DataFrame:
        return (competitor_filter if table == "ota_rates" else hotel_filter)(
            sources[table], "hotel_id"
        )

    return Sources(sources.spark, read_filtered_table).replace(hotels=hotels)


def select_hotels(
    sources: Sources, requested: Sequence[str], strict: bool = False
) -> Sources:
    """Narrow the sources to the requested hotels.

    With no request, or one that names no active hotel, all hotels stay; ``strict`` makes the
    second case an error.
    """
    if not requested:
        return sources
    matched_hotels = find_requested_hotels(
        get_active_hotels(sources["hotels"]), requested
    )
    if matched_hotels is not None:
        return filter_sources_by_hotel(sources, matched_hotels)
    if strict:
        raise EmptyRunError(
            f"None of the requested hotels is active: {', '.join(requested)}"
        )
    log.warning(
        "None of the requested hotels is active; running for all active hotels."
    )
    return sources
