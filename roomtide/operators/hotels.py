"""Select the hotels for a run and resolve their competitor listings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.errors import EmptyRunError
from roomtide.functions.text import to_column_token, add_affixes
from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.session import materialize
from roomtide.settings import parse_hotel_list

LISTINGS_PER_SALT = 20_000
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def is_active() -> Column:
    """Check whether a hotel's status is 'active' (case-insensitive, with no surrounding whitespace)."""
    return F.col("status").rlike(r"(?i)\Aactive\z")


def get_active_hotels(hotels_df: DataFrame) -> DataFrame:
    """Return ``hotel_id`` and ``hotel_settings`` for the active hotels."""
    return hotels_df.filter(is_active()).selectExpr(
        "global_id AS hotel_id", "hotel_settings"
    )


def require_active_hotels(active_df: DataFrame) -> None:
    """Raise ``EmptyRunError`` if the portfolio has no active hotels."""
    if active_df.isEmpty():
        raise EmptyRunError("No hotel is active.")


def find_requested_hotels(
    active_df: DataFrame, requested_ids: Sequence[str]
) -> DataFrame | None:
    """The ids of the requested hotels that are active; None if there is no such hotel."""
    matched_df = active_df.select("hotel_id").filter(
        F.col("hotel_id").isin(list(requested_ids))
    )
    return matched_df if requested_ids and not matched_df.isEmpty() else None


def resolve_requests(
    active_df: DataFrame, hotel_lists: Sequence[str | None]
) -> DataFrame:
    """Resolve each run's hotel list to active hotels, tagged with a 1-based ``request_no``.

    A non-empty list that matches no active hotel falls back to all of them and is flagged ``fell_back``.
    """
    require_active_hotels(active_df)

    def resolve_request(request_no: int, hotel_list: str | None) -> DataFrame:
        requested_ids = parse_hotel_list(hotel_list)
        matched_df = find_requested_hotels(active_df, requested_ids)
        return (active_df if matched_df is None else matched_df).select(
            F.lit(request_no).alias("request_no"),
            "hotel_id",
            F.lit(bool(requested_ids) and matched_df is None).alias("fell_back"),
        )

    return reduce(
        DataFrame.unionByName, starmap(resolve_request, enumerate(hotel_lists, start=1))
    )


def parse_competitor_listings(active_df: DataFrame) -> DataFrame:
    """Parse JSON settings into one row per hotel and competitor, with a column-safe token.

    The competitor ID is the entry's ``hotel_id``, falling back to its ``name``. Malformed settings or
    an unexpected schema produce no rows, and non-object entries are skipped. For duplicate JSON
    keys, the last value is used.
    """
    # Prefix every JSON string with "_" so it cannot be mistaken for a number or object when read as text.
    # Spark's parser also ignores trailing content, so append an unprefixed sentinel object. It is the
    # second array element only if the settings are a single well-formed value.
    prefixed_json = F.regexp_replace("hotel_settings", _JSON_STRING, '"_$1')
    document = F.from_json(
        add_affixes("[", prefixed_json, ',{"is_end":true}]'),
        "array<struct<_competitors: array<string>, is_end: boolean>>",
        {"allowSingleQuotes": "false"},
    )
    entries = F.expr("if(get(document, 1).is_end, get(document, 0)._competitors, NULL)")
    objects = F.transform(
        F.filter(entries, lambda entry: entry.startswith("{")),
        lambda entry: F.from_json(entry, "_hotel_id string, _name string"),
    )
    ids = F.transform(
        objects,
        lambda entry: F.coalesce(
            _parse_id(entry["_hotel_id"]), _parse_id(entry["_name"])
        ),
    )
    return (
        active_df.select("hotel_id", document.alias("document"))
        .select(
            "hotel_id",
            F.explode(F.array_distinct(F.array_compact(ids))).alias("competitor_id"),
        )
        .withColumn("token", to_column_token("competitor_id"))
    )


def _parse_id(prefixed_value: Column) -> Column:
    """Return a JSON value's unprefixed text if it is a non-empty string or a non-zero integer, else null."""
    return F.when(
        prefixed_value.rlike(r"(?s)\A(_.|-?[1-9][0-9]*\z)"),
        F.regexp_replace(prefixed_value, r"\A_", ""),
    )


def fan_out_to_hotels(
    competitor_nights_df: DataFrame,
    listings_df: DataFrame,
    listings_per_salt: int = LISTINGS_PER_SALT,
) -> DataFrame:
    """Join each (``competitor_id``, ``stay_date``) row to every hotel that lists the competitor.

    The join is salted by stay date. A competitor listed by much of the portfolio is a hot key, so
    its listings are also split into buckets to bound the output rows per join key.
    """
    pairs_df = listings_df.select("hotel_id", "competitor_id")
    num_buckets = F.ceil(F.count("*") / listings_per_salt).alias("parts")
    hot_keys_df = materialize(
        pairs_df.groupBy("competitor_id").agg(num_buckets).filter("parts > 1")
    )
    join_keys = ["competitor_id"]
    if not hot_keys_df.isEmpty():
        pairs_df, competitor_nights_df = (
            shuffle_join(df, hot_keys_df, join_keys, "left")
            .withColumn("part", F.expr(bucket_sql))
            .drop("parts")
            for df, bucket_sql in [
                (pairs_df, "pmod(xxhash64(hotel_id), coalesce(parts, 1))"),
                (competitor_nights_df, "explode(sequence(0, coalesce(parts, 1) - 1))"),
            ]
        )
        join_keys = [*join_keys, "part"]
    return salted_join(
        competitor_nights_df, pairs_df, join_keys, F.unix_date("stay_date")
    ).drop("part")
