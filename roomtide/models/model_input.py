"""Parsing and validation of the model input, whose values arrive as possibly malformed strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.errors import EmptyRunError
from roomtide.functions.stats import is_valid_price
from roomtide.functions.text import parse_date, parse_number
from roomtide.settings import LEAD_TIMES, ModelSettings
from roomtide.sources.tables import require_columns

_REQUIRED_COLUMNS = {"line_id": "bigint", "hotel_id": "string", "stay_date": "string"}
_OPTIONAL_COLUMNS = {
    "decision_date": "string",
    "dba": "string",
    "own_price_selected": "string",
    "own_price_selected_type": "string",
    "comp_prices": "array<struct<token: string, price: string>>",
}


def _cast_to_schema(raw_df: DataFrame, settings: ModelSettings) -> DataFrame:
    required_cols = _REQUIRED_COLUMNS | {settings.primary_target: "string"}
    require_columns(raw_df, required_cols, "model_input")
    column_types = (
        required_cols | _OPTIONAL_COLUMNS | {settings.secondary_target: "string"}
    )
    existing_cols = raw_df.columns
    return raw_df.select(
        *(
            (F.col(name) if name in existing_cols else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in column_types.items()
        )
    )


def _parse_quotes(raw_quotes: Column) -> Column:
    """Parse competitor quotes, keep those with a token and a valid price, and sort by token, then price."""
    parsed = F.transform(
        raw_quotes,
        lambda q: F.struct(
            q["token"].alias("token"), parse_number(q["price"]).alias("price")
        ),
    )
    return F.sort_array(
        F.filter(parsed, lambda q: q["token"].isNotNull() & is_valid_price(q["price"]))
    )


def _is_valid_count(col_name: str) -> Column:
    return (F.col(col_name) >= 0) & (F.col(col_name) < float("inf"))


def parse_lines(raw_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Parse raw input into typed rows, keeping in-scope hotels and stay dates with a valid primary target.

    Malformed values become null instead of raising. Duplicate quotes for a competitor keep the lowest price.
    """
    in_date_range = F.col("stay_date").between(settings.stay_start, settings.stay_end)
    return _parse(
        raw_df, settings, in_date_range & _is_valid_count(settings.primary_target)
    )


def parse_unlabelled_lines(raw_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Parse raw input for prediction, keeping rows of in-scope hotels with a stay date. No target is required."""
    return _parse(
        raw_df.withColumn(settings.primary_target, F.lit(None)),
        settings,
        F.isnotnull("stay_date"),
    )


def _parse(raw_df: DataFrame, settings: ModelSettings, row_filter: Column) -> DataFrame:
    primary = settings.primary_target
    secondary = settings.secondary_target
    df = _cast_to_schema(raw_df, settings).filter("hotel_id IS NOT NULL")
    if settings.hotels:
        df = df.filter(F.col("hotel_id").isin(*settings.hotels))
    numeric_cols = ["dba", "own_price_selected", primary, secondary]
    dedup_predicate = (
        "(quote, i) -> quote.token IS DISTINCT FROM get(quotes, i - 1).token"
    )
    dba = F.col("dba")
    own_price = F.col("own_price_selected")
    return (
        df.withColumns(
            {name: parse_date(F.col(name)) for name in ["stay_date", "decision_date"]}
            | {name: parse_number(F.col(name)) for name in numeric_cols}
            | {"quotes": _parse_quotes(F.col("comp_prices"))}
        )
        .filter(row_filter)
        .withColumn(
            "comp_prices",
            F.expr(f"coalesce(filter(quotes, {dedup_predicate}), array())"),
        )
        .select(
            "line_id",
            "hotel_id",
            "stay_date",
            "decision_date",
            F.when(dba.isin(*LEAD_TIMES), dba).cast("int").alias("dba"),
            F.when(is_valid_price(own_price), own_price).alias("own_price_selected"),
            "own_price_selected_type",
            "comp_prices",
            F.size("comp_prices").alias("comp_count_available"),
            primary,
            F.when(_is_valid_count(secondary), F.col(secondary)).alias(secondary),
        )
    )


def hotels_in_scope(raw_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return the distinct input hotel IDs that pass the hotel filter, including those with no valid rows."""
    hotels_df = raw_df.select("hotel_id").dropna().distinct()
    return (
        hotels_df.filter(F.col("hotel_id").isin(*settings.hotels))
        if settings.hotels
        else hotels_df
    )


def require_rows(df: DataFrame) -> DataFrame:
    """Return the parsed rows unchanged, or raise ``EmptyRunError`` if there are none."""
    if df.isEmpty():
        raise EmptyRunError(
            "No model input is left after the hotel, date and target filters."
        )
    return df


def get_own_price_types(df: DataFrame) -> DataFrame:
    """Return each hotel's earliest non-null ``own_price_selected_type``."""
    earliest_template = "min(struct(stay_date, isnull(decision_date), decision_date, line_id, {0})).{0} AS {0}"
    return (
        df.filter("own_price_selected_type IS NOT NULL")
        .groupBy("hotel_id")
        .agg(F.expr(earliest_template.format("own_price_selected_type")))
    )
