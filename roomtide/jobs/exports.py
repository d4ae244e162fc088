"""Wide exports, with one set of columns per competitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.errors import InputError
from roomtide.functions.lead_times import (
    DECISION_DAY_KEY,
    NIGHT_KEY,
    explode_decision_days,
)
from roomtide.functions.text import COMP_PRICE_PREFIX, to_csv_line, to_folder_name
from roomtide.operators.joins import shuffle_join
from roomtide.operators.price_series import build_competitor_series
from roomtide.operators.wide_export import (
    INTERVAL_LAYOUT,
    MODEL_LAYOUT,
    WideLayout,
    night_cells,
    token_prices,
)
from roomtide.plans.asof import AsOfPlan
from roomtide.plans.interval import IntervalPlan
from roomtide.session import materialize, release_scratch
from roomtide.settings import LEAD_TIMES, IntervalSettings, PanelSettings
from roomtide.sources.csv_tables import HOTEL_FOLDER, write_csv_lines
from roomtide.sources.tables import Sources

STACKED_TABLE = "model_input_wide"
STACKED_COLUMNS = "model_input_wide_columns"
# Each competitor adds three columns, and spreadsheets are limited to 16,384.
MAX_DENSE_COMPETITORS = 5400
_ROWS_PER_FILE = 25_000


def export_by_hotel(
    sources: Sources, output: str, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Write one CSV per hotel with its retained competitors' cleaned prices, and return a price column summary."""
    plan = AsOfPlan(sources, settings)
    prices = plan.by_hotel(
        materialize(token_prices(plan.competitors_clipped, "clipped_price"))
    )
    release_scratch(sources.spark)
    panel = explode_decision_days(night_cells(prices)).select(
        *DECISION_DAY_KEY, "cells"
    )
    _write_by_hotel(
        panel, prices, MODEL_LAYOUT, output, "competitor_prices_wide", plan.hotel_tasks
    )
    return MODEL_LAYOUT.price_columns(explode_decision_days(prices, "price"))


def export_interval_by_hotel(
    sources: Sources, output: str, settings: IntervalSettings = IntervalSettings()
) -> DataFrame:
    """Write each hotel's interval panel with a column per quoted competitor, and return a price column summary."""
    plan = IntervalPlan(sources, settings)
    plan.compute_once("nights", "competitor_prices", "listings")
    series = build_competitor_series(
        plan.nights, plan.quoted_listings, plan.competitor_prices
    )
    prices = materialize(token_prices(series, "price"))
    panel = shuffle_join(plan.panel, night_cells(prices), NIGHT_KEY, "left")
    tokens = prices.unionByName(
        plan.nights.select("hotel_id"), allowMissingColumns=True
    )
    _write_by_hotel(
        panel,
        tokens,
        INTERVAL_LAYOUT,
        output,
        "long_with_competitors",
        plan.hotel_tasks,
    )
    exported_prices = explode_decision_days(prices, "price").filter(
        F.col("decision_date") >= settings.decision_start
    )
    return INTERVAL_LAYOUT.price_columns(exported_prices)


def _write_by_hotel(
    panel: DataFrame,
    tokens: DataFrame,
    layout: WideLayout,
    output: str,
    table: str,
    num_tasks: int,
) -> None:
    base_df = panel.drop("cells")
    header = layout.header(base_df.columns, F.sort_array(F.collect_set("token")))
    headers = tokens.groupBy("hotel_id").agg(header.alias("text"))
    lines = panel.withColumn("text", layout.line(to_csv_line(base_df.dtypes)))
    headers, lines = (
        df.withColumn(HOTEL_FOLDER, to_folder_name("hotel_id"))
        for df in (headers, lines)
    )
    write_csv_lines(headers, lines, HOTEL_FOLDER, output, table, tasks=num_tasks)


def export_stacked(
    sources: Sources,
    output: str,
    settings: PanelSettings = PanelSettings(),
    dense: bool = False,
) -> DataFrame:
    """Write all hotels' model input as one dataset with the union of their competitor columns.

    Columns for competitors that a hotel does not have are null, including the missing-value flag.
    These nulls grow quadratically with portfolio size, so storage is sparse: a Parquet table with a
    map keyed by token, plus a metadata table listing all columns. ``read_stacked`` expands the map.
    With ``dense``, write fully expanded CSV instead, raising InputError above the spreadsheet column limit.

    Returns the metadata table: one row per price column, with its hotel and row counts.
    """
    plan = AsOfPlan(sources, settings)
    plan.compute_once("nights")
    plan.compute_once("competitors_kept", "demand", "own_clipped")
    prices = materialize(token_prices(plan.competitors_clipped, "clipped_price"))
    row_count = plan.nights.count() * len(LEAD_TIMES)
    if dense:
        _write_stacked_csv(plan, prices, row_count // _ROWS_PER_FILE + 1, output)
    else:
        stacked_df = shuffle_join(
            plan.model_input, night_cells(prices), NIGHT_KEY, "left"
        )
        stacked_df = stacked_df.withColumn("competitors", MODEL_LAYOUT.as_map()).drop(
            "cells"
        )
        stacked_df.write.parquet(f"{output}/{STACKED_TABLE}", mode="overwrite")
    column_stats = materialize(
        MODEL_LAYOUT.price_columns(explode_decision_days(prices, "price"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("hotels"),
            F.sum("priced_lines").alias("priced_lines"),
            (F.sum("line_count") - F.sum("priced_lines")).alias("flagged_lines"),
            (row_count - F.sum("line_count")).alias("absent_lines"),
            F.sum("price_sum").alias("price_sum"),
        )
        .withColumn("token", F.substr("column_name", F.lit(len(COMP_PRICE_PREFIX) + 1)))
    )
    column_stats.write.parquet(f"{output}/{STACKED_COLUMNS}", mode="overwrite")
    return column_stats


def _collect_tokens(df: DataFrame) -> list[str]:
    tokens = df.select("token").distinct().take(MAX_DENSE_COMPETITORS + 1)
    if len(tokens) > MAX_DENSE_COMPETITORS:
        raise InputError(
            f"More than {MAX_DENSE_COMPETITORS} competitors cannot all be spelled out."
        )
    return sorted(row.token for row in tokens)


def read_stacked(
    spark: SparkSession, folder: str, tokens: Sequence[str] | None = None
) -> DataFrame:
    """Read a stacked export, expanding the given competitors (all by default) into columns."""
    if tokens is None:
        tokens = _collect_tokens(spark.read.parquet(f"{folder}/{STACKED_COLUMNS}"))
    columns = [column for token in tokens for column in MODEL_LAYOUT.spelled_out(token)]
    return (
        spark.read.parquet(f"{folder}/{STACKED_TABLE}")
        .select("*", *columns)
        .drop("competitors")
    )


def _write_stacked_csv(
    plan: AsOfPlan, prices: DataFrame, num_files: int, output: str
) -> None:
    spark = plan.sources.spark
    base_df = plan.model_input
    tokens = _collect_tokens(prices)
    all_tokens = F.array_remove(F.split(F.lit(",".join(tokens)), ","), "")
    token_positions = spark.tvf.posexplode(all_tokens).selectExpr(
        "col AS token", "pos + 1 AS token_no"
    )
    cells = night_cells(prices.join(F.broadcast(token_positions), "token"), "token_no")
    headers = spark.range(num_files).select(
        F.col("id").alias("part"),
        MODEL_LAYOUT.header(base_df.columns, all_tokens).alias("text"),
    )
    lines = shuffle_join(base_df, cells, NIGHT_KEY, "left").withColumns(
        {
            "part": F.pmod(F.xxhash64("hotel_id"), num_files),
            "text": MODEL_LAYOUT.spaced_line(to_csv_line(base_df.dtypes), len(tokens)),
        }
    )
    write_csv_lines(headers, lines, "part", output, STACKED_TABLE)
