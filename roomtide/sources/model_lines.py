"""Read model input from a Parquet table, or from CSV exports reshaped to match that table.

Values remain strings here; the modelling code applies the same parsing rules to every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.joins import shuffle_join
from roomtide.settings import ModelSettings
from roomtide.sources import files
from roomtide.sources.csv_tables import read_csv
from roomtide.sources.schemas import COMPETITOR_PRICE_COLUMNS, MODEL_INPUT_COLUMNS
from roomtide.sources.tables import read_parquet
from roomtide.sources.wide_csv import read_wide_csv

MODEL_TABLE = "model_input"

_ROW_KEY = ["hotel_id", "stay_date", "lead_time"]


def read_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``model_input`` table in ``folder``, repartitioning if it has fewer partitions than cores.

    Parsing the string values is far more expensive than their size on disk suggests.
    """
    df = read_parquet(spark, folder, MODEL_TABLE)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def _string_schema(columns: list[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def read_long_export(
    spark: SparkSession, features_path: str, competitors_path: str
) -> DataFrame:
    """Join the feature and competitor price CSVs from preprocessing, using competitor IDs as tokens."""
    features_df = read_csv(spark, features_path, _string_schema(MODEL_INPUT_COLUMNS))
    competitors_df = (
        read_csv(spark, competitors_path, _string_schema(COMPETITOR_PRICE_COLUMNS))
        .groupBy(_ROW_KEY)
        .agg(
            F.expr(
                "collect_list(struct(competitor_id token, comp_price_raw price)) AS comp_prices"
            )
        )
    )
    return shuffle_join(features_df, competitors_df, _ROW_KEY, "left").withColumn(
        "line_id", F.xxhash64(*_ROW_KEY)
    )


def get_base_columns(settings: ModelSettings) -> list[str]:
    """Return the columns that modelling reads from a wide file, excluding competitor prices."""
    input_columns = [
        "hotel_id",
        "stay_date",
        "decision_date",
        "dba",
        "own_price_selected",
        "own_price_selected_type",
    ]
    return [*input_columns, settings.primary_target, settings.secondary_target]


def read_wide_export(
    spark: SparkSession, path: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Read wide-format model input, with competitor prices in a Parquet map column or in CSV columns."""
    if not files.has_glob_match(spark, f"{path}/*.parquet"):
        return read_wide_csv(spark, path, get_base_columns(settings))
    prices_expr = "transform(map_entries(competitors), c -> struct(c.key token, c.value.comp_price_raw price))"
    df = spark.read.parquet(path)
    return df.selectExpr(
        "*", f"{prices_expr} AS comp_prices", "monotonically_increasing_id() AS line_id"
    )
