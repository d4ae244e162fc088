"""Candidate features and per-dataset feature selection for the boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.calendar import seasonal_terms
from roomtide.functions.text import (
    LOG_COMP_PRICE_PREFIX,
    LOG_OWN_PRICE,
    MISSING_SUFFIX,
    is_price_term,
)
from roomtide.operators.joins import salted_join
from roomtide.settings import MAX_LEAD_TIME

DATASET_KEYS = ["hotel_id", "dataset_used"]
FULL_INPUT = "full_input"
MODEL_READY = "model_ready"
# A feature is treated as constant if its range does not exceed this.
_MIN_RANGE = 1e-9


def with_candidate_features(df: DataFrame) -> DataFrame:
    """Add a map of candidate base features and emit each row once per dataset it belongs to.

    Every row belongs to its hotel's full-input dataset; rows with an own price also belong to the model-ready one.
    """
    fixed_features = seasonal_terms() | {
        LOG_OWN_PRICE: F.ln("own_price_selected"),
        "dba": F.col("dba"),
        "dba_norm_7": F.col("dba") / MAX_LEAD_TIME,
        "comp_count_available": F.col("comp_count_available"),
    }
    comp_names = F.expr(
        f"transform(comp_prices, c -> '{LOG_COMP_PRICE_PREFIX}' || c.token)"
    )
    comp_values = F.expr("transform(comp_prices, c -> ln(c.price))")
    candidates = F.map_from_arrays(
        F.concat(F.lit(list(fixed_features)), comp_names),
        F.concat(F.array(*fixed_features.values()), comp_values),
    )
    datasets_sql = f"nvl2(own_price_selected, array('{FULL_INPUT}', '{MODEL_READY}'), array('{FULL_INPUT}'))"
    return df.withColumn("candidates", candidates).selectExpr(
        "*", f"explode({datasets_sql}) AS dataset_used"
    )


def screen(candidates: DataFrame, min_rows: int) -> DataFrame:
    """Select the non-constant features of each dataset with at least ``min_rows`` rows.

    A price's missing-value flag varies only when the price is null on some but not all rows, so flags are
    selected from the non-null counts. ``source`` is the base feature that each feature is derived from.
    """
    flag_name_sql = f"regexp_replace(source, '^log_', '') || '{MISSING_SUFFIX}'"
    needs_flag = F.expr("present > 0 AND present < dataset_rows") & is_price_term(
        "source"
    )
    return (
        candidates.select(
            *DATASET_KEYS, F.explode("candidates").alias("source", "value")
        )
        .groupBy(*DATASET_KEYS, "source")
        .agg(
            F.count("value").alias("present"), F.expr("max(value) - min(value) AS span")
        )
        .withColumn(
            "dataset_rows", F.max("present").over(Window.partitionBy(DATASET_KEYS))
        )
        .filter(F.col("dataset_rows") >= min_rows)
        .selectExpr("*", "explode(array(false, true)) AS is_flag")
        .filter(
            F.when(F.col("is_flag"), needs_flag).otherwise(F.col("span") > _MIN_RANGE)
        )
        .selectExpr(
            *DATASET_KEYS,
            f"if(is_flag, {flag_name_sql}, source) AS feature",
            "is_flag",
            "if(is_flag, dataset_rows, present) AS filled_rows",
            "source",
            "dataset_rows",
        )
    )


def build_feature_layouts(selected_features: DataFrame) -> DataFrame:
    """Return one row per dataset with its ``layout``: base features sorted by name, then missing-value flags."""
    is_competitor = F.col("feature").startswith(LOG_COMP_PRICE_PREFIX)
    return selected_features.groupBy(*DATASET_KEYS, "dataset_rows").agg(
        F.expr("sort_array(collect_list(struct(is_flag, feature, source))) AS layout"),
        F.expr("int(count_if(NOT is_flag)) AS plain_features"),
        F.expr("int(count_if(is_flag)) AS flag_features"),
        F.count_if(is_competitor).cast("int").alias("comp_features"),
    )


def assemble_feature_vectors(candidates: DataFrame, datasets: DataFrame) -> DataFrame:
    """Build the feature vector ``x`` for each row of each dataset. Missing values stay null.

    Values are rounded to single precision to match the stored split thresholds.
    """
    value_sql = "if(f.is_flag, double(candidates[f.source] IS NULL), float(candidates[f.source]))"
    return salted_join(candidates, datasets, DATASET_KEYS, F.col("ticket")).selectExpr(
        *DATASET_KEYS,
        "dataset_rows",
        "line_id",
        "stay_date",
        f"transform(layout, f -> {value_sql}) AS x",
        "target",
        "weight",
        "ticket",
    )
