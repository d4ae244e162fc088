"""Select each fold's regression terms and build the design matrix from complete cases.

A hotel's folds that select the same competitors have the same terms. They share one *design*, so
the rows are built and shuffled once per design instead of once per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.calendar import (
    LEAD_TIME_DUMMIES,
    SEASONAL_TERMS,
    lead_time_dummies,
    seasonal_terms,
)
from roomtide.functions.text import LOG_COMP_PRICE_PREFIX, LOG_OWN_PRICE
from roomtide.models.folds import (
    FOLD_KEYS,
    FOLD_SIZE_COLUMNS,
    HOTEL_KEYS,
    get_training_rows,
)
from roomtide.models.tasks import aggregate_duplicates
from roomtide.operators.joins import salted_join
from roomtide.session import materialize
from roomtide.settings import GlmSettings

DESIGN_KEYS = ["hotel_id", "design"]
FIXED_TERMS = ["const", LOG_OWN_PRICE, *LEAD_TIME_DUMMIES, *SEASONAL_TERMS]
# Bounds on the negative-binomial dispersion.
MIN_DISPERSION, MAX_DISPERSION = 1e-6, 10.0


def term_indices(settings: GlmSettings) -> range:
    """Return all possible indices of the term vector ``x``."""
    return range(len(FIXED_TERMS) + settings.max_competitors)


def competitor_choice(
    rows: DataFrame, folds: DataFrame, settings: GlmSettings
) -> DataFrame:
    """Rank each fold's competitors by training price coverage and flag the selected ones as ``chosen``.

    Competitors below the coverage threshold are excluded, unless too few would remain.
    """
    fold_window = Window.partitionBy(FOLD_KEYS)
    is_covered = F.col("coverage") >= settings.min_coverage
    too_few_covered = (
        F.count_if(is_covered).over(fold_window) < settings.min_competitors
    )
    coverage = (
        "sum(if(array_contains(test_dates, stay_date), 0, priced)) / max(train_rows)"
    )
    return (
        rows.select(
            "hotel_id", "stay_date", F.explode("comp_prices.token").alias("token")
        )
        .groupBy("hotel_id", "stay_date", "token")
        .agg(F.count("*").alias("priced"))
        .join(folds.hint("merge"), "hotel_id")
        .groupBy(*FOLD_KEYS, "token")
        .agg(F.expr(coverage).alias("coverage"))
        .withColumn(
            "coverage_rank",
            F.row_number().over(fold_window.orderBy(F.desc("coverage"), "token")),
        )
        .withColumn(
            "chosen",
            (F.col("coverage_rank") <= settings.max_competitors)
            & (is_covered | too_few_covered),
        )
    )


def with_terms(folds: DataFrame, competitors: DataFrame) -> DataFrame:
    """Add each fold's selected competitor ``tokens``, the names of its ``terms`` and its ``design`` hash.

    ``ranked_terms`` lists the competitor terms in descending order of coverage.
    """
    selected = (
        competitors.filter("chosen")
        .groupBy(FOLD_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coverage_rank, token))).token AS ranked"
            )
        )
    )
    term_name = f"token -> '{LOG_COMP_PRICE_PREFIX}' || token"
    return (
        folds.join(selected, FOLD_KEYS, "left")
        .withColumn("ranked", F.expr("coalesce(ranked, array())"))
        .withColumn("tokens", F.sort_array("ranked"))
        .withColumns(
            {
                "design": F.xxhash64("tokens"),
                "terms": F.concat(
                    F.lit(FIXED_TERMS), F.expr(f"transform(tokens, {term_name})")
                ),
                "ranked_terms": F.expr(f"transform(ranked, {term_name})"),
            }
        )
        .drop("ranked")
    )


def with_term_vector(rows: DataFrame) -> DataFrame:
    """Add the term vector ``x`` for the competitors in ``tokens``, and an ``is_complete`` flag."""
    fixed_terms = [F.lit(1.0), F.ln("own_price_selected")]
    fixed_terms += [*lead_time_dummies().values(), *seasonal_terms().values()]
    is_complete = "size(prices) = size(tokens) AND dba IS NOT NULL AND own_price_selected IS NOT NULL"
    return (
        rows.withColumn(
            "prices",
            F.expr("filter(comp_prices, c -> array_contains(tokens, c.token)).price"),
        )
        .withColumn("is_complete", F.expr(is_complete))
        .withColumn(
            "x",
            F.concat(F.array(*fixed_terms), F.expr("transform(prices, p -> ln(p))")),
        )
    )


def get_complete_cases(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Return each design's complete cases with their term vector ``x``, aggregating duplicate rows."""
    required_columns = ["dba", "own_price_selected"]
    candidates = aggregate_duplicates(
        rows.dropna(subset=required_columns),
        HOTEL_KEYS,
        [*required_columns, "comp_prices"],
    )
    joined = salted_join(
        candidates,
        folds.select(*DESIGN_KEYS, "tokens").distinct(),
        HOTEL_KEYS,
        F.col("ticket"),
    )
    complete_cases = with_term_vector(joined).filter("is_complete")
    return complete_cases.select(
        *DESIGN_KEYS, "stay_date", "dba", "x", "target", "weight", "ticket"
    )


def summarize_terms(
    rows: DataFrame, folds: DataFrame, settings: GlmSettings
) -> DataFrame:
    """Compute the mean and sample standard deviation of every term over each fold's training rows.

    Uses two passes, because a one-pass sum of squares would leave rounding error in a constant term's variance.
    """

    def with_weighted_sums(
        fold_stats: DataFrame, name: str, template: str
    ) -> DataFrame:
        sums_sql = ", ".join(
            f"sum(weight * {template.format(i)})" for i in term_indices(settings)
        )
        sums = (
            get_training_rows(rows, fold_stats.drop("terms"), DESIGN_KEYS)
            .groupBy(FOLD_KEYS)
            .agg(F.expr(f"array({sums_sql}) AS {name}"))
        )
        return materialize(fold_stats.join(sums, FOLD_KEYS))

    fold_stats = folds.select(
        *FOLD_KEYS, *FOLD_SIZE_COLUMNS, "design", "terms", "test_dates"
    )
    fold_stats = with_weighted_sums(fold_stats, "totals", "get(x, {0})")
    fold_stats = with_weighted_sums(
        fold_stats, "deviations", "pow(get(x, {0}) - totals[{0}] / train_rows, 2)"
    )
    return fold_stats.select(
        "*", F.posexplode("terms").alias("place", "term")
    ).selectExpr(
        *FOLD_KEYS,
        "term",
        *FOLD_SIZE_COLUMNS,
        "totals[place] / train_rows AS train_mean",
        "sqrt(deviations[place] / (train_rows - 1)) AS train_sd",
    )


def estimate_dispersion() -> Column:
    """Estimate the overdispersion of a fold's training target relative to Poisson by the method of moments."""
    mean = F.col("target_mean")
    variance = F.col("target_variance")
    dispersion = (variance - mean) / F.greatest(mean * mean, F.lit(1e-9))
    clipped = F.least(
        F.greatest(dispersion, F.lit(MIN_DISPERSION)), F.lit(MAX_DISPERSION)
    )
    return F.when(mean > 0, clipped).otherwise(1.0)
