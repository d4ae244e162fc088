"""Score trained forests on held-out rows and evaluate whether missing-value flags reduce the error."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.models.folds import FOLD_KEYS, FOLD_SIZE_COLUMNS, get_test_rows
from roomtide.models.metrics import score
from roomtide.models.tasks import Record, apply_to_groups, to_ddl, matrix
from roomtide.models.trees.compiled import (
    EXPLAIN_FOREST,
    SCORE_FOREST,
    forest_to_udf_argument,
    register_java_udfs,
)
from roomtide.models.trees.features import DATASET_KEYS
from roomtide.models.trees.forest import (
    Forest,
    compute_expected_value,
    sum_leaf_values,
    compute_shapley_values,
)
from roomtide.models.trees.train import FOLD_TASKS_PER_CORE, MODEL_KEYS
from roomtide.operators.joins import shuffle_join
from roomtide.session import partitions_for_cores
from roomtide.settings import TreeSettings

# A dataset is scored in shards of about this many rows, each with its own copy of the forest.
SHARD_ROWS = 100_000
# Missing-value flags are used only if they reduce the MAE by more than this.
_MIN_IMPROVEMENT = 1e-6
_TASKS_PER_CORE = 6
# Enough points for exact integration over paths of up to eight splits.
_QUADRATURE_POINTS = 4


class Scenario(NamedTuple):
    """A what-if scenario: truncate the forest to its first ``trees`` trees, or add ``shift`` to a ``feature``."""

    trees: int | None = None
    feature: str = ""
    shift: float = 0.0


def score_held_out(
    rows: DataFrame,
    models: DataFrame,
    forests: DataFrame,
    params: TreeSettings,
    explain: bool = False,
    shard_rows: int = SHARD_ROWS,
    variants: Sequence[Scenario] | None = None,
    keep: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each model's test rows with a ``prediction`` column.

    ``explain`` adds ``contributions``, one Shapley value per feature; their sum plus ``base_value`` equals
    the log prediction. ``variants`` adds an array column of the same name with one prediction per scenario.
    ``keep`` lists extra input columns to pass through. ``carry`` lists forest array columns to include;
    they are populated on at most one row per model and are null on the rest.
    """
    num_shards_sql = f"int(ceil(dataset_rows / {shard_rows}))"
    columns = ["line_id", *MODEL_KEYS, *FOLD_SIZE_COLUMNS, "target", "weight", *keep]
    tests = get_test_rows(
        rows, models.select(*MODEL_KEYS, *FOLD_SIZE_COLUMNS, "test_dates"), DATASET_KEYS
    )
    backend = (
        _score_in_jvm if register_java_udfs(rows.sparkSession) else _score_in_python
    )
    scorer = partial(
        backend,
        columns=columns,
        trees=params.trees,
        explain=explain,
        variants=variants,
        carry=carry,
    )
    is_small = F.col("dataset_rows") <= shard_rows
    unsharded_df = scorer(
        tests.filter(is_small).select(*columns, "x"),
        forests.filter(is_small),
        FOLD_KEYS,
        FOLD_TASKS_PER_CORE,
    )
    if models.filter(~is_small).isEmpty():
        return unsharded_df
    sharded_df = scorer(
        tests.filter(~is_small).selectExpr(
            *columns, "x", f"int(pmod(ticket, {num_shards_sql})) AS shard"
        ),
        forests.filter(~is_small).selectExpr(
            "*", f"explode(sequence(0, {num_shards_sql} - 1)) AS shard"
        ),
        [*MODEL_KEYS, "shard"],
        _TASKS_PER_CORE,
    )
    return unsharded_df.union(sharded_df)


def _score_in_jvm(
    tests: DataFrame,
    forests: DataFrame,
    keys: Sequence[str],
    tasks_per_core: int,
    columns: Sequence[str],
    trees: int,
    explain: bool,
    variants: Sequence[Scenario] | None,
    carry: Sequence[str],
) -> DataFrame:
    """Score with the Java UDFs. Test rows are collected into one array per key, so group sizes must be bounded."""
    num_partitions = partitions_for_cores(tests.sparkSession, tasks_per_core)
    row_columns = [
        name for name in columns if name not in (*FOLD_KEYS, *FOLD_SIZE_COLUMNS)
    ]
    grouped_df = (
        tests.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*row_columns, "x")).alias("tests"))
    )
    model_tests = F.expr(
        "filter(tests, test -> test.dataset_used = dataset_used AND test.with_flags = with_flags)"
    )
    joined_df = shuffle_join(
        grouped_df, forests.repartition(num_partitions, *keys), keys
    ).withColumn("tests", model_tests)
    udf_args = forest_to_udf_argument(trees), "tests.x"
    arrays = {
        "test": F.col("tests"),
        "scored": F.call_udf(
            SCORE_FOREST, *udf_args, _scenarios_to_column(variants or (), trees)
        ),
    }
    select_exprs = [
        *(f"test.{name}" if name in row_columns else name for name in columns),
        "scored.prediction",
    ]
    if explain:
        gauss_rules = map(
            np.polynomial.legendre.leggauss, range(1, _QUADRATURE_POINTS + 1)
        )
        quadrature = F.lit(
            [
                array.tolist()
                for points, weights in gauss_rules
                for array in ((points + 1) / 2, weights / 2)
            ]
        )
        arrays["explained"] = F.call_udf(
            EXPLAIN_FOREST, *udf_args, F.size("features"), quadrature
        )
        select_exprs += ["explained.base_value", "features", "explained.contributions"]
    if variants:
        select_exprs.append("scored.variants")
    is_first_shard = F.col("shard") == 0 if "shard" in keys else F.lit(True)
    arrays |= {
        f"carried_{name}": F.array(F.when(is_first_shard, F.col(name)))
        for name in carry
    }
    select_exprs += [f"carried_{name} AS {name}" for name in carry]
    exploded = F.inline(F.arrays_zip(*arrays.values())).alias(*arrays)
    return joined_df.select(
        *FOLD_KEYS, *FOLD_SIZE_COLUMNS, "features", exploded
    ).selectExpr(*select_exprs)


def _scenarios_to_column(variants: Sequence[Scenario], trees: int) -> Column:
    """Convert scenarios to the array of structs that ``SCORE_FOREST`` expects."""
    scenario_fields = (
        (
            F.lit(trees if tree_limit is None else tree_limit),
            F.array_position("features", feature) - 1,
            F.lit(float(shift)),
        )
        for tree_limit, feature, shift in variants
    )
    return F.array(*(F.struct(*fields) for fields in scenario_fields)).cast(
        "array<struct<trees: int, place: int, shift: double>>"
    )


def _score_in_python(
    tests: DataFrame,
    forests: DataFrame,
    keys: Sequence[str],
    tasks_per_core: int,
    columns: Sequence[str],
    trees: int,
    explain: bool,
    variants: Sequence[Scenario] | None,
    carry: Sequence[str],
) -> DataFrame:
    """Score in Python, as a fallback for ``_score_in_jvm`` when the Java UDFs cannot be compiled."""
    schema = f"{to_ddl(tests.select(*columns))}, prediction double"
    if explain:
        schema += (
            ", base_value double, features array<string>, contributions array<double>"
        )
    if variants:
        schema += ", variants array<double>"
    if carry:
        schema += f", {to_ddl(forests.select(*carry))}"
    scorer = partial(
        _score_model, trees=trees, explain=explain, variants=variants, carry=carry
    )
    return apply_to_groups(
        partial(_score_models, scorer=scorer),
        tests,
        forests,
        keys,
        schema,
        tasks_per_core,
    )


def _compute_scenario_sums(
    forest: Forest, features: Sequence[str], x: np.ndarray, variants: Sequence[Scenario]
) -> np.ndarray:
    """Sum leaf values per row and scenario, reusing the previous sum when a scenario only adds trees."""
    sums, previous = [], None
    for scenario in variants:
        scenario = scenario._replace(trees=len(forest.value[: scenario.trees]))
        extends_previous = (
            previous is not None
            and previous.trees <= scenario.trees
            and previous[1:] == scenario[1:]
        )
        start, total = (
            (previous.trees, sums[-1]) if extends_previous else (0, np.zeros(len(x)))
        )
        if start < scenario.trees:
            shifted = x + (np.asarray(features) == scenario.feature) * scenario.shift
            total = total + sum_leaf_values(
                Forest(*(array[start : scenario.trees] for array in forest)), shifted
            )
        sums.append(total)
        previous = scenario
    return np.column_stack(sums)


def _score_models(
    rows: pa.Table, models: list[Record], scorer: Callable[..., pa.Table]
) -> pa.Table | list[Record]:
    def filter_model_rows(model: Record) -> pa.Table:
        return rows.filter(
            pc.and_(
                *(
                    pc.equal(rows[name], model[name])
                    for name in ("dataset_used", "with_flags")
                )
            )
        )

    shap_cache = {}
    scored_tables = [
        scorer(model_rows, model, shap_cache)
        for model in models
        if len(model_rows := filter_model_rows(model))
    ]
    return pa.concat_tables(scored_tables) if scored_tables else []


def _score_model(
    rows: pa.Table,
    model: Record,
    explained: dict,
    trees: int,
    explain: bool,
    variants: Sequence[Scenario] | None,
    carry: Sequence[str] = (),
) -> pa.Table:
    forest = Forest.from_columns(model, trees)
    features = model["features"]
    x = np.ascontiguousarray(matrix(rows["x"])[:, : len(features)])
    unique_rows, inverse = np.unique(x.view(np.int64), axis=0, return_inverse=True)
    x = unique_rows.view(float)
    columns = {
        "prediction": np.exp(model["intercept"] + sum_leaf_values(forest, x))[inverse]
    }
    if explain:
        # Cache Shapley values: if all of a hotel's rows are model-ready, both datasets share a forest and test rows.
        cache_key = tuple(array.tobytes() for array in (x, *forest))
        if cache_key not in explained:
            explained[cache_key] = compute_shapley_values(forest, x)
        columns |= {
            "base_value": pa.repeat(
                model["intercept"] + compute_expected_value(forest), len(rows)
            ),
            "features": pa.repeat(list(features), len(rows)),
            "contributions": list(explained[cache_key][inverse]),
        }
    if variants:
        columns["variants"] = list(
            np.exp(
                model["intercept"]
                + _compute_scenario_sums(forest, features, x, variants)
            )[inverse]
        )
    for name in carry:
        array = pa.array([model[name]]).slice(0, 0 if model.get("shard") else 1)
        columns[name] = pa.concat_arrays(
            [array, pa.nulls(len(rows) - len(array), array.type)]
        )
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns)


def flag_trial(datasets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each dataset's cross-validated MAE with and without missing-value flags, and ``flags_used``."""
    mae_df = (
        score(predictions, MODEL_KEYS)
        .groupBy(DATASET_KEYS)
        .agg(
            F.expr("int(count_if(with_flags)) AS trial_folds"),
            F.expr("avg(mae) FILTER (WHERE NOT with_flags) AS mae_base"),
            F.expr("avg(mae) FILTER (WHERE with_flags) AS mae_with_flags"),
        )
    )
    return (
        datasets.join(mae_df, DATASET_KEYS, "left")
        .withColumn(
            "flags_used", F.expr(f"mae_with_flags + {_MIN_IMPROVEMENT} < mae_base")
        )
        .fillna({"trial_folds": 0, "flags_used": False})
    )
