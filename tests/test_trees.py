"""Tests that compare boosted-tree training with a recursive reference and Shapley values with their definition."""

import math
import statistics
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from roomtide.models import baseline
from roomtide.models.metrics import score
from roomtide.models.trees import apply, importance, levelwise, splits
from roomtide.models.trees.forest import (
    compute_expected_value,
    sum_leaf_values,
    compute_shapley_values,
)
from roomtide.models.trees.histogram import (
    SAMPLING_HASH_RANGE,
    TrainingSet,
    grow_forests,
    draw_tree_subsamples,
)
from roomtide.plans.models import ComparisonPlan, FoldPlan, TreePlan
from roomtide.settings import ModelSettings, SplitRule, TreeSettings
from tests.brute_force import compute_error_metrics, group_rows, mean, train_test_splits
from tests.builders import make_demand_rows, write_tables
from tests.compare import assert_same_rows, collect_dicts

TREE_SETTINGS = TreeSettings(trees=12, learning_rate=0.3)


def make_training_set(seed, rows=300):
    """Generate training data where two features have missing values and the last has over 100 prices a cent apart."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 8, (rows, 5)).astype(float)
    cents = rng.integers(0, 200, rows)
    x[:, 4] = np.log(100 + cents / 100)
    x[:, 3:][rng.random((rows, 2)) < 0.25] = np.nan
    margin = 0.2 * x[:, 0] - 0.1 * x[:, 1] + np.isnan(x[:, 3]) + (cents < 77)
    y = rng.poisson(np.exp(margin)).astype(float)
    weight = rng.integers(1, 3, rows)
    sampling_hash = rng.integers(SAMPLING_HASH_RANGE, size=rows)
    return TrainingSet(
        x, y, weight, sampling_hash, seed, math.log(np.average(y, weights=weight))
    )


def reference_tree_updates(x, gradient, hessian, rows, features, depth, params):
    """Return each row's leaf value using exact greedy split search, trying missing values in both children."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2_penalty)

    best_gain, best_children = 1e-6, None
    for feature in features if depth else ():
        for missing_left in (False, np.isnan(x[:, feature])):
            for threshold in [-np.inf, *np.unique(x[:, feature])]:
                left = rows & ((x[:, feature] <= threshold) | missing_left)
                children = left, rows & ~left
                meets_min_weight = (
                    min(hessian[child].sum() for child in children)
                    >= params.min_child_weight
                )
                if (
                    meets_min_weight
                    and (gain := sum(map(score_node, children)) - score_node(rows))
                    > best_gain + 1e-9
                ):
                    best_gain, best_children = gain, children
    if best_children:
        return sum(
            reference_tree_updates(x, gradient, hessian, c, features, depth - 1, params)
            for c in best_children
        )
    step = -gradient[rows].sum() / (hessian[rows].sum() + params.l2_penalty)
    return (
        rows
        * params.learning_rate
        * np.clip(step, -params.max_delta_step, params.max_delta_step)
    )


@pytest.mark.parametrize("min_child_weight", [3, 60])
def test_batched_histogram_training_matches_recursive_reference(min_child_weight):
    params = replace(
        TREE_SETTINGS, trees=6, max_depth=3, min_child_weight=min_child_weight
    )
    datasets = [make_training_set(1), make_training_set(2, rows=200)]
    for data, forest in zip(datasets, grow_forests(datasets, params)):
        margin = np.full(len(data.y), data.intercept)
        for multiplier, feature_mask in zip(
            *draw_tree_subsamples(data.seed, 5, params)
        ):
            weight = data.weight * (
                data.ticket * multiplier % SAMPLING_HASH_RANGE
                < 0.85 * SAMPLING_HASH_RANGE
            )
            grad_hess = weight * (np.exp(margin) - data.y), weight * np.exp(
                margin + params.max_delta_step
            )
            margin += reference_tree_updates(
                data.x,
                *grad_hess,
                margin == margin,
                np.flatnonzero(feature_mask),
                3,
                params,
            )
        assert data.intercept + sum_leaf_values(forest, data.x) == pytest.approx(
            margin, abs=1e-5
        )


def test_batched_forests_are_independent_even_if_one_overflows():
    data = make_training_set(1)
    other_data = make_training_set(2)
    overflow_data = other_data._replace(y=other_data.y * 1e306, intercept=706.0)
    with np.errstate(all="ignore"):
        overflow_forest, _, forest = grow_forests(
            [overflow_data, other_data, data], TREE_SETTINGS
        )
    assert overflow_forest.overflows and not forest.overflows
    assert all(map(np.array_equal, forest, grow_forests([data], TREE_SETTINGS)[0]))


def test_split_search_scores_only_non_empty_bins(monkeypatch):
    score_fn, bin_counts = splits._scores, []
    monkeypatch.setattr(
        splits,
        "_scores",
        lambda left, *args: bin_counts.append(len(left)) or score_fn(left, *args),
    )
    layout = splits.HistogramLayout([255, 255])
    histogram = np.zeros((1, 514), complex)
    histogram[0, [10, 200, 256, 300]] = -8 + 4j, 9 + 5j, -7 + 3j, -6 + 12j
    best = layout.best_splits(
        histogram, np.array([-6 + 12j]), histogram == histogram, TreeSettings()
    )
    assert (best.cell[0], best.missing_right[0], best.left[0]) == (10, False, -15 + 7j)
    assert bin_counts == [5, 2]


def test_leaf_cover_is_exact_for_deep_trees_with_many_features():
    data = make_training_set(5)._replace(x=np.random.default_rng(5).random((300, 400)))
    params = replace(TREE_SETTINGS, trees=1, max_depth=6, row_share=1.0)
    (forest,) = grow_forests([data], params)
    leaf_indices = sum_leaf_values(
        forest._replace(value=np.arange(64.0)[None]), data.x
    ).astype(int)
    hessian = data.weight * math.exp(data.intercept + params.max_delta_step)
    assert forest.cover[0] == pytest.approx(
        np.bincount(leaf_indices, hessian, minlength=64), rel=1e-9, abs=1e-9
    )


def test_each_tree_subsamples_configured_fraction_of_rows_and_features():
    multipliers, feature_masks = draw_tree_subsamples(4201, 20, TreeSettings())
    sampling_hash = make_training_set(1, rows=2000).ticket
    row_masks = (
        sampling_hash * multipliers[:, None] % SAMPLING_HASH_RANGE
        < 0.85 * SAMPLING_HASH_RANGE
    )
    assert set(feature_masks.sum(axis=1)) == {17}
    assert (
        abs(row_masks.mean(axis=0) - 0.85).max() < 0.08
        and abs(row_masks.mean(axis=1) - 0.85).max() < 0.04
    )


def marginalized_output(forest, row, coalition):
    """Return the forest's output, marginalizing over features that are not in ``coalition``."""

    def visit(tree, node):
        if (leaf := node - forest.feature.shape[1]) >= 0:
            return float(forest.value[tree, leaf]), float(forest.cover[tree, leaf])
        (left, left_cover), (right, right_cover) = visit(tree, 2 * node + 1), visit(
            tree, 2 * node + 2
        )
        cover = left_cover + right_cover
        value = row[forest.feature[tree, node]]
        if forest.feature[tree, node] not in coalition:
            return (left * left_cover + right * right_cover) / (cover or 1), cover
        if np.isnan(value):
            return right if forest.missing_right[tree, node] else left, cover
        return right if value > forest.threshold[tree, node] else left, cover

    return sum(visit(tree, 0)[0] for tree in range(len(forest.value)))


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_shapley_values_equal_the_average_over_all_coalitions(depth):
    (forest,) = grow_forests(
        [make_training_set(3)], replace(TREE_SETTINGS, trees=4, max_depth=depth)
    )
    x = make_training_set(4, rows=6).x
    x[0] = np.nan
    assert compute_expected_value(forest) == pytest.approx(
        marginalized_output(forest, x[0], ()), abs=1e-6
    )
    for row, shap_values in zip(x, compute_shapley_values(forest, x)):
        for feature, value in enumerate(shap_values):
            other_features = set(range(5)) - {feature}
            expected = mean(
                mean(
                    marginalized_output(forest, row, (*subset, feature))
                    - marginalized_output(forest, row, subset)
                    for subset in combinations(other_features, size)
                )
                for size in range(5)
            )
            assert value == pytest.approx(expected, abs=1e-6)


def make_tree_plan(spark, tables, trees=TREE_SETTINGS, **settings):
    return TreePlan(
        FoldPlan.from_folder(
            spark, tables, ModelSettings(seeds=(42,), trees=trees, **settings)
        )
    )


@pytest.fixture(scope="module")
def plan(spark, odd_tables):
    tree_plan = make_tree_plan(spark, odd_tables)
    tree_plan.compute_once("forests")
    return tree_plan


def test_trees_predict_every_test_row_of_the_full_input(plan):
    predictions = collect_dicts(plan.predictions)
    assert all(0 < row["prediction"] < math.inf for row in predictions)
    full_input_df = plan.predictions.filter("dataset_used = 'full_input'").select(
        "line_id", "fold"
    )
    assert_same_rows(
        full_input_df,
        baseline.predict(plan.data.rows, plan.data.folds).select(full_input_df.columns),
    )
    expected = [
        key
        | compute_error_metrics(
            [row["target"] for row in rows], [row["prediction"] for row in rows]
        )
        for key, rows in group_rows(predictions, *plan.holdout.columns[:6])
        if len(rows) == key["test_rows"]
    ]
    assert_same_rows(plan.holdout, expected)


def test_flag_features_are_used_only_when_they_reduce_mae(plan):
    for row in plan.flag_trial.collect():
        assert (
            (row.trial_folds == 0) == (row.flag_features == 0) == (row.mae_base is None)
        )
        assert row.flags_used == bool(
            row.trial_folds and row.mae_with_flags + 1e-6 < row.mae_base
        )


def test_flag_ablation_scores_three_seeded_folds_and_records_results(plan):
    predicate = "hotel_id = 'many rivals' AND dataset_used = 'model_ready'"
    examples = collect_dicts(plan.examples.rows.filter(predicate))
    flags = [row.is_flag for row in plan.screen.filter(predicate).collect()]

    def compute_mae(num_features, fold, train, test):
        x, y, weight, sampling_hash = (
            np.array([r[n] for r in train]) for n in ("x", "target", "weight", "ticket")
        )
        seed_and_intercept = 4200 + fold, math.log(np.average(y, weights=weight))
        data = TrainingSet(
            x.astype(float)[:, :num_features],
            y,
            weight,
            sampling_hash % SAMPLING_HASH_RANGE,
            *seed_and_intercept,
        )
        x, y, weight = (
            np.array([row[name] for row in test], float)
            for name in ("x", "target", "weight")
        )
        margin = data.intercept + sum_leaf_values(
            grow_forests([data], TREE_SETTINGS)[0], x[:, :num_features]
        )
        return np.average(abs(np.exp(margin) - y), weights=weight)

    feature_counts = flags.count(False), len(flags)
    mae_base, mae_flags = (
        mean(compute_mae(n, *fold) for fold in train_test_splits(examples, 42, 3))
        for n in feature_counts
    )
    comparison = ComparisonPlan(plan.data)
    comparison.trees = plan
    records = {row.hotel_id: row for row in comparison.configuration.collect()}
    record = records["many rivals"]
    flags_used = mae_flags + 1e-6 < mae_base
    assert (record.ready_mae_base, record.ready_mae_with_flags) == pytest.approx(
        (mae_base, mae_flags), abs=1e-5
    )
    assert (record.ready_flags_used, record.ready_feature_count) == (
        flags_used,
        feature_counts[flags_used],
    )
    assert (
        record.ready_comp_feature_count,
        records["no price"].ready_feature_count,
    ) == (7, 0)


def column_stdev(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return statistics.stdev(values) if len(values) > 1 else 0.0


def test_contributions_sum_to_log_prediction_and_aggregate_to_top_features(plan):
    by_row = collect_dicts(plan.row_contributions)
    for key, rows in group_rows(
        by_row, "line_id", "dataset_used", "base_value", "prediction"
    ):
        total = key["base_value"] + sum(row["contribution"] for row in rows)
        assert total == pytest.approx(math.log(key["prediction"]), abs=1e-5)
    by_fold = [
        key | {"mean_abs_shap": mean(abs(row["contribution"]) for row in rows)}
        for key, rows in group_rows(
            by_row, "hotel_id", "dataset_used", "feature", "fold"
        )
    ]
    for _, rows in group_rows(by_fold, "hotel_id", "dataset_used", "fold"):
        total = sum(row["mean_abs_shap"] for row in rows)
        for row in rows:
            row["shap_share"] = row["mean_abs_shap"] / total if total else None
    expected = [
        key
        | {
            name: mean(row[name] for row in rows)
            for name in ("mean_abs_shap", "shap_share")
        }
        | {
            "sd_abs_shap": column_stdev(rows, "mean_abs_shap"),
            "sd_shap_share": column_stdev(rows, "shap_share"),
        }
        | {"folds": len(rows)}
        for key, rows in group_rows(by_fold, "hotel_id", "dataset_used", "feature")
    ]
    assert_same_rows(plan.contribution_summary.select(*expected[0]), expected)
    top_features_df = importance.select_top_features(plan.contribution_summary).filter(
        "rank_no = 1 AND list_name = 'price'"
    )
    by_hotel = {row.hotel_id: row for row in top_features_df.collect()}
    assert by_hotel["many rivals"].feature == "log_own_price_selected"
    assert (by_hotel["no demand"].mean_abs_shap, by_hotel["no demand"].shap_share) == (
        0,
        None,
    )


def test_feature_gain_is_averaged_over_splits(plan):
    by_fold = [
        forest
        | {
            "name": name,
            "mean_gain": mean(g or None for f, g in split_gains if f == feature_idx)
            or 0.0,
        }
        for forest in collect_dicts(plan.forests)
        for split_gains in [list(zip(forest["feature"], forest["gain"]))]
        for feature_idx, name in enumerate(forest["features"])
    ]
    expected = [
        key
        | {"folds": len(rows), "mean_gain": mean(row["mean_gain"] for row in rows)}
        | {"sd_gain": column_stdev(rows, "mean_gain")}
        for key, rows in group_rows(by_fold, "hotel_id", "dataset_used", "name")
    ]
    for _, rows in group_rows(expected, "hotel_id", "dataset_used"):
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row["mean_gain"], row["name"])), 1
        ):
            row["rank_no"] = rank
    assert_same_rows(
        plan.gain_summary.withColumnRenamed("feature", "name").select(*expected[0]),
        expected,
    )


def test_sharded_scoring_produces_same_predictions(plan):
    sharded_df = apply.score_held_out(
        plan.rows, plan.models, plan.forests, plan.params, shard_rows=50
    )
    assert_same_rows(sharded_df, plan.predictions)


def test_fold_predictions_are_independent_of_row_order_and_test_targets(
    spark, tmp_path
):
    rows = make_demand_rows("inn", 40, [1])
    original_df = make_tree_plan(
        spark, write_tables(tmp_path / "first", model_input=rows)
    ).predictions
    expected = {
        row.line_id: row.prediction for row in original_df.filter("fold = 1").collect()
    }
    rows = [
        row | {"target_gross_rooms_pickup": "50"} if row["line_id"] in expected else row
        for row in rows
    ]
    modified_df = make_tree_plan(
        spark, write_tables(tmp_path / "second", model_input=rows[::-1])
    ).predictions
    assert {
        row.line_id: row.prediction for row in modified_df.filter("fold = 1").collect()
    } == expected


@pytest.mark.parametrize("in_turns", [False, True])
def test_distributed_training_matches_single_task_training(
    spark, odd_tables, monkeypatch, in_turns
):
    params = TreeSettings(trees=5, learning_rate=0.3)
    monkeypatch.setattr(levelwise, "TREES_PER_REWRITE", 2)
    monkeypatch.setattr(levelwise, "BLOCK_CELLS", 1000)
    if in_turns:
        monkeypatch.setattr(levelwise, "MODELS_AT_ONCE", 6)
        params = replace(params, trees=2, max_depth=2, max_bins=10)
    settings = {
        "hotels": ("many rivals", "no price"),
        "inner": SplitRule(3, 10_000, 20),
    }
    single_task_plan = make_tree_plan(spark, odd_tables, params, **settings)
    distributed_plan = make_tree_plan(
        spark, odd_tables, replace(params, max_task_cells=5000), **settings
    )
    cell_counts_df = single_task_plan.examples.rows.selectExpr(
        "hotel_id", "dataset_used", "size(x) AS cells"
    )
    dataset_sizes = [
        row[2]
        for row in cell_counts_df.groupBy("hotel_id", "dataset_used").sum().collect()
    ]
    assert min(dataset_sizes) <= 5000 < max(dataset_sizes)
    assert_same_rows(
        distributed_plan.row_contributions, single_task_plan.row_contributions, 1e-6
    )


def test_default_trees_outperform_baseline_on_holdout_dates(spark, tiny_tables):
    plan = make_tree_plan(spark, tiny_tables, TreeSettings())
    plan.compute_once("predictions")
    scored_keys_df = plan.predictions.select("line_id", "dataset_used")
    baseline_df = baseline.predict(plan.data.rows, plan.data.folds).join(
        scored_keys_df, "line_id"
    )
    tree_deviance, baseline_deviance = (
        {
            row.dataset_used: row.poisson_deviance
            for row in score(df, ["dataset_used"]).collect()
        }
        for df in (plan.predictions, baseline_df)
    )
    assert len(tree_deviance) == 2 and all(
        tree_deviance[name] < baseline_deviance[name] for name in tree_deviance
    )
