"""Tests for boosted-tree learning and price response curves, using row-by-row tree traversal as the reference."""

import math
import statistics

import numpy as np
import pytest

from roomtide.functions.text import LOG_OWN_PRICE
from roomtide.models.metrics import METRICS
from roomtide.models.trees import curves
from roomtide.plans.models import FoldPlan, TreePlan
from roomtide.settings import ModelSettings, TreeSettings
from tests.brute_force import compute_error_metrics, group_rows, mean
from tests.builders import make_demand_rows, write_tables
from tests.compare import assert_same_rows, collect_dicts

TREE_SETTINGS = TreeSettings(trees=12, learning_rate=0.5, max_depth=3)


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    inn_rows = make_demand_rows("inn", 60, [0.7])
    rows = [
        row | {"own_price_selected": ""} if i % 9 == 0 else row
        for i, row in enumerate(inn_rows + inn_rows[:30])
    ]
    rows += [
        row | {"own_price_selected": "90"} for row in make_demand_rows("one price", 40)
    ]
    rows += make_demand_rows("no demand", 40, level=0)
    tables = write_tables(
        tmp_path_factory.mktemp("curves"),
        model_input=[row | {"line_id": i} for i, row in enumerate(rows)],
    )
    tree_plan = TreePlan(
        FoldPlan.from_folder(
            spark, tables, ModelSettings(seeds=(42,), trees=TREE_SETTINGS)
        )
    )
    tree_plan.compute_once("forests")
    return tree_plan


@pytest.fixture(scope="module")
def held_out(plan):
    """Return a (model, dataset key, test rows) tuple for each model."""
    rows, holdouts = collect_dicts(plan.rows), []
    for model in collect_dicts(plan.forests):
        dataset = {name: model[name] for name in ("hotel_id", "dataset_used")}
        test_rows = [
            row
            for row in rows
            if dataset.items() <= row.items()
            and row["stay_date"] in model["test_dates"]
        ]
        holdouts.append(
            (model, dataset, [row for row in test_rows for _ in range(row["weight"])])
        )
    return holdouts


def reference_predict(model, x, trees=TREE_SETTINGS.trees):
    margin = model["intercept"]
    num_internal_nodes = 2**TREE_SETTINGS.max_depth - 1
    for tree in range(trees):
        node = 0
        while node < num_internal_nodes:
            idx = tree * num_internal_nodes + node
            value = x[model["feature"][idx]]
            node = (
                2 * node
                + 1
                + (
                    model["missing_right"][idx]
                    if value is None
                    else value > model["threshold"][idx]
                )
            )
        margin += model["value"][
            tree * (num_internal_nodes + 1) + node - num_internal_nodes
        ]
    return math.exp(margin)


def test_learning_curve_scores_only_first_n_trees(plan, held_out):
    by_fold = [
        dataset
        | {"trees": num_trees}
        | compute_error_metrics(
            [r["target"] for r in rows],
            [reference_predict(model, r["x"], num_trees) for r in rows],
        )
        for model, dataset, rows in held_out
        for num_trees in (0, 5, 10, 12)
    ]
    expected = [
        key
        | {"folds": len(folds)}
        | {name: mean(fold[name] for fold in folds) for name in METRICS}
        for key, folds in group_rows(by_fold, "hotel_id", "dataset_used", "trees")
    ]
    for _, points in group_rows(expected, "hotel_id", "dataset_used"):
        best = min(
            points, key=lambda point: (point["poisson_deviance"], point["trees"])
        )
        for point in points:
            point["is_best"] = point is best
    assert_same_rows(plan.learning_curve(every=5), expected)
    assert all(
        point["trees"] > 0
        for point in expected
        if point["is_best"] and point["hotel_id"] == "inn"
    )


def test_price_response_varies_only_own_price(plan, held_out):
    def predict_pickup_and_revenue(model, rows, factor):
        price_idx = model["features"].index(LOG_OWN_PRICE)
        priced_x = [row["x"] for row in rows if row["x"][price_idx] is not None]
        adjusted_x = [
            [
                *x[:price_idx],
                float(np.float32(x[price_idx] + math.log(factor))),
                *x[price_idx + 1 :],
            ]
            for x in priced_x
        ]
        pickups = [reference_predict(model, x) for x in adjusted_x]
        return mean(pickups), mean(
            pickup * math.exp(x[price_idx]) * factor
            for pickup, x in zip(pickups, priced_x)
        )

    by_fold = [
        dataset
        | {"price_percent": percent, "pickup": after[0], "revenue": after[1]}
        | {"pickup_index": after[0] / before[0], "revenue_index": after[1] / before[1]}
        | {
            "elasticity": (
                math.log(after[0] / before[0], 1 + percent / 100) if percent else None
            )
        }
        for model, dataset, rows in held_out
        if model["hotel_id"] != "one price"
        for percent in (-15, 0, 25)
        for before, after in [
            (
                predict_pickup_and_revenue(model, rows, 1),
                predict_pickup_and_revenue(model, rows, 1 + percent / 100),
            )
        ]
    ]
    expected = [
        key
        | {
            name: mean(fold[name] for fold in folds)
            for name in folds[0].keys() - key.keys()
        }
        | {
            "sd_elasticity": (
                statistics.stdev(f["elasticity"] for f in folds)
                if key["price_percent"]
                else None
            )
        }
        | {"folds": len(folds)}
        for key, folds in group_rows(
            by_fold, "hotel_id", "dataset_used", "price_percent"
        )
    ]
    assert_same_rows(plan.price_response([25, -15, 25]), expected)
    assert all(
        -2 < row["elasticity"] < -0.8
        for row in expected
        if row["hotel_id"] == "inn" and row["price_percent"]
    )


def test_invalid_curve_points_raise_value_error():
    with pytest.raises(ValueError, match="100 percent"):
        curves.price_curve_points([-100])
    with pytest.raises(ValueError, match="at least one tree"):
        curves.learning_curve_points(10, 0)
