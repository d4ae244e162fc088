"""Test standard errors clustered by stay date against the sandwich estimator on unaggregated rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from roomtide.models.glm.clustered import sandwich_standard_errors
from roomtide.models.glm.inference import Z_95
from roomtide.plans.models import FoldPlan, GlmPlan
from roomtide.settings import ModelSettings
from tests.builders import make_demand_rows, write_tables
from tests.compare import assert_same_rows, collect_dicts


def reference_clustered_std_errors(x, y, fitted_means, stay_dates, dispersion=0.0):
    information, cluster_scores = 0, defaultdict(float)
    for features, target, fitted, stay_date in zip(x, y, fitted_means, stay_dates):
        information += np.outer(features, features) * fitted / (1 + dispersion * fitted)
        cluster_scores[stay_date] += (
            features * (target - fitted) / (1 + dispersion * fitted)
        )
    influences = np.array(
        [np.linalg.solve(information, score) for score in cluster_scores.values()]
    )
    return np.sqrt(
        (influences**2).sum(axis=0) * len(cluster_scores) / (len(cluster_scores) - 1)
    )


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    demand_spike_rows = [
        (
            row
            | {
                "target_gross_rooms_pickup": str(
                    5 * int(row["target_gross_rooms_pickup"])
                )
            }
            if index // 8 % 4 == 0
            else row
        )
        for index, row in enumerate(make_demand_rows("fairs", 120))
    ]
    baseline_rows = make_demand_rows("calm", 120, [1, 0.9])
    rows = [
        *demand_spike_rows,
        *baseline_rows,
        *baseline_rows[:40],
        *make_demand_rows("few nights", 15) * 3,
    ]
    tables = write_tables(
        tmp_path_factory.mktemp("nights"),
        model_input=[row | {"line_id": n} for n, row in enumerate(rows)],
    )
    glm_plan = GlmPlan(FoldPlan.from_folder(spark, tables, ModelSettings(seeds=(42,))))
    glm_plan.compute_once("unpenalised")
    return glm_plan


@pytest.fixture(scope="module")
def terms(plan):
    return collect_dicts(plan.clustered_coefficients)


def test_clustered_std_errors_match_reference_for_each_fold_and_family(plan, terms):
    expanded_rows = [
        row for row in collect_dicts(plan.examples.rows) for _ in range(row["weight"])
    ]
    expected = []
    for fit in collect_dicts(plan.unpenalised.filter("hotel_id <> 'few nights'")):
        group_rows = [
            row
            for row in expanded_rows
            if (row["hotel_id"], row["design"]) == (fit["hotel_id"], fit["design"])
        ]
        train_rows = [
            row for row in group_rows if row["stay_date"] not in fit["test_dates"]
        ]
        x, y, stay_dates = (
            np.array([row[name] for row in train_rows])
            for name in ("x", "target", "stay_date")
        )
        std_errors = reference_clustered_std_errors(
            x, y, np.exp(x @ fit["beta"]), stay_dates, fit["dispersion"]
        ).tolist()
        expected += [
            {name: fit[name] for name in ("hotel_id", "seed", "fold", "model")}
            | {
                "nights": len(set(stay_dates)),
                "term": term,
                "beta": beta,
                "plain_std_error": unclustered_se,
                "std_error": clustered_se,
            }
            | {
                "pvalue": math.erfc(abs(beta) / clustered_se / math.sqrt(2)),
                "inflation": clustered_se / unclustered_se,
            }
            | {
                "ci_low": beta - Z_95 * clustered_se,
                "ci_high": beta + Z_95 * clustered_se,
            }
            for term, beta, unclustered_se, clustered_se in zip(
                fit["terms"], fit["beta"], fit["std_error"], std_errors
            )
        ]
    assert len(expected) == 5 * 2 * (15 + 17)
    assert_same_rows(
        [row for row in terms if row["hotel_id"] != "few nights"], expected, 1e-8
    )


def test_std_errors_inflate_only_with_within_cluster_correlation(terms):
    def compute_mean_inflation(hotel_id):
        seasonal_terms = [
            row for row in terms if row["hotel_id"] == hotel_id and "sin" in row["term"]
        ]
        return np.mean(
            [row["inflation"] for row in seasonal_terms if "poisson" in row["model"]]
        )

    assert (
        0.8 < compute_mean_inflation("calm") < 1.2
        and compute_mean_inflation("fairs") > 3
    )


def test_too_few_clusters_yield_coefficients_with_null_clustered_std_errors(terms):
    rows = [row for row in terms if row["hotel_id"] == "few nights"]
    assert rows and all(row["plain_std_error"] > 0 for row in rows)
    assert {
        (row["nights"], row["std_error"], row["pvalue"], row["ci_low"]) for row in rows
    } == {(12, None, None, None)}


def test_intercept_only_sandwich_matches_standard_error_of_mean():
    y = np.array([3.0, 9, 4, 0, 7])
    (std_error,) = sandwich_standard_errors(
        np.array([[y.sum()]]), np.array([[len(y) * y.var()]]), np.zeros(1), len(y)
    )
    assert std_error * y.mean() == pytest.approx(y.std(ddof=1) / math.sqrt(len(y)))
