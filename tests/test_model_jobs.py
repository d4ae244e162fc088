"""Tests for model comparison aggregates, modelling jobs and the CLI."""

import json
import math
import statistics
from datetime import date

import pytest

from roomtide import cli
from roomtide.jobs import forecast
from roomtide.plans.models import ComparisonPlan, FoldPlan
from roomtide.queries.sql import build_standalone_sql
from roomtide.settings import ModelSettings, TreeSettings
from roomtide.sources.tables import read_parquet
from tests import brute_force
from tests.brute_force import ROOMS, group_rows, mean
from tests.builders import make_demand_rows, line, write_tables
from tests.compare import read_csv_rows, run_sql

FAST_SETTINGS = ModelSettings(seeds=(42,), trees=TreeSettings(trees=5))
METRICS = ["mae", "rmse", "poisson_deviance", "wape", "bias"]


@pytest.fixture(scope="module")
def holdout(spark):
    rows = [
        ("a", 1, "baseline", "full_input", 10, 1.0, 0.5),
        ("b", 1, "baseline", "full_input", 30, 3.0, None),
        ("a", 2, "baseline", "full_input", 5, 2.0, None),
        ("a", 1, "boosted", "full_input", 10, 2.0, 0.4),
        ("a", 1, "poisson", "complete_case", 8, 2.0, 0.1),
    ]
    df = spark.createDataFrame(
        rows, "hotel_id fold model dataset_used test_rows mae wape".split()
    )
    metric_exprs = (f"mae AS {name}" for name in ("rmse", "poisson_deviance", "bias"))
    return df.selectExpr(
        "*", "1 AS seed", "100 + fold AS split_iter", "50L AS train_rows", *metric_exprs
    )


def test_labels_hotels_from_earliest_row_and_audits_missing_fits(spark, tmp_path):
    def make_price_type_row(hotel_id, price_type, **overrides):
        return line(
            hotel_id=hotel_id,
            own_price_selected_type=price_type,
            stay_date="2025-07-01",
            **overrides,
        )

    input_rows = [
        row | {"own_price_selected_type": None}
        for hotel_id in "ab"
        for row in make_demand_rows(hotel_id, 30)
    ]
    input_rows += [
        make_price_type_row("a", "undated", decision_date=None),
        make_price_type_row("a", "later", decision_date="2025-06-30"),
    ]
    input_rows += [
        make_price_type_row("a", "first", decision_date="2025-06-29"),
        make_price_type_row("a", "next", decision_date="2025-06-29"),
    ]
    input_rows += [
        *make_demand_rows("small", 6),
        line(hotel_id="broken", stay_date="soon"),
    ]
    settings = ModelSettings(seeds=(42,), with_trees=False)
    plan = ComparisonPlan(
        FoldPlan.from_folder(
            spark, write_tables(tmp_path, model_input=input_rows), settings
        )
    )
    labels_df = plan.holdout.select("hotel_id", "own_price_selected_type").distinct()
    assert sorted(labels_df.collect()) == [("a", "first"), ("b", "unknown")]
    failures_df = (
        plan.fit_audit.filter("outcome != 'ok'").groupBy("hotel_id", "outcome").count()
    )
    assert sorted(failures_df.collect()) == [
        ("broken", "no_valid_rows", 35),
        ("small", "small_fold", 35),
    ]


def reference_forecast(history, future_rows):
    """Return (model, penalty, prediction) for each of a hotel's future rows, keyed by line_id."""
    if not history:
        return dict.fromkeys(
            (row["line_id"] for row in future_rows), ("none", None, None)
        )
    means = brute_force.predict_lead_time_means(history, future_rows)
    result = {
        row["line_id"]: ("baseline", None, value)
        for row, (value, _) in zip(future_rows, means)
    }
    tokens = [
        row["token"]
        for row in brute_force.rank_tokens_by_coverage(history, history)
        if row["chosen"]
    ]
    complete_cases = brute_force.add_regression_terms(history, tokens)

    def fit_and_predict(train, test, alpha):
        beta = brute_force.fit_irls(*brute_force.to_design_arrays(train), 0, alpha)
        return [(row, math.exp(beta @ list(row["terms"].values()))) for row in test]

    def compute_cv_mae(alpha):
        folds = [
            (train, test)
            for _, train, test in brute_force.train_test_splits(complete_cases, 42, 3)
            if len(train) >= 80 and len(test) >= 20
        ]
        return mean(
            mean(
                abs(row[ROOMS] - value) for row, value in fit_and_predict(*fold, alpha)
            )
            for fold in folds
        )

    if len(complete_cases) >= 140:
        alpha = min(brute_force.PENALTIES, key=compute_cv_mae)
        predictions = fit_and_predict(
            complete_cases, brute_force.add_regression_terms(future_rows, tokens), alpha
        )
        result |= {
            row["line_id"]: ("poisson", alpha, value) for row, value in predictions
        }
    return result


def test_saved_models_predict_future_rows_without_target_column(
    spark, odd_tables, tmp_path
):
    input_df = read_parquet(spark, odd_tables, "model_input")
    hotels = ("many rivals", "thin rivals", "no price")
    forecast.train_models(
        input_df, f"{tmp_path}/models", settings=ModelSettings(hotels=hotels)
    )
    predictions_df = forecast.predict_demand(
        input_df.drop(ROOMS), f"{tmp_path}/models", str(tmp_path)
    )
    expected = {}
    for key, rows in group_rows(
        run_sql(build_standalone_sql("model_input_load"), odd_tables), "hotel_id"
    ):
        history = [
            row
            for row in rows
            if row["stay_date"] <= date(2026, 1, 31) and key["hotel_id"] in hotels
        ]
        expected |= reference_forecast(
            history, [row for row in rows if row["stay_date"] > date(2026, 1, 31)]
        )
    actual = {row.line_id: row[4:] for row in predictions_df.collect()}
    assert {model for model, *_ in expected.values()} == {"poisson", "baseline", "none"}
    assert all(
        actual[line_id] == pytest.approx(values, abs=1e-6)
        for line_id, values in expected.items()
    )
    future_row_count = input_df.filter(
        "hotel_id IS NOT NULL AND stay_date > '2026-01-31'"
    ).count()
    assert (
        len(actual) == future_row_count == len(read_csv_rows(tmp_path / "predictions"))
    )


def test_run_for_single_new_hotel_returns_null_prediction(spark, tmp_path):
    tables = write_tables(
        tmp_path, model_input=[line(hotel_id="new", stay_date="2026-02-10"), line()]
    )
    input_df = read_parquet(spark, tables, "model_input")
    schemas = []
    for hotels in ((), ("new",)):
        schemas.append(
            forecast.train_models(
                input_df, tables, settings=ModelSettings(hotels=hotels)
            ).dtypes
        )
    assert schemas[0] == schemas[1]
    assert [
        row[4:] for row in forecast.predict_demand(input_df, tables, tables).collect()
    ] == [("none", None, None)]


def test_fit_overflow_is_isolated_and_recorded_in_audit(spark, tmp_path):
    overflow_rows = [
        row | {ROOMS: row[ROOMS] + "e306"} for row in make_demand_rows("absurd", 30)
    ]
    tables = write_tables(
        tmp_path, model_input=overflow_rows + make_demand_rows("inn", 30)
    )
    plan = ComparisonPlan(FoldPlan.from_folder(spark, tables, FAST_SETTINGS))
    successful_fits = set(
        plan.holdout.select(
            "hotel_id", "seed", "fold", "model", "dataset_used"
        ).collect()
    )
    models = {
        (row.hotel_id, row.model) for row in successful_fits if row.model != "baseline"
    }
    assert models == {("inn", model) for model in ("poisson", "negbin", "boosted")}
    successful_fits |= {
        (*row[:3], f"{row.model}_unpenalised", "complete_case")
        for row in plan.glm.diagnostics.collect()
    }
    audit = plan.fit_audit.collect()
    assert {row[:5] for row in audit if row.outcome == "ok"} == successful_fits
    assert {(row.hotel_id, row.outcome) for row in audit if row.outcome != "ok"} == {
        ("absurd", "overflow")
    }


def test_cli_forwards_options_to_job(spark, odd_tables, tmp_path, capsys):
    base_args = ["interval", "--input", odd_tables, "--output", str(tmp_path)]
    assert (
        cli.main(
            [*base_args, "--hotels", "inn, unknown", "--decision-start", "2025-12-01"]
        )
        == 0
    )
    settings = json.loads((tmp_path / "run_summary.json").read_text())["settings"]
    assert (settings["hotels"], settings["price_start"]) == (
        ["inn", "unknown"],
        "2025-12-01",
    )
    assert all(
        r["hotel_id"] == "inn" and r["stay_date"] > "2025-12"
        for r in read_csv_rows(tmp_path / "long")
    )
    assert cli.main([*base_args, "--hotels", "unknown", "--strict-hotels"]) == 1
    assert "None of the requested hotels" in capsys.readouterr().err
