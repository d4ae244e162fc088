"""Tests for folds, the baseline and regressions against brute-force reference implementations."""

import statistics

import numpy as np
import pytest

from roomtide.errors import EmptyRunError, InputError
from roomtide.models.glm import newton
from roomtide.models.glm.fit import solve_problem
from roomtide.plans.models import FoldPlan, GlmPlan
from roomtide.queries import folds
from roomtide.settings import ModelSettings, SplitRule
from roomtide.sources.tables import read_parquet
from tests import brute_force
from tests.brute_force import mean
from tests.builders import line, write_tables


@pytest.fixture(scope="module")
def plan(spark, odd_tables):
    return GlmPlan(FoldPlan.from_folder(spark, odd_tables))


def test_parses_values_strictly_without_raising(spark, tmp_path):
    # Synthetic input with deliberately malformed values.
    prices = {" 1.5e2 ": 150.0, "+.5": 0.5, "7.": 7.0}
    prices |= dict.fromkeys(
        ["1,5", "12d", "1f", "inf", "NaN", "1e999", "٣", "0x10", "5\n", "0", "-1", ""]
    )
    input_rows = [
        line(line_id=index, own_price_selected=value, dba=value)
        for index, value in enumerate(prices)
    ]
    input_rows += [
        line(stay_date=value)
        for value in ["2025-09-31", "2025-8-20", "2025-08-20T00", "2025-06-30"]
    ]
    input_rows += [
        line(target_gross_rooms_pickup=value) for value in ["-1", "n/a", None]
    ]
    rows = (
        folds.model_input_load(spark, write_tables(tmp_path, model_input=input_rows))
        .sort("line_id")
        .collect()
    )
    assert [row.own_price_selected for row in rows] == list(prices.values())
    assert [row.dba for row in rows if row.dba is not None] == [7, 0]


def test_deduplicates_tokens_keeping_lowest_price(spark, tmp_path):
    quotes = [("b", "9"), ("a", "x"), ("b", "3"), (None, "1"), ("B", "4"), ("b", "-1")]
    input_rows = [
        line(
            comp_prices=[
                None,
                *({"token": token, "price": price} for token, price in quotes),
            ]
        )
    ]
    (row,) = folds.model_input_load(
        spark, write_tables(tmp_path, model_input=input_rows)
    ).collect()
    assert [tuple(quote) for quote in row.comp_prices] == [("B", 4), ("b", 3)]


def test_missing_input_raises_but_secondary_target_is_optional(
    spark, odd_tables, tmp_path
):
    input_df = read_parquet(spark, odd_tables, "model_input")
    with pytest.raises(InputError):
        folds.model_input_load(spark, str(tmp_path))
    with pytest.raises(InputError, match=brute_force.ROOMS):
        FoldPlan(input_df.drop(brute_force.ROOMS))
    with pytest.raises(EmptyRunError):
        FoldPlan(input_df, ModelSettings(hotels=("nobody",))).rows.count()
    assert (
        FoldPlan(input_df.drop(brute_force.BOOKINGS))
        .rows.filter("secondary IS NOT NULL")
        .isEmpty()
    )


def test_reference_shuffle_matches_mersenne_twister():
    assert "".join(brute_force.shuffled("ABCDE", 42)) == "BECAD"


def test_selects_lowest_penalty_when_no_inner_folds_exist(spark, odd_tables):
    settings = ModelSettings(
        hotels=("many rivals",), seeds=(1,), inner=SplitRule(3, 10_000, 20)
    )
    search_df = GlmPlan(
        FoldPlan.from_folder(spark, odd_tables, settings)
    ).penalty_search
    assert [row[-4:-1] for row in search_df.filter("selected").collect()] == [
        (0.0001, 0, None)
    ] * 10


def solve(y, terms, dispersion=0.0):
    data = newton.GlmData(terms, y, np.ones(len(y)))
    problem = {
        "train_rows": len(y),
        "test_rows": len(y),
        "terms": terms,
        "target_mean": y.mean(),
    }
    with np.errstate(all="ignore"):
        return solve_problem(
            problem | {"alphas": np.zeros(1), "dispersion": dispersion}, data, data
        )[0]


@pytest.mark.parametrize("dispersion", [0.0, 10.0])
@pytest.mark.parametrize("absurd", [1e6, 1e9])
def test_target_outlier_does_not_break_convergence_or_mask_missing_maximum(
    absurd, dispersion
):
    for seed in range(100):
        rng = np.random.default_rng(seed)
        lead_time = np.arange(160) % 8
        prices = rng.normal(4.6, 0.2, (6, 160))
        seasonality = np.sin(rng.random((6, 20)) * 7)
        terms = np.vstack(
            [
                lead_time >= 0,
                prices,
                lead_time == np.arange(1, 8)[:, None],
                seasonality.repeat(8, axis=1),
            ]
        )
        y = rng.poisson(0.5 + seed % 5, 160).astype(float)
        y[:8], y[rng.integers(160)] = 1, absurd
        fit = solve(y, terms, dispersion)
        assert fit["outcome"] == "ok" and np.isfinite(fit["std_error"]).all()
        fitted = np.exp(fit["beta"] @ terms)
        assert (
            abs(terms @ ((y - fitted) / (1 + dispersion * fitted))).max()
            < 1e-8 * absurd
        )
        assert (
            solve(y * (lead_time != 3), terms, dispersion)["outcome"]
            == "no_unique_maximum"
        )


@pytest.mark.parametrize(
    ("y", "outcome", "probed"),
    [
        ([0, 2, 0, 1, 0], "ok", False),
        ([0, 0, 3, 0, 0], "ok", True),
        ([0, 0, 0, 0, 3], "no_unique_maximum", True),
        ([0, 0, 0, 0, 0], "no_unique_maximum", False),
    ],
)
def test_probes_for_maximum_only_when_positive_target_rows_are_rank_deficient(
    monkeypatch, y, outcome, probed
):
    original_prepare, statuses = newton.prepare, []
    monkeypatch.setattr(
        newton,
        "prepare",
        lambda search, *args: statuses.extend(search.status)
        or original_prepare(search, *args),
    )
    assert (
        solve(np.array(y, float), np.vander(np.arange(5.0), 2, True).T)["outcome"]
        == outcome
    )
    assert (newton.PROBING in statuses) == probed


def test_fit_reports_out_of_steps_at_iteration_limit(monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 3)
    assert (
        solve(np.arange(9.0), np.vander(np.arange(9.0), 2, True).T)["outcome"]
        == "out_of_steps"
    )
