"""Tests that fitting a ridge regularization path matches fitting each penalty individually."""

import numpy as np
import pytest

from roomtide.models.glm import newton
from roomtide.models.glm.fit import solve_problem
from roomtide.settings import GlmSettings

PENALTIES = np.array(GlmSettings().penalties)


def make_demand_rows():
    rng = np.random.default_rng(0)
    terms = np.vstack(
        [np.ones(300), rng.normal(5, 0.2, (2, 300)), np.arange(300) % 8 == 0]
    )
    y = rng.poisson(np.exp(6 - terms[1] + terms[3])).astype(float)
    return newton.GlmData(terms, y, rng.integers(1, 4, 300).astype(float))


def fit_ridge_path(data, alphas, dispersion):
    stats = {
        "train_rows": data.weight.sum(),
        "test_rows": data.weight.sum(),
        "target_mean": data.y.mean(),
    }
    with np.errstate(all="ignore"):
        return solve_problem(
            stats | {"terms": data.terms, "alphas": alphas, "dispersion": dispersion},
            data,
            data,
        )


def assert_matches_individual_fits(path_fits, data, dispersion):
    for fit, alpha in zip(path_fits, PENALTIES, strict=True):
        (individual_fit,) = fit_ridge_path(data, np.array([alpha]), dispersion)
        assert fit["outcome"] == individual_fit["outcome"]
        assert fit["beta"] == pytest.approx(individual_fit["beta"], abs=1e-8)


@pytest.mark.parametrize("dispersion", [0, 0.5])
def test_ridge_path_does_not_compute_hessian_per_penalty(dispersion, monkeypatch):
    data = make_demand_rows()
    gram = newton._gram
    gram_weights = []
    monkeypatch.setattr(
        newton,
        "_gram",
        lambda terms, weights: gram_weights.extend(weights) or gram(terms, weights),
    )
    path_fits = fit_ridge_path(data, PENALTIES, dispersion)
    assert not gram_weights
    assert_matches_individual_fits(path_fits, data, dispersion)


@pytest.mark.parametrize("dispersion", [0, 10])
def test_ridge_path_matches_individual_fits_on_degenerate_data(dispersion):
    data = make_demand_rows()
    targets = [0 * data.y, np.append(1e5, data.y[1:]), np.append(1e308, data.y[1:])]
    for case in [
        data._replace(terms=data.terms[[0, 1, 1, 3]]),
        *(data._replace(y=y) for y in targets),
    ]:
        assert_matches_individual_fits(
            fit_ridge_path(case, PENALTIES, dispersion), case, dispersion
        )
