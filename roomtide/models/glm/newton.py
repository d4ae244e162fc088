"""Newton's method for log-link count models, vectorised over multiple fits.

All statistics computed from rows are additive, so they can be computed over a whole design or
per shard and then summed. A dispersion of 0 denotes the Poisson model.

An unpenalised fit first standardises its terms to be independent of their units. Whether a unique finite
maximum likelihood estimate (MLE) exists depends only on which targets are zero, not on the family. There is
none if and only if some coefficient direction leaves predictions unchanged for all positive-target rows and
increases no others (Santos Silva and Tenreyro 2010). Full rank of the positive-target rows (``RANKING``)
therefore guarantees an MLE, which is the usual case. If all targets are zero, there is none. Other cases
are tested by fitting binarised targets (``PROBING``), so that extreme counts cannot distort the check.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roomtide.models.metrics import MIN_PREDICTION

CENTRING, SCALING, RANKING, PROBING, RUNNING, CONVERGED, NO_MAXIMUM, OVERFLOW = range(8)
MAX_STEPS = 500

# Convergence is quadratic (the error is about the last step squared), so this gives about 12 accurate digits.
_STEP_TOLERANCE = 1e-6
# Hessian eigenvalues below this fraction of the largest are indistinguishable from rounding error.
_SINGULARITY_TOLERANCE = 1e-13
# Minimum eigenvalue ratio to accept a matrix as full rank; borderline cases go to PROBING.
_WELL_CONDITIONED_THRESHOLD = 1e-9
# Lower bound on a term's scale, so a term that varies only by rounding noise is still treated as constant.
_MIN_SCALE = 1e-6
# A step in standardised coefficients is capped at this value plus their current magnitude.
_MAX_STEP_SIZE = 3.0
# The ridge path solver freezes its Hessian once no log prediction changes by more than this.
_NEAR_CONVERGENCE_THRESHOLD = 0.1
# With a frozen Hessian, convergence is linear rather than quadratic, so the tolerance is much tighter.
_PATH_STEP_TOLERANCE = 1e-10
_MAX_PATH_STEPS = 30


class GlmData(NamedTuple):
    """Transposed design matrix (one row per term), targets and sample weights."""

    terms: np.ndarray
    y: np.ndarray
    weight: np.ndarray


class SolverState(NamedTuple):
    """Per-fit solver state: best coefficients so far, their loss, next trial coefficients and status.

    Coefficients apply to the standardised terms, ``(terms - centre) / scale``.
    """

    beta: np.ndarray
    loss: np.ndarray
    trial: np.ndarray
    status: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def _gram(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    gram_matrices = np.empty((len(weights), len(terms) ** 2))
    for fit_idx, sqrt_weight in enumerate(np.sqrt(weights)):
        scaled = terms * sqrt_weight
        gram_matrices[fit_idx] = (scaled @ scaled.T).ravel()
    return gram_matrices


def compute_derivatives(
    rows: GlmData, beta: np.ndarray, dispersion: float
) -> np.ndarray:
    """Return each fit's negative log-likelihood (up to a constant), gradient and flattened Hessian."""
    if len(beta) > 1 and (beta == beta[0]).all():
        return compute_derivatives(rows, beta[:1], dispersion).repeat(len(beta), axis=0)
    terms, y, weight = rows
    log_mean = beta @ terms
    cost = mean = np.exp(log_mean)
    slope = weight * (mean - y)
    curvature = weight * mean
    if dispersion:
        damping = 1 / (1 + dispersion * mean)
        cost = (y + 1 / dispersion) * np.log1p(dispersion * mean)
        slope = slope * damping
        curvature = curvature * (1 + dispersion * y) * damping**2
    return np.column_stack(
        [(cost - y * log_mean) @ weight, slope @ terms.T, _gram(terms, curvature)]
    )


def solve_ridge_path(
    rows: GlmData, start: np.ndarray, alpha: np.ndarray, dispersion: float
) -> np.ndarray | None:
    """Return the optimal coefficients per penalty, or None if the safeguards of ``take_newton_step`` are needed.

    Weights must sum to 1. Fits that differ only in penalty have similar predictions and Hessians, so Newton steps
    run for the middle penalty first. All fits then reuse its Hessian and recompute only their gradients.
    """
    terms, y, weight = rows
    weighted_terms = terms * weight
    penalty_matrices = alpha[:, None, None] * np.eye(len(terms))
    mid_idx = len(alpha) // 2
    beta, log_mean = start, start @ terms
    for _ in range(_MAX_PATH_STEPS):
        mean = np.exp(log_mean)
        damping = 1 / (1 + dispersion * mean)
        hessian = (
            weighted_terms * (mean * (1 + dispersion * y) * damping**2)
        ) @ terms.T
        if not _WELL_CONDITIONED_THRESHOLD * hessian.trace() < alpha.min():
            return None
        gradient = weighted_terms @ ((mean - y) * damping) + alpha[mid_idx] * beta
        beta = beta - np.linalg.solve(hessian + penalty_matrices[mid_idx], gradient)
        log_mean, prev_log_mean = beta @ terms, log_mean
        if abs(log_mean - prev_log_mean).max() < _NEAR_CONVERGENCE_THRESHOLD:
            break
    inv_hessians = np.linalg.inv(hessian + penalty_matrices)
    beta = beta[None]
    for _ in range(_MAX_PATH_STEPS):
        mean = np.exp(beta @ terms)
        slope = (mean - y) / (1 + dispersion * mean) if dispersion else mean - y
        step = (
            inv_hessians @ (slope @ weighted_terms.T + alpha[:, None] * beta)[..., None]
        )[..., 0]
        beta = beta - step
        if abs(step).max() < _PATH_STEP_TOLERANCE:
            return beta
    return None


def take_newton_step(
    search: SolverState, mean_derivatives: np.ndarray, alpha: np.ndarray
) -> SolverState:
    """Take a Newton step from each trial that reduced the penalised loss; otherwise backtrack by step halving."""
    trial = search.trial
    num_terms = search.trial.shape[1]
    loss = mean_derivatives[:, 0] + alpha / 2 * (trial**2).sum(axis=1)
    gradient = mean_derivatives[:, 1 : 1 + num_terms] + alpha[:, None] * trial
    hessian = mean_derivatives[:, 1 + num_terms :].reshape(-1, num_terms, num_terms)
    hessian = hessian + alpha[:, None, None] * np.eye(num_terms)

    accepted = np.isfinite(mean_derivatives).all(axis=1) & (
        loss <= search.loss + 1e-12 * (1 + abs(loss))
    )
    singular = accepted & (alpha <= np.finfo(float).eps * np.einsum("fii->f", hessian))
    if singular.any():
        eigenvalues = np.linalg.eigvalsh(hessian[singular])
        floor = _SINGULARITY_TOLERANCE * eigenvalues[:, -1] + np.finfo(float).tiny
        hessian[singular] += (floor - eigenvalues[:, 0]).clip(min=0)[
            :, None, None
        ] * np.eye(num_terms)
        singular[singular] = eigenvalues[:, 0] <= floor
    step = (trial - search.beta) / 2
    step[accepted] = np.linalg.solve(hessian[accepted], gradient[accepted, :, None])[
        ..., 0
    ]
    step_norm = abs(step).max(axis=1)
    trial_norm = abs(trial).max(axis=1)
    step /= np.where(
        alpha == 0, (step_norm / (_MAX_STEP_SIZE + trial_norm)).clip(min=1), 1
    )[:, None]
    converged = accepted & (step_norm < _STEP_TOLERANCE * (1 + trial_norm))
    stop_conditions = (
        singular & (search.status == PROBING),
        ~accepted & np.isinf(search.loss),
        converged,
    )
    return search._replace(
        beta=np.where(
            accepted[:, None], trial - step * converged[:, None], search.beta
        ),
        loss=np.where(accepted, loss, search.loss),
        trial=trial - step,
        status=np.select(
            stop_conditions, (NO_MAXIMUM, OVERFLOW, CONVERGED), search.status
        ),
    )


def compute_setup_derivatives(rows: GlmData, search: SolverState) -> np.ndarray:
    """Compute derivatives on binarised targets for ``prepare``. The rank check uses only positive-target rows."""
    has_demand = np.sign(rows.y)
    weight = rows.weight * has_demand if search.status[0] == RANKING else rows.weight
    return compute_derivatives(
        GlmData(rows.terms, has_demand, weight), search.trial, dispersion=0
    )


def prepare(
    search: SolverState, mean_derivatives: np.ndarray, start: np.ndarray
) -> SolverState:
    """Run one setup step for a single unpenalised fit. After setup, optimisation begins at ``start``."""
    (status,), num_terms = search.status, start.shape[1]
    # At beta = 0, the Hessian holds the terms' second moments, and its first row holds their means.
    moments = mean_derivatives[0, 1 + num_terms :].reshape(num_terms, num_terms)
    if status == CENTRING:
        return search._replace(
            centre=np.append(0, moments[0, 1:])[None], status=[SCALING]
        )
    if status == SCALING:
        return search._replace(
            scale=np.sqrt(moments.diagonal()).clip(_MIN_SCALE)[None], status=[RANKING]
        )
    ready_state = search._replace(
        beta=start, loss=[np.inf], trial=start, status=[RUNNING]
    )
    if status == RANKING and not moments.any():
        return search._replace(status=[NO_MAXIMUM])
    if status == RANKING:
        eigenvalues = np.linalg.eigvalsh(moments)
        return (
            ready_state
            if eigenvalues[0] > _WELL_CONDITIONED_THRESHOLD * eigenvalues[-1]
            else search._replace(status=[PROBING])
        )
    probe_state = take_newton_step(search, mean_derivatives, np.zeros(1))
    return ready_state if probe_state.status[0] == CONVERGED else probe_state


def unscale(
    search: SolverState, information_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an unpenalised fit's coefficients and standard errors on the original scale."""
    transform = np.diag(1 / search.scale[0])
    transform[0] -= search.centre[0] / search.scale[0]
    eigenvalues, eigenvectors = np.linalg.eigh(information_matrix)
    variances = (transform @ eigenvectors) ** 2 @ (
        1 / eigenvalues.clip(np.finfo(float).eps * eigenvalues[-1])
    )
    return transform @ search.beta[0], np.sqrt(variances)


def sum_absolute_errors(rows: GlmData, beta: np.ndarray) -> np.ndarray:
    """Return the weighted sum of absolute prediction errors for each fit."""
    return abs(np.exp(beta @ rows.terms).clip(MIN_PREDICTION) - rows.y) @ rows.weight


def information(rows: GlmData, beta: np.ndarray, dispersion: float) -> np.ndarray:
    """Return the flattened expected Fisher information matrix for each fit."""
    mean = np.exp(beta @ rows.terms)
    return _gram(rows.terms, rows.weight * mean / (1 + dispersion * mean))
