"""Batch fitting of many small GLMs.

Spark ML's GLM fits one model per job, has no negative-binomial family and does not penalise the
intercept, so this module groups fits by design instead. A typical design is solved in a single
task. Larger designs are sharded, and Spark aggregates their partial sums at each Newton iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.models.glm import newton
from roomtide.models.glm.design import DESIGN_KEYS
from roomtide.models.glm.newton import CONVERGED, RUNNING, GlmData, SolverState
from roomtide.models.tasks import (
    TrainingExamples,
    Record,
    apply_to_groups,
    to_ddl,
    matrix,
    vector,
)
from roomtide.session import IterationStateStore, materialize

_PROBLEM_KEYS = [*DESIGN_KEYS, "problem"]
_TASKS_PER_CORE = 4
_OUTCOMES = {
    CONVERGED: "ok",
    newton.NO_MAXIMUM: "no_unique_maximum",
    newton.OVERFLOW: "overflow",
}


def fit_glms(
    examples: TrainingExamples, problems: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Run ``try_fit_glms`` and return only the fits that converged."""
    return (
        try_fit_glms(examples, problems, keep).filter("outcome = 'ok'").drop("outcome")
    )


def try_fit_glms(
    examples: TrainingExamples, problems: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Fit GLMs by minimising the mean negative log-likelihood plus ``alpha / 2 * ||beta||^2``.

    Each problem is one fold of a design, with a ``dispersion`` (0 for Poisson) and a list of ``alphas``
    (all positive, or a single 0). It is trained on the examples for its ``nights``. The result repeats its
    other columns once per ``alpha`` and adds an ``outcome``: 'ok', 'no_unique_maximum', 'overflow' or
    'out_of_steps'. An 'ok' fit has ``beta``, ``test_mae`` and, if unpenalised, ``std_error`` and ``pvalue``.
    Spark cannot prune a Python UDF's output columns, so use ``keep`` to limit the pass-through columns.
    """
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("beta", "std_error", "pvalue")
    )
    result_fields = f"alpha double, outcome string, {array_fields}, test_mae double"
    passthrough_df = (
        problems.drop("nights", "alphas") if keep is None else problems.select(*keep)
    )
    schema = f"{to_ddl(passthrough_df)}, {result_fields}"
    return examples.fit(
        problems.selectExpr("*", "nights.stay_date AS train_dates").drop("nights"),
        partial(
            apply_to_groups,
            _solve_problems,
            keys=DESIGN_KEYS,
            schema=schema,
            tasks_per_core=_TASKS_PER_CORE,
        ),
        partial(_solve_in_shards, schema=schema),
    )


def _iter_train_test_splits(
    examples: pa.Table, problems: list[Record]
) -> Iterator[tuple[Record, GlmData, GlmData]]:
    """Yield each problem with its training and test data, sorted to be deterministic across shuffles."""
    examples = examples.sort_by([("ticket", "ascending"), ("target", "ascending")])
    terms = np.ascontiguousarray(matrix(examples["x"]).T)
    stay_dates = vector(examples["stay_date"])
    y = vector(examples["target"])
    weight = vector(examples["weight"]).astype(float)

    def filter_by_dates(dates: np.ndarray) -> GlmData:
        indices = np.flatnonzero(np.isin(stay_dates, dates))
        return GlmData(terms.take(indices, axis=1), y[indices], weight[indices])

    return (
        (
            problem,
            filter_by_dates(problem["train_dates"]),
            filter_by_dates(problem["test_dates"]),
        )
        for problem in problems
    )


def _is_penalised(problem: Record) -> bool:
    return problem["alphas"][0] > 0


def _start(problem: Record) -> np.ndarray:
    """Return initial coefficients that predict the training mean."""
    initial_beta = np.zeros((len(problem["alphas"]), len(problem["terms"])))
    initial_beta[:, 0] = np.log(max(problem["target_mean"], 1e-3))
    return initial_beta


def _load_solver_state(problem: Record) -> SolverState:
    """Load the solver state from a problem's row, or initialise it if absent."""
    initial_beta = _start(problem)
    beta, status = (
        (initial_beta, RUNNING)
        if _is_penalised(problem)
        else (np.zeros_like(initial_beta), newton.CENTRING)
    )
    loss = np.full(len(initial_beta), np.inf)
    status = np.full(len(initial_beta), status)
    initial_state = SolverState(
        beta,
        loss,
        beta.copy(),
        status,
        np.zeros_like(initial_beta),
        np.ones_like(initial_beta),
    )
    if "status" not in problem:
        return initial_state
    return SolverState(
        *(
            problem[name].reshape(field.shape).copy()
            for name, field in initial_state._asdict().items()
        )
    )


def _standardize_rows(problem: Record, search: SolverState, rows: GlmData) -> GlmData:
    if _is_penalised(problem):
        return rows
    return rows._replace(terms=(rows.terms - search.centre.T) / search.scale.T)


def _compute_derivatives(
    problem: Record, search: SolverState, train: GlmData, test: GlmData
) -> np.ndarray:
    train = _standardize_rows(problem, search, train)
    trials = search.trial[search.status <= RUNNING]
    if search.status[0] < RUNNING:
        return newton.compute_setup_derivatives(train, search)
    return newton.compute_derivatives(train, trials, problem["dispersion"])


def _step_solver(
    problem: Record, search: SolverState, sums: np.ndarray
) -> list[Record]:
    """Advance a problem's active fits one step in place and return its row with the updated solver state."""
    is_active = search.status <= RUNNING
    active_state = SolverState(*(field[is_active] for field in search))
    mean_derivatives = sums.reshape(is_active.sum(), -1) / problem["train_rows"]
    if search.status[0] < RUNNING:
        next_state = newton.prepare(active_state, mean_derivatives, _start(problem))
    else:
        next_state = newton.take_newton_step(
            active_state, mean_derivatives, problem["alphas"][is_active]
        )
    for field, values in zip(search, next_state):
        field[is_active] = values
    return [
        problem
        | {name: field.ravel() for name, field in zip(SolverState._fields, search)}
    ]


def _evaluate_fits(
    problem: Record, search: SolverState, train: GlmData, test: GlmData
) -> np.ndarray:
    """Return each fit's total absolute test error, followed by the flattened information matrix if unpenalised."""
    train, test = (_standardize_rows(problem, search, rows) for rows in (train, test))
    information = newton.information(
        train, search.beta[problem["alphas"] == 0], problem["dispersion"]
    )
    return np.append(newton.sum_absolute_errors(test, search.beta), information)


def _build_result_rows(
    problem: Record, search: SolverState, assessed: np.ndarray
) -> list[Record]:
    rows = []
    for alpha, beta, status, total_error in zip(
        problem["alphas"], search.beta, search.status, assessed
    ):
        row = problem | dict.fromkeys(SolverState._fields) | {"alpha": alpha}
        if status == CONVERGED:
            row |= {"beta": beta, "test_mae": total_error / problem["test_rows"]}
        if status == CONVERGED and not alpha:
            beta, std_error = newton.unscale(
                search, assessed[1:].reshape(len(beta), -1)
            )
            pvalue = [
                math.erfc(score) for score in abs(beta / std_error) / math.sqrt(2)
            ]
            row |= {"beta": beta, "std_error": std_error, "pvalue": pvalue}
        rows.append(row | {"outcome": _OUTCOMES.get(status, "out_of_steps")})
    return rows


def _iterate_past_status(
    status: int, problem: Record, search: SolverState, train: GlmData, test: GlmData
) -> SolverState:
    """Iterate on a copy of the solver state until all fits are past ``status`` or the step limit is reached."""
    search = SolverState(*(field.copy() for field in search))
    for _ in range(newton.MAX_STEPS):
        if search.status.min() > status:
            break
        _step_solver(
            problem, search, _compute_derivatives(problem, search, train, test)
        )
    return search


def solve_problem(
    problem: Record,
    train: GlmData,
    test: GlmData,
    setup_cache: dict[bytes, SolverState] | None = None,
) -> list[Record]:
    """Solve a problem whose examples are all in memory and return its result rows.

    ``setup_cache`` lets unpenalised problems of one design reuse the solver setup for the same training dates.
    """
    search = _load_solver_state(problem)
    if setup_cache is not None and not _is_penalised(problem):
        cache_key = problem["train_dates"].tobytes()
        if cache_key not in setup_cache:
            setup_cache[cache_key] = _iterate_past_status(
                newton.PROBING, problem, search, train, test
            )
        search = setup_cache[cache_key]
    if len(problem["alphas"]) > 1:
        normalised_train = train._replace(weight=train.weight / problem["train_rows"])
        path = newton.solve_ridge_path(
            normalised_train, search.beta[0], problem["alphas"], problem["dispersion"]
        )
        if path is not None:
            search = search._replace(beta=path, status=np.full(len(path), CONVERGED))
    search = _iterate_past_status(RUNNING, problem, search, train, test)
    return _build_result_rows(
        problem, search, _evaluate_fits(problem, search, train, test)
    )


def _solve_problems(examples: pa.Table, problems: list[Record]) -> list[Record]:
    setup_cache = {}
    return [
        row
        for split in _iter_train_test_splits(examples, problems)
        for row in solve_problem(*split, setup_cache)
    ]


def _map_reduce_shards(
    shards_df: DataFrame,
    problems: DataFrame,
    map_fn: Callable,
    finalise_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` per problem and shard, sum across shards, and pass the totals to ``finalise_fn``."""

    def map_shard(examples: pa.Table, group: list[Record]) -> list[Record]:
        return [
            problem
            | {
                "sums": map_fn(
                    problem, _load_solver_state(problem), train, test
                ).ravel()
            }
            for problem, train, test in _iter_train_test_splits(examples, group)
        ]

    def finalise_problem(totals: pa.Table, group: list[Record]) -> list[Record]:
        (problem,) = group
        return finalise_fn(
            problem,
            _load_solver_state(problem),
            totals.sort_by("pos")["total"].to_numpy(),
        )

    shard_problems_df = problems.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    sums_schema = f"{to_ddl(problems.select(_PROBLEM_KEYS))}, sums array<double>"
    totals_df = (
        apply_to_groups(
            map_shard,
            shards_df,
            shard_problems_df,
            [*DESIGN_KEYS, "shard"],
            sums_schema,
            _TASKS_PER_CORE,
        )
        .select(*_PROBLEM_KEYS, F.posexplode("sums"))
        .groupBy(*_PROBLEM_KEYS, "pos")
        .agg(F.sum("col").alias("total"))
    )
    return apply_to_groups(
        finalise_problem, totals_df, problems, _PROBLEM_KEYS, schema, tasks_per_core=1
    )


def _solve_in_shards(
    examples: DataFrame, problems: DataFrame, schema: str
) -> DataFrame:
    state_store = IterationStateStore(examples.sparkSession, "newton")
    shards_df = materialize(
        examples.selectExpr("*", "int(pmod(ticket, shards)) AS shard")
    )
    active_df = materialize(
        problems.withColumn("problem", F.monotonically_increasing_id())
    )
    step_schema = ", ".join(
        [to_ddl(active_df), *(f"{name} array<double>" for name in SolverState._fields)]
    )
    is_active = F.array_min("status") <= RUNNING
    finished_dfs = []
    for step in range(newton.MAX_STEPS):
        updated_df = _map_reduce_shards(
            shards_df, active_df, _compute_derivatives, _step_solver, step_schema
        )
        updated_df = state_store.store(updated_df, f"step-{step}")
        finished_dfs.append(updated_df.filter(~is_active))
        active_df = updated_df.filter(is_active)
        if active_df.isEmpty():
            break
    final_state_df = state_store.store(
        reduce(DataFrame.unionByName, finished_dfs, active_df), "finished"
    )
    return _map_reduce_shards(
        shards_df, final_state_df, _evaluate_fits, _build_result_rows, schema
    )
