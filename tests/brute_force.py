"""Reference implementations of the baseline and regressions, run per fold on lists of parsed rows.

No code is shared with the library: the shuffle is implemented from raw random bits, and models are
fitted by iteratively reweighted least squares (IRLS) on unaggregated rows.
"""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np

ROOMS = "target_gross_rooms_pickup"
BOOKINGS = "target_gross_bookings"
PENALTIES = [0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, key)), members) for key, members in groups.items()]


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def shuffled(items, seed):
    state = [seed]
    for index in range(1, 624):
        state.append((1812433253 * (state[-1] ^ state[-1] >> 30) + index) % 2**32)
    rng = random.Random()
    rng.setstate((3, (*state, 624), None))
    items = list(items)
    for i in range(len(items) - 1, 0, -1):
        while (j := rng.getrandbits(32) % 2 ** i.bit_length()) > i:
            pass
        items[i], items[j] = items[j], items[i]
    return items


def train_test_splits(rows, seed, num_folds):
    """Yield the fold number, training rows and test rows for each fold, grouped by stay date."""
    stay_dates = shuffled(sorted({row["stay_date"] for row in rows}), seed)
    fold_size, remainder = divmod(len(stay_dates), num_folds)
    for fold in range(1, num_folds + 1) if fold_size else ():
        test_dates = {stay_dates.pop(0) for _ in range(fold_size + (fold <= remainder))}
        test = [row for row in rows if row["stay_date"] in test_dates]
        yield fold, [row for row in rows if row["stay_date"] not in test_dates], test


def compute_error_metrics(actual, predicted):
    pairs = [(y, max(p, 1e-9)) for y, p in zip(actual, predicted)]
    return {
        "mae": mean(abs(y - p) for y, p in pairs),
        "rmse": math.sqrt(mean((y - p) ** 2 for y, p in pairs)),
        "poisson_deviance": mean(
            2 * ((y and y * math.log(y / p)) - y + p) for y, p in pairs
        ),
        "wape": (
            sum(abs(y - p) for y, p in pairs) / sum(actual) if sum(actual) else None
        ),
        "bias": mean(p - y for y, p in pairs),
    }


def predict_lead_time_means(train, test, target=ROOMS):
    """Return a prediction per test row, with a flag for whether it fell back to the overall mean."""
    lead_time_means = {
        key["dba"]: mean(row[target] for row in rows)
        for key, rows in group_rows(train, "dba")
    }
    lead_time_means.pop(None, None)
    overall_mean = mean(row[target] for row in train)
    return [
        (
            lead_time_means.get(row["dba"], overall_mean),
            row["dba"] not in lead_time_means,
        )
        for row in test
    ]


def compute_baseline_metrics(train, test, target=ROOMS):
    return compute_error_metrics(
        [row[target] for row in test],
        [p for p, _ in predict_lead_time_means(train, test, target)],
    )


def rank_tokens_by_coverage(rows, train):
    counts = Counter(
        {entry["token"]: 0 for row in rows for entry in row["comp_prices"]}
    )
    counts.update(entry["token"] for row in train for entry in row["comp_prices"])
    ranked = sorted((-count / len(train), token) for token, count in counts.items())
    num_eligible = sum(-neg_coverage >= 0.55 for neg_coverage, _ in ranked)
    max_selected = min(num_eligible, 5) if num_eligible >= 3 else 5
    return [
        {
            "token": token,
            "coverage": abs(neg_coverage),
            "coverage_rank": rank,
            "chosen": rank <= max_selected,
        }
        for rank, (neg_coverage, token) in enumerate(ranked, start=1)
    ]


def add_regression_terms(rows, tokens):
    """Drop rows with missing predictors and add a dict of regression terms to each remaining row."""
    complete_rows = []
    for row in rows:
        prices = {entry["token"]: entry["price"] for entry in row["comp_prices"]}
        if (
            row["dba"] is None
            or row["own_price_selected"] is None
            or set(tokens) - set(prices)
        ):
            continue
        stay_date = row["stay_date"]
        terms = {
            "const": 1.0,
            "log_own_price_selected": math.log(row["own_price_selected"]),
        }
        terms |= {
            f"dba_{lead_time}": float(row["dba"] == lead_time)
            for lead_time in range(1, 8)
        }
        phases = {
            "woy": stay_date.isocalendar().week / 53,
            "month": stay_date.month / 12,
            "dow": stay_date.weekday() / 7,
        }
        for name, phase in phases.items():
            terms |= {
                f"sin_{name}": math.sin(math.tau * phase),
                f"cos_{name}": math.cos(math.tau * phase),
            }
        terms |= {
            f"log_comp_price_raw__{token}": math.log(prices[token]) for token in tokens
        }
        complete_rows.append(row | {"terms": terms})
    return complete_rows


def to_design_arrays(rows):
    return np.array([list(row["terms"].values()) for row in rows]), np.array(
        [row[ROOMS] for row in rows]
    )


def estimate_dispersion(y):
    y_mean = statistics.fmean(y)
    return (
        min(max((statistics.variance(y) - y_mean) / max(y_mean**2, 1e-9), 1e-6), 10)
        if y_mean
        else 1.0
    )


def fit_irls(x, y, dispersion, alpha):
    """Fit coefficients by IRLS. Return None if an unpenalised fit is rank-deficient or diverges."""
    if not alpha and np.linalg.matrix_rank(x, tol=1e-7) < x.shape[1]:
        return None
    eta = np.log((y + y.mean()) / 2 + 0.01)
    beta = np.zeros(x.shape[1])
    ridge = math.sqrt(alpha * len(y)) * np.eye(len(beta))
    for _ in range(2000):
        mu = np.exp(eta)
        sqrt_weights = np.sqrt(mu / (1 + dispersion * mu))
        working_response = np.concatenate(
            [sqrt_weights * (eta + (y - mu) / mu), np.zeros(len(beta))]
        )
        prev_beta = beta
        beta = np.linalg.lstsq(
            np.vstack([x * sqrt_weights[:, None], ridge]), working_response
        )[0]
        eta = eta + 0.8 * (x @ beta - eta)
        if not alpha and eta.min() < -28:
            return None
        if abs(beta - prev_beta).max() < 1e-9:
            return beta
    raise AssertionError("the brute-force fit did not settle")


def log_likelihood(actual, means, dispersion):
    total = 0.0
    for y, mu in zip(actual, means):
        total += (y and y * math.log(mu)) - math.lgamma(y + 1)
        if dispersion:
            total += (
                math.lgamma(y + 1 / dispersion)
                - math.lgamma(1 / dispersion)
                + y * math.log(dispersion)
            )
            total -= (y + 1 / dispersion) * math.log1p(dispersion * mu)
        else:
            total -= mu
    return total


def compute_inference(rows, dispersion):
    """Return unpenalised estimates and Wald inference by term, or an empty dict if there is no unique finite MLE."""
    x, y = to_design_arrays(rows)
    if (beta := fit_irls(x, y, dispersion, 0)) is None:
        return {}
    mu = np.exp(x @ beta)
    variances = np.linalg.inv(
        x.T @ (x * (mu / (1 + dispersion * mu))[:, None])
    ).diagonal()
    return {
        term: {
            "beta": coef,
            "std_error": std_error,
            "pvalue": 2 * statistics.NormalDist().cdf(-abs(coef / std_error)),
            "ci_low": coef - 1.959964 * std_error,
            "ci_high": coef + 1.959964 * std_error,
        }
        for term, coef, std_error in zip(
            rows[0]["terms"], beta.tolist(), np.sqrt(variances).tolist()
        )
    }


def _add_baseline(tables, key, train, test):
    row_counts = {"train_rows": len(train), "test_rows": len(test)}
    tables["baseline_predictions"] += [
        key
        | {
            "line_id": row["line_id"],
            "actual": row[ROOMS],
            "prediction": p,
            "used_fallback": used_fallback,
        }
        for row, (p, used_fallback) in zip(test, predict_lead_time_means(train, test))
    ]
    tables["baseline_holdout_metrics"].append(
        key | row_counts | compute_baseline_metrics(train, test)
    )
    means = row_counts | {
        f"{split}_{name}_mean": mean(row[target] for row in rows)
        for split, rows in {"train": train, "test": test}.items()
        for name, target in {"primary": ROOMS, "secondary": BOOKINGS}.items()
    }
    metric_names = ["mae", "wape", "bias", "poisson_deviance"]
    base_row = key | dict.fromkeys(
        [*means, *(f"secondary_{name}" for name in metric_names)]
    )
    tables["secondary_target_diagnostics"].append(
        base_row | means | {"row_kind": "means"}
    )
    train, test = (
        [row for row in rows if row[BOOKINGS] is not None] for rows in (train, test)
    )
    if len(train) >= 140 and len(test) >= 28:
        metrics = compute_baseline_metrics(train, test, BOOKINGS)
        tables["secondary_target_diagnostics"].append(
            base_row
            | {"row_kind": "metrics"}
            | {f"secondary_{name}": metrics[name] for name in metric_names}
        )
