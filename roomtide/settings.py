"""Run parameters for the panel jobs and the model comparison."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

# Each stay date is observed on the day itself and on each of the seven preceding days.
MAX_LEAD_TIME = 7
LEAD_TIMES = range(MAX_LEAD_TIME + 1)

# Default date range for a run.
PERIOD_START = date(2025, 7, 1)
PERIOD_END = date(2026, 2, 28)
REALIZED_CUTOFF = date(2026, 3, 6)

ROOMS_TARGET = "target_gross_rooms_pickup"
BOOKINGS_TARGET = "target_gross_bookings"

# Hotel list values that select all hotels, matched after trimming and upper-casing.
_ALL_HOTELS_ALIASES = ("", "*", "ALL")


def parse_hotel_list(text: str | None) -> tuple[str, ...]:
    """Parse a comma-separated hotel list into sorted, distinct IDs. An empty result means all hotels."""
    text = (text or "").strip()
    if text.upper() in _ALL_HOTELS_ALIASES:
        return ()
    return tuple(sorted(set(map(str.strip, text.split(","))) - {""}))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class IntervalSettings:
    """Scope of the interval panel.

    An empty ``hotels`` selects all active hotels. A list that matches no active hotel also selects
    all of them, or raises an error if ``strict_hotels`` is set.
    """

    hotels: tuple[str, ...] = ()
    strict_hotels: bool = False
    decision_start: date = PERIOD_START
    price_start: date = PERIOD_START


@dataclass(frozen=True)
class PanelSettings:
    """Scope and cleaning rules of the as-of panel.

    Hotel selection works as in ``IntervalSettings``. Prices are read from ``price_lookback_days``
    before ``price_start`` so that the earliest stay dates have a price. ``realized_cutoff`` only
    labels the reports and does not filter any rows.
    """

    hotels: tuple[str, ...] = ()
    strict_hotels: bool = False
    stay_start: date = PERIOD_START
    stay_end: date = PERIOD_END
    price_start: date = PERIOD_START
    realized_cutoff: date = REALIZED_CUTOFF
    price_lookback_days: int = 90
    fill_prices: bool = True
    max_missing_share: float = 0.5
    clip_percentiles: tuple[float, float] = (0.01, 0.99)

    def __post_init__(self) -> None:
        lower, upper = self.clip_percentiles
        _require(self.stay_start <= self.stay_end, "stay_start lies after stay_end")
        _require(
            0 <= self.max_missing_share <= 1, "max_missing_share must lie from 0 to 1"
        )
        _require(0 <= lower <= upper <= 1, "clip_percentiles must ascend within 0 to 1")

    @property
    def observed_from(self) -> date:
        """Start date of the price lookback window."""
        return self.price_start - timedelta(days=self.price_lookback_days)


@dataclass(frozen=True)
class SplitRule:
    """Number of cross-validation folds and the minimum train and test row counts for a usable fold."""

    folds: int
    min_train_rows: int
    min_test_rows: int

    def __post_init__(self) -> None:
        _require(self.folds >= 2, "cross-validation needs at least two folds")
        _require(self.min_train_rows >= 2, "a fold needs at least two training rows")

    @property
    def min_rows(self) -> int:
        """Minimum dataset size required for a usable fold."""
        return self.min_train_rows + self.min_test_rows

    def untested(self) -> SplitRule:
        """Return a copy with no test row minimum, for fits without a holdout set."""
        return replace(self, min_test_rows=0)


@dataclass(frozen=True)
class GlmSettings:
    """Penalty grid and competitor selection for the regression models.

    A design matrix with more than ``max_task_rows`` distinct rows is fitted across multiple tasks.
    """

    penalties: tuple[float, ...] = (0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1)
    min_competitors: int = 3
    max_competitors: int = 5
    min_coverage: float = 0.55
    max_task_rows: int = 20_000

    def __post_init__(self) -> None:
        _require(
            min(self.penalties, default=0) > 0, "penalties must be given and be above 0"
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    If a feature has at most ``max_bins`` distinct training values, each is a split candidate.
    Otherwise, values are bucketed into ``max_bins`` bins of roughly equal weight.
    A dataset with more than ``max_task_cells`` cells (distinct rows times features) is trained
    across multiple tasks.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    min_child_weight: float = 3.0
    l2_penalty: float = 1.0
    row_share: float = 0.85
    feature_share: float = 0.85
    max_delta_step: float = 0.7
    max_bins: int = 256
    min_features: int = 4
    max_task_cells: int = 8_000_000

    def __post_init__(self) -> None:
        _require(self.trees >= 1, "a model needs at least one tree")
        _require(1 <= self.max_depth <= 8, "max_depth must lie from 1 to 8")
        _require(self.max_bins >= 2, "max_bins must be at least 2")
        _require(self.min_child_weight > 0, "min_child_weight must be above 0")
        _require(self.l2_penalty > 0, "l2_penalty must be above 0")
        _require(0 < self.row_share <= 1, "row_share must be above 0 and at most 1")
        _require(
            0 < self.feature_share <= 1, "feature_share must be above 0 and at most 1"
        )


@dataclass(frozen=True)
class ModelSettings:
    """Scope and cross-validation design of the model comparison.

    ``outer`` folds score the models; ``inner`` folds tune the ridge penalty and evaluate the
    missing-price indicators. ``split_scheme`` and ``realized_cutoff`` only label the results.
    """

    hotels: tuple[str, ...] = ()
    stay_start: date = PERIOD_START
    stay_end: date = PERIOD_END
    realized_cutoff: date = REALIZED_CUTOFF
    primary_target: str = ROOMS_TARGET
    secondary_target: str = BOOKINGS_TARGET
    split_scheme: str = "grouped_random_date_cv"
    seeds: tuple[int, ...] = (42, 52, 62)
    outer: SplitRule = SplitRule(folds=5, min_train_rows=140, min_test_rows=28)
    inner: SplitRule = SplitRule(folds=3, min_train_rows=80, min_test_rows=20)
    glm: GlmSettings = GlmSettings()
    trees: TreeSettings = TreeSettings()
    with_trees: bool = True

    def __post_init__(self) -> None:
        _require(self.stay_start <= self.stay_end, "stay_start lies after stay_end")
        _require(
            self.primary_target != self.secondary_target, "the two targets must differ"
        )
        _require(
            0 < len(self.seeds) == len(set(self.seeds)),
            "seeds must be given and distinct",
        )
        _require(
            all(0 <= seed <= 20_000_000 for seed in self.seeds),
            "a seed is out of range",
        )
