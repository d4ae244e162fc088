"""Plans for comparing baseline, GLM and boosted tree models on shared cross-validation folds.

Rows, folds and tuning results are reused by many downstream steps and are materialized on first
access. Final fits stay lazy; callers that read them more than once should use ``compute_once``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.models import audit, baseline, comparison, model_input
from roomtide.models.folds import (
    FOLD_KEYS,
    FOLD_SIZE_COLUMNS,
    HOTEL_KEYS,
    build_calendars,
    restrict_folds,
    split,
    with_train_test_split,
)
from roomtide.models.glm import clustered, design, inference, ridge
from roomtide.models.metrics import score
from roomtide.models.tasks import TrainingExamples, aggregate_duplicates
from roomtide.models.trees import apply, curves, features, importance, train
from roomtide.operators.joins import shuffle_join
from roomtide.plans.base import Plan
from roomtide.session import materialize, run_concurrently
from roomtide.settings import ModelSettings
from roomtide.sources.model_lines import read_model_table


class FoldPlan(Plan):
    """Plan for the parsed model input, its outer folds and the baseline model."""

    def __init__(self, lines: DataFrame, settings: ModelSettings = ModelSettings()):
        self.settings = settings
        self.lines = lines
        self.parsed = model_input.parse_lines(lines, settings)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: ModelSettings = ModelSettings()
    ) -> FoldPlan:
        """Create a plan from the ``model_input`` table in a folder."""
        return cls(read_model_table(spark, folder), settings)

    @cached_property
    def rows(self) -> DataFrame:
        """Parsed rows with standard target column names, a unit weight and a hash of the line ID."""
        target_renames = {
            self.settings.primary_target: "target",
            self.settings.secondary_target: "secondary",
        }
        rows = self.parsed.withColumnsRenamed(target_renames)
        rows = rows.selectExpr("*", "1L AS weight", "xxhash64(line_id) AS ticket")
        return model_input.require_rows(materialize(rows))

    @cached_property
    def all_folds(self) -> DataFrame:
        """Folds for each hotel and seed, including unusable folds."""
        seeds = F.explode(F.lit(list(self.settings.seeds)))
        seeded_calendars = build_calendars(self.rows, HOTEL_KEYS).withColumn(
            "seed", seeds
        )
        return split(seeded_calendars, self.settings.outer, F.col("seed"))

    @cached_property
    def folds(self) -> DataFrame:
        """Folds that meet the minimum size requirements."""
        return materialize(self.all_folds.drop("nights", "test_nights")).filter(
            "usable"
        )

    @cached_property
    def whole_history(self) -> DataFrame:
        """One fold per hotel that trains on all stay dates, with no holdout set."""
        hotels = build_calendars(self.rows, HOTEL_KEYS).selectExpr(
            "*", f"{self.settings.seeds[0]} AS seed", "0 AS fold"
        )
        train_only_folds = with_train_test_split(
            hotels, self.settings.outer, held_out="false"
        )
        return materialize(train_only_folds.drop("nights", "test_nights"))

    @cached_property
    def baseline_holdout(self) -> DataFrame:
        """Baseline holdout metrics per fold."""
        return baseline.holdout(self.rows, self.folds)

    @cached_property
    def secondary_diagnostics(self) -> DataFrame:
        """Balance of both targets per fold, with baseline metrics for the secondary target."""
        balance = materialize(
            baseline.summarize_target_balance(
                self.rows, self.folds, self.settings.outer
            )
        )
        return baseline.secondary_diagnostics(self.rows, balance)


class GlmPlan(Plan):
    """Plan for fitting the given GLM families on the outer folds or on each hotel's full history."""

    def __init__(
        self,
        fold_plan: FoldPlan,
        families: Sequence[str] = ridge.FAMILIES,
        whole_history: bool = False,
    ):
        self.rows = fold_plan.rows
        self.outer_folds = fold_plan.whole_history if whole_history else fold_plan.folds
        self.families = families
        self.outer = (
            fold_plan.settings.outer.untested()
            if whole_history
            else fold_plan.settings.outer
        )
        self.inner = fold_plan.settings.inner
        self.settings = fold_plan.settings.glm

    @cached_property
    def competitor_choice(self) -> DataFrame:
        """Candidate competitors for each fold."""
        return design.competitor_choice(self.rows, self.outer_folds, self.settings)

    @cached_property
    def fold_terms(self) -> DataFrame:
        """Outer folds with their regression terms."""
        return materialize(design.with_terms(self.outer_folds, self.competitor_choice))

    @cached_property
    def examples(self) -> TrainingExamples:
        """Complete-case training examples for each design matrix."""
        complete_cases = design.get_complete_cases(self.rows, self.fold_terms)
        return TrainingExamples(
            complete_cases,
            design.DESIGN_KEYS,
            F.count("*") / self.settings.max_task_rows,
        )

    @cached_property
    def folds(self) -> DataFrame:
        """Folds that have enough complete cases."""
        calendars = build_calendars(self.examples.rows, design.DESIGN_KEYS)
        return materialize(
            restrict_folds(self.fold_terms, calendars, design.DESIGN_KEYS, self.outer)
        )

    @cached_property
    def family_folds(self) -> DataFrame:
        """One row per usable fold and GLM family."""
        return ridge.expand_by_family(self.folds, self.families)

    @cached_property
    def penalty_search(self) -> DataFrame:
        """Inner cross-validation errors for each candidate ridge penalty."""
        return ridge.penalty_search(
            self.examples, self.family_folds, self.inner, self.settings
        )

    @cached_property
    def penalties(self) -> DataFrame:
        """The selected ridge penalty per fold and family."""
        best_penalties = self.penalty_search.filter("selected")
        return materialize(
            best_penalties.selectExpr(*ridge.FIT_KEYS, "alpha AS alpha_selected")
        )

    @cached_property
    def tuned_attempts(self) -> DataFrame:
        """All ridge fit attempts at the selected penalties, with their outcomes."""
        return ridge.tuned_attempts(
            self.examples,
            shuffle_join(self.family_folds, self.penalties, ridge.FIT_KEYS),
        )

    @cached_property
    def tuned(self) -> DataFrame:
        """Successful ridge fits at the selected penalties."""
        return self.tuned_attempts.filter("outcome = 'ok'").drop("outcome")

    @cached_property
    def holdout(self) -> DataFrame:
        """Holdout metrics for the tuned ridge fits."""
        return ridge.holdout(self.examples, self.tuned, self.settings)

    @cached_property
    def matched_baseline(self) -> DataFrame:
        """Baseline holdout metrics on the same complete cases that the GLMs use."""
        return baseline.holdout(self.examples.rows, self.folds, design.DESIGN_KEYS)

    @cached_property
    def unpenalised_attempts(self) -> DataFrame:
        """All maximum-likelihood fit attempts, with their outcomes."""
        return inference.fit_maximum_likelihood(self.examples, self.family_folds)

    @cached_property
    def unpenalised(self) -> DataFrame:
        """Successful maximum-likelihood fits."""
        return self.unpenalised_attempts.filter("outcome = 'ok'").drop("outcome")

    @cached_property
    def coefficients(self) -> DataFrame:
        """Maximum-likelihood coefficients per fold."""
        return inference.coefficients(self.unpenalised)

    @cached_property
    def clustered_coefficients(self) -> DataFrame:
        """Maximum-likelihood coefficients with standard errors clustered by stay date."""
        return clustered.clustered_coefficients(
            self.examples.rows, self.unpenalised, self.settings
        )

    @cached_property
    def coefficient_summary(self) -> DataFrame:
        """Maximum-likelihood coefficients summarized across folds."""
        return inference.summarize_coefficients(self.coefficients)

    @cached_property
    def diagnostics(self) -> DataFrame:
        """Goodness-of-fit diagnostics for the maximum-likelihood fits."""
        return inference.diagnostics(
            self.examples.rows, self.unpenalised, self.penalties, self.settings
        )


class TreePlan(Plan):
    """Plan for training and evaluating the boosted tree models.

    Features and missing-price flags are selected once per dataset, using all of its rows. Each
    fold's model is then trained only on that fold's training rows.
    """

    def __init__(self, fold_plan: FoldPlan):
        self.data = fold_plan
        self.settings = fold_plan.settings
        self.params = fold_plan.settings.trees
        self.candidates = features.with_candidate_features(fold_plan.rows)

    @cached_property
    def screen(self) -> DataFrame:
        """Features selected for each dataset."""
        return features.screen(self.candidates, self.settings.outer.min_rows)

    @cached_property
    def datasets(self) -> DataFrame:
        """Layout of the selected features, with one row per dataset."""
        return materialize(features.build_feature_layouts(self.screen))

    @cached_property
    def rows(self) -> DataFrame:
        """Each dataset's rows with their feature vectors."""
        return materialize(
            features.assemble_feature_vectors(self.candidates, self.datasets)
        )

    @cached_property
    def examples(self) -> TrainingExamples:
        """Training examples for each dataset, with duplicate rows aggregated."""
        aggregated = aggregate_duplicates(self.rows, features.DATASET_KEYS, ["x"])
        return TrainingExamples(
            aggregated,
            features.DATASET_KEYS,
            F.sum(F.size("x")) / self.params.max_task_cells,
        )

    @cached_property
    def dataset_nights(self) -> DataFrame:
        """The stay-date calendar for each dataset."""
        return build_calendars(self.examples.rows, features.DATASET_KEYS)

    @cached_property
    def flag_trial(self) -> DataFrame:
        """Datasets with the cross-validated decision on whether to use missing-price flags."""
        candidate_datasets = self.datasets.filter(
            "plain_features > 0 AND flag_features > 0"
        )
        seeded_datasets = candidate_datasets.withColumn(
            "seed", F.lit(self.settings.seeds[0])
        )
        calendars = shuffle_join(
            self.dataset_nights, seeded_datasets, features.DATASET_KEYS
        )
        inner_folds = split(calendars, self.settings.inner, F.col("seed")).filter(
            "usable"
        )
        flag_variants = inner_folds.withColumn(
            "with_flags", F.explode(F.lit([False, True]))
        )
        models = materialize(train.build_model_specs(flag_variants))
        forests = train.train_forests(self.examples, models, self.params)
        predictions = apply.score_held_out(self.rows, models, forests, self.params)
        return materialize(apply.flag_trial(self.datasets, predictions))

    @cached_property
    def models(self) -> DataFrame:
        """One model spec per outer fold and dataset that has enough features and rows."""
        eligible_datasets = self.flag_trial.filter(
            F.col("plain_features") >= self.params.min_features
        )
        datasets = shuffle_join(
            self.dataset_nights, eligible_datasets, features.DATASET_KEYS
        )
        usable_folds = restrict_folds(
            self.data.folds, datasets, HOTEL_KEYS, self.settings.outer
        )
        return materialize(
            train.build_model_specs(
                usable_folds.withColumnRenamed("flags_used", "with_flags")
            )
        )

    @cached_property
    def forests(self) -> DataFrame:
        """The trained tree ensembles."""
        return train.train_forests(self.examples, self.models, self.params)

    @cached_property
    def overflowing(self) -> DataFrame:
        """Folds and datasets whose training fails with overflow. Only at-risk hotels are trained for this check."""
        overflow_risk = self.data.rows.groupBy(HOTEL_KEYS).agg(
            train.may_overflow(self.params).alias("at_risk")
        )
        at_risk_hotels = materialize(overflow_risk.filter("at_risk"))
        keys = [*FOLD_KEYS, "dataset_used"]
        if at_risk_hotels.isEmpty():
            return at_risk_hotels.selectExpr(
                "hotel_id", "0 AS seed", "0 AS fold", "'' AS dataset_used"
            )
        at_risk_plan = TreePlan(
            FoldPlan(
                shuffle_join(self.data.lines, at_risk_hotels, HOTEL_KEYS, "semi"),
                self.settings,
            )
        )
        return at_risk_plan.models.select(keys).subtract(
            at_risk_plan.forests.select(keys)
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """Holdout predictions from the trained models."""
        return apply.score_held_out(self.rows, self.models, self.forests, self.params)

    @cached_property
    def holdout(self) -> DataFrame:
        """Holdout metrics per fold and dataset."""
        return score(self.predictions, [*FOLD_KEYS, "dataset_used", *FOLD_SIZE_COLUMNS])

    @cached_property
    def gain_summary(self) -> DataFrame:
        """Feature importance by split gain."""
        return importance.gain_summary(
            importance.compute_gain_importance(self.models, self.forests)
        )

    @cached_property
    def row_contributions(self) -> DataFrame:
        """Shapley values per holdout row and feature."""
        explained = apply.score_held_out(
            self.rows, self.models, self.forests, self.params, explain=True
        )
        return importance.row_contributions(explained)

    @cached_property
    def fold_contributions(self) -> DataFrame:
        """Mean absolute Shapley values per model."""
        return importance.fold_contributions(self.row_contributions)

    @cached_property
    def contribution_summary(self) -> DataFrame:
        """Mean absolute Shapley values across folds."""
        return importance.contribution_summary(self.fold_contributions)

    def explain_once(self) -> None:
        """Compute predictions, Shapley values and gains in one pass, since the ensembles are not persisted.

        Split gains are attached to a test row, so models with no test rows are retrained to get their gains.
        """
        gain_columns = ["feature", "gain"]
        options = {"explain": True, "carry": gain_columns}
        scored = materialize(
            apply.score_held_out(
                self.rows, self.models, self.forests, self.params, **options
            )
        )
        split_gains = scored.filter("gain IS NOT NULL").select(
            *train.MODEL_KEYS, *gain_columns
        )
        missing_models = materialize(
            shuffle_join(
                self.models,
                split_gains.select(train.MODEL_KEYS),
                train.MODEL_KEYS,
                "anti",
            )
        )
        if not missing_models.isEmpty():
            split_gains = split_gains.union(
                train.train_forests(self.examples, missing_models, self.params).select(
                    split_gains.columns
                )
            )
        self.gain_summary = importance.gain_summary(
            importance.compute_gain_importance(self.models, split_gains)
        )
        self.row_contributions = importance.row_contributions(
            scored.drop(*gain_columns)
        )
        self.predictions = scored.drop(
            *gain_columns, "base_value", "features", "contributions"
        )

    def learning_curve(self, every: int = 25) -> DataFrame:
        """Compute holdout errors at intervals of ``every`` trees."""
        tree_counts = curves.learning_curve_points(self.params.trees, every)
        scenarios = curves.build_tree_count_scenarios(tree_counts)
        scored = apply.score_held_out(
            self.rows, self.models, self.forests, self.params, variants=scenarios
        )
        return curves.learning_curve(scored, tree_counts)

    def price_response(
        self, percents: Sequence[int] = curves.PRICE_CHANGE_PERCENTS
    ) -> DataFrame:
        """Predict pickup and revenue for holdout rows under the given percentage changes in own price."""
        percents = curves.price_curve_points(percents)
        rows = curves.select_rows_with_own_price(self.rows, self.datasets)
        options = {
            "variants": curves.build_price_scenarios(percents),
            "keep": ["own_price"],
        }
        scored = apply.score_held_out(
            rows, self.models, self.forests, self.params, **options
        )
        return curves.price_response(scored, percents)

    def both_curves(
        self, every: int = 25, percents: Sequence[int] = curves.PRICE_CHANGE_PERCENTS
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the learning curve and price response in one pass, since the ensembles are not persisted."""
        tree_counts = curves.learning_curve_points(self.params.trees, every)
        percents = curves.price_curve_points(percents)
        rows = curves.add_own_price(self.rows, self.datasets)
        scenarios = curves.build_tree_count_scenarios(
            tree_counts
        ) + curves.build_price_scenarios(percents)
        options = {"variants": scenarios, "keep": ["own_price"]}
        scored = materialize(
            apply.score_held_out(
                rows, self.models, self.forests, self.params, **options
            )
        )
        by_tree_count = scored.withColumn(
            "variants", F.slice("variants", 1, len(tree_counts))
        )
        by_price = scored.withColumn(
            "variants", F.slice("variants", len(tree_counts) + 1, len(percents))
        )
        response = curves.price_response(
            by_price.filter("own_price IS NOT NULL"), percents
        )
        return curves.learning_curve(by_tree_count, tree_counts), response


class ComparisonPlan(Plan):
    """Plan for comparing all models. ``trees`` is None when tree models are disabled in the settings."""

    def __init__(self, fold_plan: FoldPlan):
        self.data = fold_plan
        self.glm = GlmPlan(fold_plan)
        self.trees = TreePlan(fold_plan) if fold_plan.settings.with_trees else None

    @cached_property
    def holdout(self) -> DataFrame:
        """Holdout metrics per model, hotel and fold. Model types are evaluated concurrently."""

        def materialize_with_labels(df: DataFrame, **labels: str) -> DataFrame:
            return materialize(
                df.withColumns({name: F.lit(value) for name, value in labels.items()})
            )

        tasks = [
            lambda: materialize_with_labels(
                self.glm.holdout, dataset_used=comparison.COMPLETE_CASE
            ),
            lambda: materialize_with_labels(
                self.data.baseline_holdout,
                model=comparison.BASELINE,
                dataset_used=features.FULL_INPUT,
            ),
        ]
        if self.trees:
            tasks.append(
                lambda: materialize_with_labels(
                    self.trees.holdout, model=comparison.BOOSTED
                )
            )
        scores = run_concurrently(self.data.rows.sparkSession, tasks)
        return comparison.stack_scores(
            scores, model_input.get_own_price_types(self.data.rows)
        )

    @cached_property
    def by_split(self) -> DataFrame:
        """Portfolio metrics per split."""
        return comparison.portfolio_by_split(self.holdout)

    @cached_property
    def portfolio(self) -> DataFrame:
        """Portfolio metrics aggregated across splits."""
        return comparison.portfolio(self.by_split)

    @cached_property
    def configuration(self) -> DataFrame:
        """The model configuration used for each fold."""
        penalties, flag_selection = run_concurrently(
            self.data.rows.sparkSession,
            [lambda: self.glm.penalties, lambda: self.trees and self.trees.flag_trial],
        )
        glm_config = comparison.glm_configuration(
            self.glm.fold_terms, self.glm.folds, penalties
        )
        return (
            comparison.with_tree_configuration(glm_config, flag_selection)
            if self.trees
            else glm_config
        )

    @cached_property
    def fit_audit(self) -> DataFrame:
        """All possible fits for the input hotels, each with its first failed requirement or its fit outcome."""
        fold_plan = self.data
        settings = self.data.settings
        fits = audit.possible_fits(
            model_input.hotels_in_scope(fold_plan.lines, settings), settings
        )
        if fold_plan.parsed.isEmpty():
            return fits.withColumn("outcome", F.lit("no_valid_rows"))
        tree_plan = self.trees or TreePlan(fold_plan)
        usable_tree_folds = restrict_folds(
            fold_plan.folds,
            build_calendars(tree_plan.candidates, features.DATASET_KEYS),
            HOTEL_KEYS,
            settings.outer,
        )
        eligible_datasets = tree_plan.datasets.filter(
            F.col("plain_features") >= settings.trees.min_features
        )
        model_expr = f"model || '{audit.UNPENALISED}' AS model"
        attempts = self.glm.unpenalised_attempts.selectExpr(
            *FOLD_KEYS, model_expr, "outcome AS verdict"
        )
        attempts = attempts.union(
            self.glm.tuned_attempts.select(*ridge.FIT_KEYS, "outcome")
        )
        is_boosted = f"model = '{comparison.BOOSTED}'"
        is_glm = f"dataset_used = '{comparison.COMPLETE_CASE}'"
        for requirement in [
            (fold_plan.rows.select(HOTEL_KEYS), "no_valid_rows"),
            (fold_plan.all_folds.select(HOTEL_KEYS), "few_dates"),
            (fold_plan.folds.select(FOLD_KEYS), "small_fold"),
            (self.glm.folds.select(FOLD_KEYS), "few_complete_rows", is_glm),
            (attempts, "ok", is_glm),
            (
                usable_tree_folds.select(*FOLD_KEYS, "dataset_used"),
                "small_dataset",
                is_boosted,
            ),
            (
                eligible_datasets.select(features.DATASET_KEYS),
                "few_features",
                is_boosted,
            ),
            (
                tree_plan.overflowing.withColumn("verdict", F.lit("overflow")),
                "ok",
                is_boosted,
            ),
        ]:
            fits = audit.require(fits, *requirement)
        return fits
