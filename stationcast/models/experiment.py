"""Evaluate model specs on one dataset by hold-out validation, cross-validation or final test, recording every run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from stationcast.config import Periods, uses_lags
from stationcast.errors import NotEnoughDataError
from stationcast.models.groups import run_fits_concurrently
from stationcast.models.learners import Recipe, get_fit_parallelism, predict
from stationcast.models.tracking import Run, new_run_id, record_runs
from stationcast.models.validation import (
    CrossValidationResult,
    Score,
    evaluate_predictions,
    score_fold,
)
from stationcast.operators.datasets import filter_complete_features
from stationcast.operators.splits import (
    DEVELOPMENT,
    FOLD_COUNT,
    TEST,
    TRAIN,
    VALIDATION,
    Folds,
    expanding_folds,
    in_split,
    get_split_sizes,
)
from stationcast.session import materialize, materialize_columns
from stationcast.sources.table import VersionedTable


@dataclass(frozen=True)
class Trial:
    """A fitted model with its materialized hold-out predictions and score."""

    run: Run
    model: PipelineModel
    scored: DataFrame
    score: Score

    @property
    def recipe(self) -> Recipe:
        return self.run.recipe


class Experiment:
    """Runs trials on one dataset block, whose rows must be stored or materialized.

    Feature sets with lags use only rows whose lag features are present. Split sizes and folds are computed once
    and shared by all model specs that use the same rows. Specs are keyed by the run name to record them under.
    """

    def __init__(
        self,
        dataset: str,
        rows: DataFrame,
        periods: Periods,
        results_table: VersionedTable,
        fold_count: int = FOLD_COUNT,
    ):
        self.spark = rows.sparkSession
        self.dataset = dataset
        self.rows = rows
        self.periods = periods
        self.results = results_table
        self.fold_count = fold_count
        self.runs: list[Run] = []
        self._sizes: dict[bool, dict[str, int]] = {}
        self._folds: dict[bool, Folds] = {}

    def split(self, feature_set: str, split: str) -> DataFrame:
        return filter_complete_features(self.rows, feature_set).filter(
            in_split(split, self.periods)
        )

    def sizes(self, feature_set: str) -> dict[str, int]:
        has_lags = uses_lags(feature_set)
        if has_lags not in self._sizes:
            self._sizes[has_lags] = get_split_sizes(
                filter_complete_features(self.rows, feature_set), self.periods
            )
        return self._sizes[has_lags]

    def folds(self, feature_set: str) -> Folds:
        has_lags = uses_lags(feature_set)
        if has_lags not in self._folds:
            self.require_rows(feature_set, DEVELOPMENT)
            folds = expanding_folds(
                self.split(feature_set, DEVELOPMENT), self.fold_count
            )
            # Every fit scans these rows several times, but needs only its own folds and features.
            self._folds[has_lags] = replace(folds, rows=materialize_columns(folds.rows))
        return self._folds[has_lags]

    def require_rows(self, feature_set: str, *splits: str) -> None:
        """Fail fast, before fitting, if the dataset or any of `splits` is empty."""
        sizes = self.sizes(feature_set)
        if not any(sizes.values()):
            raise NotEnoughDataError(
                f"The dataset {self.periods.dataset_version} has no rows."
            )
        for split in splits:
            if not sizes[split]:
                raise NotEnoughDataError(
                    f"The {split} split of {self.periods.dataset_version} has no rows."
                )

    def validate(self, specs: Mapping[str, Recipe]) -> dict[str, Trial]:
        """Fit each model spec on the train split and evaluate it on the validation split."""
        for spec in specs.values():
            if spec.learner.needs_rows:
                self.require_rows(spec.feature_set, TRAIN)
        fits = {
            name: partial(self._hold_out, name, spec, TRAIN, VALIDATION)
            for name, spec in specs.items()
        }
        trials = run_fits_concurrently(self.spark, fits, self._fits_at_once(specs))
        self._record([trial.run for trial in trials.values()])
        return trials

    def test(self, name: str, spec: Recipe, run_id: str | None = None) -> Trial:
        """Fit a model spec on all development rows and evaluate it on the test split."""
        self.require_rows(spec.feature_set, DEVELOPMENT, TEST)
        trial = self._hold_out(name, spec, DEVELOPMENT, TEST, run_id)
        self._record([trial.run])
        return trial

    def cross_validate(
        self, specs: Mapping[str, Recipe]
    ) -> dict[str, CrossValidationResult]:
        """Evaluate each model spec on expanding-window folds of the development rows. Fitted models are discarded."""
        folds = {name: self.folds(spec.feature_set) for name, spec in specs.items()}
        fits = {
            (name, fold): partial(score_fold, spec, folds[name], fold)
            for name, spec in specs.items()
            for fold in folds[name].numbers
        }
        scores = run_fits_concurrently(self.spark, fits, self._fits_at_once(specs))
        results = {
            name: CrossValidationResult(
                spec,
                folds[name].row_count,
                {k: scores[name, k] for k in folds[name].numbers},
            )
            for name, spec in specs.items()
        }
        run_params = self._setting("expanding_folds") | {"fold_count": self.fold_count}
        self._record(
            [
                Run(
                    name,
                    result.recipe,
                    run_params,
                    self._size_metrics(result.recipe) | result.metrics(),
                )
                for name, result in results.items()
            ]
        )
        return results

    def _hold_out(
        self,
        name: str,
        spec: Recipe,
        train_split: str,
        eval_split: str,
        run_id: str | None = None,
    ) -> Trial:
        train_row_count = self.sizes(spec.feature_set)[train_split]
        model = spec.fit(self.split(spec.feature_set, train_split), train_row_count)
        predictions_df = materialize(
            predict(model, spec.arranged(self.split(spec.feature_set, eval_split)))
        )
        score = evaluate_predictions(predictions_df, train_row_count)
        metrics = self._size_metrics(spec)
        if eval_split == TEST:
            metrics |= {"test_rows": score.validation_rows} | score.metrics("test")
        else:
            metrics |= score.metrics("val")
        run = Run(
            name,
            spec,
            self._setting(f"{eval_split}_split"),
            metrics,
            run_id or new_run_id(),
        )
        return Trial(run, model, predictions_df, score)

    def _fits_at_once(self, specs: Mapping[str, Recipe]) -> int:
        return get_fit_parallelism(
            self.spark,
            max(self.sizes(spec.feature_set)[DEVELOPMENT] for spec in specs.values()),
        )

    def _setting(self, measured_on: str) -> dict[str, object]:
        period_bounds = {
            name: timestamp.isoformat()
            for name, timestamp in asdict(self.periods).items()
        }
        dataset_params = {
            "dataset": self.dataset,
            "dataset_version": self.periods.dataset_version,
        }
        return dataset_params | period_bounds | {"measured_on": measured_on}

    def _size_metrics(self, spec: Recipe) -> dict[str, float | None]:
        sizes = self.sizes(spec.feature_set)
        return {
            "train_rows": sizes[TRAIN],
            "val_rows": sizes[VALIDATION],
            "dev_rows": sizes[DEVELOPMENT],
        }

    def _record(self, runs: list[Run]) -> None:
        record_runs(self.results, runs)
        self.runs += runs
