"""Training and evaluation jobs for the served model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import Periods
from stationcast.jobs.datasets import build_training
from stationcast.models.experiment import Experiment, Trial
from stationcast.models.learners import SERVED_MODEL_SPEC, Recipe
from stationcast.models.registry import Registry, validate_run_id
from stationcast.models.validation import (
    CV_MEANS_SCHEMA,
    SCORE_SCHEMA,
    CrossValidationResult,
)
from stationcast.operators.splits import FOLD_COUNT
from stationcast.sources.schemas import create_small_df
from stationcast.sources.store import Store


def get_registry(store: Store) -> Registry:
    return Registry(store.spark, store.models_folder)


def build_training_experiment(
    store: Store, periods: Periods, lag_mode: str = "rows", fold_count: int = FOLD_COUNT
) -> Experiment:
    """Build the training dataset from the stored tables and return an experiment that logs to the runs table."""
    return Experiment(
        f"lags_by_{lag_mode}",
        build_training(store, periods, lag_mode),
        periods,
        store.runs,
        fold_count,
    )


def cross_validate(
    store: Store,
    periods: Periods,
    model_specs: Sequence[Recipe] = (SERVED_MODEL_SPEC,),
    fold_count: int = FOLD_COUNT,
    lag_mode: str = "rows",
) -> DataFrame:
    """Cross-validate model specs on the same expanding-window folds, log the runs and return per-fold metrics.

    The test split is never used, and no candidate or promoted model is modified.
    """
    specs_by_run_name = {
        f"cv_{index}_{spec.learner.name}": spec
        for index, spec in enumerate(model_specs, start=1)
    }
    results = build_training_experiment(
        store, periods, lag_mode, fold_count
    ).cross_validate(specs_by_run_name)
    return _build_fold_metrics(store.spark, results.values())


def evaluate(
    store: Store,
    periods: Periods,
    model_spec: Recipe = SERVED_MODEL_SPEC,
    run_id: str | None = None,
    lag_mode: str = "rows",
) -> Trial:
    """Fit on all development rows, evaluate on the test period, log the run and save the model as a candidate.

    The served model does not change until that candidate is promoted.
    """
    run_id = run_id and validate_run_id(run_id)
    trial = build_training_experiment(store, periods, lag_mode).test(
        f"final_test_{model_spec.learner.name}", model_spec, run_id
    )
    get_registry(store).save_candidate(trial.model, trial.run.card)
    return trial


def _build_fold_metrics(
    spark: SparkSession, results: Iterable[CrossValidationResult]
) -> DataFrame:
    rows = (
        {"model_name": result.recipe.learner.name, "fold": fold}
        | asdict(score)
        | result.means()
        for result in results
        for fold, score in result.scores.items()
    )
    return create_small_df(
        spark,
        rows,
        {"model_name": "string", "fold": "int"} | SCORE_SCHEMA | CV_MEANS_SCHEMA,
    )
