"""Tests for the training and model selection jobs, using small tree ensembles."""

import dataclasses
import statistics

import pytest
from pyspark.sql.functions import col, lit, when

from stationcast import Periods, Store
from stationcast.config import SERVED_FEATURE_SET, SERVED_FEATURES
from stationcast.errors import ModelNotFoundError, NotEnoughDataError
from stationcast.jobs import backtests, life_cycle, training
from stationcast.jobs.datasets import LAG_MODES
from stationcast.jobs.importing import import_tables
from stationcast.models.learners import Boosting, Persistence, Recipe, predict
from stationcast.operators import datasets
from stationcast.operators.splits import expanding_folds
from stationcast.plans import ingestion_sql
from stationcast.sources import feeds
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
)

PERIODS = Periods()
FAST_BOOSTING = Boosting(trees=2, min_leaf=5, subsample=0.8)
FAST_RECIPE = Recipe(FAST_BOOSTING, SERVED_FEATURE_SET)


@pytest.fixture
def store(spark, tmp_path, tiny_dir):
    return Store(spark, str(tmp_path / "store"), tiny_dir)


def read_run_metrics(store):
    return dict(collect_sorted_rows(store.runs.read(), "metric_name", "metric_value"))


def test_cross_validation_logs_run_and_does_not_leak_test_data(spark, store, tmp_path):
    cv_df = training.cross_validate(store, PERIODS, [FAST_RECIPE])
    folds = sorted(collect_dicts(cv_df), key=lambda fold: fold["fold"])
    metrics = read_run_metrics(store)

    fold_size = metrics["dev_rows"] // 4
    assert [(fold["train_rows"], fold["validation_rows"]) for fold in folds] == [
        (metrics["dev_rows"] - remaining * fold_size, fold_size)
        for remaining in (3, 2, 1)
    ]
    assert [metrics[f"fold_{fold_number}_rmse"] for fold_number in (1, 2, 3)] == [
        fold["rmse"] for fold in folds
    ]
    assert (
        metrics["cv_mae_mean"]
        == folds[0]["cv_mae_mean"]
        == statistics.fmean(fold["mae"] for fold in folds)
    )
    assert store.runs.read().first().params.items() >= {
        ("dataset_version", "training_2026-01-01_to_2026-03-16"),
        ("features", ",".join(SERVED_FEATURES)),
        ("validation_end", "2026-03-13T00:00:00+00:00"),
        ("subsample", "0.8"),
    }
    assert not (tmp_path / "store" / "models").exists()

    # The first test hour provides the label for the last development hour, so modify only later hours.
    modified_free_bikes = when(col("observed_at") >= lit(at(12 * 24 + 1)), 0).otherwise(
        col("free_bikes")
    )
    import_tables(
        store,
        store.stations.read(),
        store.history.read().withColumn("free_bikes", modified_free_bikes),
    )
    assert_same_rows(training.cross_validate(store, PERIODS, [FAST_RECIPE]), cv_df)
    assert store.runs.read().select("run_id").distinct().count() == 2


def test_evaluation_saves_candidate_without_promoting(store):
    trial = training.evaluate(store, PERIODS, FAST_RECIPE, run_id="march")
    registry = training.get_registry(store)
    candidate = registry.load_candidate("march")

    assert candidate.card == trial.run.card
    assert (candidate.card.model_name, candidate.card.feature_set_name) == (
        "boosted",
        SERVED_FEATURE_SET,
    )
    assert collect_sorted_rows(
        predict(candidate.model, trial.scored.drop("prediction"))
    ) == collect_sorted_rows(trial.scored)
    assert read_run_metrics(store).items() >= {
        ("test_rmse", trial.score.rmse),
        ("test_rows", trial.scored.count()),
    }
    with pytest.raises(ModelNotFoundError):
        registry.load_promoted()


@pytest.mark.parametrize(
    ("bounds", "message"),
    [
        ({"start": at(9000), "end": at(9001)}, "The dataset"),
        ({"start": PERIODS.validation_end}, "The development split"),
        ({"end": PERIODS.validation_end}, "The test split"),
    ],
)
def test_evaluation_error_identifies_empty_dataset_or_split(store, bounds, message):
    with pytest.raises(NotEnoughDataError, match=message):
        training.evaluate(store, dataclasses.replace(PERIODS, **bounds))
    assert store.runs.read().isEmpty()


def test_life_cycle_can_be_rerun_after_interruption(
    spark, store, tiny_dir, monkeypatch
):
    def answer_then_interrupt(*args):
        original_answer_requests(*args)
        raise InterruptedError

    original_answer_requests = life_cycle.answer_state_requests
    snapshots_df = feeds.SNAPSHOTS.read_in(spark, tiny_dir)
    requests_df = feeds.STATE_REQUESTS.read_in(spark, tiny_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(life_cycle, "answer_state_requests", answer_then_interrupt)
        life_cycle.run_life_cycle(
            store, snapshots_df, requests_df, PERIODS, Recipe(Persistence())
        )
    life_cycle.run_life_cycle(
        store, snapshots_df, requests_df, PERIODS, Recipe(Persistence())
    )

    assert store.history.read().count() == len(
        run_sql(tiny_dir, ingestion_sql.INGEST_SNAPSHOTS)
    )
    promoted_run_id = training.get_registry(store).promoted_card().run_id
    assert (
        collect_sorted_rows(store.state_answers.read(), "model_run_id")
        == [(promoted_run_id,)] * requests_df.count()
    )


def test_lag_mode_backtest_writes_both_datasets_in_one_pass_over_history(
    store, monkeypatch
):
    calls = []
    original_hourly_state = datasets.hourly_state
    monkeypatch.setattr(
        datasets,
        "hourly_state",
        lambda readings: calls.append(readings) or original_hourly_state(readings),
    )
    backtests.backtest_lag_modes(
        store, PERIODS, Recipe(Persistence(), SERVED_FEATURE_SET)
    )
    assert len(calls) == 1
    for mode, build_dataset in LAG_MODES.items():
        expected = build_dataset(
            store.history.read(), store.stations.read(), PERIODS.block
        ).collect()
        assert expected and sorted(
            store.training(PERIODS, mode).read().collect()
        ) == sorted(expected)
