from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import array_repeat, col, desc, explode, expr, lit

from stationcast.config import CORE_FEATURES, HOUR_KEY, TARGET
from stationcast.errors import NotEnoughDataError
from stationcast.models.backtests import run_walk_forward_backtest
from stationcast.models.learners import (
    BOOSTING_PRESETS,
    TREE_BINS,
    Boosting,
    Forest,
    Linear,
    Persistence,
    Recipe,
    fit_regressor,
    predict,
)
from stationcast.models.registry import ModelCard, Registry
from stationcast.models.validation import evaluate_predictions
from stationcast.sources import schemas
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def rows(spark):
    """Return labelled hourly rows for four synthetic stations, Sunday to Thursday, with morning targets six bikes higher."""
    rng = np.random.default_rng(5)
    labelled_rows = []
    for station in range(4):
        for hour in range(120):
            bikes, slots = map(int, rng.integers(0, 6, 2))
            target = bikes + 6 * (hour % 24 < 12) + int(rng.integers(0, 3))
            calendar_features = (hour % 24, hour // 24, hour < 24)
            labelled_rows.append(
                (
                    str(station),
                    at(hour),
                    bikes,
                    slots,
                    float(station),
                    0.0,
                    *calendar_features,
                    target,
                )
            )
    return create_df(spark, schemas.LABELLED, labelled_rows)


def collect_matrix(df, *columns):
    return np.array(
        [row[2:] for row in collect_sorted_rows(df, *HOUR_KEY, *columns)], dtype=float
    )


def predict_with_numpy_ols(train_df, eval_df):
    features = collect_matrix(train_df, *CORE_FEATURES)
    target = collect_matrix(train_df, TARGET)[:, 0]
    weights = np.linalg.lstsq(features - features.mean(axis=0), target - target.mean())[
        0
    ]
    return (
        collect_matrix(eval_df, *CORE_FEATURES) - features.mean(axis=0)
    ) @ weights + target.mean()


@pytest.mark.parametrize(
    "fitted_on",
    ["true", "NOT is_weekend", "day_of_week = 1 AND hour_of_day = 3 AND latitude = 0"],
)
def test_linear_matches_least_squares_and_ignores_constant_features(rows, fitted_on):
    train_df = rows.filter(fitted_on)
    predictions = collect_matrix(
        predict(Recipe(Linear()).fit(train_df), rows), "prediction"
    )[:, 0]
    assert predictions == pytest.approx(
        predict_with_numpy_ols(train_df, rows), abs=1e-9
    )


def test_linear_matches_spark_ml(rows):
    spark_ml_model = fit_regressor(
        LinearRegression(solver="normal"), rows, CORE_FEATURES
    )
    assert_same_rows(
        predict(Recipe(Linear()).fit(rows), rows), predict(spark_ml_model, rows)
    )


def test_linear_handles_collinear_features(rows):
    collinear_df = rows.withColumn(
        "empty_slots_current", 20 - col("free_bikes_current")
    )
    predictions = collect_matrix(
        predict(Recipe(Linear()).fit(collinear_df), collinear_df), "prediction"
    )[:, 0]
    assert predictions == pytest.approx(
        predict_with_numpy_ols(collinear_df, collinear_df), abs=1e-9
    )


def test_daily_refits_match_fits_from_scratch(rows):
    weekdays_df = rows.filter("day_of_week IN (1, 2, 4)")
    daily_metrics = collect_sorted_rows(
        run_walk_forward_backtest(weekdays_df, CORE_FEATURES, date(2026, 3, 1)),
        "utc_date",
        "train_rows",
        "rmse",
    )

    assert [(day.day, train_size) for day, train_size, _ in daily_metrics] == [
        (3, 96),
        (5, 192),
    ]
    for day, _, rmse in daily_metrics:
        train_df, test_df = (
            weekdays_df.filter(f"day_of_week {op} {day.day - 1}") for op in "<="
        )
        errors = collect_matrix(test_df, TARGET)[:, 0] - predict_with_numpy_ols(
            train_df, test_df
        )
        assert rmse == pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-10)


@pytest.mark.parametrize(
    "learner",
    [Forest(trees=5), Boosting(trees=5), Boosting(trees=5, subsample=0.8)],
    ids=str,
)
def test_tree_models_beat_persistence_and_are_independent_of_partitioning(
    spark, rows, learner
):
    train_df = rows.filter("day_of_week < 4")
    test_df = rows.filter("day_of_week = 4")
    predictions_df = predict(Recipe(learner).fit(train_df), test_df)
    metrics = evaluate_predictions(predictions_df, train_df.count())
    assert metrics.mae <= metrics.rmse < 0.4 * metrics.persistence_rmse

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        refitted_model = Recipe(learner).fit(
            train_df.repartition(5).sortWithinPartitions(desc(TARGET))
        )
    assert collect_sorted_rows(predict(refitted_model, test_df)) == collect_sorted_rows(
        predictions_df
    )


@pytest.mark.parametrize("min_leaf", [1, 70])
def test_boosting_on_aggregated_rows_matches_boosting_on_all_rows(rows, min_leaf):
    reference_regressor = GBTRegressor(
        maxIter=4, maxDepth=3, minInstancesPerNode=min_leaf, maxBins=TREE_BINS
    )
    model = Recipe(Boosting(trees=4, min_leaf=min_leaf)).fit(rows)
    assert_same_rows(
        predict(model, rows),
        predict(fit_regressor(reference_regressor, rows, CORE_FEATURES), rows),
    )


@pytest.mark.parametrize(
    "learner",
    [Forest(trees=2), Boosting(trees=2), Boosting(trees=2, min_leaf=5)],
    ids=str,
)
@pytest.mark.parametrize("copies", [1, 3])
def test_tree_models_fit_on_single_distinct_row(rows, learner, copies):
    train_df = rows.limit(1).withColumn("copy", explode(array_repeat(lit(0), copies)))
    [(target,)] = collect_sorted_rows(rows.limit(1), TARGET)
    assert set(
        collect_sorted_rows(predict(Recipe(learner).fit(train_df), rows), "prediction")
    ) == {(target,)}


@pytest.mark.parametrize("learner", [Linear(), Boosting(trees=2)], ids=str)
def test_fit_handles_non_finite_coordinates(rows, learner):
    non_finite_df = rows.withColumn(
        "latitude", expr("double(elt(int(latitude) + 1, 'NaN', 'inf', '-inf', '1'))")
    )
    model = Recipe(learner, "core_plus_lat_lon").fit(non_finite_df)
    assert np.isfinite(
        collect_matrix(predict(model, non_finite_df), "prediction")
    ).all()


@pytest.mark.parametrize("size", [1, 3, 24])
def test_forest_on_small_dataset_bootstraps_and_predicts_within_target_range(
    spark, rows, size, tmp_path
):
    train_df = rows.limit(size)
    registry = Registry(spark, str(tmp_path))
    registry.save_candidate(
        Recipe(Forest(trees=12, max_depth=2)).fit(train_df), ModelCard("small")
    )
    model = registry.load_candidate("small").model
    targets = collect_matrix(train_df, TARGET)
    predictions = collect_matrix(predict(model, rows), "prediction")
    assert model.stages[1].getBootstrap()
    assert 0 < targets.min() <= predictions.min() <= predictions.max() <= targets.max()


def boosting(num_trees, rate, max_depth, min_leaf, subsample):
    params = {
        "maxIter": num_trees,
        "stepSize": rate,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
    }
    return params | {"subsamplingRate": subsample, "lossType": "squared"}


@pytest.mark.parametrize(
    ("learner", "expected"),
    [
        (BOOSTING_PRESETS[1], boosting(100, 0.1, 3, 1, 1.0)),
        (BOOSTING_PRESETS[2], boosting(200, 0.05, 3, 1, 1.0)),
        (BOOSTING_PRESETS[3], boosting(300, 0.03, 3, 1, 1.0)),
        (BOOSTING_PRESETS[4], boosting(200, 0.05, 2, 5, 1.0)),
        (BOOSTING_PRESETS[5], boosting(200, 0.05, 3, 5, 0.8)),
        (
            Forest(),
            {
                "numTrees": 100,
                "maxDepth": 12,
                "minInstancesPerNode": 1,
                "bootstrap": True,
            },
        ),
        (Forest(partitions=5), {}),
        (Boosting(partitions=3), {}),
    ],
    ids=["1", "2", "3", "4", "5", "forest", "forest in 5 parts", "boosting in 3 parts"],
)
def test_hyperparameters_are_passed_to_spark_ml(rows, monkeypatch, learner, expected):
    def capture_fit_args(regressor, train_df, features):
        raise InterruptedError(regressor, train_df)

    monkeypatch.setattr("stationcast.models.learners.fit_regressor", capture_fit_args)
    with pytest.raises(InterruptedError) as exc_info:
        Recipe(learner).fit(rows)
    regressor, train_df = exc_info.value.args
    expected = expected | {
        "seed": 42,
        "featureSubsetStrategy": "all",
        "minWeightFractionPerNode": 0,
    }
    assert {name: regressor.getOrDefault(name) for name in expected} == expected
    assert train_df.rdd.getNumPartitions() == (learner.params()["partitions"] or 1)


def test_only_persistence_fits_on_empty_training_set(rows):
    assert (
        predict(Recipe(Persistence()).fit(rows.limit(0)), rows)
        .filter("prediction <> free_bikes_current")
        .isEmpty()
    )
    for learner in (Linear(), Forest(), Boosting()):
        with pytest.raises(NotEnoughDataError, match=learner.name):
            Recipe(learner).fit(rows.limit(0))


def test_model_spec_rejects_unknown_feature_set():
    with pytest.raises(ValueError, match="core_plus_capacity"):
        Recipe(Linear(), "everything")
