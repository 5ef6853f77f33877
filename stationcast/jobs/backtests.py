"""Backtest forecasts under production conditions: served predictions, daily retraining and multi-step horizons."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from stationcast.config import CORE_FEATURES, HOUR_KEY, TARGET, Periods
from stationcast.jobs.datasets import (
    LAG_MODES,
    read_block_history,
    build_training_datasets,
)
from stationcast.models.backtests import (
    AUTOREGRESSIVE_FEATURES,
    forecast_recursively,
    run_walk_forward_backtest,
)
from stationcast.models.groups import run_fits_concurrently
from stationcast.models.learners import (
    SERVED_MODEL_SPEC,
    Linear,
    Recipe,
    fit,
    get_fit_parallelism,
    predict,
)
from stationcast.models.validation import SCORE_SCHEMA, evaluate_predictions
from stationcast.operators import datasets, requests
from stationcast.operators.hourly import value_at_hour_offset, hourly_state
from stationcast.operators.residuals import served_error_by_day
from stationcast.operators.scaling import get_covering_spans
from stationcast.operators.splits import DEVELOPMENT, TEST, TRAIN, VALIDATION, in_split
from stationcast.session import materialize
from stationcast.sources.schemas import create_small_df
from stationcast.sources.store import Store


def backtest_served_predictions(store: Store, periods: Periods) -> DataFrame:
    """Compute daily error metrics for the stored state-request predictions against the actual readings.

    Only hours after the development period are included, since the model was fitted on earlier hours.
    """
    is_out_of_sample = col(requests.RESOLVED_HOUR) >= lit(periods.validation_end)
    responses_df = store.state_answers.read().filter(
        requests.is_ok() & is_out_of_sample
    )
    history_df = store.history.read(
        get_covering_spans(responses_df, requests.RESOLVED_HOUR, [1])
    )
    return served_error_by_day(requests.with_actuals(responses_df, history_df))


def backtest_daily_refits(store: Store, periods: Periods) -> DataFrame:
    """Evaluate each day after the train period with a linear model fitted on all earlier days in `periods.block`."""
    labelled_df = datasets.labelled_rows(
        read_block_history(store, periods), store.stations.read(), periods.block
    )
    features_df = materialize(
        labelled_df.select("hour_timestamp", *CORE_FEATURES, TARGET)
    )
    return run_walk_forward_backtest(
        features_df, CORE_FEATURES, periods.train_end.date()
    )


def backtest_horizons(store: Store, periods: Periods, horizons: int = 3) -> DataFrame:
    """Forecast up to `horizons` hours ahead from every test hour, and return the predictions with the actuals.

    A linear model on the current count and its clock-based lags is fitted on the development period and
    applied recursively to its own predictions. Actual values are never fed back.
    """
    steps = range(1, horizons + 1)
    actual_cols = {
        f"actual_{step}": value_at_hour_offset("free_bikes", step) for step in steps
    }
    hourly_df = hourly_state(
        read_block_history(store, periods, hours_after=horizons)
    ).withColumns(actual_cols)
    lagged_df = datasets.clock_lagged(hourly_df, store.stations.read(), periods.block)
    features_df = materialize(
        lagged_df.select(*HOUR_KEY, *AUTOREGRESSIVE_FEATURES, TARGET, *actual_cols)
    )

    model = fit(
        Linear(),
        features_df.filter(in_split(DEVELOPMENT, periods)),
        AUTOREGRESSIVE_FEATURES,
    )
    horizon_structs = (
        struct(
            lit(step).alias("horizon"),
            col(f"prediction_{step}").alias("prediction"),
            col(f"actual_{step}").alias("actual_free_bikes"),
        )
        for step in steps
    )
    test_df = features_df.filter(in_split(TEST, periods)).withColumn(
        "starting_free_bikes", col("free_bikes_current")
    )
    return forecast_recursively(model, test_df, horizons).select(
        *HOUR_KEY, "starting_free_bikes", inline(array(*horizon_structs))
    )


def backtest_lag_modes(
    store: Store, periods: Periods, model_spec: Recipe = SERVED_MODEL_SPEC
) -> DataFrame:
    """Fit one model on row-based lags and one on clock-based lags, and evaluate both on clock-based lags.

    Serving uses clock-based lags. Standard validation uses the same lag mode as training, so it cannot
    measure the training-serving skew caused by training on row-based lags.
    """
    datasets_by_mode = build_training_datasets(store, periods)
    validation_df = datasets_by_mode["clock"].filter(in_split(VALIDATION, periods))
    train_dfs = {
        mode: datasets_by_mode[mode].filter(in_split(TRAIN, periods))
        for mode in LAG_MODES
    }
    train_counts = {mode: train_dfs[mode].count() for mode in LAG_MODES}

    def fit_and_evaluate(mode: str) -> dict:
        model = model_spec.fit(train_dfs[mode], train_counts[mode])
        return {"lag_mode": mode} | asdict(
            evaluate_predictions(predict(model, validation_df), train_counts[mode])
        )

    fit_tasks = {mode: partial(fit_and_evaluate, mode) for mode in LAG_MODES}
    scores = run_fits_concurrently(
        store.spark,
        fit_tasks,
        get_fit_parallelism(store.spark, max(train_counts.values())),
    )
    return create_small_df(
        store.spark, scores.values(), {"lag_mode": "string"} | SCORE_SCHEMA
    )
