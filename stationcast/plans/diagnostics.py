"""Plans that analyse forecast errors: outliers, errors by hour and station, and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import CORE_FEATURES, HOUR_KEY, TARGET, Periods
from stationcast.jobs import backtests
from stationcast.jobs.selection import validate_recipe
from stationcast.jobs.serving import answer_state_requests
from stationcast.jobs.training import evaluate
from stationcast.models.learners import SERVED_MODEL_SPEC, Linear, Recipe, predict
from stationcast.operators import residuals
from stationcast.operators.datasets import filter_to_block
from stationcast.operators.residuals import PERSISTENCE_COLUMN
from stationcast.plans.inputs import DEFAULT_PERIODS, labelled, create_serving_store
from stationcast.session import materialize
from stationcast.sources import feeds
from stationcast.sources.store import Store

_COUNTS = ("free_bikes_current", TARGET)
_MISS = ("prediction", "residual", "abs_residual", "fence")
_CONTEXT = ("hour_of_day", "is_weekend", "latitude", "longitude")


def _get_validation_predictions(
    spark: SparkSession, data_dir: str, periods: Periods
) -> DataFrame:
    return validate_recipe(
        Store.scratch(spark, data_dir), periods, SERVED_MODEL_SPEC
    ).scored


def _get_flagged_residuals(
    spark: SparkSession, data_dir: str, periods: Periods
) -> DataFrame:
    return residuals.flag_outliers(
        residuals.with_residuals(_get_validation_predictions(spark, data_dir, periods))
    )


def residual_outliers(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the served model spec's validation residuals, flagging those above the upper IQR fence."""
    return _get_flagged_residuals(spark, data_dir, periods).select(
        *HOUR_KEY, *_COUNTS, *_MISS, "is_outlier"
    )


def worst_residuals(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the served model spec's 20 largest validation outliers, with time and location features."""
    top_outliers_df = residuals.get_top_outliers(
        _get_flagged_residuals(spark, data_dir, periods)
    )
    return top_outliers_df.select(*HOUR_KEY, "error_rank", *_COUNTS, *_MISS, *_CONTEXT)


def residual_summary(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Summarise the absolute validation errors of the served model spec and the persistence baseline."""
    prediction_columns = {"persistence": PERSISTENCE_COLUMN, "boosted": "prediction"}
    return residuals.residual_summary(
        _get_validation_predictions(spark, data_dir, periods), prediction_columns
    )


def persistence_outliers(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the validation station-hours with an outlying change in bike count, ranked largest first."""
    validation_df = materialize(
        labelled(spark, data_dir, periods.validation).select(*HOUR_KEY, *_COUNTS)
    )
    ranked_df = residuals.rank_outliers(
        residuals.flag_outliers(
            residuals.with_residuals(validation_df, PERSISTENCE_COLUMN)
        )
    )
    return ranked_df.select(
        *HOUR_KEY,
        *_COUNTS,
        "residual",
        "abs_residual",
        "fence",
        "outlier_share",
        "error_rank",
    )


def persistence_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistence baseline's error metrics and bias by hour of day."""
    return residuals.error_by_hour(labelled(spark, data_dir), PERSISTENCE_COLUMN)


def approx_residual_fence(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Estimate the quartiles and outlier fence of the linear model's absolute errors on all labelled rows."""
    labelled_df = materialize(
        labelled(spark, data_dir).select("hour_timestamp", *CORE_FEATURES, TARGET)
    )
    model = Recipe(Linear()).fit(filter_to_block(labelled_df, periods.train))
    return residuals.estimate_outlier_fence(
        residuals.with_residuals(predict(model, labelled_df))
    )


def error_by_station(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the evaluated model's test metrics per station, and whether it beats the persistence baseline."""
    return residuals.error_by_station(
        evaluate(Store.scratch(spark, data_dir), periods).scored
    )


def request_backtest(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Serve the state requests, then compare the predictions with the observed values by day."""
    store, served_model = create_serving_store(spark, data_dir, periods)
    answer_state_requests(
        store, served_model, feeds.STATE_REQUESTS.read_in(spark, data_dir)
    )
    return backtests.backtest_served_predictions(store, periods)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return daily metrics for a linear model that is refitted each day on all preceding days."""
    return backtests.backtest_daily_refits(Store.scratch(spark, data_dir), periods)


def multi_hour_forecast(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return forecasts one to three hours ahead of every test hour, with the observed values."""
    return backtests.backtest_horizons(Store.scratch(spark, data_dir), periods).drop(
        "starting_free_bikes"
    )


def error_by_horizon(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare the errors of the recursive forecast and the persistence baseline at each horizon."""
    return residuals.error_by_horizon(
        backtests.backtest_horizons(Store.scratch(spark, data_dir), periods)
    )


def lag_skew_cost(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Validate the served model spec on time-based lags after fitting it on row-based and on time-based lags."""
    return backtests.backtest_lag_modes(Store.scratch(spark, data_dir), periods)
