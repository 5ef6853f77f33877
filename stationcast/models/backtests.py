"""Backtests that simulate production use of a linear model: daily retraining and recursive forecasting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from stationcast.config import LAG_COLUMNS
from stationcast.functions.statistics import regression_metrics, rmse
from stationcast.functions.times import utc_date
from stationcast.models.learners import predict
from stationcast.models.moments import Moments, moments_of
from stationcast.operators.residuals import PERSISTENCE_COLUMN
from stationcast.sources.schemas import create_small_df

# Features of a model that supports recursive forecasting, most recent first.
AUTOREGRESSIVE_FEATURES = ("free_bikes_current", *LAG_COLUMNS)

_DAILY_FIT_SCHEMA = {
    "utc_date": "date",
    "train_rows": "bigint",
    "intercept": "double",
    "weights": "array<double>",
}


def run_walk_forward_backtest(
    df: DataFrame, features: Sequence[str], first_day: date
) -> DataFrame:
    """Evaluate each day from `first_day` onward with a least-squares model trained on all earlier days.

    Training each model separately would rescan the history for every day. Least squares needs only means and
    covariances, which can be accumulated across days, so two scans of `df` cover any number of days.
    """
    dated_df = df.withColumn("utc_date", utc_date("hour_timestamp"))
    models_df = create_small_df(
        df.sparkSession,
        _fit_daily_models(dated_df, features, first_day),
        _DAILY_FIT_SCHEMA,
    )
    terms = (
        col("weights")[index] * col(name).cast("double")
        for index, name in enumerate(features)
    )
    # `models_df` has one row per calendar day, so it is small enough to broadcast.
    scored_df = dated_df.join(broadcast(models_df), "utc_date").withColumn(
        "prediction", sum(terms, col("intercept"))
    )
    return scored_df.groupBy("utc_date", "train_rows").agg(
        count("*").alias("day_rows"),
        *regression_metrics("prediction"),
        rmse(PERSISTENCE_COLUMN).alias("persistence_rmse"),
    )


def _fit_daily_models(
    dated_df: DataFrame, features: Sequence[str], first_day: date
) -> Iterator[dict]:
    daily_stats = sorted(
        dated_df.groupBy("utc_date")
        .agg(moments_of(features).alias("moments"))
        .collect()
    )
    for day, train_moments in zip(
        daily_stats[1:],
        accumulate(Moments.from_row(day.moments) for day in daily_stats),
    ):
        if day.utc_date >= first_day:
            yield dict(
                zip(
                    _DAILY_FIT_SCHEMA,
                    (day.utc_date, train_moments.size, *train_moments.solve()),
                )
            )


def forecast_recursively(
    model: PipelineModel, origins_df: DataFrame, horizons: int
) -> DataFrame:
    """Add `prediction_1` to `prediction_<horizons>` by feeding each prediction back into the model.

    The model must be trained on `AUTOREGRESSIVE_FEATURES`. Each step uses the last prediction as the current count
    and shifts the lags by one hour, overwriting those columns. All steps run in a single scan.
    """
    df = origins_df
    for horizon in range(1, horizons + 1):
        prediction_col = f"prediction_{horizon}"
        shifted_features = dict(
            zip(
                AUTOREGRESSIVE_FEATURES,
                map(col, (prediction_col, *AUTOREGRESSIVE_FEATURES)),
            )
        )
        df = predict(model, df, prediction_col).withColumns(shifted_features)
    return df
