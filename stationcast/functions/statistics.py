"""Aggregates for forecast accuracy and correlation that also handle constant and very small inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stationcast.config import TARGET


def _residual(prediction_col: str, actual_col: str) -> Column:
    return col(actual_col).cast("double") - col(prediction_col)


def _mean_squared_error(prediction_col: str, actual_col: str) -> Column:
    error = _residual(prediction_col, actual_col)
    return avg(error * error)


def mean_residual(prediction_col: str, actual_col: str = TARGET) -> Column:
    """Return the mean of actual minus predicted. A positive value means the forecast is too low."""
    return avg(_residual(prediction_col, actual_col))


def rmse(prediction_col: str, actual_col: str = TARGET) -> Column:
    return sqrt(_mean_squared_error(prediction_col, actual_col))


def mae(prediction_col: str, actual_col: str = TARGET) -> Column:
    return avg(F.abs(_residual(prediction_col, actual_col)))


def r2(prediction_col: str, actual_col: str = TARGET) -> Column:
    """Return the coefficient of determination (the proportion of variance explained).

    The result is null for fewer than two rows. A constant target has zero variance, so a perfect
    forecast scores 1 and any other forecast scores 0.
    """
    mse = _mean_squared_error(prediction_col, actual_col)
    return (
        when(count(actual_col) < 2, lit(None))
        .when(F.min(actual_col) == F.max(actual_col), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(actual_col)))
    )


def regression_metrics(prediction_col: str, actual_col: str = TARGET) -> list[Column]:
    """Return aggregate columns aliased `rmse`, `mae` and `r2`."""
    return [
        rmse(prediction_col, actual_col).alias("rmse"),
        mae(prediction_col, actual_col).alias("mae"),
        r2(prediction_col, actual_col).alias("r2"),
    ]


def pearson(left_col: str, right_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where `corr` would raise)."""
    return _correlation_from_covariance(
        covar_pop(left_col, right_col), var_pop(left_col), var_pop(right_col)
    )


def weighted_pearson(left_col: str, right_col: str, weight_col: str) -> Column:
    """Return the frequency-weighted Pearson correlation of two small-integer columns, using exact sums."""
    weight = col(weight_col).cast("decimal(14, 0)")

    def scaled_covariance(x_col: str, y_col: str) -> Column:
        sum_x, sum_y = (F.sum(weight * col(col_name)) for col_name in (x_col, y_col))
        return (
            F.sum(weight) * F.sum(weight * col(x_col) * col(y_col)) - sum_x * sum_y
        ).cast("double")

    return _correlation_from_covariance(
        scaled_covariance(left_col, right_col),
        scaled_covariance(left_col, left_col),
        scaled_covariance(right_col, right_col),
    )


def _correlation_from_covariance(
    covariance: Column, left_variance: Column, right_variance: Column
) -> Column:
    correlation = try_divide(covariance, sqrt(left_variance * right_variance))
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def upper_fence(q1: Column, q3: Column) -> Column:
    """Return Tukey's upper fence for outliers: Q3 + 1.5 * IQR."""
    return q3 + 1.5 * (q3 - q1)
