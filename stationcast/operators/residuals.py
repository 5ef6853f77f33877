"""Residual analysis, outlier detection and forecast error metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    try_divide,
)

from stationcast.config import HOUR_KEY, TARGET
from stationcast.functions.statistics import (
    regression_metrics,
    mae,
    mean_residual,
    rmse,
    upper_fence,
)
from stationcast.functions.times import utc_date
from stationcast.operators.distributions import QUARTILES, describe
from stationcast.operators.scaling import add_global_row_number

# The persistence baseline predicts no change in the next hour, so this column is its prediction.
PERSISTENCE_COLUMN = "free_bikes_current"


def with_residuals(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add `residual` (target minus prediction) and `abs_residual`."""
    residual = col(TARGET) - col(prediction_col)
    return scored.withColumns({"residual": residual, "abs_residual": F.abs(residual)})


def _outlier_fence() -> Column:
    return upper_fence(col("q1"), col("q3")).alias("fence")


def _is_above_fence() -> Column:
    return col("abs_residual") > col("fence")


def _descending_error_order() -> list[Column | str]:
    return [desc("abs_residual"), *HOUR_KEY]


def flag_outliers(residuals: DataFrame) -> DataFrame:
    """Add the upper `fence` of the absolute residuals, and `is_outlier` for rows strictly above it.

    The input is scanned twice, so pass a stored or materialized DataFrame.
    """
    quartiles = describe(
        residuals.withColumn("series", lit(0)), "series", "abs_residual"
    )
    fence_rows = quartiles.select(_outlier_fence()).collect()
    fence = lit(fence_rows[0].fence if fence_rows else None).cast("double")
    return residuals.withColumn("fence", fence).withColumn(
        "is_outlier", _is_above_fence()
    )


def get_top_outliers(flagged: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` largest outliers with a 1-based `error_rank`."""
    top_outliers = (
        flagged.filter("is_outlier").orderBy(*_descending_error_order()).limit(count)
    )
    return top_outliers.withColumn(
        "error_rank", row_number().over(Window.orderBy(*_descending_error_order()))
    )


def rank_outliers(flagged: DataFrame) -> DataFrame:
    """Return all outliers with a 1-based `error_rank` and the overall fraction of rows that are outliers."""
    ranked, outlier_count = add_global_row_number(
        flagged.filter("is_outlier"), _descending_error_order(), "error_rank"
    )
    outlier_share = outlier_count / flagged.count() if outlier_count else 0.0
    return ranked.withColumns(
        {"error_rank": col("error_rank") + 1, "outlier_share": lit(outlier_share)}
    )


def residual_summary(scored: DataFrame, model_cols: Mapping[str, str]) -> DataFrame:
    """Summarize absolute errors per model. `model_cols` maps model names to prediction columns."""
    errors = scored.select(
        *(F.abs(col(TARGET) - col(c)).alias(name) for name, c in model_cols.items())
    )
    errors = errors.unpivot([], list(model_cols), "model_name", "abs_residual")
    stats = describe(errors, "model_name", "abs_residual").select("*", _outlier_fence())
    # `stats` has one row per model, so it is safe to broadcast.
    summary = (
        errors.join(broadcast(stats), "model_name")
        .groupBy(*stats.columns)
        .agg(count_if(_is_above_fence()).alias("outlier_count"))
    )
    return summary.withColumn("outlier_share", col("outlier_count") / col("row_count"))


def estimate_outlier_fence(
    residuals: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Compute approximate quartiles and their fence, with an exact count of the residuals above it.

    Takes two scans and shuffles no input rows. Each quartile is an observed value whose rank is off by at
    most `rank_error` times the row count.
    """
    approx_quartiles = percentile_approx(
        "abs_residual", list(QUARTILES.values()), int(1 / rank_error)
    )
    estimates = residuals.agg(approx_quartiles).first()[0] or [None] * len(QUARTILES)
    quartiles = {
        name: lit(value).cast("double") for name, value in zip(QUARTILES, estimates)
    }
    fence = upper_fence(quartiles["q1"], quartiles["q3"])
    outlier_count = count_if(col("abs_residual") > fence)
    return residuals.agg(
        F.count("*").alias("row_count"),
        *(value.alias(name) for name, value in quartiles.items()),
        fence.alias("fence"),
        outlier_count.alias("outlier_count"),
        try_divide(outlier_count, F.count("*")).alias("outlier_share"),
    )


def error_by_hour(scored: DataFrame, pred_col: str = "prediction") -> DataFrame:
    """Compute error metrics and bias (mean residual) by hour of day."""
    return scored.groupBy("hour_of_day").agg(
        F.count("*").alias("row_count"),
        mean_residual(pred_col).alias("mean_residual"),
        *regression_metrics(pred_col),
    )


def error_by_station(scored: DataFrame, pred_col: str = "prediction") -> DataFrame:
    """Compute error metrics per station and flag where the model beats the persistence baseline."""
    metrics = scored.groupBy("station_id").agg(
        F.count("*").alias("row_count"),
        rmse(PERSISTENCE_COLUMN).alias("persistence_rmse"),
        *regression_metrics(pred_col),
    )
    return metrics.withColumn(
        "beats_persistence", col("rmse") < col("persistence_rmse")
    )


def _error_metrics_with_baseline(pred_col: str, baseline_col: str) -> list[Column]:
    """Return baseline and model RMSE and MAE against `actual_free_bikes`, ignoring rows where it is null."""
    actual_col = "actual_free_bikes"
    return [
        rmse(baseline_col, actual_col).alias("persistence_rmse"),
        mae(baseline_col, actual_col).alias("persistence_mae"),
        rmse(pred_col, actual_col).alias("rmse"),
        mae(pred_col, actual_col).alias("mae"),
    ]


def served_error_by_day(outcomes: DataFrame) -> DataFrame:
    """Compute daily errors of served predictions and the persistence baseline, over requests with actuals."""
    return outcomes.groupBy(utc_date("resolved_hour_timestamp").alias("utc_date")).agg(
        F.count("*").alias("scored_requests"),
        F.count("actual_free_bikes").alias("matched_requests"),
        *_error_metrics_with_baseline(
            "predicted_free_bikes_next_hour", PERSISTENCE_COLUMN
        ),
    )


def error_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute errors of recursive multi-step forecasts and the persistence baseline, by horizon."""
    return forecasts.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        F.count("actual_free_bikes").alias("matched_forecasts"),
        *_error_metrics_with_baseline("prediction", "starting_free_bikes"),
    )
