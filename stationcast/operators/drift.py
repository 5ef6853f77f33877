"""Feature drift between client requests and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, when

from stationcast.functions.times import utc_date
from stationcast.operators.scaling import with_running_sum
from stationcast.session import materialize

_FEATURE_VALUE_KEY = ["feature_name", "value"]


def compute_feature_drift(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's distribution in `requests`, per UTC date received, with all `training` rows.

    Reports both means, the exact Kolmogorov-Smirnov distance, and the number of requests outside the training range.
    The result is empty if there are no training rows.

    A day's empirical CDF is constant between consecutive request values, so the maximum distance occurs at or just
    below one of them. Counts are pre-aggregated by value, and each task handles only a range of the distinct values.
    """
    request_counts = materialize(
        _count_feature_values(
            requests.withColumn("utc_date", utc_date("received_at")),
            features,
            "utc_date",
        )
    )
    dev_counts = _count_feature_values(training, features).unionByName(
        request_counts.select(*_FEATURE_VALUE_KEY, lit(0).alias("copies"))
    )
    dev_counts = materialize(
        dev_counts.groupBy(*_FEATURE_VALUE_KEY).agg(F.sum("copies").alias("dev_copies"))
    )
    dev_cumulative = with_running_sum(
        dev_counts, ["feature_name"], "value", "dev_copies", "dev_up_to", "dev_rows"
    )
    request_cumulative = with_running_sum(
        request_counts,
        ["utc_date", "feature_name"],
        "value",
        "copies",
        "up_to",
        "request_rows",
    )

    def cdf_distance(request_count: Column, dev_count: Column) -> Column:
        return F.abs(request_count / col("request_rows") - dev_count / col("dev_rows"))

    request_below = col("up_to") - col("copies")
    dev_below = col("dev_up_to") - col("dev_copies")
    distance = greatest(
        cdf_distance(col("up_to"), col("dev_up_to")),
        cdf_distance(request_below, dev_below),
    )
    is_out_of_range = (col("dev_up_to") == 0) | (dev_below == col("dev_rows"))
    joined = request_cumulative.join(
        dev_cumulative.filter("dev_rows > 0"), _FEATURE_VALUE_KEY
    )
    daily_drift = joined.groupBy(
        "utc_date", "feature_name", "dev_rows", "request_rows"
    ).agg(
        _mean("copies").alias("request_mean"),
        F.max(distance).alias("ks_distance"),
        F.sum(when(is_out_of_range, col("copies")).otherwise(0)).alias("outside_rows"),
    )
    dev_means = (
        dev_counts.filter("dev_copies > 0")
        .groupBy("feature_name")
        .agg(_mean("dev_copies").alias("dev_mean"))
    )
    metric_cols = (
        "dev_rows",
        "request_rows",
        "dev_mean",
        "request_mean",
        "ks_distance",
        "outside_rows",
    )
    # `dev_means` has one row per feature, so it is safe to broadcast.
    return daily_drift.join(broadcast(dev_means), "feature_name").select(
        "utc_date", "feature_name", *metric_cols
    )


def _count_feature_values(
    df: DataFrame, features: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count the occurrences of each value per feature. Grouping normalizes -0.0 to 0.0."""
    numeric = df.select(*group_cols, *(col(name).cast("double") for name in features))
    return (
        numeric.unpivot(list(group_cols), list(features), *_FEATURE_VALUE_KEY)
        .groupBy(*group_cols, *_FEATURE_VALUE_KEY)
        .agg(count("*").alias("copies"))
    )


def _mean(weight_col: str) -> Column:
    return F.sum(col("value") * col(weight_col)) / F.sum(weight_col)
