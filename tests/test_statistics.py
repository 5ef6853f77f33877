import numpy as np
import pytest
from pyspark.sql.functions import expr

from stationcast.config import TARGET
from stationcast.functions.statistics import regression_metrics, pearson
from stationcast.operators import hourly, residuals
from stationcast.plans import diagnostics, diagnostics_sql, exploration, exploration_sql
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    collect_single_row,
    collect_sorted_rows,
    run_sql,
    settings,
)

LONG_FORMAT_SCHEMA = {"series": "string", "amount": "double"}

# Without this, small inputs are coalesced into one partition and never exercise partition boundaries.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def create_long_format_df(spark, series):
    return create_df(
        spark,
        LONG_FORMAT_SCHEMA,
        [(name, value) for name, values in series.items() for value in values],
    )


def test_regression_metrics_and_correlation_handle_edge_cases(spark):
    cases = {
        "plain": ([1, 2, 3, 6], [2, 2, 2, 4]),
        "constant, hit": ([5, 5], [5, 5]),
        "constant, missed": ([5, 5], [5, 7]),
        "single": ([5], [3]),
    }
    rows = [
        (name, label, float(prediction))
        for name, series in cases.items()
        for label, prediction in zip(*series)
    ]
    scored_df = create_df(
        spark, {"name": "string", TARGET: "int", "prediction": "double"}, rows
    )
    metrics_df = scored_df.groupBy("name").agg(
        *regression_metrics("prediction"), pearson(TARGET, "prediction")
    )

    actual = {name: metrics for name, *metrics in collect_sorted_rows(metrics_df)}
    assert actual["plain"] == pytest.approx(
        [1.5**0.5, 1, 4 / 7, np.corrcoef(*cases["plain"])[0, 1]]
    )
    assert actual["constant, hit"] == [0, 0, 1, None]
    assert actual["constant, missed"] == [2**0.5, 1, 0, None]
    assert actual["single"] == [2, 2, None, None]


def create_residuals_df(spark, residual_values):
    schema = {
        "station_id": "string",
        "hour_timestamp": "timestamp",
        TARGET: "int",
        "prediction": "double",
    }
    return create_df(
        spark,
        schema,
        [
            ("a", at(hour), 50, 50.0 - residual)
            for hour, residual in enumerate(residual_values)
        ],
    )


def test_outliers_strictly_exceed_iqr_fence_and_rank_by_magnitude(spark):
    # The absolute residuals have Q1 = 1 and Q3 = 3, so the upper IQR fence is 6.
    scored_df = create_residuals_df(
        spark, [0, 1, 1, -1, 1, 2, 2, 2, 2, 3, 3, -3, 3, 6, -9, 7, 9]
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        flagged_df = residuals.flag_outliers(residuals.with_residuals(scored_df))
        ranked = collect_sorted_rows(
            residuals.rank_outliers(flagged_df),
            "error_rank",
            "residual",
            "fence",
            "outlier_share",
        )

    assert ranked == [(1, -9, 6, 3 / 17), (2, 9, 6, 3 / 17), (3, 7, 6, 3 / 17)]
    assert collect_sorted_rows(
        residuals.get_top_outliers(flagged_df, 2), "error_rank", "residual"
    ) == [(1, -9), (2, 9)]
    summary_df = residuals.residual_summary(scored_df, {"model": "prediction"})
    assert collect_sorted_rows(summary_df, "model_name", "fence", "outlier_count") == [
        ("model", 6, 3)
    ]


def test_empty_residuals_produce_empty_results(spark):
    flagged_df = residuals.flag_outliers(
        residuals.with_residuals(create_residuals_df(spark, []))
    )
    assert residuals.rank_outliers(flagged_df).isEmpty()
    assert residuals.residual_summary(
        create_residuals_df(spark, []), {"model": "prediction"}
    ).isEmpty()


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    errors = np.sort(
        run_sql(data_dir, diagnostics_sql.LINEAR_ABSOLUTE_ERRORS)[
            "abs_residual"
        ].to_numpy()
    )
    actual = collect_single_row(diagnostics.approx_residual_fence(spark, data_dir))

    for name, quantile in {"q1": 0.25, "median_value": 0.5, "q3": 0.75}.items():
        low = errors[int((quantile - 0.0001) * len(errors)) - 1]
        high = errors[int((quantile + 0.0001) * len(errors)) + 1]
        assert low - 1e-9 <= actual[name] <= high + 1e-9
    assert actual["row_count"] == len(errors)
    assert actual["fence"] == actual["q3"] + 1.5 * (actual["q3"] - actual["q1"])
    assert actual["outlier_count"] == (errors > actual["fence"]).sum()
    assert actual["outlier_share"] == actual["outlier_count"] / len(errors)


def test_approx_coverage_is_exact_for_small_network(spark, data_dir):
    coverage_df = exploration.approx_daily_coverage(spark, data_dir)
    assert_matches_sql(coverage_df, data_dir, exploration_sql.EXACT_DAILY_COVERAGE)


def test_approx_coverage_is_within_tolerance_for_large_network_and_ignores_duplicates(
    spark,
):
    # Stations 0 to 99,999 report in two hours of the first day, and 50,000 to 149,999 in two of the second.
    readings_df = spark.range(400_000).selectExpr(
        "string(id % 100000 + id DIV 200000 * 50000) AS station_id",
        "timestamp_seconds(id DIV 100000 * 43200) AS observed_at",
    )
    coverage_cols = ("utc_date", "station_count", "station_hours", "stations_to_date")
    first_day, second_day = baseline = collect_sorted_rows(
        hourly.approx_daily_coverage(readings_df), *coverage_cols
    )

    assert first_day[1:] == pytest.approx((100_000, 200_000, 100_000), rel=0.03)
    assert second_day[1:] == pytest.approx((100_000, 200_000, 150_000), rel=0.03)
    shifted_df = readings_df.withColumn(
        "observed_at", expr("observed_at + INTERVAL 1 MINUTE")
    )
    for num_partitions in (1, 5):
        duplicated_df = readings_df.union(shifted_df).repartition(num_partitions)
        assert (
            collect_sorted_rows(
                hourly.approx_daily_coverage(duplicated_df), *coverage_cols
            )
            == baseline
        )
