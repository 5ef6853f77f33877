"""Tests for profiles, multi-step forecasts, shortages and drift on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationcast.config import TARGET, Periods
from stationcast.jobs.backtests import backtest_horizons
from stationcast.jobs.importing import import_tables
from stationcast.operators import datasets, profiles
from stationcast.operators.drift import compute_feature_drift
from stationcast.operators.residuals import error_by_horizon
from stationcast.operators.shortages import find_shortage_spells
from stationcast.sources import schemas
from tests.support import (
    at,
    create_df,
    create_readings_df,
    collect_sorted_rows,
    create_stations_df,
)

SUNDAY = date(2026, 3, 1)
TUESDAY = date(2026, 3, 3)
BLOCK_RANGE = (at(9), at(72))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled rows for station a (Sunday 08:00 and 09:00, Tuesday 08:00) and station b (Sunday 08:00)."""
    rows = [
        ("a", at(8), 2, 8, 1.0, 2.0, 8, 0, True, 4),
        ("a", at(9), 4, 5, 1.0, 2.0, 9, 0, True, 6),
        ("a", at(56), 9, 3, 1.0, 2.0, 8, 2, False, 1),
        ("b", at(8), 6, 14, None, 4.0, 8, 0, True, 10),
    ]
    return create_df(spark, schemas.LABELLED, rows)


def test_coverage_profiles(labelled):
    hourly_df = profiles.hour_tally(labelled)
    assert collect_sorted_rows(
        profiles.dataset_profile(
            hourly_df, profiles.station_tally(labelled, BLOCK_RANGE), BLOCK_RANGE
        )
    ) == [
        ("all", 4, 3, 2, 3, at(8), at(56)),
        ("block", 2, 2, 1, 2, at(9), at(56)),
    ]
    assert collect_sorted_rows(profiles.daily_counts(hourly_df, (at(24), at(72)))) == [
        (SUNDAY, 3, False),
        (TUESDAY, 1, True),
    ]
    assert collect_sorted_rows(profiles.get_observed_days(hourly_df)) == [
        (SUNDAY,),
        (TUESDAY,),
    ]
    assert collect_sorted_rows(profiles.missing_days(hourly_df)) == [
        (date(2026, 3, 2), 1)
    ]
    assert collect_sorted_rows(profiles.count_station_active_days(labelled)) == [
        ("a", 2, 2),
        ("b", 1, 2),
    ]


def test_seasonality_profiles_are_weighted_by_row_count(labelled):
    hourly_df = profiles.hour_tally(labelled)
    assert collect_sorted_rows(profiles.hourly_profile(hourly_df)) == [
        (8, 3, 17 / 3, 5),
        (9, 1, 4, 6),
    ]
    assert collect_sorted_rows(profiles.weekend_profile(hourly_df)) == [
        (False, 8, "Weekday", 1, 9, 1),
        (True, 8, "Weekend", 2, 4, 7),
        (True, 9, "Weekend", 1, 4, 6),
    ]
    assert collect_sorted_rows(profiles.day_of_week_profile(hourly_df)) == [
        (0, 8, "Sunday", True, 2, 4),
        (0, 9, "Sunday", True, 1, 4),
        (2, 8, "Tuesday", False, 1, 9),
    ]


def test_transition_probabilities_and_target_statistics(spark):
    counts_df = create_df(
        spark,
        {"free_bikes_current": "int", TARGET: "int"},
        [(0, 0)] * 3 + [(0, 2), (2, 2)],
    )
    pairs_df = profiles.pair_tally(counts_df)
    assert collect_sorted_rows(profiles.current_vs_next_counts(pairs_df)) == [
        (0, 0, 3, 0.75),
        (0, 2, 1, 0.25),
        (2, 2, 1, 1),
    ]
    assert collect_sorted_rows(profiles.target_correlation(pairs_df)) == [
        (5, pytest.approx(3 / 24**0.5))
    ]
    non_empty_bins_df = profiles.target_histogram(pairs_df).filter("row_count > 0")
    assert collect_sorted_rows(non_empty_bins_df, "bin_number", "row_count") == [
        (1, 3),
        (30, 2),
    ]


def test_horizon_backtest_extrapolates_linear_trend_without_leakage(spark, store):
    bikes = [*range(13), 20, 10]
    import_tables(
        store,
        create_stations_df(spark, "a"),
        create_readings_df(spark, [("a", at(hour), bikes[hour]) for hour in range(15)]),
    )
    forecasts_df = backtest_horizons(store, Periods(at(0), at(10), at(12), at(13)))
    assert collect_sorted_rows(
        forecasts_df, "horizon", F.round("prediction", 6), "actual_free_bikes"
    ) == [
        (1, 13, 20),
        (2, 14, 10),
        (3, 15, None),
    ]
    errors = collect_sorted_rows(
        error_by_horizon(forecasts_df),
        "horizon",
        "matched_forecasts",
        "persistence_mae",
        F.round("rmse", 6),
    )
    assert errors == [(1, 1, 8, 7), (2, 1, 2, 4), (3, 0, None, None)]


def test_station_summary_sampling_and_series(labelled):
    assert collect_sorted_rows(
        profiles.station_summary(profiles.station_tally(labelled))
    ) == [("a", 3, 5, 12), ("b", 1, 6, 20)]
    assert sorted(profiles.sample_stations(labelled)) == ["a", "b"]
    assert (
        profiles.sample_stations(labelled.repartition(3), 1)
        == profiles.sample_stations(labelled)[:1]
    )
    assert collect_sorted_rows(
        profiles.get_station_series(labelled, ["b", "a"]),
        "sample_rank",
        "series_index",
        TARGET,
    ) == [
        (1, 1, 10),
        (2, 1, 4),
        (2, 2, 6),
        (2, 3, 1),
    ]


def test_feature_vectors_follow_model_order_and_require_all_features(labelled):
    lagged_df = datasets.with_deltas(
        datasets.with_row_lags(labelled).fillna({"free_bikes_t_minus_3": 7.0})
    )
    vectors_df = datasets.feature_set_vectors(lagged_df)
    assert vectors_df.count() == 4 * 3 + 1
    assert collect_sorted_rows(
        vectors_df.filter(col("hour_timestamp") == at(56)),
        "feature_set_name",
        "features",
    ) == [
        ("core", [9, 3, 8, 0]),
        ("core_plus_capacity", [9, 3, 8, 0, 12]),
        ("core_plus_lat_lon", [9, 3, 8, 0, 1, 2]),
        ("core_plus_lat_lon_plus_lags", [9, 3, 8, 0, 1, 2, 4, 2, 7, 5, 2]),
    ]


def test_shortage_spells_span_hours_and_days_but_split_at_missing_hours(spark):
    empty = (0, 9)
    full = (9, 0)
    out_of_service = (0, 0)
    normal = (4, 5)
    series = [
        (at(22, 50), empty),
        (at(23, 10), empty),
        (at(24, 59), empty),
        (at(25, 0), normal),
        (at(25, 10), full),
        (at(25, 20), out_of_service),
        (at(25, 30), normal),
        (at(26, 0), out_of_service),
        (at(26, 10), normal),
        (at(27, 0), out_of_service),
        (at(29, 0), out_of_service),
    ]
    readings_df = create_df(
        spark,
        schemas.READINGS,
        [("a", observed_at, *counts) for observed_at, counts in series],
    )
    assert [
        spell[1:] for spell in collect_sorted_rows(find_shortage_spells(readings_df))
    ] == [
        (at(22, 50), "empty", at(24, 59), at(25), 3, 7800),
        (at(25, 10), "full", at(25, 10), at(25, 20), 1, 600),
        (at(25, 20), "out_of_service", at(25, 20), at(25, 30), 1, 600),
        (at(26), "out_of_service", at(26), at(26, 10), 1, 600),
        (at(27), "out_of_service", at(27), None, 1, None),
        (at(29), "out_of_service", at(29), None, 1, None),
    ]


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    train_df = create_df(spark, {"x": "double"}, [(0.0,), (1.0,), (1.0,), (4.0,)])
    daily_values = [[-0.0, 1.0, 1.0, 4.0], [3.0, 5.0], [-1.0]]
    request_rows = [
        (at(24 * day + 23), value)
        for day, values in enumerate(daily_values)
        for value in values
    ]
    requests_df = create_df(
        spark, {"received_at": "timestamp", "x": "double"}, request_rows
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            compute_feature_drift(train_df, requests_df, ["x"])
        )
    ] == [
        (4, 4, 1.5, 1.5, 0, 0),
        (4, 2, 1.5, 4, 0.75, 1),
        (4, 1, 1.5, -1, 1, 1),
    ]
