import pytest
from pyspark.sql.functions import col, expr, timestamp_add, unix_seconds, xxhash64

from stationcast.config import DELTA_COLUMNS, LAG_COLUMNS, SERVED_FEATURES
from stationcast.jobs import serving
from stationcast.jobs.importing import import_tables
from stationcast.models.registry import ModelCard, SavedModel
from stationcast.operators import requests
from stationcast.plans.datasets import clock_lag_dataset
from stationcast.sources import schemas
from stationcast.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    feature_requests,
    create_readings_df,
    collect_sorted_rows,
    state_requests,
    create_stations_df,
)

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def filled_store(spark, store):
    """Return a store where station `a` has a bike count equal to the hour of day for hours 8 to 16, with 13 missing."""
    readings = [("a", at(hour, 30), hour) for hour in range(8, 17) if hour != 13]
    readings += [("a", at(11, 5), 39), ("gap", at(12), 1), ("gap", at(10), 2)]
    import_tables(
        store,
        create_stations_df(spark, "a", "gap", "silent"),
        create_readings_df(spark, readings),
    )
    return store


def test_all_invalid_features_are_reported_in_order(spark):
    requests_df = feature_requests(
        spark,
        {},
        {
            "free_bikes_current": 0.5,
            "hour_of_day": 23,
            "latitude": 999.0,
            "delta_3h": -1e300,
        },
        {
            "delta_1h": NAN,
            "free_bikes_current": -1.0,
            "hour_of_day": 24,
            "is_weekend": None,
        },
        {
            "longitude": -INFINITY,
            "free_bikes_t_minus_2": INFINITY,
            "empty_slots_current": NAN,
        },
        dict.fromkeys(SERVED_FEATURES),
    )
    assert collect_sorted_rows(
        requests.check_feature_requests(requests_df),
        "request_id",
        "status",
        "invalid_fields",
    ) == [
        (0, "ok", []),
        (1, "ok", []),
        (
            2,
            "invalid_request",
            ["free_bikes_current", "hour_of_day", "is_weekend", "delta_1h"],
        ),
        (
            3,
            "invalid_request",
            ["empty_slots_current", "longitude", "free_bikes_t_minus_2"],
        ),
        (4, "invalid_request", list(SERVED_FEATURES)),
    ]


def test_timestamps_are_converted_to_utc_before_truncating_to_hour(spark):
    requests_df = state_requests(
        spark,
        ("a", "2026-03-01T10:45:00+02:00", 1.0),
        ("", "2026-03-01 10:45:00", 0.5),
        (None, "2026-03-01T10:30+05:45", NAN),
        ("a", "10:45", 1.0),
    )
    validated_df = requests.validate_state_requests(requests_df)
    assert collect_sorted_rows(
        validated_df, "request_id", "resolved_hour_timestamp", "invalid_fields"
    ) == [
        (0, at(8), []),
        (1, at(10), []),
        (2, at(4), ["station_id", "free_bikes_current"]),
        (3, None, ["hour_timestamp"]),
    ]


def test_state_requests_are_scored_or_rejected_on_first_failed_check(
    spark, filled_store, served
):
    requests_df = state_requests(
        spark,
        ("a", "2026-03-01T12:45Z", 30.0),
        ("a", "2026-03-01T13:00Z", 15.0),
        ("a", "2026-03-01T14:05Z", 1.0),
        ("a", "2026-03-01T09:00Z", 1.0),
        ("silent", "2026-03-01T12:00Z", 1.0),
        ("A", "2026-03-01T12:00Z", 1.0),
        ("A", "2026-03-01T12:00Z", -1.0),
    )
    for _ in range(2):
        serving.answer_state_requests(filled_store, served, requests_df)
    responses_df = filled_store.state_answers.read()

    assert collect_sorted_rows(
        responses_df, "request_id", "status", "resolved_hour_timestamp", "missing_hours"
    ) == [
        (0, "ok", at(12), None),
        (1, "ok", at(13), None),
        (2, "missing_lag_history", at(14), [at(13)]),
        (3, "missing_lag_history", at(9), [at(7), at(6)]),
        (4, "missing_lag_history", at(12), [at(11), at(10), at(9)]),
        (5, "station_not_found", at(12), None),
        (6, "invalid_request", None, None),
    ]
    assert collect_sorted_rows(
        responses_df,
        "request_id",
        *LAG_COLUMNS,
        *DELTA_COLUMNS,
        "predicted_free_bikes_next_hour"
    ) == [
        (0, 11, 10, 9, 19, 21, 30),
        (1, 12, 11, 10, 3, 5, 15),
        *((request_id, *[None] * 6) for request_id in range(2, 7)),
    ]
    assert set(collect_sorted_rows(responses_df, "model_run_id", "model_run_name")) == {
        ("run-1", "naive")
    }


@pytest.mark.parametrize(
    "text", ["0001-01-01T00:00+05:00", "1582-10-10", "9999-12-31T23:59-05:00"]
)
def test_request_with_extreme_timestamp_is_rejected_without_failing_batch(
    spark, filled_store, served, text
):
    requests_df = state_requests(
        spark, ("a", text, 1.0), ("a", "2026-03-01T12:00Z", 1.0)
    )
    responses_df = serving.answer_state_requests(filled_store, served, requests_df)
    assert collect_sorted_rows(responses_df, "request_id", "status") == [
        (0, "missing_lag_history"),
        (1, "ok"),
    ]


def test_serving_features_match_clock_lag_training_features(spark, tiny_dir):
    train_df = clock_lag_dataset(spark, tiny_dir).withColumn(
        "request_id", xxhash64("station_id", "hour_timestamp")
    )
    utc_hour_ntz = timestamp_add(
        "SECOND", unix_seconds("hour_timestamp"), expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    requests_df = train_df.withColumns(
        {"received_at": col("hour_timestamp"), "hour_timestamp": utc_hour_ntz}
    )

    serving_df = serving.build_request_features(
        Store.scratch(spark, tiny_dir),
        schemas.conform_to_schema(requests_df, schemas.STATE_REQUESTS),
    )
    comparison_schema = {
        name: schemas.FEATURE_REQUESTS[name]
        for name in ("request_id", *SERVED_FEATURES)
    }
    assert_same_rows(
        serving_df.select(*comparison_schema),
        schemas.conform_to_schema(train_df, comparison_schema),
    )


def test_network_forecast_overwrites_only_its_own_hour(filled_store, served):
    serving.forecast_network(filled_store, served, at(12, 20))
    serving.forecast_network(filled_store, served)
    serving.forecast_network(
        filled_store, SavedModel(served.model, ModelCard("run-2")), at(12)
    )

    columns = (
        "hour_timestamp",
        "station_id",
        "status",
        "predicted_free_bikes_next_hour",
        "model_run_id",
    )
    assert collect_sorted_rows(filled_store.forecasts.read(), *columns) == [
        (at(12), "a", "ok", 12, "run-2"),
        (at(12), "gap", "missing_lag_history", None, "run-2"),
        (at(12), "silent", "no_current_reading", None, "run-2"),
        (at(16), "a", "missing_lag_history", None, "run-1"),
        (at(16), "gap", "no_current_reading", None, "run-1"),
        (at(16), "silent", "no_current_reading", None, "run-1"),
    ]
