"""Validate forecast requests and rebuild their point-in-time features for the requested hour.

Rejected requests keep their row, with the reason recorded in `status`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    lit,
    size,
    when,
)

from stationcast.config import (
    HOUR_KEY,
    LAG_COLUMNS,
    LAG_HOURS,
    SERVED_FEATURES,
    lag_name,
)
from stationcast.functions.times import (
    add_hours,
    hour_start,
    hours_between,
    parse_iso_timestamp,
)
from stationcast.functions.validity import (
    failed_checks,
    null_as_false,
    is_finite_non_negative,
    is_finite,
)
from stationcast.operators.datasets import (
    has_all_lags,
    with_calendar_features,
    with_deltas,
)
from stationcast.operators.hourly import hourly_state, get_states_at_offsets
from stationcast.operators.scaling import salted_left_join

OK = "ok"
INVALID_REQUEST = "invalid_request"
STATION_NOT_FOUND = "station_not_found"
MISSING_LAG_HISTORY = "missing_lag_history"
NO_CURRENT_READING = "no_current_reading"

RESOLVED_HOUR = "resolved_hour_timestamp"
LAG_OFFSETS = tuple(-hours for hours in LAG_HOURS)

_COUNT_COLUMNS = ("free_bikes_current", "empty_slots_current")


def is_ok() -> Column:
    return col("status") == OK


def _with_validation_status(
    requests: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    status = when(size("invalid_fields") == 0, OK).otherwise(INVALID_REQUEST)
    return requests.withColumn("invalid_fields", failed_checks(checks)).withColumn(
        "status", status
    )


def check_feature_requests(requests: DataFrame) -> DataFrame:
    """Validate precomputed feature vectors, adding `status` and `invalid_fields`.

    Coordinates and deltas only need to be finite. Deltas are not checked for consistency with the lags.
    """
    overrides = {
        name: is_finite_non_negative(name) for name in (*_COUNT_COLUMNS, *LAG_COLUMNS)
    } | {
        "hour_of_day": null_as_false(col("hour_of_day").between(0, 23)),
        "is_weekend": col("is_weekend").isNotNull(),
    }
    checks = {
        name: overrides[name] if name in overrides else is_finite(name)
        for name in SERVED_FEATURES
    }
    return _with_validation_status(requests, checks)


def validate_state_requests(requests: DataFrame) -> DataFrame:
    """Add `status`, `invalid_fields` and the client's timestamp truncated to the UTC hour."""
    parsed = requests.withColumn(
        RESOLVED_HOUR, parse_iso_timestamp(col("hour_timestamp"))
    )
    checks = {
        "station_id": col("station_id").isNotNull(),
        "hour_timestamp": col(RESOLVED_HOUR).isNotNull(),
    } | {name: is_finite_non_negative(name) for name in _COUNT_COLUMNS}
    return _with_validation_status(
        parsed.withColumn(RESOLVED_HOUR, hour_start(RESOLVED_HOUR)), checks
    )


def _lag_pivot_aggregates() -> list[Column]:
    """Return aggregates that pivot hourly states into the lag columns by their `age` in hours."""
    return [
        F.max(when(col("age") == k, col("free_bikes")))
        .cast("double")
        .alias(lag_name(k))
        for k in LAG_HOURS
    ]


def build_clock_lag_lookup(history: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Build a lookup table of bike counts one, two and three clock hours before each of `station_hours`."""
    states = get_states_at_offsets(history, station_hours, LAG_OFFSETS)
    exploded = states.withColumn("age", explode(lit(list(LAG_HOURS))))
    request_hour = add_hours("hour_timestamp", col("age")).alias("hour_timestamp")
    return exploded.groupBy("station_id", request_hour).agg(*_lag_pivot_aggregates())


def rebuild_features(
    validated: DataFrame, history: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build model features for the output of `validate_state_requests`, or set a rejection status.

    Current counts come from the request, coordinates from the current station record, and lags from the
    three clock hours before the requested hour. Readings at or after that hour are never used. Missing
    lags are not forward-filled: `missing_hours` lists them, newest first.
    """
    requests = validated.withColumn("hour_timestamp", when(is_ok(), col(RESOLVED_HOUR)))
    locations = stations.select(
        "station_id", "latitude", "longitude", lit(True).alias("known")
    )
    joined = salted_left_join(
        requests,
        HOUR_KEY,
        "request_id",
        build_clock_lag_lookup(history, requests),
        locations,
    )

    status = (
        when(~is_ok(), col("status"))
        .when(col("known").isNull(), STATION_NOT_FOUND)
        .when(~has_all_lags(), MISSING_LAG_HISTORY)
        .otherwise(OK)
    )
    missing = array(
        *(when(isnull(lag_name(k)), add_hours("hour_timestamp", -k)) for k in LAG_HOURS)
    )
    features = with_deltas(with_calendar_features(joined)).withColumn("status", status)
    return features.select(
        "request_id",
        "status",
        "invalid_fields",
        "station_id",
        col("hour_timestamp").alias(RESOLVED_HOUR),
        when(col("status") == MISSING_LAG_HISTORY, array_compact(missing)).alias(
            "missing_hours"
        ),
        *(when(is_ok(), col(name)).alias(name) for name in SERVED_FEATURES),
    )


def get_missing_history_rejections(features: DataFrame) -> DataFrame:
    """Return the requests that `rebuild_features` rejected for missing lag history, with the missing hours."""
    return features.filter(col("status") == MISSING_LAG_HISTORY).select(
        "request_id",
        "station_id",
        RESOLVED_HOUR,
        "missing_hours",
        size("missing_hours").alias("missing_count"),
    )


def build_network_features(
    history: DataFrame, stations: DataFrame, hour: Column
) -> DataFrame:
    """Build model features for every station at the given `hour` from stored readings."""
    is_recent = col("observed_at") >= add_hours(hour, -max(LAG_HOURS))
    states = hourly_state(
        history.filter(is_recent & (col("observed_at") < add_hours(hour, 1)))
    )
    is_current = col("age") == 0
    by_station = (
        states.withColumn("age", hours_between("hour_timestamp", hour))
        .groupBy("station_id")
        .agg(
            F.max(when(is_current, col("free_bikes"))).alias("free_bikes_current"),
            F.max(when(is_current, col("empty_slots"))).alias("empty_slots_current"),
            *_lag_pivot_aggregates(),
        )
    )
    status = (
        when(col("free_bikes_current").isNull(), NO_CURRENT_READING)
        .when(~has_all_lags(), MISSING_LAG_HISTORY)
        .otherwise(OK)
    )
    joined = stations.select("station_id", "latitude", "longitude").join(
        by_station, "station_id", "left"
    )
    return with_deltas(
        with_calendar_features(
            joined.withColumns({"hour_timestamp": hour, "status": status})
        )
    )


def with_actuals(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Add `actual_free_bikes`: the count reported in the hour after the requested hour, or null if none."""
    targets = predictions.withColumn("hour_timestamp", add_hours(RESOLVED_HOUR, 1))
    states = get_states_at_offsets(history, targets, [0])
    actuals = states.select(*HOUR_KEY, col("free_bikes").alias("actual_free_bikes"))
    return salted_left_join(targets, HOUR_KEY, "request_id", actuals).drop(
        "hour_timestamp"
    )
