"""DuckDB SQL equivalents of `stationcast.plans.serving`, for results that do not depend on tree models."""

from stationcast.plans.ingestion_sql import ROUTED_SNAPSHOTS
from stationcast.plans.inputs_sql import (
    CORE_FEATURES,
    HISTORY,
    LABELLED,
    LINEAR_BASELINE,
    LOADED,
    TRAINING,
    VALIDATION_END,
    clock_lag_joins,
    instant,
    labelled,
    linear_prediction_sql,
)


def _check_sql(name: str, condition: str) -> str:
    return f"CASE WHEN ({condition}) IS NOT TRUE THEN '{name}' END"


def _finite_checks_sql(*column_names: str) -> str:
    return ", ".join(_check_sql(name, f"isfinite({name})") for name in column_names)


def _non_negative_checks_sql(*column_names: str) -> str:
    return ", ".join(
        _check_sql(name, f"isfinite({name}) AND {name} >= 0") for name in column_names
    )


_CHECKED_VECTORS = f"""
vectors AS (
    SELECT *, [name FOR name IN [
        {_non_negative_checks_sql("free_bikes_current", "empty_slots_current")},
        {_check_sql("hour_of_day", "hour_of_day BETWEEN 0 AND 23")},
        {_check_sql("is_weekend", "is_weekend IS NOT NULL")},
        {_finite_checks_sql("latitude", "longitude")},
        {_non_negative_checks_sql("free_bikes_t_minus_1", "free_bikes_t_minus_2", "free_bikes_t_minus_3")},
        {_finite_checks_sql("delta_1h", "delta_3h")}
    ] IF name IS NOT NULL] AS invalid_fields
    FROM feature_requests
)"""

_CHECKED_STATES = f"""
states AS (
    SELECT *, [name FOR name IN [
        {_check_sql("station_id", "station_id IS NOT NULL")},
        {_check_sql("hour_timestamp", "resolved IS NOT NULL")},
        {_non_negative_checks_sql("free_bikes_current", "empty_slots_current")}
    ] IF name IS NOT NULL] AS invalid_fields
    FROM (SELECT *, date_trunc('hour', {instant("hour_timestamp")}) AS resolved FROM state_requests)
)"""


def _feature_lookup_sql(stations_table: str) -> str:
    return f"""{_CHECKED_STATES},
looked_up AS (
    SELECT r.*, s.latitude, s.longitude,
        [h1.free_bikes, h2.free_bikes, h3.free_bikes]::DOUBLE[] AS lags,
        CASE WHEN len(invalid_fields) > 0 THEN 'invalid_request'
            WHEN s.station_id IS NULL THEN 'station_not_found'
            WHEN list_count(lags) < 3 THEN 'missing_lag_history' ELSE 'ok' END AS status
    FROM states r LEFT JOIN {stations_table} s ON s.station_id = r.station_id
    {clock_lag_joins("r.station_id", "r.resolved")}
),
features AS (
    SELECT request_id, status, station_id,
        if(status = 'invalid_request', NULL, resolved) AS resolved_hour_timestamp, complete.* EXCLUDE (request_id)
    FROM looked_up LEFT JOIN (
        SELECT request_id, free_bikes_current, empty_slots_current,
            hour(resolved)::INT AS hour_of_day, isodow(resolved) > 5 AS is_weekend, latitude, longitude,
            lags[1] AS free_bikes_t_minus_1, lags[2] AS free_bikes_t_minus_2, lags[3] AS free_bikes_t_minus_3,
            free_bikes_current - lags[1] AS delta_1h, free_bikes_current - lags[3] AS delta_3h
        FROM looked_up WHERE status = 'ok'
    ) complete USING (request_id)
)"""


VALIDATE_FEATURE_REQUESTS = f"""
WITH {_CHECKED_VECTORS}
SELECT request_id, if(len(invalid_fields) = 0, 'ok', 'invalid_request') AS status, invalid_fields FROM vectors"""

RESOLVE_STATE_REQUESTS = f"""
WITH {_CHECKED_STATES}
SELECT request_id, if(len(invalid_fields) = 0, 'ok', 'invalid_request') AS status, invalid_fields,
    resolved AS resolved_hour_timestamp
FROM states"""

REQUEST_FEATURES = (
    f"WITH {LABELLED}, {_feature_lookup_sql('stations')} SELECT * FROM features"
)

MISSING_LAG_HOURS = f"""
WITH {LABELLED}, {_feature_lookup_sql("stations")}
SELECT request_id, station_id, resolved AS resolved_hour_timestamp,
    [resolved - to_hours(k) FOR k IN [1, 2, 3] IF lags[k] IS NULL] AS missing_hours,
    (3 - list_count(lags))::INT AS missing_count
FROM looked_up WHERE status = 'missing_lag_history'"""

PROMOTE_AND_SCORE = f"""
WITH {LINEAR_BASELINE}, {_CHECKED_VECTORS},
valid AS (SELECT *, 0 AS fit FROM vectors WHERE len(invalid_fields) = 0)
SELECT 1 AS stage, request_id, 'persistence' AS model_run_id, free_bikes_current AS predicted_free_bikes_next_hour
FROM valid
UNION ALL
SELECT 2, request_id, 'linear', {linear_prediction_sql(CORE_FEATURES)} FROM valid JOIN weights USING (fit)"""

# The columns of `snapshots_to_forecasts` that do not depend on the model.
FEATURES_AFTER_INGESTION = f"""
WITH {HISTORY}, {ROUTED_SNAPSHOTS}, {LOADED}, {labelled("loaded_history", "loaded_stations")},
{_feature_lookup_sql("loaded_stations")}
SELECT request_id, status, resolved_hour_timestamp, latitude, longitude,
    free_bikes_t_minus_1, free_bikes_t_minus_2, free_bikes_t_minus_3
FROM features"""

# The columns of `forecast_all_stations` that do not depend on the model.
NEWEST_STATION_STATES = f"""
WITH {LABELLED},
asked AS (SELECT station_id, (SELECT max(hour_timestamp) FROM hourly) AS hour_timestamp FROM stations)
SELECT a.*, CASE WHEN h0.free_bikes IS NULL THEN 'no_current_reading'
        WHEN h1.free_bikes + h2.free_bikes + h3.free_bikes IS NULL THEN 'missing_lag_history'
        ELSE 'ok' END AS status,
    h0.free_bikes AS free_bikes_current, h0.empty_slots AS empty_slots_current,
    h1.free_bikes::DOUBLE AS free_bikes_t_minus_1, h2.free_bikes::DOUBLE AS free_bikes_t_minus_2,
    h3.free_bikes::DOUBLE AS free_bikes_t_minus_3
FROM asked a LEFT JOIN hourly h0 ON h0.station_id = a.station_id AND h0.hour_timestamp = a.hour_timestamp
{clock_lag_joins("a.station_id", "a.hour_timestamp")}"""

# The columns of `request_backtest` that do not depend on the model.
REQUEST_OUTCOMES_BY_DAY = f"""
WITH {LABELLED}, {_feature_lookup_sql("stations")}
SELECT resolved::DATE AS utc_date, count(*) AS scored_requests, count(h.free_bikes) AS matched_requests,
    sqrt(avg((h.free_bikes - free_bikes_current) ^ 2)) AS persistence_rmse,
    avg(abs(h.free_bikes - free_bikes_current)) AS persistence_mae
FROM looked_up r
LEFT JOIN hourly h ON h.station_id = r.station_id AND h.hour_timestamp = resolved + INTERVAL 1 HOUR
WHERE status = 'ok' AND resolved >= {VALIDATION_END} GROUP BY ALL"""

_FEATURE_VALUES = (
    "COLUMNS('_current$|^hour_of_day$|^is_weekend$|itude$|_t_minus_|^delta_')"
)

FEATURE_DRIFT_REPORT = f"""
WITH {TRAINING}, {_CHECKED_VECTORS},
fitted AS (
    UNPIVOT (SELECT {_FEATURE_VALUES}::DOUBLE FROM training WHERE hour_timestamp < {VALIDATION_END})
    ON COLUMNS(*) INTO NAME feature_name VALUE x
),
asked AS (
    UNPIVOT (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS utc_date, {_FEATURE_VALUES}::DOUBLE
        FROM vectors WHERE len(invalid_fields) = 0
    ) ON COLUMNS(* EXCLUDE (utc_date)) INTO NAME feature_name VALUE x
),
pooled AS (
    SELECT *, 0 AS is_dev FROM asked
    UNION ALL BY NAME
    SELECT *, 1 AS is_dev FROM fitted JOIN (SELECT DISTINCT utc_date, feature_name FROM asked) USING (feature_name)
),
shares AS (
    SELECT *,
        sum(is_dev) OVER up_to / sum(is_dev) OVER whole
            - sum(1 - is_dev) OVER up_to / sum(1 - is_dev) OVER whole AS gap,
        x NOT BETWEEN min(x) FILTER (is_dev = 1) OVER whole AND max(x) FILTER (is_dev = 1) OVER whole AS outside
    FROM pooled WINDOW whole AS (PARTITION BY utc_date, feature_name), up_to AS (whole ORDER BY x)
)
SELECT utc_date, feature_name, count(*) FILTER (is_dev = 1) AS dev_rows, count(*) FILTER (is_dev = 0) AS request_rows,
    avg(x) FILTER (is_dev = 1) AS dev_mean, avg(x) FILTER (is_dev = 0) AS request_mean,
    max(abs(gap)) AS ks_distance, count(*) FILTER (outside) AS outside_rows
FROM shares GROUP BY ALL HAVING dev_rows > 0"""
