"""DuckDB reference queries for the plans in `stationcast.plans.diagnostics` that do not fit tree models."""

from stationcast.plans.inputs_sql import (
    CLOCK_LAGGED,
    CORE_FEATURES,
    LABELLED,
    LINEAR_BASELINE,
    TRAIN_END,
    VALIDATION_END,
    accuracy_metrics_sql,
    least_squares_sql,
    linear_prediction_sql,
)

_AUTOREGRESSIVE_FEATURES = (
    "free_bikes_current",
    "free_bikes_t_minus_1",
    "free_bikes_t_minus_2",
    "free_bikes_t_minus_3",
)

PERSISTENCE_OUTLIERS = f"""
WITH {LABELLED},
misses AS (
    SELECT station_id, hour_timestamp, free_bikes_current, free_bikes_next_hour,
        free_bikes_next_hour - free_bikes_current AS residual, abs(residual) AS abs_residual
    FROM labelled WHERE hour_timestamp >= {TRAIN_END} AND hour_timestamp < {VALIDATION_END}
),
quartiles AS (SELECT quantile_cont(abs_residual::DOUBLE, [0.25, 0.75]) AS q FROM misses),
fenced AS (SELECT *, (SELECT q[2] + 1.5 * (q[2] - q[1]) FROM quartiles) AS fence FROM misses)
SELECT *, count(*) OVER () / (SELECT count(*) FROM misses) AS outlier_share,
    row_number() OVER (ORDER BY abs_residual DESC, station_id, hour_timestamp) AS error_rank
FROM fenced WHERE abs_residual > fence"""

PERSISTENCE_ERROR_BY_HOUR = f"""
WITH {LABELLED}
SELECT hour_of_day, count(*) AS row_count, avg(free_bikes_next_hour - free_bikes_current) AS mean_residual,
    {accuracy_metrics_sql("free_bikes_current")}
FROM labelled GROUP BY hour_of_day"""

# The absolute errors whose quartiles `approx_residual_fence` estimates.
LINEAR_ABSOLUTE_ERRORS = f"""
WITH {LINEAR_BASELINE}
SELECT abs(free_bikes_next_hour - {linear_prediction_sql(CORE_FEATURES)}) AS abs_residual
FROM (SELECT *, 0 AS fit FROM labelled) JOIN weights USING (fit)"""

WALK_FORWARD_BACKTEST = f"""
WITH {LABELLED},
days AS (SELECT DISTINCT hour_timestamp::DATE AS fit FROM block WHERE hour_timestamp >= {TRAIN_END}),
{least_squares_sql("FROM block JOIN days ON hour_timestamp < fit", CORE_FEATURES)}
SELECT fit AS utc_date, train_rows, count(*) AS day_rows, {accuracy_metrics_sql(linear_prediction_sql(CORE_FEATURES))},
    sqrt(avg((free_bikes_next_hour - free_bikes_current) ^ 2)) AS persistence_rmse
FROM block JOIN weights ON fit = hour_timestamp::DATE GROUP BY fit, train_rows"""

MULTI_HOUR_FORECAST = f"""
WITH {CLOCK_LAGGED},
{least_squares_sql(f"SELECT *, 0 AS fit FROM clock_lagged WHERE hour_timestamp < {VALIDATION_END}", _AUTOREGRESSIVE_FEATURES)},
rolled AS (
    SELECT station_id, hour_timestamp, {linear_prediction_sql(_AUTOREGRESSIVE_FEATURES)} AS p1,
        {linear_prediction_sql(("p1", *_AUTOREGRESSIVE_FEATURES[:3]))} AS p2, {linear_prediction_sql(("p2", "p1", *_AUTOREGRESSIVE_FEATURES[:2]))} AS p3
    FROM (SELECT *, 0 AS fit FROM clock_lagged) JOIN weights USING (fit)
    WHERE hour_timestamp >= {VALIDATION_END}
),
outlook AS (
    SELECT station_id, hour_timestamp, unnest([1, 2, 3]) AS horizon, unnest([p1, p2, p3]) AS prediction
    FROM rolled
)
SELECT o.*, h.free_bikes AS actual_free_bikes
FROM outlook o
LEFT JOIN hourly h ON h.station_id = o.station_id AND h.hour_timestamp = o.hour_timestamp + to_hours(horizon)"""

ERROR_BY_HORIZON = f"""
SELECT horizon, count(*) AS forecasts, count(actual_free_bikes) AS matched_forecasts,
    sqrt(avg((actual_free_bikes - free_bikes) ^ 2)) AS persistence_rmse,
    avg(abs(actual_free_bikes - free_bikes)) AS persistence_mae,
    sqrt(avg((actual_free_bikes - prediction) ^ 2)) AS rmse, avg(abs(actual_free_bikes - prediction)) AS mae
FROM ({MULTI_HOUR_FORECAST}) JOIN (WITH {LABELLED} FROM hourly) USING (station_id, hour_timestamp)
GROUP BY horizon"""
