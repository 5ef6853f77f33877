"""DuckDB SQL reference queries for `stationcast.plans.datasets`."""

from stationcast.plans.inputs_sql import (
    CLOCK_LAGGED,
    FOLDED,
    LABELLED,
    LOADED,
    RECORDS,
    TRAIN_END,
    TRAINING,
    VALIDATION_END,
    labelled,
)

HOURLY_STATE = f"WITH {LABELLED} SELECT * FROM hourly"

LABELLED_DATASET = f"WITH {LABELLED} SELECT * FROM labelled"

REFRESH_LABELLED_DATASET = f"""
WITH {LABELLED}, {RECORDS}, {LOADED}, {labelled("loaded_history", "loaded_stations", "new_")},
changed AS (FROM new_labelled EXCEPT FROM labelled)
SELECT changed.*, if(old.station_id IS NULL, 'inserted', 'updated') AS outcome
FROM changed
LEFT JOIN labelled old ON old.station_id = changed.station_id AND old.hour_timestamp = changed.hour_timestamp"""

TRAINING_DATASET = f"WITH {TRAINING} SELECT * FROM training"

CLOCK_LAG_DATASET = f"WITH {CLOCK_LAGGED} SELECT * FROM clock_lagged"

LAG_SKEW_REPORT = f"""
WITH {TRAINING},
lags AS (SELECT unnest([1, 2, 3]) AS lag_number),
compared AS (
    SELECT b.lag_number, date_diff('hour', source.hour_timestamp, b.hour_timestamp) AS age,
        abs(source.free_bikes_current - clock.free_bikes) AS difference
    FROM (SELECT *, unnest([1, 2, 3]) AS lag_number FROM numbered WHERE n > 3) b
    JOIN numbered source ON source.station_id = b.station_id AND source.n = b.n - b.lag_number
    LEFT JOIN hourly clock
        ON clock.station_id = b.station_id AND clock.hour_timestamp = b.hour_timestamp - to_hours(b.lag_number)
)
SELECT lag_number, count(age) AS row_count, count(*) FILTER (age > lag_number) AS stale_rows,
    max(age) AS max_age_hours, count(age) - count(difference) AS missing_clock_rows,
    count(*) FILTER (difference > 0) AS differing_rows, avg(difference) AS mean_abs_difference
FROM lags LEFT JOIN compared USING (lag_number) GROUP BY lag_number"""

LAG_NULL_REPORT = f"""
WITH {TRAINING}
SELECT count(*) AS rows_before,
    count(*) FILTER (n <= 1) AS missing_lag_1, count(*) FILTER (n <= 2) AS missing_lag_2,
    count(*) FILTER (n <= 3) AS missing_lag_3,
    missing_lag_1 AS missing_delta_1h, missing_lag_3 AS missing_delta_3h, missing_lag_3 AS rows_dropped,
    (SELECT count(*) FROM training) AS rows_after
FROM numbered"""

CHRONOLOGICAL_SPLIT = f"""
WITH {TRAINING},
hours AS (
    SELECT 'block' AS dataset, hour_timestamp FROM block
    UNION ALL SELECT 'training', hour_timestamp FROM training
),
splits AS (
    SELECT unnest(['block', 'training']) AS dataset, *
    FROM (VALUES
        ('train', TIMESTAMP '-infinity', {TRAIN_END}),
        ('validation', {TRAIN_END}, {VALIDATION_END}),
        ('test', {VALIDATION_END}, TIMESTAMP 'infinity'),
        ('development', TIMESTAMP '-infinity', {VALIDATION_END})
    ) spans(split_name, opens, closes)
)
SELECT s.dataset, split_name, count(hour_timestamp) AS row_count,
    min(hour_timestamp) AS first_hour, max(hour_timestamp) AS last_hour
FROM splits s LEFT JOIN hours h ON h.dataset = s.dataset AND hour_timestamp >= opens AND hour_timestamp < closes
GROUP BY ALL"""

EXPANDING_FOLDS = f"WITH {FOLDED} SELECT station_id, hour_timestamp, row_position, validation_fold FROM folded"

FEATURE_SET_VECTORS = f"""
WITH {TRAINING},
cores AS (
    SELECT *, [free_bikes_current, empty_slots_current, hour_of_day, is_weekend::INT]::DOUBLE[] AS core
    FROM block
)
SELECT 'core' AS feature_set_name, station_id, hour_timestamp, core AS features, free_bikes_next_hour FROM cores
UNION ALL
SELECT 'core_plus_capacity', station_id, hour_timestamp, core || [core[1] + core[2]], free_bikes_next_hour
FROM cores
UNION ALL
SELECT 'core_plus_lat_lon', station_id, hour_timestamp, core || [latitude, longitude], free_bikes_next_hour
FROM cores
UNION ALL
SELECT 'core_plus_lat_lon_plus_lags', station_id, hour_timestamp,
    core || [t.latitude, t.longitude, free_bikes_t_minus_1, free_bikes_t_minus_2, free_bikes_t_minus_3,
        delta_1h, delta_3h],
    t.free_bikes_next_hour
FROM training t JOIN cores USING (station_id, hour_timestamp)"""
