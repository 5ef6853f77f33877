"""DuckDB reference queries for the plans in `stationcast.plans.exploration`."""

from stationcast.plans.inputs_sql import HISTORY, IN_BLOCK, LABELLED

_MEANS = """count(*) AS row_count, avg(free_bikes_current) AS avg_free_bikes_current,
    avg(free_bikes_next_hour) AS avg_free_bikes_next_hour"""

_SUMMARY = """
summary AS (
    SELECT station_id, count(*) AS row_count, avg(free_bikes_current) AS avg_free_bikes,
        max(free_bikes_current + empty_slots_current) AS capacity
    FROM labelled GROUP BY ALL
),
measures AS (
    SELECT unnest(['coverage', 'avg_free_bikes', 'capacity']) AS measure_name,
        unnest([row_count, avg_free_bikes, capacity]::DOUBLE[]) AS amount
    FROM summary
)"""

_MISSING = """
missing AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS utc_date
    FROM (SELECT min(hour_timestamp)::DATE AS first_day, max(hour_timestamp)::DATE AS last_day FROM labelled)
    EXCEPT SELECT hour_timestamp::DATE FROM labelled
)"""

# Histogram bins for `measures`. Values and edges are multiplied by 30 before comparison to avoid inexact division.
_BINS = """
bounds AS (
    SELECT measure_name, if(min(amount) = max(amount), 0.5, 0) AS margin,
        min(amount) - margin AS lo, max(amount) + margin AS hi
    FROM measures GROUP BY measure_name
),
bins AS (
    SELECT b.measure_name, bin_number, lo + (bin_number - 1) * (hi - lo) / 30 AS lower_edge,
        lo + bin_number * (hi - lo) / 30 AS upper_edge, count(amount) AS size
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin_number FROM bounds) b
    LEFT JOIN measures m ON m.measure_name = b.measure_name
        AND (amount - lo) * 30 >= (bin_number - 1) * (hi - lo)
        AND ((amount - lo) * 30 < bin_number * (hi - lo) OR bin_number = 30)
    GROUP BY ALL
)"""

EXPLORATION_REPORT = f"""
WITH {LABELLED}, {_SUMMARY}, {_MISSING}
SELECT count(*) AS labelled_rows, count(DISTINCT station_id) AS station_count,
    (SELECT count(*) FROM missing) AS missing_day_count,
    avg(({IN_BLOCK})::INT) AS block_share,
    (SELECT hour_of_day FROM labelled GROUP BY 1 ORDER BY avg(free_bikes_current), 1 LIMIT 1) AS lowest_hour,
    nullif(corr(free_bikes_current, free_bikes_next_hour), 'NaN') AS target_correlation,
    (SELECT quantile_cont(capacity::DOUBLE, 0.5) FROM summary) AS median_capacity,
    (SELECT nullif(corr(capacity, avg_free_bikes), 'NaN') FROM summary) AS capacity_correlation
FROM labelled"""

DATASET_PROFILE = f"""
WITH {LABELLED},
extents AS (SELECT 'all' AS extent, * FROM labelled UNION ALL SELECT 'block', * FROM block)
SELECT extent, count(station_id) AS row_count,
    count(free_bikes_current + empty_slots_current + latitude + longitude + free_bikes_next_hour)
        AS complete_rows,
    count(DISTINCT station_id) AS station_count, count(DISTINCT hour_timestamp) AS hour_count,
    min(hour_timestamp) AS first_hour, max(hour_timestamp) AS last_hour
FROM (VALUES ('all'), ('block')) names(extent) LEFT JOIN extents USING (extent) GROUP BY extent"""

DAILY_COUNTS = f"""
WITH {LABELLED}
SELECT hour_timestamp::DATE AS utc_date, count(*) AS row_count, {IN_BLOCK} AS in_block
FROM labelled GROUP BY ALL"""

MISSING_DAYS = f"WITH {LABELLED}, {_MISSING} SELECT utc_date, count(*) OVER () AS missing_day_count FROM missing"

STATION_COVERAGE_RUNS = f"""
WITH {LABELLED},
starts AS (
    SELECT station_id, hour_timestamp AS run_start FROM hourly
    EXCEPT SELECT station_id, hour_timestamp + INTERVAL 1 HOUR FROM hourly
),
runs AS (
    SELECT h.station_id, run_start, max(hour_timestamp) AS run_end, count(*) AS run_hours,
        sum(reading_count)::BIGINT AS reading_count
    FROM hourly h ASOF JOIN starts s ON s.station_id = h.station_id AND hour_timestamp >= run_start
    GROUP BY ALL
)
SELECT *, date_diff('hour', lag(run_end) OVER (PARTITION BY station_id ORDER BY run_start), run_start) - 1
    AS gap_hours_before
FROM runs"""

# Exact values for the counts that `approx_daily_coverage` estimates.
EXACT_DAILY_COVERAGE = f"""
WITH {HISTORY},
days AS (
    SELECT observed_at::DATE AS utc_date, count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
        count(DISTINCT (station_id, hour(observed_at))) AS station_hours
    FROM history GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT station_id) FROM history WHERE observed_at::DATE <= utc_date) AS stations_to_date
FROM days"""

HOURLY_PROFILE = (
    f"WITH {LABELLED} SELECT hour_of_day, {_MEANS} FROM labelled GROUP BY ALL"
)

WEEKEND_PROFILE = f"""
WITH {LABELLED}
SELECT is_weekend, hour_of_day, if(is_weekend, 'Weekend', 'Weekday') AS day_type, {_MEANS}
FROM labelled GROUP BY ALL"""

DAY_OF_WEEK_PROFILE = f"""
WITH {LABELLED}
SELECT day_of_week, hour_of_day, dayname(hour_timestamp) AS day_name, is_weekend,
    count(*) AS row_count, avg(free_bikes_current) AS avg_free_bikes_current
FROM labelled GROUP BY ALL"""

TARGET_CORRELATION = f"""
WITH {LABELLED}
SELECT count(*) AS row_count, nullif(corr(free_bikes_current, free_bikes_next_hour), 'NaN') AS correlation
FROM labelled"""

CURRENT_VS_NEXT_COUNTS = f"""
WITH {LABELLED}, totals AS (SELECT free_bikes_current, count(*) AS total FROM labelled GROUP BY ALL)
SELECT free_bikes_current, free_bikes_next_hour, count(*) AS row_count,
    count(*) / any_value(total) AS share_of_current
FROM labelled JOIN totals USING (free_bikes_current) GROUP BY ALL"""

TARGET_HISTOGRAM = f"""
WITH {LABELLED},
measures AS (SELECT 'target' AS measure_name, free_bikes_next_hour::DOUBLE AS amount FROM labelled), {_BINS}
SELECT bin_number, lower_edge, upper_edge, size AS row_count FROM bins"""

STATION_SUMMARY = f"WITH {LABELLED}, {_SUMMARY} SELECT * FROM summary"

CAPACITY_CORRELATION = f"""
WITH {LABELLED}, {_SUMMARY}
SELECT count(*) AS station_count, nullif(corr(capacity, avg_free_bikes), 'NaN') AS correlation FROM summary"""

STATION_ACTIVE_DAYS = f"""
WITH {LABELLED}
SELECT station_id, count(DISTINCT hour_timestamp::DATE) AS active_days,
    (SELECT count(DISTINCT hour_timestamp::DATE) FROM block) AS block_days
FROM block GROUP BY station_id"""

STATION_DISTRIBUTIONS = f"""
WITH {LABELLED}, {_SUMMARY},
amounts AS (
    FROM measures
    UNION ALL SELECT 'active_days', count(DISTINCT hour_timestamp::DATE) FROM block GROUP BY station_id
)
SELECT measure_name, count(amount) AS station_count, avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value, min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1,
    quantile_cont(amount, 0.5) AS median_value, quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value
FROM (SELECT unnest(['coverage', 'avg_free_bikes', 'capacity', 'active_days']) AS measure_name)
LEFT JOIN amounts USING (measure_name) GROUP BY measure_name"""

STATION_HISTOGRAMS = f"""
WITH {LABELLED}, {_SUMMARY}, {_BINS}
SELECT measure_name, bin_number, lower_edge, upper_edge, size AS station_count FROM bins"""

SAMPLE_STATION_SERIES = f"""
WITH {LABELLED}
SELECT station_id, hour_timestamp,
    dense_rank() OVER (ORDER BY md5('42' || station_id), station_id)::INT AS sample_rank,
    row_number() OVER (PARTITION BY station_id ORDER BY hour_timestamp)::INT AS series_index,
    free_bikes_current, free_bikes_next_hour
FROM labelled QUALIFY sample_rank <= 3"""

EMPTY_AND_FULL_SPELLS = f"""
WITH {HISTORY},
marked AS (
    SELECT *, CASE WHEN free_bikes + empty_slots = 0 THEN 'out_of_service'
        WHEN free_bikes = 0 THEN 'empty' WHEN empty_slots = 0 THEN 'full' END AS shortage
    FROM history
),
linked AS (
    SELECT *,
        (date_diff('hour', date_trunc('hour', lag(observed_at) OVER w), date_trunc('hour', observed_at)) <= 1
            AND lag(shortage) OVER w = shortage) IS NOT TRUE AS starts,
        CASE WHEN lead(observed_at) OVER w < date_trunc('hour', observed_at) + INTERVAL 2 HOUR
            THEN lead(observed_at) OVER w END AS next_at
    FROM marked WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, min(observed_at) AS started_at, shortage, max(observed_at) AS last_seen_at,
    arg_max_null(next_at, observed_at) AS ended_at, count(*) AS reading_count,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY observed_at) AS spell FROM linked)
WHERE shortage IS NOT NULL
GROUP BY station_id, spell, shortage"""
