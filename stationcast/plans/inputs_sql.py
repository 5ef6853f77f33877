"""Common table expressions that the other `*_sql` modules build on.

They are written for clarity, and by other means than the library where possible: self-joins in place of
windows, `DISTINCT ON` in place of aggregates. All times are UTC wall times.
"""

from __future__ import annotations

from collections.abc import Sequence

IN_BLOCK = "hour_timestamp >= TIMESTAMP '2026-01-01' AND hour_timestamp < TIMESTAMP '2026-03-16'"
TRAIN_END = "TIMESTAMP '2026-03-11'"
VALIDATION_END = "TIMESTAMP '2026-03-13'"

CORE_FEATURES = (
    "free_bikes_current",
    "empty_slots_current",
    "hour_of_day",
    "is_weekend::INT",
)

HISTORY = """
history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(observed_at)) AS observed_at) FROM availability_history
)"""

RECORDS = """
records AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(received_at)) AS received_at,
        make_timestamp(epoch_us(observed_at)) AS observed_at
    )
    FROM feed_records
),
arrivals AS (
    SELECT *, received_at AS arrived_at, record_id AS arrival_id, 0 AS arrival_index
    FROM records
    WHERE station_id <> '' AND station_name <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND observed_at IS NOT NULL AND free_bikes BETWEEN 0 AND 32767 AND empty_slots BETWEEN 0 AND 32767
)"""

# The stored tables after `arrivals` have been loaded into them.
LOADED = """
last_arrivals AS (
    SELECT DISTINCT ON (station_id) station_id, station_name, latitude, longitude
    FROM arrivals ORDER BY arrived_at DESC, arrival_id DESC, arrival_index DESC
),
loaded_stations AS (
    FROM last_arrivals UNION ALL BY NAME FROM stations ANTI JOIN last_arrivals USING (station_id)
),
first_arrivals AS (
    SELECT DISTINCT ON (station_id, observed_at)
        station_id, observed_at, free_bikes::INT AS free_bikes, empty_slots::INT AS empty_slots,
        arrived_at, arrival_id
    FROM arrivals ORDER BY arrived_at, arrival_id, arrival_index
),
added AS (FROM first_arrivals ANTI JOIN history USING (station_id, observed_at)),
loaded_history AS (FROM history UNION ALL BY NAME FROM added)"""


def instant(text: str) -> str:
    """An expression for the instant that ISO-8601 `text` stands for, or null."""
    clock = "([01][0-9]|2[0-3]):[0-5][0-9]"
    shape = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{clock}(:[0-5][0-9]([.][0-9]+)?)?(Z|[+-]{clock})?)?"
    local = f"left(regexp_replace({text}, '(Z|[+-]..:..)$', ''), 26)"
    offset = f"nullif(ltrim(regexp_extract({text}, '[+-]..:..$'), '+'), '')"
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '0000%'
        THEN try_cast({local} AS TIMESTAMP) - coalesce(try_cast({offset} || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        END"""


def labelled(readings: str, stations: str, prefix: str = "") -> str:
    """The tables `<prefix>hourly` and `<prefix>labelled` over the given readings and stations."""
    return f"""
{prefix}hourly AS (
    SELECT DISTINCT ON (station_id, hour_timestamp)
        station_id, hour_timestamp, observed_at, free_bikes, empty_slots,
        count(*) OVER (PARTITION BY station_id, hour_timestamp) AS reading_count
    FROM (SELECT *, date_trunc('hour', observed_at) AS hour_timestamp FROM {readings})
    ORDER BY observed_at DESC
),
{prefix}labelled AS (
    SELECT h.station_id, h.hour_timestamp,
        h.free_bikes AS free_bikes_current, h.empty_slots AS empty_slots_current, s.latitude, s.longitude,
        hour(h.hour_timestamp)::INT AS hour_of_day, (isodow(h.hour_timestamp) % 7)::INT AS day_of_week,
        isodow(h.hour_timestamp) > 5 AS is_weekend, later.free_bikes AS free_bikes_next_hour
    FROM {prefix}hourly h
    JOIN {prefix}hourly later
        ON later.station_id = h.station_id AND later.hour_timestamp = h.hour_timestamp + INTERVAL 1 HOUR
    JOIN {stations} s ON s.station_id = h.station_id
)"""


def clock_lag_joins(station: str, hour: str) -> str:
    """Joins that make the states one, two and three hours before `hour` available as `h1`, `h2` and `h3`."""
    return "\n".join(
        f"LEFT JOIN hourly h{k} ON h{k}.station_id = {station} AND h{k}.hour_timestamp = {hour} - INTERVAL {k} HOUR"
        for k in (1, 2, 3)
    )


LABELLED = f"""{HISTORY}, {labelled("history", "stations")},
block AS (FROM labelled WHERE {IN_BLOCK})"""

TRAINING = f"""{LABELLED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour_timestamp) AS n FROM block),
training AS (
    SELECT b.* EXCLUDE (n),
        b1.free_bikes_current::DOUBLE AS free_bikes_t_minus_1,
        b2.free_bikes_current::DOUBLE AS free_bikes_t_minus_2,
        b3.free_bikes_current::DOUBLE AS free_bikes_t_minus_3,
        (b.free_bikes_current - b1.free_bikes_current)::DOUBLE AS delta_1h,
        (b.free_bikes_current - b3.free_bikes_current)::DOUBLE AS delta_3h
    FROM numbered b
    JOIN numbered b1 ON b1.station_id = b.station_id AND b1.n = b.n - 1
    JOIN numbered b2 ON b2.station_id = b.station_id AND b2.n = b.n - 2
    JOIN numbered b3 ON b3.station_id = b.station_id AND b3.n = b.n - 3
)"""

CLOCK_LAGGED = f"""{LABELLED},
clock_lagged AS (
    SELECT b.*,
        h1.free_bikes::DOUBLE AS free_bikes_t_minus_1,
        h2.free_bikes::DOUBLE AS free_bikes_t_minus_2,
        h3.free_bikes::DOUBLE AS free_bikes_t_minus_3,
        (b.free_bikes_current - h1.free_bikes)::DOUBLE AS delta_1h,
        (b.free_bikes_current - h3.free_bikes)::DOUBLE AS delta_3h
    FROM block b {clock_lag_joins("b.station_id", "b.hour_timestamp")}
    WHERE h1.free_bikes + h2.free_bikes + h3.free_bikes IS NOT NULL
)"""

FOLDED = f"""{TRAINING},
positioned AS (
    SELECT *, row_number() OVER (ORDER BY hour_timestamp, station_id) - 1 AS row_position, count(*) OVER () AS n
    FROM training WHERE hour_timestamp < {VALIDATION_END}
),
folded AS (
    SELECT *, CASE WHEN row_position >= n - n // 4 THEN 3 WHEN row_position >= n - 2 * (n // 4) THEN 2
        WHEN row_position >= n - 3 * (n // 4) THEN 1 ELSE 0 END AS validation_fold
    FROM positioned
)"""


def accuracy_metrics_sql(prediction: str) -> str:
    """The select list `rmse, mae, r2` for a prediction of the next hour's bikes."""
    error = f"(free_bikes_next_hour::DOUBLE - {prediction})"
    return f"""sqrt(avg({error} ^ 2)) AS rmse, avg(abs({error})) AS mae,
    CASE WHEN count(*) < 2 THEN NULL
        WHEN count(DISTINCT free_bikes_next_hour) = 1 THEN bool_and({error} = 0)::DOUBLE
        ELSE 1 - avg({error} ^ 2) / var_pop(free_bikes_next_hour) END AS r2"""


def least_squares_sql(rows: str, features: Sequence[str]) -> str:
    """The table `weights`, with an ordinary least-squares fit for each value of `fit` in the query `rows`.

    It solves the normal equations by Gaussian elimination on the covariances `c<step>_<i>_<j>`.
    """
    variables = [*features, "free_bikes_next_hour"]
    size = len(features)
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    moments = [f"avg({variable}) AS m{i}" for i, variable in enumerate(variables)]
    moments += [
        f"covar_pop({variables[i]}, {variables[j]}) AS c0_{i}_{j}" for i, j in pairs
    ]

    def over_pivot(value: str, k: int) -> str:
        return f"CASE WHEN c{k}_{k}_{k} > 1e-9 THEN ({value}) / c{k}_{k}_{k} ELSE 0 END"

    steps = [
        ", ".join(
            f"c{k}_{i}_{j} - {over_pivot(f'c{k}_{k}_{i} * c{k}_{k}_{j}', k)} AS c{k + 1}_{i}_{j}"
            for i, j in pairs
            if i > k
        )
        for k in range(size - 1)
    ]
    for k in reversed(range(size)):
        known = "".join(f" - c{k}_{k}_{j} * w{j}" for j in range(k + 1, size))
        steps.append(f"{over_pivot(f'c{k}_{k}_{size}{known}', k)} AS w{k}")
    steps.append(
        f"m{size}" + "".join(f" - w{k} * m{k}" for k in range(size)) + " AS intercept"
    )

    query = f"SELECT fit, count(*) AS train_rows, {', '.join(moments)} FROM ({rows}) GROUP BY fit"
    for step in steps:
        query = f"SELECT *, {step} FROM ({query})"
    return f"weights AS MATERIALIZED ({query})"


def linear_prediction_sql(features: Sequence[str]) -> str:
    """An expression that applies a row of `weights`."""
    return (
        "(intercept"
        + "".join(f" + w{k} * {feature}" for k, feature in enumerate(features))
        + ")"
    )


LINEAR_BASELINE = f"""{LABELLED},
{least_squares_sql(f"SELECT *, 0 AS fit FROM block WHERE hour_timestamp < {TRAIN_END}", CORE_FEATURES)}"""
