"""Helpers for building test data and comparing results against reference SQL."""

import importlib
import json
import math
import os
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb

from stationcast.config import SERVED_FEATURES, as_utc
from stationcast.sources import feeds, schemas
from stationcast.sources.schemas import create_small_df

FEEDS = (
    feeds.STATIONS,
    feeds.HISTORY,
    feeds.SNAPSHOTS,
    feeds.RECORDS,
    feeds.STATE_REQUESTS,
    feeds.FEATURE_REQUESTS,
    feeds.EXPORTED_STATIONS,
    feeds.EXPORTED_HISTORY,
)

BASE_TIME = datetime(2026, 3, 1, tzinfo=UTC)

FEATURE_VECTOR = dict(
    zip(
        SERVED_FEATURES, (14.0, 6.0, 17, False, 51.5, -0.25, 13.0, 11.0, 10.0, 1.0, 4.0)
    )
)


def at(hours, minutes=0, **kwargs):
    """Return a timestamp offset from `BASE_TIME` (Sunday, 2026-03-01 00:00 UTC)."""
    return BASE_TIME + timedelta(hours=hours, minutes=minutes, **kwargs)


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or from tuples in schema order."""
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    return create_small_df(spark, row_dicts, schema)


def create_stations_df(spark, *station_ids):
    rows = [
        (station_id, f"Station {station_id}", 48.0 + i, 2.0 + i)
        for i, station_id in enumerate(station_ids)
    ]
    return create_df(spark, schemas.STATIONS, rows)


def create_readings_df(spark, rows):
    """Create a readings DataFrame from `(station_id, timestamp, bikes)` tuples, with 40 docks per station."""
    return create_df(
        spark,
        schemas.READINGS,
        [(station_id, ts, bikes, 40 - bikes) for station_id, ts, bikes in rows],
    )


def make_station_record(**changes):
    """Return a valid snapshot record for a synthetic station, with optional field overrides."""
    return {
        "id": "a",
        "name": "Mill Lane",
        "latitude": 51.5,
        "longitude": -0.25,
        "timestamp": "2026-03-01T08:30:00Z",
        "free_bikes": 8,
        "empty_slots": 12,
    } | changes


def payload(*stations):
    return json.dumps({"network": {"stations": list(stations)}})


def create_snapshots_df(spark, *payloads, first_id=1):
    """Create a snapshots DataFrame with arrival times one minute apart, in payload order."""
    rows = [
        (snapshot_id, at(9, snapshot_id), text)
        for snapshot_id, text in enumerate(payloads, start=first_id)
    ]
    return create_df(spark, schemas.SNAPSHOTS, rows)


def record(record_id, **changes):
    """Return a valid queue record for a synthetic station, with optional field overrides."""
    return {
        "record_id": record_id,
        "received_at": at(9, record_id),
        "station_id": "a",
        "station_name": "Mill Lane",
        "latitude": 51.5,
        "longitude": -0.25,
        "observed_at": at(8, 30),
        "free_bikes": 8,
        "empty_slots": 12,
    } | changes


def create_records_df(spark, *records):
    return create_df(spark, schemas.RECORDS, records)


def feature_requests(spark, *changes):
    """Create one request per dict of overrides to `FEATURE_VECTOR`, with IDs starting at 0."""
    rows = [
        {"request_id": i, "received_at": at(0)} | FEATURE_VECTOR | overrides
        for i, overrides in enumerate(changes)
    ]
    return create_df(spark, schemas.FEATURE_REQUESTS, rows)


def state_requests(spark, *requests):
    """Create requests from `(station_id, timestamp string, bikes)` tuples, with IDs starting at 0."""
    rows = [
        (i, at(0), station_id, ts_text, bikes, 5.0)
        for i, (station_id, ts_text, bikes) in enumerate(requests)
    ]
    return create_df(spark, schemas.STATE_REQUESTS, rows)


def _plain(value):
    if isinstance(value, datetime):
        return as_utc(value)
    return [_plain(item) for item in value] if isinstance(value, list) else value


def _sort_key(row):
    """Return a key that sorts on exact values first, so floating-point error does not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _to_tuples(table):
    return [
        tuple(map(_plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_dicts(df):
    return [dict(zip(df.columns, row)) for row in _to_tuples(df.toArrow())]


def collect_single_row(df):
    [row] = collect_dicts(df)
    return row


def get_reference_sql(plan):
    """Return the reference SQL for a plan, or None if it has none."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def run_sql(folder, sql):
    """Run DuckDB SQL against the tables in an export folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = feed.path_in(folder)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(feed.name)
        return connection.sql(sql).to_arrow_table()


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(_to_tuples(actual), key=_sort_key),
        sorted(_to_tuples(expected), key=_sort_key),
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual_df, expected_df):
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_matches_sql(df, folder, sql):
    try:
        assert_same_table(df.toArrow(), run_sql(folder, sql))
    except AssertionError as exc:
        exc.add_note(f"on the tables in {folder}")
        raise


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_days(df):
    """Return the distinct `day` partition values of a DataFrame's input files, sorted."""
    return sorted(
        {path.partition("/day=")[2].partition("/")[0] for path in df.inputFiles()}
    )


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the Spark jobs started in the `with` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    jobs = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs += map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(group_id)
    )
