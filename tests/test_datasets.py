from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stationcast import Store
from stationcast.config import DELTA_COLUMNS, HOUR_KEY, LAG_COLUMNS, TARGET, Periods
from stationcast.errors import NotEnoughDataError
from stationcast.jobs import datasets as dataset_jobs
from stationcast.jobs.importing import import_tables
from stationcast.jobs.ingestion import load_records
from stationcast.operators import datasets, hourly, splits
from stationcast.sources.table import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    get_scanned_days,
    create_df,
    collect_single_row,
    create_readings_df,
    record,
    create_records_df,
    collect_sorted_rows,
    create_stations_df,
)

DAY_RANGE = (at(0), at(24))

# Hour 8 has two readings and hour 13 has none.
SERIES = {
    at(8, 10): 5,
    at(9, microseconds=-1): 8,
    at(9): 9,
    at(10, 30): 10,
    at(11, 30): 11,
    at(12, 30): 12,
    at(14, 30): 20,
    at(15, 30): 21,
    at(16, 30): 22,
}


@pytest.fixture
def history(spark):
    return create_readings_df(
        spark,
        [
            (station_id, ts, bikes)
            for station_id in ("a", "unknown")
            for ts, bikes in SERIES.items()
        ],
    )


@pytest.fixture
def stations(spark):
    return create_stations_df(spark, "a", "silent")


def test_hourly_state_uses_latest_reading(history):
    assert collect_sorted_rows(hourly.hourly_state(history))[:2] == [
        ("a", at(8), at(9, microseconds=-1), 8, 32, 2),
        ("a", at(9), at(9), 9, 31, 1),
    ]


def test_coverage_runs_end_at_gaps(history):
    assert collect_sorted_rows(hourly.find_coverage_runs(hourly.hourly_state(history)))[
        :2
    ] == [
        ("a", at(8), at(12), 5, 6, None),
        ("a", at(14), at(16), 3, 3, 1),
    ]


def test_label_requires_reading_in_next_hour(history, stations):
    labelled_df = datasets.labelled_rows(history, stations)
    assert collect_sorted_rows(labelled_df)[0] == (
        "a",
        at(8),
        8,
        32,
        48.0,
        2.0,
        8,
        0,
        True,
        9,
    )
    assert collect_sorted_rows(labelled_df, "hour_of_day", TARGET) == [
        (8, 9),
        (9, 10),
        (10, 11),
        (11, 12),
        (14, 21),
        (15, 22),
    ]


def test_row_lags_span_gaps(history, stations):
    assert collect_sorted_rows(
        datasets.training_rows(history, stations, DAY_RANGE),
        "hour_of_day",
        *LAG_COLUMNS,
        *DELTA_COLUMNS,
    ) == [
        (11, 10, 9, 8, 1, 3),
        (14, 11, 10, 9, 9, 11),
        (15, 20, 11, 10, 1, 11),
    ]


def test_readings_outside_time_range_supply_labels_but_not_row_lags(history, stations):
    assert collect_sorted_rows(
        datasets.training_rows(history, stations, (at(9), at(15))),
        "hour_of_day",
        TARGET,
    ) == [(14, 21)]


def test_mid_hour_bounds_filter_on_hour_start(history, stations):
    labelled_df = datasets.labelled_rows(history, stations, (at(8, 30), at(10, 1)))
    assert collect_sorted_rows(labelled_df, "hour_of_day", TARGET) == [
        (9, 10),
        (10, 11),
    ]


def test_clock_lags_use_readings_before_time_range_and_are_null_for_missing_hours(
    history, stations
):
    lagged_df = datasets.clock_lag_rows(history, stations, (at(11), at(24)))
    assert collect_sorted_rows(lagged_df, "hour_of_day", *LAG_COLUMNS) == [
        (11, 10, 9, 8)
    ]

    after_gap_df = datasets.with_clock_lags(hourly.hourly_state(history)).filter(
        "station_id = 'a' AND free_bikes > 19"
    )
    assert collect_sorted_rows(after_gap_df, "free_bikes", *LAG_COLUMNS) == [
        (20, None, 12, 11),
        (21, 20, None, 12),
        (22, 21, 20, None),
    ]


def test_delta_column_requires_matching_lag_column(history, stations):
    df = datasets.with_deltas(
        datasets.with_row_lags(datasets.labelled_rows(history, stations), lags=[1, 6])
    )
    assert df.columns[-3:] == [
        "free_bikes_t_minus_1",
        "free_bikes_t_minus_6",
        "delta_1h",
    ]


def test_lag_reports(history, stations):
    assert collect_sorted_rows(
        datasets.lag_null_report(datasets.lagged_rows(history, stations, DAY_RANGE))
    ) == [(6, 1, 2, 3, 1, 3, 3, 3)]
    assert collect_sorted_rows(
        datasets.lag_skew_report(history, stations, DAY_RANGE)
    ) == [
        (1, 3, 1, 3, 1, 0, 0.0),
        (2, 3, 2, 4, 1, 1, 1.0),
        (3, 3, 2, 5, 0, 2, 4 / 3),
    ]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, store):
    readings = [
        (station_id, ts, bikes)
        for station_id in ("a", "moved", "renamed")
        for ts, bikes in SERIES.items()
    ]
    import_tables(
        store,
        create_stations_df(spark, "a", "moved", "renamed"),
        create_readings_df(spark, readings),
    )
    dataset_jobs.build_labelled(store)
    records_df = create_records_df(
        spark,
        record(1, latitude=48.0, longitude=2.0, observed_at=at(13, 5)),
        record(2, latitude=48.0, longitude=2.0, observed_at=at(9, 45), free_bikes=30),
        record(3, latitude=48.0, longitude=2.0, observed_at=at(15, 1)),
        record(4, station_id="moved", observed_at=at(17)),
        record(
            5, station_id="renamed", latitude=50.0, longitude=4.0, observed_at=at(9)
        ),
        record(6, station_id=None, observed_at=None),
    )
    load_records(store, records_df)

    changes = collect_sorted_rows(
        dataset_jobs.refresh_labelled(store, records_df),
        "station_id",
        "hour_of_day",
        "outcome",
    )
    assert changes == [
        ("a", 8, "updated"),
        ("a", 9, "updated"),
        ("a", 12, "inserted"),
        ("a", 13, "inserted"),
        *(("moved", hour, "updated") for hour in (8, 9, 10, 11, 14, 15)),
        ("moved", 16, "inserted"),
    ]
    assert_same_rows(
        store.labelled.read(),
        datasets.labelled_rows(store.history.read(), store.stations.read()),
    )
    assert dataset_jobs.refresh_labelled(store, records_df).isEmpty()
    assert store.labelled.head().number == 2


def test_refresh_without_location_changes_scans_only_affected_partitions(
    spark, store, monkeypatch
):
    readings = [("a", at(24 * day + hour), hour) for day in range(4) for hour in (8, 9)]
    import_tables(
        store, create_stations_df(spark, "a"), create_readings_df(spark, readings)
    )
    dataset_jobs.build_labelled(store)
    records_df = create_records_df(
        spark, record(1, latitude=48.0, longitude=2.0, observed_at=at(24 + 10))
    )
    load_records(store, records_df)

    scans, original_read = [], VersionedTable.read
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda *args: scans.append(original_read(*args)) or scans[-1],
    )
    assert collect_sorted_rows(
        dataset_jobs.refresh_labelled(store, records_df), "hour_timestamp", "outcome"
    ) == [(at(33), "inserted")]
    assert {day for scan in scans for day in get_scanned_days(scan) if day} == {
        "2026-03-02"
    }


def test_write_splits_partitions_by_split_and_reports_empty_splits(
    store, history, stations
):
    import_tables(store, stations, history.join(stations, "station_id", "semi"))
    summary_df = dataset_jobs.write_splits(
        store, Periods(at(0), at(10), at(15), at(24))
    )

    assert collect_sorted_rows(
        summary_df.filter("dataset = 'training'").drop("dataset")
    ) == [
        ("development", 2, at(11), at(14)),
        ("test", 1, at(15), at(15)),
        ("train", 0, None, None),
        ("validation", 2, at(11), at(14)),
    ]
    written_df = store.report("splits/block")
    assert collect_sorted_rows(
        written_df.filter("split_name = 'validation'"), "hour_of_day"
    ) == [(10,), (11,), (14,)]
    assert all("split_name=" in path for path in written_df.inputFiles())


def test_write_splits_writes_both_datasets_in_hour_order_with_one_sort(
    store, history, stations, monkeypatch
):
    import_tables(store, stations, history.join(stations, "station_id", "semi"))
    periods = Periods(at(0), at(10), at(15), at(24))
    sort_calls = []
    order_by = type(history).orderBy
    with monkeypatch.context() as patch:
        patch.setattr(
            type(history),
            "orderBy",
            lambda df, *cols: sort_calls.append(cols) or order_by(df, *cols),
        )
        dataset_jobs.write_splits(store, periods)
    assert len(sort_calls) == 1

    for name, build in {
        "block": datasets.labelled_rows,
        "training": datasets.training_rows,
    }.items():
        written_df = store.report(f"splits/{name}")
        expected_df = splits.with_split(
            build(history, stations, periods.block), periods
        )
        assert written_df.dtypes == expected_df.dtypes
        assert_same_rows(written_df, expected_df)
        paths = sorted(
            urlparse(path).path
            for path in written_df.inputFiles()
            if "=validation" in path
        )
        hours = [
            hour
            for path in paths
            for hour in pq.ParquetFile(path).read()["hour_of_day"].to_pylist()
        ]
        assert len(hours) > 1 and hours == sorted(hours)


def test_each_time_range_has_separate_training_dataset(store, history, stations):
    import_tables(store, stations, history.join(stations, "station_id", "semi"))
    full_day = Periods(start=at(0), end=at(24))
    half_day = Periods(start=at(0), end=at(12))
    dataset_jobs.build_training(store, full_day)
    dataset_jobs.build_training(store, half_day)
    assert store.training(full_day).read().count() == 3
    assert collect_single_row(store.training(half_day).read())["hour_of_day"] == 11
    assert "training_2026-03-01_to_2026-03-02" in store.training(full_day).root


def test_datasets_are_sorted_within_each_file(spark, tiny_dir):
    store = Store.scratch(spark, tiny_dir)
    dataset_jobs.write_splits(store, Periods())
    by_station_df = dataset_jobs.build_labelled(store)
    by_hour_df = store.report("splits/training")

    for written_df, sort_keys in (
        (by_station_df, HOUR_KEY),
        (by_hour_df, HOUR_KEY[::-1]),
    ):
        for path in written_df.inputFiles():
            table = pq.ParquetFile(urlparse(path).path).read(sort_keys)
            assert table.equals(
                table.sort_by([(name, "ascending") for name in sort_keys])
            )


def station_hours(spark, station_ids, hours):
    rows = [(station_id, at(hour)) for station_id in station_ids for hour in hours]
    return create_df(
        spark, {"station_id": "string", "hour_timestamp": "timestamp"}, rows
    )


def test_folds_order_rows_by_hour_then_station_id_code_point(spark):
    # The last two IDs would be swapped if sorted by UTF-16 code unit.
    station_ids = ["B", "a", "é", "～", "\U0001f6b2"]
    folds = splits.expanding_folds(station_hours(spark, reversed(station_ids), [1, 0]))

    expected_folds = [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]
    actual = collect_sorted_rows(
        folds.rows, "row_position", "station_id", "validation_fold"
    )
    assert actual == list(zip(range(10), station_ids * 2, expected_folds))
    assert [folds.train(fold).count() for fold in folds.numbers] == [4, 6, 8]
    assert [folds.train_size(fold) for fold in folds.numbers] == [4, 6, 8]


@pytest.mark.parametrize("hours", [0, 3])
def test_three_folds_require_at_least_four_rows(spark, hours):
    with pytest.raises(NotEnoughDataError, match="at least 4"):
        splits.expanding_folds(station_hours(spark, ["a"], range(hours)))
