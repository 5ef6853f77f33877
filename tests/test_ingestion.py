import os
import threading
from itertools import permutations

import pytest

from stationcast import Store
from stationcast.jobs import importing, ingestion
from stationcast.operators import merging, records
from stationcast.operators.scaling import get_covering_spans
from stationcast.operators.snapshots import route_snapshots, get_snapshot_arrivals
from stationcast.plans.ingestion import audit_stored_tables
from stationcast.sources import feeds, schemas
from tests.support import (
    at,
    get_scanned_days,
    make_station_record,
    create_df,
    collect_single_row,
    payload,
    create_readings_df,
    record,
    create_records_df,
    collect_sorted_rows,
    create_snapshots_df,
    create_stations_df,
)


def read_station_names(store):
    return collect_sorted_rows(store.stations.read(), "station_id", "station_name")


def bikes(store):
    return collect_sorted_rows(
        store.history.read(), "station_id", "observed_at", "free_bikes"
    )


def test_ingestion_keeps_latest_station_name_and_first_reading(spark, store):
    duplicate = make_station_record(
        name="Renamed", timestamp="2026-03-01T10:30:00+02:00", free_bikes=9
    )
    rejected = make_station_record(
        name="Never", timestamp="2026-03-01T09:00:00Z", empty_slots=-1
    )
    snapshots_df = create_snapshots_df(
        spark, payload(make_station_record(), duplicate), payload(rejected), "cut off {"
    )

    for _ in range(2):
        totals = collect_single_row(
            ingestion.sum_ingestion_counts(
                ingestion.ingest_snapshots(store, snapshots_df)
            )
        )
        assert list(totals.values()) == [3, 1, 3, 2, 2, 1]
        assert read_station_names(store) == [("a", "Renamed")]
        assert bikes(store) == [("a", at(8, 30), 8)]
        assert collect_sorted_rows(store.quarantine.read(), "snapshot_id", "error") == [
            (2, "validation_failed"),
            (3, "bad_snapshot"),
        ]
    assert store.history.head().number == 1


def test_imported_rows_are_ordered_before_all_arrivals(spark, store):
    importing.import_tables(
        store,
        create_stations_df(spark, "a", "b"),
        create_readings_df(spark, [("a", at(8, 30), 1)]),
    )
    records_df = create_records_df(
        spark,
        record(1, received_at=at(-9999)),
        record(2, station_id="A"),
        record(3, latitude=None),
    )

    assert ingestion.load_records(store, records_df) == 1
    assert read_station_names(store) == [
        ("A", "Mill Lane"),
        ("a", "Mill Lane"),
        ("b", "Station b"),
    ]
    assert bikes(store) == [("A", at(8, 30), 8), ("a", at(8, 30), 1)]
    assert collect_sorted_rows(store.rejected_records.read(), "record_id") == [(3,)]

    before = read_station_names(store), bikes(store)
    assert ingestion.load_records(store, create_records_df(spark)) == 0
    assert (read_station_names(store), bikes(store)) == before


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    early = record(1)
    late = record(2, station_name="Renamed", free_bikes=9)
    for index, batches in enumerate(permutations([early, late])):
        store = Store(spark, str(tmp_path / str(index)))
        for batch in batches:
            ingestion.upsert_accepted_records(
                store, records.get_record_arrivals(create_records_df(spark, batch))
            )
        assert read_station_names(store) == [("a", "Renamed")]
        assert bikes(store) == [("a", at(8, 30), 8)]


def test_readings_are_not_stored_when_station_upsert_fails(spark, store, monkeypatch):
    lookup_started = threading.Event()
    original_lookup = merging.readings_to_store

    def fail_after_lookup_starts(*_):
        assert lookup_started.wait(120)
        raise InterruptedError

    monkeypatch.setattr(
        merging,
        "readings_to_store",
        lambda *tables: lookup_started.set() or original_lookup(*tables),
    )
    monkeypatch.setattr(ingestion, "upsert_stations", fail_after_lookup_starts)
    with pytest.raises(InterruptedError):
        ingestion.ingest_snapshots(
            store, create_snapshots_df(spark, payload(make_station_record()))
        )
    assert bikes(store) == []


def test_rerun_completes_load_interrupted_between_writes(spark, store, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    snapshots_df = create_snapshots_df(spark, payload(make_station_record(), 5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "append_readings", interrupt)
        ingestion.ingest_snapshots(store, snapshots_df)
    assert (read_station_names(store), bikes(store)) == ([("a", "Mill Lane")], [])

    ingestion.ingest_snapshots(store, snapshots_df)
    assert (read_station_names(store), bikes(store)) == (
        [("a", "Mill Lane")],
        [("a", at(8, 30), 8)],
    )
    assert store.quarantine.read().count() == 1


@pytest.mark.parametrize(
    "text", ["0001-01-01T00:00+05:00", "1582-10-10", "9999-12-31T23:59-05:00"]
)
def test_reading_with_extreme_timestamp_is_stored_once(spark, store, text):
    arrivals_df = get_snapshot_arrivals(
        route_snapshots(
            create_snapshots_df(spark, payload(make_station_record(timestamp=text)))
        )
    )
    assert [ingestion.append_readings(store, arrivals_df) for _ in range(2)] == [1, 0]


def test_extreme_timestamps_do_not_break_partition_pruning(spark, store):
    importing.import_tables(
        store,
        create_stations_df(spark, "a"),
        create_readings_df(spark, [("a", at(24 * day), 1) for day in range(5)]),
    )
    timestamps = [
        "0001-01-01T00:00+05:00",
        "1582-10-10",
        "2026-03-03T00:00Z",
        "9999-12-31T23:59-05:00",
    ]
    arrivals_df = get_snapshot_arrivals(
        route_snapshots(
            create_snapshots_df(
                spark,
                payload(*(make_station_record(timestamp=ts) for ts in timestamps)),
            )
        )
    )

    assert [ingestion.append_readings(store, arrivals_df) for _ in range(2)] == [3, 0]
    history_df = store.history.read(get_covering_spans(arrivals_df, "observed_at"))
    assert history_df.count() == 4
    assert [day for day in get_scanned_days(history_df) if day.startswith("2026")] == [
        "2026-03-03"
    ]


def test_load_writes_only_stations_in_batch(spark, store):
    importing.import_tables(
        store, create_stations_df(spark, "a", "b", "c"), create_readings_df(spark, [])
    )
    ingestion.load_records(
        store,
        create_records_df(
            spark, record(1), record(2, station_id="b", latitude=49.0, longitude=3.0)
        ),
    )
    assert collect_sorted_rows(
        store.stations.written_since(1), "station_id", "moved_in"
    ) == [("a", 2), ("b", None)]


def test_json_files_are_read_as_snapshots(spark, tmp_path):
    payloads = {
        "17.json": payload(make_station_record(name="Gare de l’Est")),
        "poll-b.json": '{\n"network":\n{"stations": []}}',
    }
    for minute, (name, text) in enumerate(payloads.items()):
        (tmp_path / name).write_text(text, encoding="utf-8")
        os.utime(tmp_path / name, (0, at(9, minute).timestamp()))

    snapshots_df = feeds.read_snapshot_files(spark, str(tmp_path))
    first, second = collect_sorted_rows(
        snapshots_df, "fetched_at", "payload", "snapshot_id"
    )
    assert snapshots_df.dtypes == list(schemas.SNAPSHOTS.items())
    assert first == (at(9, 0), payloads["17.json"], 17)
    assert second[:2] == (at(9, 1), payloads["poll-b.json"])


def test_route_records_validates_station_and_reading_separately_and_writes_full_rows(
    spark, store
):
    records_df = create_records_df(
        spark,
        record(1),
        record(1),
        record(
            2,
            station_name=" ",
            latitude=float("nan"),
            longitude=999.0,
            free_bikes=32767,
        ),
        record(3, station_name=""),
        record(4, free_bikes=-1),
        record(5, station_id=""),
        record(6, observed_at=None, longitude=None),
    )
    assert collect_sorted_rows(
        ingestion.route_records(store, records_df), "record_id", *schemas.RECORD_FLAGS
    ) == [
        (1, True, True, True),
        (2, True, True, True),
        (3, False, True, False),
        (4, True, False, False),
        (5, False, False, False),
        (6, False, False, False),
    ]
    assert collect_sorted_rows(store.accepted_records.read(), "record_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(store.rejected_records.read(), *schemas.RECORDS)[
        1
    ] == tuple(record(4, free_bikes=-1).values())


def test_station_changes_are_classified_against_stored_values(spark):
    before_df = create_stations_df(spark, "same", "moved")
    after_df = create_df(
        spark,
        schemas.STATIONS,
        [
            ("same", "Station same", 48.0, 2.0),
            ("moved", "Station moved", 49.0, 3.5),
            ("new", "New", 0.0, 0.0),
        ],
    )
    outcomes = collect_sorted_rows(
        merging.classify_station_changes(before_df, after_df), "station_id", "outcome"
    )
    assert outcomes == [
        ("moved", "updated"),
        ("new", "inserted"),
        ("same", "unchanged"),
    ]


def test_conflicts_count_each_differing_record_once(spark):
    history_df = create_readings_df(spark, [("stored", at(8, 30), 30)])
    records_df = create_records_df(
        spark,
        record(1, station_id="stored"),
        record(1, station_id="stored"),
        record(2, station_id="stored", free_bikes=30, empty_slots=10),
        record(3, station_id="stored", free_bikes=35),
        record(5, empty_slots=13),
        record(4),
        record(6, station_id="repeat"),
        record(7, station_id="repeat"),
    )
    assert collect_sorted_rows(
        merging.find_conflicting_readings(
            history_df, records.get_record_arrivals(records_df)
        )
    ) == [
        ("a", at(8, 30), "feed", 8, 12, 1, 0),
        ("stored", at(8, 30), "history", 30, 10, 2, 22),
    ]


def test_all_constraints_are_reported_for_empty_load(spark):
    violations_df = records.count_constraint_violations(
        create_records_df(spark), create_readings_df(spark, [])
    )
    assert (
        collect_sorted_rows(violations_df, "violations", "checked_records")
        == [(0, 0)] * 11
    )


def test_audit_detects_violations_of_constraints_parquet_does_not_enforce(spark):
    stations_df = create_df(
        spark, schemas.STATIONS, [("a", "A", 1.0, 1.0), ("a", None, 1.0, 1.0)]
    )
    history_df = create_df(
        spark,
        schemas.READINGS,
        [
            ("a", at(1), 1, 1),
            ("a", at(1), -1, 1),
            ("b", at(1), 1, None),
            ("b", at(2), 1, 1),
            (None, at(1), 1, 1),
        ],
    )
    assert collect_sorted_rows(
        records.count_stored_table_violations(stations_df, history_df).filter(
            "violations > 0"
        )
    ) == [
        ("availability_history", "duplicate_key", 1, 5),
        ("availability_history", "empty_slots_null", 1, 5),
        ("availability_history", "free_bikes_range", 1, 5),
        ("availability_history", "station_id_null", 1, 5),
        ("availability_history", "unknown_station", 2, 5),
        ("stations", "duplicate_key", 1, 2),
        ("stations", "station_name_null", 1, 2),
    ]


def test_loading_sample_queue_violates_no_constraints(spark, tiny_dir):
    audit = collect_sorted_rows(
        audit_stored_tables(spark, tiny_dir), "violations", "checked_rows"
    )
    assert len(audit) == 13
    assert all(
        violations == 0 and checked_rows > 0 for violations, checked_rows in audit
    )
