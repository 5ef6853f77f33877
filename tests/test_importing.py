import pytest

from stationcast.errors import TableValidationError
from stationcast.jobs import importing, ingestion
from stationcast.sources import feeds, schemas
from tests.support import (
    at,
    create_df,
    create_readings_df,
    record,
    create_records_df,
    collect_sorted_rows,
    create_stations_df,
)

# Synthetic exports with deliberate data quality issues, as (row, expected outcome) pairs.
STATION_CASES = [
    ((1, "a", "Old", 1.0, 1.0), "duplicate_key"),
    ((2, "a", "", 999.0, 1.0), "loaded"),
    ((3, "a", None, 1.0, 1.0), "null_value"),
    ((4, "b", "Only broken", None, 1.0), "null_value"),
]
READING_CASES = [
    ((1, "a", at(8, 30), -1, 1), "out_of_range"),
    ((2, "a", at(8, 30), 32767, 0), "loaded"),
    ((3, "a", at(8, 30), 32767, 0), "duplicate_key"),
    ((4, "a", at(8, 30, microseconds=1), 1, 1), "loaded"),
    ((5, "b", at(1), 1, 1), "unknown_station"),
    ((6, "b", at(1), 1, 1), "unknown_station"),
    ((7, "A", at(1), 1, 32768), "out_of_range"),
    ((8, "A", None, -1, 1), "null_value"),
]


def test_import_exports_loads_or_quarantines_every_row_and_is_idempotent(spark, store):
    stations_df = create_df(
        spark, schemas.EXPORTED_STATIONS, [row for row, _ in STATION_CASES]
    )
    history_df = create_df(
        spark, schemas.EXPORTED_HISTORY, [row for row, _ in READING_CASES]
    )
    for _ in range(2):
        outcomes = collect_sorted_rows(
            importing.import_exports(store, stations_df, history_df),
            "table_name",
            "row_id",
            "outcome",
        )
        assert [outcome for _, _, outcome in outcomes] == [
            outcome for _, outcome in READING_CASES + STATION_CASES
        ]
        assert collect_sorted_rows(store.stations.read(), *schemas.STATIONS) == [
            ("a", "", 999.0, 1.0)
        ]
        assert store.import_quarantine.read().count() == 9

    assert ingestion.load_records(store, create_records_df(spark, record(1))) == 0
    assert collect_sorted_rows(store.history.read(), "free_bikes") == [(1,), (32767,)]


def test_import_tables_rejects_invalid_tables_and_leaves_store_unchanged(spark, store):
    importing.import_tables(
        store,
        create_stations_df(spark, "a"),
        create_readings_df(spark, [("a", at(1), 1)]),
    )
    with pytest.raises(
        TableValidationError, match="1 times unknown_station in availability_history"
    ):
        importing.import_tables(
            store,
            create_stations_df(spark, "b"),
            create_readings_df(spark, [("c", at(1), 1)]),
        )
    assert (
        collect_sorted_rows(store.stations.read(), "station_id")
        == collect_sorted_rows(store.history.read(), "station_id")
        == [("a",)]
    )


def test_export_with_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    renamed_df = create_stations_df(spark, "a").withColumnRenamed(
        "station_name", "name"
    )
    renamed_df.write.parquet(feeds.STATIONS.path_in(str(tmp_path)))
    with pytest.raises(TableValidationError, match="lacks the columns station_name"):
        feeds.STATIONS.read_checked(spark, str(tmp_path))
