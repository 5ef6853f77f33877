import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from stationcast.config import READING_KEY
from stationcast.sources import files
from stationcast.sources.schemas import READINGS
from stationcast.sources.table import VersionedTable
from tests.support import (
    at,
    get_scanned_days,
    get_physical_plan,
    create_readings_df,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "readings"), READINGS, READING_KEY, day_of="observed_at"
    )


def bikes(df):
    return collect_sorted_rows(df, "station_id", "observed_at", "free_bikes")


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == list(READINGS.items())
    assert table.read().isEmpty()


def test_appends_add_rows_and_latest_upsert_wins(spark, table):
    table.append(create_readings_df(spark, [("a", at(1), 1), ("b", at(1), 1)]))
    table.append(create_readings_df(spark, [("a", at(30), 2)]))
    assert "Exchange" not in get_physical_plan(table.read())

    table.upsert(create_readings_df(spark, [("a", at(1), 3), ("c", at(1), 3)]))
    written_df = table.upsert(create_readings_df(spark, [("c", at(1), 4)]))
    table.upsert(create_readings_df(spark, []))
    expected = [("a", at(1), 3), ("a", at(30), 2), ("b", at(1), 1), ("c", at(1), 4)]
    assert bikes(written_df) == [("c", at(1), 4)]
    assert bikes(table.read()) == expected
    assert table.superseded_folders() == []

    table.compact()
    assert bikes(table.read()) == expected
    assert "Exchange" not in get_physical_plan(table.read())
    assert len(table.superseded_folders()) == 5


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(create_readings_df(spark, [("a", at(1), 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("free_bikes", lit(9)))
    assert bikes(snapshot_df) == [("a", at(1), 1)]
    assert bikes(table.read()) == [("a", at(1), 9)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_readings_df(spark, [("a", at(1), 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("free_bikes", raise_error("stopped for the test"))
        )
    assert bikes(table.read()) == [("a", at(1), 1)]


def test_uncommitted_files_are_not_read(spark, table):
    with pytest.raises(InterruptedError), table.versions.write("append") as folder:
        create_readings_df(spark, [("lost", at(1), 1)]).write.parquet(folder)
        raise InterruptedError
    table.append(create_readings_df(spark, [("a", at(1), 1)]))
    assert bikes(table.read()) == [("a", at(1), 1)]


def test_tagged_write_is_idempotent(spark, table):
    table.tagged("batch-1").append(create_readings_df(spark, [("a", at(1), 1)]))
    replayed_df = table.tagged("batch-1").append(
        create_readings_df(spark, [("a", at(1), 2)])
    )
    table.tagged("batch-2").append(create_readings_df(spark, [("a", at(2), 3)]))
    assert bikes(replayed_df) == [("a", at(1), 1)]
    assert bikes(table.read()) == [("a", at(1), 1), ("a", at(2), 3)]


def test_auto_compaction_limits_live_folder_count(spark, table, monkeypatch):
    monkeypatch.setattr("stationcast.sources.table.FOLD_SIZE", 2)
    table.replace(create_readings_df(spark, [("old", at(-99), 0)]))
    [initial_version] = table.head().live
    for batch_id in range(9):
        tagged_table = table.tagged(str(batch_id))
        for _ in range(2):
            tagged_table.append(create_readings_df(spark, [("new", at(batch_id), 0)]))
            tagged_table.upsert(
                create_readings_df(spark, [("new", at(batch_id // 2), batch_id)])
            )

    assert [version.writes for version in table.head().live] == [1, 8, 8, 1, 1]
    assert initial_version in table.head().live
    assert [free_bikes for _, _, free_bikes in bikes(table.read())] == [
        1,
        3,
        5,
        7,
        8,
        0,
        0,
        0,
        0,
        0,
    ]


def test_latest_commit_is_found_without_directory_listing(table, monkeypatch):
    for commit_index in range(100):
        with table.versions.write(notes={"last": commit_index}):
            pass
    probed_paths, is_file = [], files.is_file
    monkeypatch.setattr(
        files,
        "is_file",
        lambda spark, path: probed_paths.append(path) or is_file(spark, path),
    )
    monkeypatch.delattr(files, "list_names")
    assert table.head().notes == {"last": 99}
    assert len(probed_paths) <= 15


def test_incremental_read_returns_rows_written_since_commit(spark, table):
    for hour in range(3):
        table.append(create_readings_df(spark, [("a", at(hour), hour)]))
    assert collect_sorted_rows(table.written_since(1), "free_bikes") == [(1,), (2,)]
    table.compact()
    assert table.written_since(3).isEmpty()
    assert table.written_since(2) is None
    assert table.written_since(None) is None


def test_legacy_commit_markers_raise_instead_of_reading_as_empty(spark, table):
    files.write_text(
        spark, f"{table.root}/_commits/0000000001-0a1b2c3d.append.untagged", ""
    )
    with pytest.raises(ValueError, match="version 0.1"):
        table.read()


def test_spans_are_half_open_and_prune_date_partitions(spark, table):
    timestamps = [
        at(24, microseconds=-1),
        at(24),
        at(48, microseconds=-1),
        at(48),
        at(100),
    ]
    table.append(
        create_readings_df(spark, [("a", timestamp, 1) for timestamp in timestamps])
    )

    filtered_df = table.read([(at(24), at(48)), (at(99), at(101))])
    assert collect_sorted_rows(filtered_df, "observed_at") == [
        (timestamps[1],),
        (timestamps[2],),
        (timestamps[4],),
    ]
    assert get_scanned_days(filtered_df) == ["2026-03-02", "2026-03-05"]
    assert collect_sorted_rows(
        table.read([(None, at(24)), (at(99), None)]), "observed_at"
    ) == [(timestamps[0],), (timestamps[4],)]
    assert table.read([]).isEmpty()


def test_base_dataset_is_read_until_replaced_and_never_modified(spark, tmp_path):
    base_path = tmp_path / "base"
    create_readings_df(spark, [("a", at(1), 1), ("b", at(1), 1)]).write.parquet(
        str(base_path)
    )
    original_files = sorted(base_path.iterdir())
    table = VersionedTable(
        spark,
        str(tmp_path / "readings"),
        READINGS,
        READING_KEY,
        "observed_at",
        str(base_path),
    )

    table.upsert(create_readings_df(spark, [("a", at(1), 2)]))
    assert bikes(table.read()) == [("a", at(1), 2), ("b", at(1), 1)]
    table.replace(create_readings_df(spark, []))
    assert bikes(table.read()) == []
    assert sorted(base_path.iterdir()) == original_files


def test_report_returns_latest_version(spark, store):
    with pytest.raises(FileNotFoundError):
        store.report("numbers")
    store.save_report("numbers", spark.range(2))
    store.save_report("numbers", spark.range(5, 6))
    assert collect_sorted_rows(store.report("numbers")) == [(5,)]
