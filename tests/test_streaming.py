"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import itertools
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from stationcast import Store
from stationcast.jobs.importing import import_tables
from stationcast.jobs.ingestion import load_records, with_station_details
from stationcast.operators import snapshots
from stationcast.operators.datasets import labelled_rows
from stationcast.operators.hourly import hourly_state
from stationcast.plans import datasets_sql, ingestion_sql, streams_sql
from stationcast.sources import feeds, files
from stationcast.sources.schemas import READINGS
from stationcast.streaming.closed_hours import (
    finish_closed_hours,
    late_records,
    start_closed_hours,
)
from stationcast.streaming.hourly import start_hourly_state
from stationcast.streaming.ingestion import (
    start_record_ingestion,
    start_snapshot_ingestion,
)
from stationcast.streaming.scoring import start_feature_scoring, start_state_scoring
from stationcast.streaming.settled_hours import open_hours, start_settled_hours
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_station_record,
    feature_requests,
    payload,
    create_readings_df,
    record,
    create_records_df,
    collect_sorted_rows,
    state_requests,
    create_stations_df,
)


class LandingZone:
    """Streaming source directory for one feed. Each file is read as a separate micro-batch."""

    def __init__(self, spark, feed, tmp_path):
        self.spark = spark
        self.feed = feed
        self.folder = tmp_path / "landing"
        self.numbers = itertools.count()
        self.folder.mkdir()

    def add(self, df):
        self._land(df.toArrow())

    def add_shuffled(self, export_folder, num_files):
        table = pq.read_table(self.feed.path_in(export_folder))
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        for file_index in range(num_files):
            self._land(table.take(shuffled_indices[file_index::num_files]))

    def _land(self, table):
        staging_path = self.folder.with_name("draft")
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")

    def stream(self):
        return self.feed.stream(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def run_through_stops(monkeypatch):
    """Return a runner that injects a failure right after each given commit number and restarts the job."""

    def run(job, *fail_after_commits):
        commit_counter = itertools.count(1)
        publish_text = files.publish_text

        def publish_and_inject_failure(spark, path, text):
            publish_text(spark, path, text)
            if next(commit_counter) in fail_after_commits:
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(files, "publish_text", publish_and_inject_failure)
        for _ in fail_after_commits:
            with pytest.raises(
                (StreamingQueryException, InterruptedError),
                match="stopped for the test",
            ):
                job()
        job()

    return run


def test_snapshot_ingestion_matches_batch_after_restarts(
    spark, tiny_dir, tmp_path, run_through_stops
):
    store = Store(spark, str(tmp_path / "store"), tiny_dir)
    landing = LandingZone(spark, feeds.SNAPSHOTS, tmp_path)
    landing.add_shuffled(tiny_dir, 3)
    run_through_stops(
        lambda: start_snapshot_ingestion(store, landing.stream()).awaitTermination(),
        2,
        7,
    )

    history_df = with_station_details(store.history.read().select(*READINGS), store)
    assert_matches_sql(history_df, tiny_dir, ingestion_sql.INGEST_SNAPSHOTS)
    assert_matches_sql(
        store.snapshot_counts.read(), tiny_dir, ingestion_sql.INGESTION_SUMMARY
    )
    rejected_df = snapshots.get_rejected_records(
        snapshots.route_snapshots(feeds.SNAPSHOTS.read_in(spark, tiny_dir))
    )
    assert_same_rows(store.quarantine.read(), rejected_df)


def test_json_files_are_ingested_on_arrival(spark, store, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    query = start_snapshot_ingestion(
        store, feeds.stream_snapshot_files(spark, str(landing)), "100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            staging_path = tmp_path / "draft"
            staging_path.write_text(
                payload(
                    make_station_record(),
                    make_station_record(id=f"station {file_number}"),
                )
            )
            staging_path.rename(landing / f"{file_number}.json")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.history.read(), "station_id", "arrival_id") == [
        ("a", 1),
        ("station 1", 1),
        ("station 2", 2),
    ]


def test_record_ingestion_matches_batch_after_restarts(
    spark, tiny_dir, tmp_path, run_through_stops
):
    store = Store(spark, str(tmp_path / "store"), tiny_dir)
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)
    landing.add_shuffled(tiny_dir, 3)
    run_through_stops(
        lambda: start_record_ingestion(store, landing.stream()).awaitTermination(), 3, 6
    )

    history_df = store.history.read().selectExpr(*READINGS, "arrival_id AS record_id")
    assert_matches_sql(history_df, tiny_dir, ingestion_sql.APPEND_OBSERVATIONS)
    rejected_sql = (
        f"SELECT record_id FROM ({ingestion_sql.VALIDATE_RECORDS}) WHERE NOT accepted"
    )
    assert_matches_sql(
        store.rejected_records.read().select("record_id"), tiny_dir, rejected_sql
    )


def test_hourly_states_and_labelled_rows_match_batch_after_restart(
    spark, tiny_dir, tmp_path, run_through_stops
):
    store = Store(spark, str(tmp_path / "store"), tiny_dir)
    landing = LandingZone(spark, feeds.HISTORY, tmp_path)
    landing.add_shuffled(tiny_dir, 3)
    run_through_stops(
        lambda: start_hourly_state(
            store, landing.stream(), label=True
        ).awaitTermination(),
        3,
    )

    assert_matches_sql(store.hourly.read(), tiny_dir, datasets_sql.HOURLY_STATE)
    assert_matches_sql(store.labelled.read(), tiny_dir, datasets_sql.LABELLED_DATASET)


def test_enabling_labelling_backfills_existing_hours(spark, tiny_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"), tiny_dir)
    landing = LandingZone(spark, feeds.HISTORY, tmp_path)
    landing.add_shuffled(tiny_dir, 2)
    for label in (False, True):
        start_hourly_state(store, landing.stream(), label=label).awaitTermination()

    assert_matches_sql(store.hourly.read(), tiny_dir, datasets_sql.HOURLY_STATE)
    assert_matches_sql(store.labelled.read(), tiny_dir, datasets_sql.LABELLED_DATASET)


def test_incremental_datasets_match_full_rebuild_after_restarts(
    spark, tiny_dir, tmp_path, run_through_stops
):
    store = Store(spark, str(tmp_path / "store"), tiny_dir)
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)
    landing.add_shuffled(tiny_dir, 2)
    run_through_stops(
        lambda: start_record_ingestion(
            store, landing.stream(), datasets=True
        ).awaitTermination(),
        1,
        4,
        6,
        10,
    )

    history_df = store.history.read()
    assert_matches_sql(
        history_df.selectExpr(*READINGS, "arrival_id AS record_id"),
        tiny_dir,
        ingestion_sql.APPEND_OBSERVATIONS,
    )
    assert_same_rows(store.hourly.read(), hourly_state(history_df))
    assert_same_rows(
        store.labelled.read(), labelled_rows(history_df, store.stations.read())
    )


def test_every_reading_is_settled_open_or_late_despite_station_clock_skew(
    spark, store, tmp_path, run_through_stops
):
    landing = LandingZone(spark, feeds.HISTORY, tmp_path)
    future_timestamp = at(24 * 365 * 4)

    def process_available():
        start_settled_hours(store, landing.stream()).awaitTermination()

    landing.add(
        create_readings_df(
            spark,
            [("a", at(8, 10), 1), ("a", at(10, 59), 2), ("ahead", future_timestamp, 9)],
        )
    )
    process_available()
    assert store.settled_hours.read().isEmpty()

    landing.add(create_readings_df(spark, [("a", at(8, 20), 3), ("b", at(11), 4)]))
    run_through_stops(process_available, 2, 3)
    assert collect_sorted_rows(store.settled_hours.read()) == [
        ("a", at(8), at(8, 20), 3, 37, 2)
    ]

    landing.add(
        create_readings_df(
            spark, [("a", at(8, 30), 5), ("ahead", at(9), 6), ("b", at(13), 7)]
        )
    )
    process_available()
    assert collect_sorted_rows(
        store.settled_hours.read(), "station_id", "free_bikes"
    ) == [("a", 2), ("a", 3), ("ahead", 6)]
    assert collect_sorted_rows(open_hours(store), "free_bikes") == [(4,), (7,), (9,)]
    assert collect_sorted_rows(store.late_readings.read(), "free_bikes") == [(5,)]


def test_drained_queue_publishes_same_hours_regardless_of_delivery_order(
    spark, store, tiny_dir, tmp_path, run_through_stops
):
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)
    landing.add_shuffled(tiny_dir, 3)
    run_through_stops(lambda: finish_closed_hours(store, landing.stream()), 5, 10)
    assert_matches_sql(
        store.closed_hours.read(), tiny_dir, streams_sql.STREAM_CLOSED_HOURS
    )


def test_hour_is_published_once_and_late_records_are_tracked_separately(
    spark, store, tmp_path
):
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)

    def process_batch(*records):
        landing.add(create_records_df(spark, *records))
        start_closed_hours(
            store, landing.stream(), None, disorder=timedelta(minutes=30)
        ).awaitTermination()
        return collect_sorted_rows(
            store.closed_hours.read(), "hour_timestamp", "free_bikes"
        )

    future_dated = record(2, observed_at=at(90))
    assert (
        process_batch(
            record(1),
            future_dated,
            record(3, received_at=at(11), observed_at=at(8, 59)),
        )
        == []
    )

    out_of_order = record(
        4, received_at=at(10, 59), observed_at=at(8, 45), free_bikes=20
    )
    invalid = record(5, received_at=at(11, 30), station_id=None)
    assert process_batch(out_of_order, invalid) == []
    assert process_batch(record(8, received_at=at(11, 30, microseconds=1))) == [
        (at(8), 20)
    ]

    store.closed_hours.compact()
    behind_watermark = record(
        6, received_at=at(10), observed_at=at(8, 50), free_bikes=30
    )
    assert process_batch(
        behind_watermark, record(7, received_at=at(13), observed_at=at(13))
    ) == [(at(8), 20)]
    assert collect_sorted_rows(late_records(store), "arrival_id", "reason") == [
        (3, "received_late"),
        (6, "delivered_late"),
    ]
    assert collect_sorted_rows(store.open_hours.read(), "hour_timestamp") == [
        (at(13),),
        (at(90),),
    ]


def test_incremental_runs_within_default_watermark_delay_match_batch_after_flush(
    spark, store, tiny_dir, tmp_path
):
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)
    queued_df = feeds.RECORDS.read_in(spark, tiny_dir)
    delayed_records = queued_df.orderBy(
        expr("unix_seconds(received_at) + pmod(xxhash64(record_id), 3 * 3600)")
    ).toArrow()
    batch_size = len(delayed_records) // 3 + 1
    for start in range(0, len(delayed_records), batch_size):
        landing.add(spark.createDataFrame(delayed_records[start : start + batch_size]))
        start_closed_hours(store, landing.stream()).awaitTermination()
    count_before_flush = store.closed_hours.read().count()
    finish_closed_hours(store, landing.stream())

    assert 0 < count_before_flush < store.closed_hours.read().count()
    assert_matches_sql(
        store.closed_hours.read(), tiny_dir, streams_sql.STREAM_CLOSED_HOURS
    )
    assert_matches_sql(
        late_records(store).select("arrival_id", "reason"),
        tiny_dir,
        streams_sql.LATE_FIRST_ARRIVALS,
    )


def test_late_duplicate_is_retracted_when_on_time_record_is_delivered(
    spark, store, tmp_path
):
    landing = LandingZone(spark, feeds.RECORDS, tmp_path)
    for incoming_record, expected_late in (
        (record(2, received_at=at(12), free_bikes=9), [(2,)]),
        (record(1), []),
    ):
        landing.add(create_records_df(spark, incoming_record))
        start_closed_hours(store, landing.stream()).awaitTermination()
        assert collect_sorted_rows(late_records(store), "arrival_id") == expected_late
    finish_closed_hours(store, landing.stream())
    assert collect_sorted_rows(store.closed_hours.read(), "free_bikes") == [(8,)]


def test_feature_requests_are_scored_exactly_once(
    spark, store, served, tmp_path, run_through_stops
):
    landing = LandingZone(spark, feeds.FEATURE_REQUESTS, tmp_path)
    requests_df = feature_requests(
        spark, {}, {"latitude": None}, {"free_bikes_current": 2.5}
    )
    landing.add(requests_df.filter("request_id < 2"))
    landing.add(requests_df.filter("request_id = 2"))
    run_through_stops(
        lambda: start_feature_scoring(
            store, served, landing.stream()
        ).awaitTermination(),
        1,
    )

    responses = collect_sorted_rows(
        store.feature_answers.read(),
        "request_id",
        "status",
        "predicted_free_bikes_next_hour",
    )
    assert responses == [(0, "ok", 14), (1, "invalid_request", None), (2, "ok", 2.5)]
    assert store.feature_answers.head().number == 2


def test_state_scoring_reads_data_written_after_query_start(
    spark, store, served, tmp_path
):
    import_tables(store, create_stations_df(spark), create_readings_df(spark, []))
    landing = LandingZone(spark, feeds.STATE_REQUESTS, tmp_path)
    requests_df = state_requests(spark, *[("a", "2026-03-01T09:00Z", 7.0)] * 2)

    landing.add(requests_df.filter("request_id = 0"))
    query = start_state_scoring(store, served, landing.stream(), "100 milliseconds")
    try:
        query.processAllAvailable()
        load_records(
            store,
            create_records_df(
                spark, *(record(hour, observed_at=at(hour)) for hour in (6, 7, 8))
            ),
        )
        landing.add(requests_df.filter("request_id = 1"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.state_answers.read(), "request_id", "status") == [
        (0, "station_not_found"),
        (1, "ok"),
    ]
