"""Plans that run a streaming job over all available data in a feed and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationcast.config import HOUR_KEY, TARGET, Periods
from stationcast.jobs.ingestion import read_ingested_readings, with_station_details
from stationcast.operators.hourly import join_on_station_hour
from stationcast.plans.inputs import DEFAULT_PERIODS, create_serving_store
from stationcast.plans.serving import FEATURE_ANSWER, STATE_ANSWER
from stationcast.sources import feeds
from stationcast.sources.schemas import READINGS
from stationcast.sources.store import Store
from stationcast.streaming.closed_hours import finish_closed_hours
from stationcast.streaming.hourly import start_hourly_state
from stationcast.streaming.ingestion import (
    start_record_ingestion,
    start_snapshot_ingestion,
)
from stationcast.streaming.scoring import start_feature_scoring, start_state_scoring
from stationcast.streaming.settled_hours import start_settled_hours


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshots as a stream, and return the new readings with their stations' final details."""
    store = Store.scratch(spark, data_dir)
    start_snapshot_ingestion(
        store, feeds.SNAPSHOTS.stream_in(spark, data_dir)
    ).awaitTermination()
    ingested_df = read_ingested_readings(store).select(
        *READINGS, col("arrival_id").alias("snapshot_id")
    )
    return with_station_details(ingested_df, store)


def stream_append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record queue as a stream, and return each new reading with its first arrival's ID and time."""
    store = Store.scratch(spark, data_dir)
    start_record_ingestion(
        store, feeds.RECORDS.stream_in(spark, data_dir)
    ).awaitTermination()
    return read_ingested_readings(store).select(
        *READINGS,
        col("arrival_id").alias("record_id"),
        col("arrived_at").alias("received_at"),
    )


def stream_records_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record queue into stations, history, hourly states and labels, and return the labelled states."""
    store = Store.scratch(spark, data_dir)
    start_record_ingestion(
        store, feeds.RECORDS.stream_in(spark, data_dir), datasets=True
    ).awaitTermination()
    labels_df = store.labelled.read().select(*HOUR_KEY, "latitude", "longitude", TARGET)
    return join_on_station_hour(store.hourly.read(), labels_df)


def stream_hourly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly states from a stream of readings, allowing late data to update any hour."""
    store = Store.scratch(spark)
    start_hourly_state(
        store, feeds.HISTORY.stream_in(spark, data_dir)
    ).awaitTermination()
    return store.hourly.read()


def stream_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the labelled dataset from a stream of readings."""
    store = Store.scratch(spark, data_dir)
    start_hourly_state(
        store, feeds.HISTORY.stream_in(spark, data_dir), label=True
    ).awaitTermination()
    return store.labelled.read()


def stream_settled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hourly state once, when most stations' event time is at least two hours past the hour's end."""
    store = Store.scratch(spark)
    start_settled_hours(
        store, feeds.HISTORY.stream_in(spark, data_dir)
    ).awaitTermination()
    return store.settled_hours.read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly states from the record queue once its arrival time is two hours past the hour's end."""
    store = Store.scratch(spark)
    finish_closed_hours(store, feeds.RECORDS.stream_in(spark, data_dir))
    return store.closed_hours.read()


def stream_station_scores(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Evaluate and promote a model, then score the station-state requests as a stream."""
    store, promoted_model = create_serving_store(spark, data_dir, periods)
    requests_df = feeds.STATE_REQUESTS.stream_in(spark, data_dir)
    start_state_scoring(store, promoted_model, requests_df).awaitTermination()
    return store.state_answers.read().select(*STATE_ANSWER)


def stream_feature_scores(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Evaluate and promote a model, then score the feature vectors as a stream."""
    store, promoted_model = create_serving_store(spark, data_dir, periods)
    requests_df = feeds.FEATURE_REQUESTS.stream_in(spark, data_dir)
    start_feature_scoring(store, promoted_model, requests_df).awaitTermination()
    return store.feature_answers.read().select(*FEATURE_ANSWER)
