"""Publish each station's final hourly state exactly once from the record queue.

An hour closes two hours after it ends. Progress is measured by the queue clock, the maximum `received_at` seen, so
clock skew at a station cannot close an hour early. An event-time watermark could not guarantee that and would
silently drop late records, which this job writes to the `late_records` table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, unix_micros, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from stationcast.config import HOUR_KEY
from stationcast.functions.times import HOUR_SECONDS, MICROS_PER_SECOND, hour_start
from stationcast.operators.hourly import with_hour
from stationcast.operators.merging import deduplicate_readings, readings_to_store
from stationcast.operators.records import get_record_arrivals
from stationcast.operators.scaling import get_covering_spans
from stationcast.session import cached
from stationcast.sources.schemas import ARRIVAL
from stationcast.sources.store import Store
from stationcast.streaming import batches

# Time from the start of an hour until it closes.
CLOSES_AFTER_SECONDS = 3 * HOUR_SECONDS

# Default tolerance for out-of-order queue delivery, measured in receipt time.
MAX_OUT_OF_ORDERNESS = timedelta(hours=3)

# Reasons for excluding a reading: received after its hour closed, or delivered after its hour was published.
RECEIVED_LATE = "received_late"
DELIVERED_LATE = "delivered_late"


def _hour_close_time() -> Column:
    """Return the close time of a reading's hour, in epoch seconds."""
    return unix_seconds(hour_start("observed_at")) + CLOSES_AFTER_SECONDS


def _get_published_watermark(store: Store) -> float:
    """Return the latest published close time. It is committed atomically with the data, so they stay consistent."""
    return store.closed_hours.head().notes.get("until", float("-inf"))


def _get_latest_reading_per_hour(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each station and hour, breaking ties by earliest arrival."""
    sort_key = struct((-unix_micros("observed_at")).alias("age"), *ARRIVAL)
    latest_reading = min_by(
        struct("observed_at", "free_bikes", "empty_slots", *ARRIVAL), sort_key
    )
    return (
        with_hour(readings)
        .groupBy(*HOUR_KEY)
        .agg(latest_reading.alias("best"))
        .select(*HOUR_KEY, "best.*")
    )


def collect_records(store: Store, queued: DataFrame) -> None:
    """Deduplicate a batch, route its records to `open_hours` or `late_records`, and advance the queue clock."""
    late_reason = when(unix_seconds("arrived_at") >= _hour_close_time(), RECEIVED_LATE)
    late_reason = late_reason.when(
        _hour_close_time() <= _get_published_watermark(store), DELIVERED_LATE
    )
    with cached(deduplicate_readings(get_record_arrivals(queued))) as deduped_df:
        existing_df = store.queue_arrivals.read(
            get_covering_spans(deduped_df, "observed_at")
        )
        arrivals_df = store.queue_arrivals.upsert(
            readings_to_store(existing_df, deduped_df).withColumn("reason", late_reason)
        )
    # An earlier arrival that supersedes a stored duplicate also retracts that duplicate's late record, if any.
    store.late_records.upsert(arrivals_df.filter("reason IS NOT NULL OR supersedes"))

    receipt_times = [
        store.open_hours.head().notes.get("clock"),
        queued.agg(unix_micros(F.max("received_at"))).first()[0],
    ]
    notes = (
        {"clock": max(non_null_times)}
        if (non_null_times := [ts for ts in receipt_times if ts is not None])
        else {}
    )
    store.open_hours.append(
        _get_latest_reading_per_hour(arrivals_df.filter("reason IS NULL")), **notes
    )


def late_records(store: Store) -> DataFrame:
    """Return the deduplicated records that were excluded as late, each with its `reason`."""
    return store.late_records.read().filter("reason IS NOT NULL")


def publish_closed_hours(store: Store, delay: timedelta) -> None:
    """Move hours that closed at least `delay` before the queue clock from `open_hours` to `closed_hours`."""
    clock_micros = store.open_hours.head().notes.get("clock")
    watermark = _get_published_watermark(store)
    if clock_micros is None:
        return
    new_watermark = (
        (clock_micros - delay // timedelta.resolution)
        // (HOUR_SECONDS * MICROS_PER_SECOND)
        * HOUR_SECONDS
    )
    if new_watermark <= watermark:
        return
    with cached(
        _get_latest_reading_per_hour(
            store.open_hours.read().filter(_hour_close_time() > watermark)
        )
    ) as hours_df:
        store.closed_hours.tagged(None).append(
            hours_df.filter(_hour_close_time() <= new_watermark), until=new_watermark
        )
        store.open_hours.tagged(None).replace(
            hours_df.filter(_hour_close_time() > new_watermark)
        )


def start_closed_hours(
    store: Store,
    queue_df: DataFrame,
    trigger_interval: str | None = None,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> StreamingQuery:
    """Start a query that publishes each hour once the queue clock is more than `disorder` past its close time.

    Stopping the query or exhausting the available data does not flush pending hours. A record that was received on
    time but delivered after its hour was published goes to `late_records`.
    """

    def process_batch(batch_store: Store, queued: DataFrame) -> None:
        collect_records(batch_store, queued)
        publish_closed_hours(batch_store, disorder + timedelta.resolution)

    return batches.start(
        queue_df, store, "closed_hours", process_batch, trigger_interval
    )


def finish_closed_hours(store: Store, queue_df: DataFrame) -> StreamingQuery:
    """Handle end of input: drain the queue, regardless of record order, then publish every closed hour."""
    query = batches.start(queue_df, store, "closed_hours", collect_records)
    query.awaitTermination()
    publish_closed_hours(store, timedelta(0))
    return query
