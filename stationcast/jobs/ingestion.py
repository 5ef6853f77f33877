"""Ingest feeds into the stations and history tables, and query the ingested data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stationcast.config import TimeRange, as_utc
from stationcast.functions.times import utc_date
from stationcast.operators import merging, records, snapshots
from stationcast.operators.scaling import skew_aware_join, get_covering_spans
from stationcast.session import cached, meanwhile
from stationcast.sources.schemas import READINGS, STATIONS
from stationcast.sources.store import Store

log = logging.getLogger(__name__)


def ingest_snapshots(store: Store, landed: DataFrame) -> DataFrame:
    """Store the valid records of JSON snapshots, quarantine the rest, and return each snapshot's counts."""
    with cached(snapshots.route_snapshots(landed).drop("raw_text")) as routed_df:
        store.quarantine.upsert(snapshots.get_rejected_records(routed_df))
        upsert_accepted_records(store, snapshots.get_snapshot_arrivals(routed_df))
        return store.snapshot_counts.upsert(snapshots.snapshot_counts(routed_df))


def sum_ingestion_counts(counts: DataFrame) -> DataFrame:
    """Sum the per-snapshot counts returned by `ingest_snapshots`."""
    count_columns = (
        "total_raw_stations",
        "valid_stations",
        "valid_observations",
        "invalid_records",
    )
    return counts.agg(
        count("*").alias("snapshots"),
        count_if(~col("readable")).alias("unreadable_snapshots"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
    )


def route_records(store: Store, queued: DataFrame) -> DataFrame:
    """Upsert the queued records into the accepted and rejected tables, and return the union of the written rows."""
    with cached(
        records.with_validity_flags(records.deduplicate_records(queued))
    ) as flagged_df:
        accepted_df = store.accepted_records.upsert(flagged_df.filter("accepted"))
        return accepted_df.unionByName(
            store.rejected_records.upsert(flagged_df.filter("NOT accepted"))
        )


def load_records(store: Store, queued: DataFrame) -> int:
    """Load the valid queued records, write the rest to the rejected table, and return the number of new readings."""
    store.rejected_records.upsert(
        records.deduplicate_records(
            records.with_validity_flags(queued).filter("NOT accepted")
        )
    )
    return upsert_accepted_records(store, records.get_record_arrivals(queued))


def upsert_accepted_records(store: Store, arrivals: DataFrame) -> int:
    """Upsert accepted records into the stations and history tables, and return the number of new readings.

    Stations are written first, so that no reading is ever stored without its station. Both writes are idempotent:
    if the load is interrupted between them, rerunning it completes it. The new readings are computed concurrently
    with the stations write.
    """
    with meanwhile(
        store.spark, partial(upsert_stations, store, arrivals)
    ) as stations_future:
        return append_readings(store, arrivals, stations_future.result)


def upsert_stations(store: Store, arrivals: DataFrame) -> DataFrame:
    """Insert new stations, update existing ones with their latest name and position, and return all stations."""
    store.stations.upsert(
        merging.get_station_upserts(
            store.stations.read(), arrivals, store.stations.head().number + 1
        )
    )
    return store.stations.read()


def append_readings(
    store: Store,
    arrivals: DataFrame,
    pre_write_hook: Callable[[], object] = lambda: None,
) -> int:
    """Append the readings not yet in the history and return their count. Only the days in the batch are read."""
    with cached(merging.deduplicate_readings(arrivals)) as deduplicated_df:
        spans = get_covering_spans(deduplicated_df, "observed_at")
        with cached(
            merging.readings_to_store(store.history.read(spans), deduplicated_df)
        ) as readings:
            new_count, superseding_count = readings.agg(
                count_if(~col("supersedes")), count_if("supersedes")
            ).first()
            pre_write_hook()
            if new_count:
                store.history.append(readings.filter("NOT supersedes"))
            if superseding_count:
                store.history.upsert(readings.filter("supersedes"))
    log.info(
        "Stored %d new readings, and %d that had arrived before their stored twins",
        new_count,
        superseding_count,
    )
    return new_count


def read_ingested_readings(store: Store, since: datetime | None = None) -> DataFrame:
    """Read the readings ingested through a feed, optionally only those that arrived at or after `since`."""
    arrived_at = col("arrived_at")
    return store.history.read().filter(
        arrived_at >= lit(as_utc(since)) if since else arrived_at.isNotNull()
    )


def with_station_details(readings: DataFrame, store: Store) -> DataFrame:
    """Add each reading's current station name and position, or nulls if the station is unknown."""
    return skew_aware_join(
        readings,
        store.stations.read().select(*STATIONS),
        "station_id",
        "observed_at",
        "left",
    )


def scan_history(store: Store, span: TimeRange) -> DataFrame:
    """Return the readings in a time range with their UTC date and their station's current position."""
    readings = store.history.read([span]).select(
        *READINGS, utc_date("observed_at").alias("observed_date")
    )
    return skew_aware_join(
        readings, store.stations.read(), "station_id", "observed_at"
    ).select(
        "station_id",
        "observed_at",
        "observed_date",
        "free_bikes",
        "empty_slots",
        "latitude",
        "longitude",
    )
