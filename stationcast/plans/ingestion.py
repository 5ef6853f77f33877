"""Plans that read, validate and load the snapshot feed, the record queue and tables exported from another store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationcast.config import Periods
from stationcast.jobs import importing, ingestion
from stationcast.operators import merging, records, snapshots
from stationcast.plans.inputs import DEFAULT_PERIODS, read_stored_tables
from stationcast.sources import feeds
from stationcast.sources.schemas import READINGS, RECORD_FLAGS
from stationcast.sources.store import Store


def _load_routed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.route_snapshots(feeds.SNAPSHOTS.read_in(spark, data_dir))


def _load_queued_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_record_arrivals(feeds.RECORDS.read_in(spark, data_dir))


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed snapshots, and return the full history joined to the latest station details."""
    store = Store.scratch(spark, data_dir)
    ingestion.ingest_snapshots(store, feeds.SNAPSHOTS.read_in(spark, data_dir))
    return ingestion.with_station_details(store.history.read().select(*READINGS), store)


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the snapshots into typed records, before validation."""
    return snapshots.get_mapped_records(_load_routed_snapshots(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp string in the snapshots with its parsed UTC value, or null if parsing fails."""
    return snapshots.get_parsed_timestamps(_load_routed_snapshots(spark, data_dir))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid snapshot and record, with its raw content and rejection reason."""
    return Store.scratch(spark).quarantine.upsert(
        snapshots.get_rejected_records(_load_routed_snapshots(spark, data_dir))
    )


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and rejected records in each snapshot."""
    return snapshots.snapshot_counts(_load_routed_snapshots(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected queue records separately, and return each record's validation flags."""
    routed_df = ingestion.route_records(
        Store.scratch(spark), feeds.RECORDS.read_in(spark, data_dir)
    )
    return routed_df.select("record_id", *RECORD_FLAGS)


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert queued records into the stations table, and mark each station as inserted, updated or unchanged."""
    store = Store.scratch(spark, data_dir)
    existing_df = store.stations.read()
    return merging.classify_station_changes(
        existing_df,
        ingestion.upsert_stations(store, _load_queued_arrivals(spark, data_dir)),
    )


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings from the queue, and return the history with each new reading's source record ID."""
    store = Store.scratch(spark, data_dir)
    ingestion.upsert_accepted_records(store, _load_queued_arrivals(spark, data_dir))
    return store.history.read().select(*READINGS, col("arrival_id").alias("record_id"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise queued records that conflict with the retained reading for the same station and timestamp."""
    return merging.find_conflicting_readings(
        feeds.HISTORY.read_in(spark, data_dir), _load_queued_arrivals(spark, data_dir)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queued records that violate each not-null, range and key constraint of the stored tables."""
    queued_df = feeds.RECORDS.read_in(spark, data_dir)
    return records.count_constraint_violations(
        queued_df, feeds.HISTORY.read_in(spark, data_dir)
    )


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue, then count the stored rows that violate each constraint. A correct load has no violations."""
    store = Store.scratch(spark, data_dir)
    ingestion.upsert_accepted_records(store, _load_queued_arrivals(spark, data_dir))
    return records.count_stored_table_violations(
        store.stations.read(), store.history.read()
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued readings that have no matching row in the stations table."""
    return records.find_orphan_records(
        feeds.RECORDS.read_in(spark, data_dir), feeds.STATIONS.read_in(spark, data_dir)
    )


def store_and_scan_history(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Import the stations and the date-partitioned history, then read back the modelling block's readings."""
    store = Store.scratch(spark)
    history_df, stations_df = read_stored_tables(spark, data_dir)
    importing.import_tables(store, stations_df, history_df)
    return ingestion.scan_history(store, periods.block)


def import_exported_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import unvalidated exports into an empty store, and report whether each row was loaded or quarantined."""
    exports = (
        feed.read_checked(spark, data_dir)
        for feed in (feeds.EXPORTED_STATIONS, feeds.EXPORTED_HISTORY)
    )
    return importing.import_exports(Store.scratch(spark), *exports)
