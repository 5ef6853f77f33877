"""Streaming ingestion.

These streams have no watermark and no state outside the tables. Readings are deduplicated against the stored
history, so late readings are always accepted and duplicates are detected regardless of age.

With `datasets`, a stream also keeps the hourly and labelled tables consistent with a full rebuild from stations and
history. It builds them first if needed, and catches up on data that other jobs loaded while it was stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.jobs.datasets import sync_datasets
from stationcast.jobs.ingestion import ingest_snapshots, load_records
from stationcast.sources.store import Store
from stationcast.streaming import batches


def start_snapshot_ingestion(
    store: Store,
    landing_df: DataFrame,
    trigger_interval: str | None = None,
    datasets: bool = False,
) -> StreamingQuery:
    """Update stations, history, quarantine and snapshot counts as new snapshots arrive."""
    return _start_ingestion(
        store, landing_df, "snapshots", ingest_snapshots, trigger_interval, datasets
    )


def start_record_ingestion(
    store: Store,
    queue_df: DataFrame,
    trigger_interval: str | None = None,
    datasets: bool = False,
) -> StreamingQuery:
    """Ingest and deduplicate stations and readings from the at-least-once record queue."""
    return _start_ingestion(
        store, queue_df, "records", load_records, trigger_interval, datasets
    )


def _start_ingestion(
    store: Store,
    stream_df: DataFrame,
    checkpoint_name: str,
    load_batch: Callable[[Store, DataFrame], object],
    trigger_interval: str | None,
    datasets: bool,
) -> StreamingQuery:
    def load_and_sync(batch_store: Store, batch_df: DataFrame) -> None:
        load_batch(batch_store, batch_df)
        sync_datasets(batch_store)

    if datasets:
        sync_datasets(store)
    return batches.start(
        stream_df,
        store,
        checkpoint_name,
        load_and_sync if datasets else load_batch,
        trigger_interval,
    )
