"""Incrementally update hourly states and labelled rows from a deduplicated stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.jobs.datasets import sync_labelled
from stationcast.operators.hourly import update_hourly_states, hourly_state
from stationcast.operators.scaling import get_covering_spans
from stationcast.session import cached
from stationcast.sources.store import Store
from stationcast.streaming import batches


def update_hourly(store: Store, readings: DataFrame) -> None:
    """Aggregate new readings and upsert the results into the hourly table.

    A reading may update any hour, however old. Keeping every hour in Spark's state store would cause unbounded
    state growth, so the table itself holds the state and only the affected day partitions are read.
    """
    with cached(hourly_state(readings)) as updates_df:
        store.hourly.upsert(
            update_hourly_states(
                store.hourly.read(get_covering_spans(updates_df, "hour_timestamp")),
                updates_df,
            )
        )


def start_hourly_state(
    store: Store,
    readings: DataFrame,
    trigger_interval: str | None = None,
    label: bool = False,
) -> StreamingQuery:
    """Maintain the hourly table and, if `label` is set, the labelled table. Late readings are never dropped.

    Both modes share a checkpoint, so each reading is counted once regardless of the mode. With `label`, any hours
    that an earlier run left unlabelled are backfilled first.
    """

    def update_and_label(batch_store: Store, batch_df: DataFrame) -> None:
        update_hourly(batch_store, batch_df)
        sync_labelled(batch_store)

    if label:
        sync_labelled(store)
    return batches.start(
        readings,
        store,
        "hourly_state",
        update_and_label if label else update_hourly,
        trigger_interval,
    )
