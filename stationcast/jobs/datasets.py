"""Build the labelled and training datasets from the stored tables, and update them incrementally."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stationcast.config import DELTA_COLUMNS, LAG_COLUMNS, LAG_HOURS, Periods
from stationcast.operators import datasets
from stationcast.operators.datasets import RELABEL_OFFSETS
from stationcast.operators.hourly import (
    hourly_state,
    repartition_by_station_hour,
    prefilter_by_hour_offsets,
    get_states_at_offsets,
    with_hour,
)
from stationcast.operators.scaling import get_covering_spans
from stationcast.operators.splits import summarize_splits, with_split
from stationcast.session import cached, materialize, materialize_columns
from stationcast.sources.schemas import LABELLED, READINGS, TRAINING
from stationcast.sources.store import Store

# Training dataset builders by lag mode: lags are offset either by labelled rows or by clock hours.
LAG_MODES = {"rows": datasets.training_rows, "clock": datasets.clock_lag_rows}


def read_block_history(
    store: Store, periods: Periods, hours_after: int = 1
) -> DataFrame:
    """Read the stored readings needed to compute the block's lags and labels."""
    return store.history.read(
        [datasets.get_reading_span(periods.block, max(LAG_HOURS), hours_after)]
    )


def build_labelled(store: Store) -> DataFrame:
    """Rebuild the labelled table. Each day's files are sorted by station and hour."""
    stations_version = store.stations.head().number
    return store.labelled.replace(
        datasets.labelled_rows(store.history.read(), store.stations.read()),
        stations=stations_version,
    )


def refresh_labelled(store: Store, new_readings: DataFrame) -> DataFrame:
    """Incrementally update the labelled table after `new_readings` were loaded into the history.

    Only the hours around those readings are recomputed, and only changed rows are written, including those of
    relocated stations. Returns the changed rows with their `outcome`. The resulting table equals a full rebuild.
    """
    affected_hours = with_hour(new_readings)
    history = store.history.read(
        get_covering_spans(affected_hours, "hour_timestamp", RELABEL_OFFSETS)
    )
    return _upsert_labelled(
        store, get_states_at_offsets(history, affected_hours, RELABEL_OFFSETS)
    )


def sync_datasets(store: Store) -> None:
    """Incrementally update the hourly and labelled tables so that they match a full rebuild.

    Each table records the source versions it has processed in its own commits. The sync therefore needs no list
    of loaded data, never repeats work, and resumes after an interruption.
    """
    sync_hourly(store)
    sync_labelled(store)


def sync_hourly(store: Store) -> None:
    """Recompute the hours whose readings changed in the history."""
    hourly = store.hourly.tagged(None)
    latest_version = store.history.head().number
    synced_version = hourly.head().notes.get("history")
    if synced_version == latest_version:
        return
    if (changes := store.history.written_since(synced_version)) is None:
        hourly.replace(
            hourly_state(
                repartition_by_station_hour(store.history.read().select(*READINGS))
            ),
            history=latest_version,
        )
    else:
        readings = store.history.read(get_covering_spans(changes, "observed_at"))
        hourly.upsert(
            get_states_at_offsets(readings, with_hour(changes), [0]),
            history=latest_version,
        )


def sync_labelled(store: Store) -> None:
    """Relabel the hours around those that changed in the hourly table, and update the rows of relocated stations."""
    synced_versions = store.labelled.head().notes
    latest_versions = {
        "hourly": store.hourly.head().number,
        "stations": store.stations.head().number,
    }
    if synced_versions == latest_versions or not latest_versions["hourly"]:
        return
    if (
        changes := store.hourly.written_since(
            synced_versions.get("hourly", 0) if synced_versions else None
        )
    ) is None:
        store.labelled.tagged(None).replace(
            datasets.label_states(store.hourly.read(), store.stations.read()),
            **latest_versions,
        )
    else:
        states = store.hourly.read(
            get_covering_spans(changes, "hour_timestamp", RELABEL_OFFSETS)
        )
        _upsert_labelled(
            store,
            prefilter_by_hour_offsets(states, changes, RELABEL_OFFSETS),
            hourly=latest_versions["hourly"],
        )


def _upsert_labelled(
    store: Store, states: DataFrame, **source_versions: int
) -> DataFrame:
    """Label `states` and upsert the result into the labelled table. Other days are read only if a station moved."""
    labelled = store.labelled.tagged(None)
    synced_versions = store.labelled.head().notes
    source_versions["stations"], stations = (
        store.stations.head().number,
        store.stations.read(),
    )
    recomputed = materialize(datasets.label_states(states, stations))
    stations_replaced = (
        store.stations.written_since(synced_versions.get("stations")) is None
    )
    relocated_stations = (
        stations
        if stations_replaced
        else stations.filter(col("moved_in") > synced_versions["stations"])
    )
    relocated_rows = (
        recomputed.limit(0)
        if relocated_stations.isEmpty()
        else datasets.get_relocated_rows(labelled.read(), relocated_stations)
    )
    existing = labelled.read(get_covering_spans(recomputed, "hour_timestamp"))
    changes = materialize(
        datasets.get_labelled_changes(existing, recomputed, relocated_rows)
    )
    if synced_versions | source_versions != synced_versions or not changes.isEmpty():
        labelled.upsert(changes, **source_versions)
    return changes


def build_training(store: Store, periods: Periods, lag_mode: str = "rows") -> DataFrame:
    """Write the model's input table, versioned by the block's bounds."""
    training_df = LAG_MODES[lag_mode](
        read_block_history(store, periods), store.stations.read(), periods.block
    )
    return store.training(periods, lag_mode).replace(training_df)


def build_training_datasets(store: Store, periods: Periods) -> dict[str, DataFrame]:
    """Write the tables of `build_training` for all lag modes, in a single pass over the history."""
    dual_lag_df = datasets.build_dual_lag_dataset(
        read_block_history(store, periods), store.stations.read(), periods.block
    )
    dual_lag_df = materialize_columns(dual_lag_df)
    return {
        mode: store.training(periods, mode).replace(
            datasets.select_training_rows(dual_lag_df, by_clock=mode == "clock")
        )
        for mode in LAG_MODES
    }


def build_block(store: Store, periods: Periods, with_lags: bool = True) -> DataFrame:
    """Write all labelled rows of the block for model selection, optionally with their available row-based lags."""
    builder, schema = (
        (datasets.lagged_rows, TRAINING)
        if with_lags
        else (datasets.labelled_rows, LABELLED)
    )
    block_df = builder(
        read_block_history(store, periods), store.stations.read(), periods.block
    )
    return store.dataset(
        periods, "lagged" if with_lags else "labelled", schema
    ).replace(block_df)


def write_splits(store: Store, periods: Periods) -> DataFrame:
    """Write the train, validation and test splits separately, sorted by hour, and return their sizes and time ranges.

    The labelled `block` and the `training` dataset are each saved as a `splits/<dataset>` report.
    """
    # Both datasets share one sort. Drop derivable columns before it and cast the lags, which are whole numbers, to int.
    pruned_df = build_block(store, periods).drop(
        "hour_of_day", "day_of_week", "is_weekend", *DELTA_COLUMNS
    )
    pruned_df = pruned_df.withColumns(
        {name: col(name).cast("int") for name in LAG_COLUMNS}
    )
    sort_columns = ("split_name", "hour_timestamp", "station_id")
    summaries = []
    with cached(with_split(pruned_df, periods).orderBy(*sort_columns)) as sorted_df:
        lagged_df = sorted_df.withColumns(
            {name: col(name).cast(TRAINING[name]) for name in LAG_COLUMNS}
        )
        lagged_df = datasets.with_deltas(datasets.with_calendar_features(lagged_df))
        outputs = {
            "block": lagged_df.select(*LABELLED, "split_name"),
            "training": datasets.drop_incomplete_lags(lagged_df).select(
                *TRAINING, "split_name"
            ),
        }
        for name, df in outputs.items():
            saved_df = store.save_report(
                f"splits/{name}", df.sortWithinPartitions(*sort_columns), ["split_name"]
            )
            summaries.append(
                summarize_splits(saved_df, periods).select(
                    lit(name).alias("dataset"), "*"
                )
            )
    return reduce(DataFrame.unionByName, summaries)
