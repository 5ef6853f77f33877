"""Supervised datasets: next-hour labels, calendar and location features, lags and deltas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from stationcast.config import (
    CAPACITY_SQL,
    DELTA_COLUMNS,
    DELTA_HOURS,
    FEATURE_SETS,
    HOUR_KEY,
    LAG_COLUMNS,
    LAG_HOURS,
    TARGET,
    TimeRange,
    delta_name,
    lag_name,
    uses_lags,
)
from stationcast.functions import times
from stationcast.operators.hourly import (
    value_at_hour_offset,
    hourly_state,
    station_window,
)
from stationcast.operators.scaling import apply_bloom_filter
from stationcast.sources.schemas import LABELLED, TRAINING

# Hour offsets of the states needed to relabel a changed hour. Its own row takes its label from the next hour,
# and the previous hour's row takes its label from the changed hour.
RELABEL_OFFSETS = (-1, 0, 1)

# Aliases for the clock lag columns, so that they don't collide with the row lag columns.
_CLOCK_NAMES = {lag_name(k): f"clock_{k}" for k in LAG_HOURS}


def with_next_hour_label(hourly: DataFrame) -> DataFrame:
    """Add the bike count exactly one hour later as the target, dropping rows that have none."""
    labelled = hourly.withColumn(TARGET, value_at_hour_offset("free_bikes", 1)).filter(
        col(TARGET).isNotNull()
    )
    return labelled.withColumnsRenamed(
        {"free_bikes": "free_bikes_current", "empty_slots": "empty_slots_current"}
    )


def with_coordinates(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's current coordinates, dropping rows for unknown stations.

    There is no broadcast hint: the stations table grows with the data, so Spark picks the join strategy by size.
    """
    return rows.join(
        stations.select("station_id", "latitude", "longitude"), "station_id"
    )


def with_calendar_features(
    rows: DataFrame, timestamp_col: str = "hour_timestamp"
) -> DataFrame:
    return rows.withColumns(
        {
            "hour_of_day": times.hour_of_day(timestamp_col),
            "day_of_week": times.day_of_week(timestamp_col),
            "is_weekend": times.is_weekend(timestamp_col),
        }
    )


def with_capacity(rows: DataFrame) -> DataFrame:
    return rows.withColumn("capacity", expr(CAPACITY_SQL))


def with_row_lags(labelled: DataFrame, lags: Sequence[int] = LAG_HOURS) -> DataFrame:
    """Add the station's bike count k *rows* earlier for each lag k, regardless of time gaps."""
    window = station_window()
    return labelled.withColumns(
        {
            lag_name(k): lag("free_bikes_current", k).over(window).cast("double")
            for k in lags
        }
    )


def with_clock_lags(hourly: DataFrame, lags: Sequence[int] = LAG_HOURS) -> DataFrame:
    """Add the station's bike count exactly k *hours* earlier for each lag k, matching the lookup at scoring time."""
    return hourly.withColumns(
        {
            lag_name(k): value_at_hour_offset("free_bikes", -k).cast("double")
            for k in lags
        }
    )


def with_deltas(rows: DataFrame) -> DataFrame:
    """Add the change in bike count since lag 1 and lag 3, skipping any lag whose column is absent."""
    lags = [k for k in DELTA_HOURS if lag_name(k) in rows.columns]
    return rows.withColumns(
        {delta_name(k): col("free_bikes_current") - col(lag_name(k)) for k in lags}
    )


def has_all_lags() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in LAG_COLUMNS))


def drop_incomplete_lags(rows: DataFrame) -> DataFrame:
    return rows.filter(has_all_lags())


def filter_to_block(rows: DataFrame, block: TimeRange) -> DataFrame:
    return rows.filter(times.in_time_range("hour_timestamp", block))


def get_reading_span(
    block: TimeRange, hours_before: int = 0, hours_after: int = 1
) -> TimeRange:
    """Return the time range of readings needed for a block, given the lookback and lookahead in hours."""
    start, end = block
    return start - timedelta(hours=hours_before), end + timedelta(hours=hours_after + 1)


def get_block_states(
    history: DataFrame, block: TimeRange, hours_before: int = 0, hours_after: int = 1
) -> DataFrame:
    """Return the hourly states for a block, including its lookback and lookahead hours.

    Spark cannot push a time predicate down through a per-station window, so the scan is bounded here.
    """
    span = get_reading_span(block, hours_before, hours_after)
    return hourly_state(history.filter(times.in_time_range("observed_at", span)))


def _with_context_features(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add coordinates and calendar features.

    Apply this after all window functions, so that even a sort-merge join reuses their shuffle and sort.
    """
    return with_calendar_features(with_coordinates(rows, stations))


def label_states(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Build labelled rows from hourly states."""
    return _with_context_features(with_next_hour_label(hourly), stations).select(
        *LABELLED
    )


def labelled_rows(
    history: DataFrame, stations: DataFrame, block: TimeRange | None = None
) -> DataFrame:
    """Build the labelled dataset: hourly state, coordinates, calendar features and the next hour's bike count.

    If `block` is given, only its hours are returned; the label for its last hour comes from outside the block.
    """
    if block is None:
        return label_states(hourly_state(history), stations)
    return filter_to_block(
        label_states(get_block_states(history, block), stations), block
    )


def lagged_rows(history: DataFrame, stations: DataFrame, block: TimeRange) -> DataFrame:
    """Return a block's labelled rows with row lags and deltas, which are null for each station's first rows.

    Lags are computed after filtering to the block, so they never come from earlier or unlabelled hours.
    """
    labelled = filter_to_block(
        with_next_hour_label(get_block_states(history, block)), block
    )
    return _with_context_features(
        with_deltas(with_row_lags(labelled)), stations
    ).select(*TRAINING)


def training_rows(
    history: DataFrame, stations: DataFrame, block: TimeRange
) -> DataFrame:
    """Build the training dataset: the output of `lagged_rows`, excluding rows with a null lag."""
    return drop_incomplete_lags(lagged_rows(history, stations, block))


def clock_lagged(hourly: DataFrame, stations: DataFrame, block: TimeRange) -> DataFrame:
    """Return the block's labelled rows that have all clock lags. Extra columns in `hourly` are preserved."""
    labelled = filter_to_block(with_next_hour_label(with_clock_lags(hourly)), block)
    return _with_context_features(with_deltas(drop_incomplete_lags(labelled)), stations)


def clock_lag_rows(
    history: DataFrame, stations: DataFrame, block: TimeRange
) -> DataFrame:
    """Build training rows with exact clock-hour lags, matching the lags used at scoring time."""
    hourly = get_block_states(history, block, hours_before=max(LAG_HOURS))
    return clock_lagged(hourly, stations, block).select(*TRAINING)


def _build_dual_lag_rows(history: DataFrame, block: TimeRange) -> DataFrame:
    hourly = with_clock_lags(
        get_block_states(history, block, hours_before=max(LAG_HOURS))
    )
    return with_row_lags(
        filter_to_block(
            with_next_hour_label(hourly.withColumnsRenamed(_CLOCK_NAMES)), block
        )
    )


def build_dual_lag_dataset(
    history: DataFrame, stations: DataFrame, block: TimeRange
) -> DataFrame:
    """Build the block's labelled rows with both row and clock lags, as input to `select_training_rows`.

    Both lag types share one shuffle and sort.
    """
    return with_coordinates(_build_dual_lag_rows(history, block), stations).drop(
        "observed_at", "reading_count"
    )


def select_training_rows(dual_lagged: DataFrame, by_clock: bool) -> DataFrame:
    """Derive the output of `training_rows` (or `clock_lag_rows` if `by_clock`) from a dual-lag dataset."""
    lags = {
        name: col(clock_name if by_clock else name)
        for name, clock_name in _CLOCK_NAMES.items()
    }
    return with_calendar_features(
        with_deltas(drop_incomplete_lags(dual_lagged.withColumns(lags)))
    ).select(*TRAINING)


def filter_complete_features(lagged: DataFrame, feature_set: str) -> DataFrame:
    """Filter the output of `lagged_rows` to rows that have every feature in the feature set."""
    return drop_incomplete_lags(lagged) if uses_lags(feature_set) else lagged


def feature_set_vectors(lagged: DataFrame) -> DataFrame:
    """Return an ordered feature vector and target per row and feature set, skipping incomplete vectors."""
    vectors = array(
        *(
            struct(
                lit(name).alias("feature_set_name"),
                array(*(col(feature).cast("double") for feature in features)).alias(
                    "features"
                ),
                (has_all_lags() if uses_lags(name) else lit(True)).alias("complete"),
            )
            for name, features in FEATURE_SETS.items()
        )
    )
    exploded = with_capacity(lagged).select(*HOUR_KEY, TARGET, inline(vectors))
    return exploded.filter("complete").select(
        "feature_set_name", *HOUR_KEY, "features", TARGET
    )


def lag_null_report(lagged: DataFrame) -> DataFrame:
    """Count null lags and deltas, and the rows dropped from training as a result."""
    return lagged.agg(
        count("*").alias("rows_before"),
        *(count_if(isnull(lag_name(k))).alias(f"missing_lag_{k}") for k in LAG_HOURS),
        *(count_if(isnull(name)).alias(f"missing_{name}") for name in DELTA_COLUMNS),
        count_if(~has_all_lags()).alias("rows_dropped"),
        count_if(has_all_lags()).alias("rows_after"),
    )


def lag_skew_report(
    history: DataFrame, stations: DataFrame, block: TimeRange
) -> DataFrame:
    """Report training-serving skew per lag: row lags used in training versus clock lags used in scoring."""
    lag_ages = {
        f"age_{k}": times.hours_between(
            lag("hour_timestamp", k).over(station_window()), "hour_timestamp"
        )
        for k in LAG_HOURS
    }
    lagged = _build_dual_lag_rows(history, block).withColumns(lag_ages)

    def build_lag_stats(k: int) -> Column:
        difference = F.abs(col(lag_name(k)) - col(f"clock_{k}"))
        return struct(
            lit(k).alias("lag_number"),
            count("*").alias("row_count"),
            count_if(col(f"age_{k}") > k).alias("stale_rows"),
            F.max(f"age_{k}").alias("max_age_hours"),
            count_if(isnull(f"clock_{k}")).alias("missing_clock_rows"),
            count_if(difference > 0).alias("differing_rows"),
            avg(difference).alias("mean_abs_difference"),
        )

    training = with_coordinates(drop_incomplete_lags(lagged), stations)
    return training.agg(array(*map(build_lag_stats, LAG_HOURS)).alias("lags")).select(
        inline("lags")
    )


def get_relocated_rows(labelled: DataFrame, relocated_stations: DataFrame) -> DataFrame:
    """Return the labelled rows of `relocated_stations` that have stale coordinates, updated to the current ones."""
    position = struct("latitude", "longitude")
    stored = labelled.withColumn("stored_position", position).drop(
        "latitude", "longitude"
    )
    updated = with_coordinates(
        apply_bloom_filter(stored, relocated_stations, ["station_id"]),
        relocated_stations,
    )
    return updated.filter(col("stored_position") != position).select(*LABELLED)


def get_labelled_changes(
    stored: DataFrame, recomputed: DataFrame, relocated: DataFrame
) -> DataFrame:
    """Return the upserts for a labelled table: new rows (`inserted`) and changed rows (`updated`).

    `recomputed` holds the rows rebuilt around new readings; `stored` must include any existing rows with those keys.
    The only other rows that change are those in `relocated`, the output of `get_relocated_rows`.
    """
    values = struct(*(name for name in LABELLED if name not in HOUR_KEY))

    def pack_values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*HOUR_KEY, values.alias(name))

    changes = (
        pack_values(recomputed, "fresh")
        .join(
            pack_values(apply_bloom_filter(stored, recomputed, HOUR_KEY), "stored"),
            HOUR_KEY,
            "left",
        )
        .join(pack_values(relocated, "moved"), HOUR_KEY, "full")
        .withColumn("latest", coalesce("fresh", "moved"))
        .filter(~col("latest").eqNullSafe(col("stored")))
    )
    outcome = when(coalesce("stored", "moved").isNull(), "inserted").otherwise(
        "updated"
    )
    return changes.select(*HOUR_KEY, "latest.*", outcome.alias("outcome"))
