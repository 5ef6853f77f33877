"""Resample irregular readings to one state per station and UTC hour.

`hourly_state` is the only step that processes every reading, and it aggregates map-side before the
shuffle. Afterwards a station has at most 24 rows per day, however often it reports. That bound keeps
the per-station windows here and in `datasets` safe from skew caused by a hot station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from stationcast.config import HOUR_KEY, READING_KEY
from stationcast.functions.times import add_hours, hour_start, hours_between, utc_date
from stationcast.operators.scaling import apply_bloom_filter

# Theta sketches retain 2^14 hashes: exact up to that many distinct values, with a 0.8% standard error beyond.
SKETCH_BITS = 14


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour. Expressions over it share one shuffle and sort."""
    return Window.partitionBy("station_id").orderBy("hour_timestamp")


def latest_reading_aggregates() -> list[Column]:
    """Return aggregates that select a group's latest reading. Stored timestamps are unique per station."""
    return [
        F.max("observed_at").alias("observed_at"),
        max_by("free_bikes", "observed_at").alias("free_bikes"),
        max_by("empty_slots", "observed_at").alias("empty_slots"),
    ]


def with_hour(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_timestamp", hour_start("observed_at"))


def hourly_state(readings: DataFrame) -> DataFrame:
    """Return the latest reading per station and hour. Hours without readings are not forward-filled."""
    return (
        with_hour(readings)
        .groupBy(*HOUR_KEY)
        .agg(*latest_reading_aggregates(), count("*").alias("reading_count"))
    )


def repartition_by_station_hour(readings: DataFrame) -> DataFrame:
    """Range-partition readings by station and hour. Use before `hourly_state` when writing out a full history.

    Hash partitioning scatters each station's hours, so repeated IDs make up most of the shuffle bytes. Contiguous IDs
    compress well, in this shuffle and the next. Including the hour lets a hot station span multiple partitions.
    """
    return readings.sortWithinPartitions(*READING_KEY).repartitionByRange(
        "station_id", hour_start("observed_at")
    )


def join_on_station_hour(states: DataFrame, other: DataFrame) -> DataFrame:
    """Left-join on station and hour, shuffling by station and day so that repeated IDs compress well."""
    other = other.withColumnsRenamed(
        {"station_id": "other_station", "hour_timestamp": "other_hour"}
    )
    same_station = col("station_id") == col("other_station")
    same_day = utc_date("hour_timestamp") == utc_date("other_hour")
    # Use `between` because an equality would make the hour part of the shuffle key.
    same_hour = col("hour_timestamp").between(col("other_hour"), col("other_hour"))
    return states.join(other, same_station & same_day & same_hour, "left").drop(
        "other_station", "other_hour"
    )


def merge_states(
    earlier: DataFrame, later: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge two sets of hourly states, keeping the latest reading, summing counts and applying any `extra_aggs`."""
    grouped = earlier.unionByName(later).groupBy(*HOUR_KEY)
    return grouped.agg(
        *latest_reading_aggregates(),
        F.sum("reading_count").alias("reading_count"),
        *extra_aggs,
    )


def update_hourly_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` states merged with any stored states for the same station and hour."""
    existing = apply_bloom_filter(stored, incoming, HOUR_KEY).withColumn(
        "touched", lit(False)
    )
    merged = merge_states(
        existing,
        incoming.withColumn("touched", lit(True)),
        bool_or("touched").alias("touched"),
    )
    return merged.filter("touched").drop("touched")


def prefilter_by_hour_offsets(
    df: DataFrame, station_hours: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Keep rows at the given hour `offsets` from `station_hours`. The Bloom filter may admit false positives."""
    offset_hour = explode(
        array(*(add_hours("hour_timestamp", offset) for offset in offsets))
    )
    return apply_bloom_filter(
        df,
        station_hours.select("station_id", offset_hour.alias("hour_timestamp")),
        HOUR_KEY,
    )


def get_states_at_offsets(
    readings: DataFrame, station_hours: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Return states for the hours kept by `prefilter_by_hour_offsets`, dropping other readings before the shuffle."""
    return hourly_state(
        prefilter_by_hour_offsets(with_hour(readings), station_hours, offsets)
    )


def value_at_hour_offset(col_name: str, hours: int) -> Column:
    """Return a column's value for the same station exactly `hours` later (earlier if negative), or null.

    There is at most one row per station and hour, so the matching row is at most `abs(hours)` rows away.
    """
    shift = lead if hours > 0 else lag
    window = station_window()
    target_hour = add_hours("hour_timestamp", hours)
    return coalesce(
        *(
            when(
                shift("hour_timestamp", offset).over(window) == target_hour,
                shift(col_name, offset).over(window),
            )
            for offset in range(1, abs(hours) + 1)
        )
    )


def find_coverage_runs(hourly: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive observed hours, and the gap before each run."""
    window = station_window()
    gap_hours = hours_between(lag("hour_timestamp").over(window), "hour_timestamp") - 1
    # Gaps and islands: subtracting the row number maps every hour in a run to the same timestamp.
    run_key = add_hours("hour_timestamp", -row_number().over(window))
    return (
        hourly.withColumns({"gap": gap_hours, "run": run_key})
        .groupBy("station_id", "run")
        .agg(
            F.min("hour_timestamp").alias("run_start"),
            F.max("hour_timestamp").alias("run_end"),
            count("*").alias("run_hours"),
            F.sum("reading_count").alias("reading_count"),
            min_by("gap", "hour_timestamp").alias("gap_hours_before"),
        )
        .drop("run")
    )


def approx_daily_coverage(readings: DataFrame) -> DataFrame:
    """Count readings, stations and station-hours per day, plus cumulative distinct stations.

    Distinct counts are estimated with theta sketches, so each task shuffles two bounded-size sketches per day.
    """
    station_hour_hash = xxhash64("station_id", hour_start("observed_at"))
    daily_sketches = readings.groupBy(utc_date("observed_at").alias("utc_date")).agg(
        count("*").alias("reading_count"),
        theta_sketch_agg(xxhash64("station_id"), SKETCH_BITS).alias("stations"),
        theta_sketch_agg(station_hour_hash, SKETCH_BITS).alias("hours"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_stations = theta_union_agg("stations", SKETCH_BITS).over(
        Window.orderBy("utc_date")
    )
    return daily_sketches.select(
        "utc_date",
        "reading_count",
        theta_sketch_estimate("stations").alias("station_count"),
        theta_sketch_estimate("hours").alias("station_hours"),
        theta_sketch_estimate(cumulative_stations).alias("stations_to_date"),
    )
