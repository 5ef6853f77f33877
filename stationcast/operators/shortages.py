"""Detect shortage spells: periods in which a station had no bikes, no free docks or neither available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    unix_micros,
    when,
)

from stationcast.config import HOUR_KEY
from stationcast.functions.times import MICROS_PER_SECOND, add_hours
from stationcast.operators.hourly import with_hour
from stationcast.session import materialize

_SPELL_COLUMNS = (
    "station_id",
    "started_at",
    "shortage",
    "last_seen_at",
    "ended_at",
    "reading_count",
)


def shortage() -> Column:
    """Classify a reading as `empty` (no bikes), `full` (no free docks), `out_of_service` (both) or null."""
    no_bikes = col("free_bikes") == 0
    no_docks = col("empty_slots") == 0
    return (
        when(no_bikes & no_docks, "out_of_service")
        .when(no_bikes, "empty")
        .when(no_docks, "full")
    )


def find_shortage_spells(readings: DataFrame) -> DataFrame:
    """Sessionize each station's readings into maximal runs with the same shortage type and no missing clock hour.

    A spell ends at the next reading. If an hour without readings comes first, its end and duration are null.

    Runs are first computed per station-hour. Only the first and last run of an hour can cross an hour boundary, so
    the per-station window processes at most two rows per hour, regardless of reporting frequency.
    """
    runs = materialize(_find_runs_within_hours(readings))
    is_edge = col("opens_hour") | col("ended_at").isNull()
    spells = (
        runs.filter(~is_edge)
        .select(*_SPELL_COLUMNS)
        .unionByName(_merge_runs_across_hours(runs.filter(is_edge)))
    )
    duration = (unix_micros("ended_at") - unix_micros("started_at")) / MICROS_PER_SECOND
    return spells.filter(col("shortage").isNotNull()).withColumn(
        "duration_seconds", duration
    )


def _find_runs_within_hours(readings: DataFrame) -> DataFrame:
    """Return runs that have a shortage or are first in their hour. `ended_at` is null for an hour's last run."""
    hour_window = Window.partitionBy(*HOUR_KEY).orderBy("observed_at")
    flagged = with_hour(readings).select(
        *HOUR_KEY, "observed_at", shortage().alias("shortage")
    )
    flagged = flagged.withColumns(
        {
            "changes": ~lag("shortage").over(hour_window).eqNullSafe(col("shortage")),
            "opens_hour": row_number().over(hour_window) == 1,
            "next_at": lead("observed_at").over(hour_window),
        }
    )
    runs = flagged.withColumn("run", count_if("changes").over(hour_window)).groupBy(
        *HOUR_KEY, "run", "shortage"
    )
    return runs.agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("last_seen_at"),
        max_by("next_at", "observed_at").alias("ended_at"),
        count("*").alias("reading_count"),
        bool_or("opens_hour").alias("opens_hour"),
    ).filter("opens_hour OR shortage IS NOT NULL")


def _merge_runs_across_hours(runs: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("started_at")
    has_next_hour = lead("hour_timestamp").over(station_window) == add_hours(
        "hour_timestamp", 1
    )
    next_reading_at = when(has_next_hour, lead("started_at").over(station_window))
    is_contiguous = lag("ended_at").over(station_window).eqNullSafe(col("started_at"))
    is_same_shortage = lag("shortage").over(station_window).eqNullSafe(col("shortage"))
    sessionized = (
        runs.withColumn("ended_at", coalesce("ended_at", next_reading_at))
        .withColumn("starts", ~(is_contiguous & is_same_shortage))
        .withColumn("spell", count_if("starts").over(station_window))
    )
    spells = sessionized.groupBy("station_id", "spell", "shortage").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        max_by("ended_at", "started_at").alias("ended_at"),
        F.sum("reading_count").alias("reading_count"),
    )
    return spells.select(*_SPELL_COLUMNS)
