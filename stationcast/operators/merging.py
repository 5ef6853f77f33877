"""Merge incoming records into the stored tables: last arrival wins for stations, first arrival wins for readings.

Stored rows retain their arrival metadata, so merges are idempotent and the result does not depend on
batch boundaries or batch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, min_by, struct, when

from stationcast.config import READING_KEY
from stationcast.operators.scaling import apply_bloom_filter
from stationcast.sources.schemas import ARRIVAL, READINGS, STATIONS


def _arrival_order() -> Column:
    return struct(*ARRIVAL)


def _deduplicate_by_arrival(
    rows: DataFrame, key: Sequence[str], agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep one row per key by arrival order. Using an aggregate reduces hot keys map-side, before the shuffle."""
    values = struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(agg_func(values, _arrival_order()).alias("chosen"))
        .select(*key, "chosen.*")
    )


def get_station_upserts(
    stored: DataFrame, arrivals: DataFrame, commit: int
) -> DataFrame:
    """Return each station's latest arrival, if the station is new or the arrival is later than the stored one.

    `moved_in` is set to `commit` when the coordinates change.
    """
    position = struct("latitude", "longitude")
    latest = _deduplicate_by_arrival(
        arrivals.select(*STATIONS, *ARRIVAL), ["station_id"], max_by
    )
    existing = stored.select(
        "station_id",
        "moved_in",
        _arrival_order().alias("earlier"),
        position.alias("earlier_position"),
    )
    upserts = latest.join(existing, "station_id", "left").filter(
        col("earlier").isNull() | (_arrival_order() > col("earlier"))
    )
    return upserts.withColumn(
        "moved_in",
        when(col("earlier_position") != position, commit).otherwise(col("moved_in")),
    )


def classify_station_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the stations after a merge, each marked `inserted`, `updated` or `unchanged`."""
    attributes = struct("station_name", "latitude", "longitude")
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != attributes, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select("station_id", attributes.alias("earlier")), "station_id", "left"
    )
    return joined.select(*STATIONS, outcome.alias("outcome"))


def deduplicate_readings(arrivals: DataFrame) -> DataFrame:
    """Keep the first arrival per station and timestamp."""
    return _deduplicate_by_arrival(
        arrivals.select(*READINGS, *ARRIVAL), READING_KEY, min_by
    )


def readings_to_store(history: DataFrame, firsts: DataFrame) -> DataFrame:
    """Filter `firsts`, the output of `deduplicate_readings`, to the readings to upsert into the history.

    Nearly all have new keys. The rest are flagged `supersedes`: they arrived before the stored row with the
    same key, but the queue delivered them out of order.
    """
    existing = apply_bloom_filter(history, firsts, READING_KEY).select(
        *READING_KEY, _arrival_order().alias("twin")
    )
    return (
        firsts.join(existing, READING_KEY, "left")
        .filter(col("twin").isNull() | (_arrival_order() < col("twin")))
        .select(*READINGS, *ARRIVAL, col("twin").isNotNull().alias("supersedes"))
    )


def find_conflicting_readings(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find the stations and timestamps where first-arrival deduplication discards conflicting counts.

    Stored readings are included with null arrival columns, so they sort first and are excluded from record counts.
    The remaining steps are all aggregations, so they scale to any number of records per key.
    """
    stored = apply_bloom_filter(history, arrivals, READING_KEY).select(*READINGS)
    candidates = (
        arrivals.select(*READINGS, *ARRIVAL)
        .distinct()
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*READINGS)
        .agg(
            count("arrival_id").alias("records"),
            F.min(_arrival_order()).alias("arrival"),
        )
    )
    key_stats = candidates.groupBy(*READING_KEY).agg(
        F.min(struct("arrival", "free_bikes", "empty_slots", "records")).alias("kept"),
        F.sum("records").alias("records"),
        F.min("free_bikes").alias("fewest"),
        F.max("free_bikes").alias("most"),
    )
    kept_bikes = col("kept.free_bikes")
    return key_stats.select(
        *READING_KEY,
        when(col("kept.arrival.arrival_id").isNull(), "history")
        .otherwise("feed")
        .alias("kept_from"),
        kept_bikes.alias("kept_free_bikes"),
        col("kept.empty_slots").alias("kept_empty_slots"),
        (col("records") - col("kept.records")).alias("conflicting_records"),
        greatest(col("most") - kept_bikes, kept_bikes - col("fewest")).alias(
            "max_bike_difference"
        ),
    ).filter("conflicting_records > 0")
