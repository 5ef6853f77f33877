"""Validate rows exported from another data store against the constraints of the stored tables.

Each row is tagged with the first `outcome` that applies; its values are unchanged. Empty strings and NaN are not
treated as null, coordinates and timestamps are not range-checked, and IDs must match exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from stationcast.config import MAX_COUNT, READING_KEY
from stationcast.operators.scaling import skew_aware_join
from stationcast.sources.schemas import READINGS, STATIONS, Schema

NULL_VALUE = "null_value"
OUT_OF_RANGE = "out_of_range"
UNKNOWN_STATION = "unknown_station"
DUPLICATE_KEY, LOADED = "duplicate_key", "loaded"


def is_loaded() -> Column:
    return col("outcome") == LOADED


def classify_stations(exported: DataFrame) -> DataFrame:
    """Assign each row an outcome, marking the last complete row per station as loaded."""
    stations = exported.withColumnRenamed("name", "station_name").select(
        "row_id", *STATIONS
    )
    return _mark_duplicates(
        stations.withColumn("outcome", _null_value_outcome(STATIONS)),
        ["station_id"],
        F.max,
    )


def classify_readings(exported: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each row an outcome, marking the first valid row per known station and timestamp as loaded."""
    readings = exported.withColumnRenamed("timestamp", "observed_at").select(
        "row_id", *READINGS
    )
    in_range = col("free_bikes").between(0, MAX_COUNT) & col("empty_slots").between(
        0, MAX_COUNT
    )
    validated = readings.withColumn(
        "outcome", _null_value_outcome(READINGS).when(~in_range, OUT_OF_RANGE)
    )
    # Rows with the same key share a station, so duplicates can be marked before checking that the station exists.
    marked = _mark_duplicates(validated, READING_KEY, F.min)
    known_stations = stations.select("station_id", lit(True).alias("known"))
    joined = skew_aware_join(
        marked, known_stations, "station_id", "row_id", "left", keys=readings
    )
    is_orphan = col("known").isNull() & col("outcome").isin(LOADED, DUPLICATE_KEY)
    return joined.withColumn(
        "outcome", when(is_orphan, UNKNOWN_STATION).otherwise(col("outcome"))
    ).drop("known")


def _null_value_outcome(schema: Schema) -> Column:
    return when(expr(" OR ".join(f"{name} IS NULL" for name in schema)), NULL_VALUE)


def _mark_duplicates(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Among rows with no outcome yet, mark one per key as loaded and the rest as duplicates.

    The selected rows are joined back on `row_id`, so a key with many duplicates does not skew the join.
    """
    selected = (
        df.filter("outcome IS NULL")
        .groupBy(*key)
        .agg(agg_func("row_id").alias("row_id"))
    )
    marked = df.join(
        selected.select("row_id", lit(LOADED).alias("won")), "row_id", "left"
    )
    return marked.withColumn(
        "outcome", coalesce("outcome", "won", lit(DUPLICATE_KEY))
    ).drop("won")
