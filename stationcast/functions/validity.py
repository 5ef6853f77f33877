"""Null-safe validation rules. Each evaluates to true or false, never null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from stationcast.config import MAX_COUNT


def null_as_false(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))


def is_non_empty(col_name: str) -> Column:
    """Check that a string has at least one character. Whitespace is not trimmed, so a single space passes."""
    return null_as_false(col(col_name) != "")


def is_valid_count(col_name: str) -> Column:
    return null_as_false(col(col_name).between(0, MAX_COUNT))


def is_finite(col_name: str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return null_as_false(F.abs(col_name) < float("inf"))


def is_finite_non_negative(col_name: str) -> Column:
    """Check that a value is finite and non-negative. Clients may send fractional values."""
    return is_finite(col_name) & (col(col_name) >= 0)


def is_valid_station() -> Column:
    """Check that the record has a station id, name and coordinates. Coordinates are not range-checked."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    return is_non_empty("station_id") & is_non_empty("station_name") & has_coordinates


def is_valid_observation() -> Column:
    """Check that the record has a station id, a timestamp and valid counts. The timestamp is not range-checked."""
    has_valid_counts = is_valid_count("free_bikes") & is_valid_count("empty_slots")
    return (
        is_non_empty("station_id") & col("observed_at").isNotNull() & has_valid_counts
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the failed checks in the order given, or an empty array if all pass."""
    return array_compact(
        array(*(when(~passed, name) for name, passed in checks.items()))
    )
