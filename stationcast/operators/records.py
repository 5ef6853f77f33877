"""Validation and data quality checks for the typed record queue, which has at-least-once delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from stationcast.config import MAX_COUNT, READING_KEY
from stationcast.functions.validity import is_valid_observation, is_valid_station
from stationcast.operators.scaling import (
    repartition_by_row_count,
    apply_bloom_filter,
    salted_left_join,
)
from stationcast.sources import schemas


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records, which are exact duplicates, including their `record_id`."""
    return records.distinct()


def with_validity_flags(records: DataFrame) -> DataFrame:
    """Add validity flags for the station and reading fields. A record is accepted only if both are valid."""
    flagged = records.withColumns(
        {
            "station_valid": is_valid_station(),
            "observation_valid": is_valid_observation(),
        }
    )
    return flagged.withColumn(
        "accepted", col("station_valid") & col("observation_valid")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(is_valid_station() & is_valid_observation())


def get_record_arrivals(records: DataFrame) -> DataFrame:
    """Return the valid records with arrival-order columns, ready to merge into the stored tables."""
    return filter_valid_records(records).select(
        *(schemas.STATIONS | schemas.READINGS),
        col("received_at").alias("arrived_at"),
        col("record_id").alias("arrival_id"),
        lit(0).alias("arrival_index"),
    )


def find_orphan_records(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Find readings, valid or not, that reference a station missing from `stations`. Null IDs are ignored."""
    readings = records.filter(col("station_id").isNotNull()).select(
        "record_id", *schemas.READINGS
    )
    known_stations = stations.select("station_id", lit(True).alias("known"))
    joined = salted_left_join(readings, ["station_id"], "record_id", known_stations)
    return deduplicate_records(
        joined.filter(col("known").isNull()).select(*readings.columns)
    )


def count_constraint_violations(records: DataFrame, history: DataFrame) -> DataFrame:
    """Count the staged records that would violate each constraint of the stored tables."""
    row_checks = _build_row_violation_checks(schemas.STATIONS | schemas.READINGS)
    counts_by_key = _count_by_key(deduplicate_records(records), READING_KEY, row_checks)
    has_key = col("station_id").isNotNull() & col("observed_at").isNotNull()
    stored_keys = apply_bloom_filter(history, records, READING_KEY).select(
        *READING_KEY, lit(True).alias("stored")
    )
    violations = {name: col(name) for name in row_checks} | {
        "duplicate_key": when(has_key, col("copies") - 1),
        "key_already_stored": when(col("stored"), col("copies")),
    }
    return _sum_violations_by_rule(
        counts_by_key.join(stored_keys, READING_KEY, "left"),
        violations,
        "checked_records",
    )


def count_stored_table_violations(stations: DataFrame, history: DataFrame) -> DataFrame:
    """Count the stored rows that violate a not-null, range, unique key or foreign key constraint.

    Parquet enforces none of these, so use this to check imported or manually repaired tables.
    """
    station_checks = _build_row_violation_checks(schemas.STATIONS)
    reading_checks = _build_row_violation_checks(schemas.READINGS)
    duplicate_count = when(col("station_id").isNotNull(), col("copies") - 1)

    station_counts = _count_by_key(stations, ["station_id"], station_checks)
    station_violations = {name: col(name) for name in station_checks} | {
        "duplicate_key": duplicate_count
    }

    history_counts = (
        _count_by_key(
            repartition_by_row_count(history.select(*schemas.READINGS), READING_KEY),
            READING_KEY,
            reading_checks,
        )
        .withColumn(
            "duplicate_key", when(col("observed_at").isNotNull(), duplicate_count)
        )
        .groupBy("station_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in [*reading_checks, "duplicate_key", "copies"]
            )
        )
        .join(
            station_counts.select("station_id", lit(True).alias("known")),
            "station_id",
            "left",
        )
    )
    history_violations = {
        name: col(name) for name in [*reading_checks, "duplicate_key"]
    } | {
        "unknown_station": when(
            col("station_id").isNotNull() & col("known").isNull(), col("copies")
        )
    }

    def with_table_name(table_name: str, totals: DataFrame) -> DataFrame:
        return totals.select(lit(table_name).alias("table_name"), "*")

    return with_table_name(
        "stations",
        _sum_violations_by_rule(station_counts, station_violations, "checked_rows"),
    ).unionByName(
        with_table_name(
            "availability_history",
            _sum_violations_by_rule(history_counts, history_violations, "checked_rows"),
        )
    )


def _build_row_violation_checks(schema: schemas.Schema) -> dict[str, Column]:
    """Return the row-level violation conditions, keyed by rule name."""
    count_cols = [name for name in ("free_bikes", "empty_slots") if name in schema]
    return {f"{name}_null": col(name).isNull() for name in schema} | {
        f"{name}_range": ~col(name).between(0, MAX_COUNT) for name in count_cols
    }


def _count_by_key(
    df: DataFrame, key: list[str], checks: Mapping[str, Column]
) -> DataFrame:
    violation_counts = (
        count_if(condition).alias(name) for name, condition in checks.items()
    )
    return df.groupBy(*key).agg(F.count("*").alias("copies"), *violation_counts)


def _sum_violations_by_rule(
    counts_by_key: DataFrame, violations: Mapping[str, Column], row_count_col: str
) -> DataFrame:
    count_exprs = {**violations, row_count_col: col("copies")}
    totals = counts_by_key.agg(
        *(
            coalesce(F.sum(count), lit(0)).alias(name)
            for name, count in count_exprs.items()
        )
    )
    by_rule = totals.unpivot(row_count_col, list(violations), "rule_name", "violations")
    return by_rule.select("rule_name", "violations", row_count_col)
