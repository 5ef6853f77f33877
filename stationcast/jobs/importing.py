"""Reinitialize a store from existing tables, enforcing its constraints on every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stationcast.errors import TableValidationError
from stationcast.operators import exports
from stationcast.operators.records import count_stored_table_violations
from stationcast.session import materialize
from stationcast.sources import feeds
from stationcast.sources.schemas import IMPORT_OUTCOMES, Schema, conform_to_schema
from stationcast.sources.store import Store


def import_tables(store: Store, stations: DataFrame, history: DataFrame) -> None:
    """Import tables that already match the store's schema, such as a Parquet export or DataFrames read over JDBC.

    Any not-null, range, key or station constraint violation rejects the import and leaves the store unchanged.
    """
    _raise_on_violations(
        count_stored_table_violations(stations, history)
        .filter("violations > 0")
        .drop("checked_rows")
    )
    _replace_tables(store, stations, history)


def import_exports(
    store: Store, stations: DataFrame, history: DataFrame, strict: bool = False
) -> DataFrame:
    """Load the valid rows of unvalidated exports, quarantine the rest, and return every row with its outcome.

    If `strict`, any rejected row fails the whole import and leaves the store unchanged. Each table is replaced
    atomically, so the import is idempotent and can be rerun after an interruption.
    """
    classified_stations = materialize(exports.classify_stations(stations))
    valid_stations = classified_stations.filter(exports.is_loaded())
    classified_readings = materialize(
        exports.classify_readings(history, valid_stations)
    )
    rejected_df = _union_tables(classified_stations, classified_readings).filter(
        ~exports.is_loaded()
    )
    if strict:
        _raise_on_violations(rejected_df.groupBy("table_name", "outcome").count())

    quarantined_df = store.import_quarantine.replace(rejected_df)
    # Imported rows have no arrival time, so they can keep their ids and still sort before all ingested rows.
    valid_dfs = (
        df.filter(exports.is_loaded())
        for df in (classified_stations, classified_readings)
    )
    _replace_tables(
        store, *(df.withColumnRenamed("row_id", "arrival_id") for df in valid_dfs)
    )
    stored_dfs = (
        table.read().withColumnRenamed("arrival_id", "row_id")
        for table in (store.stations, store.history)
    )
    return (
        _union_tables(*stored_dfs)
        .withColumn("outcome", lit(exports.LOADED))
        .unionByName(quarantined_df)
    )


def _replace_tables(store: Store, stations: DataFrame, history: DataFrame) -> None:
    store.stations.replace(_pad_to_schema(stations, store.stations.schema))
    store.history.replace(_pad_to_schema(history, store.history.schema))


def _union_tables(stations: DataFrame, history: DataFrame) -> DataFrame:
    def with_table_name(df: DataFrame, feed: feeds.Feed) -> DataFrame:
        return _pad_to_schema(
            df.withColumn("table_name", lit(feed.name)), IMPORT_OUTCOMES
        )

    return with_table_name(stations, feeds.STATIONS).unionByName(
        with_table_name(history, feeds.HISTORY)
    )


def _pad_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return conform_to_schema(
        df.withColumns({name: lit(None) for name in schema if name not in df.columns}),
        schema,
    )


def _raise_on_violations(violations_df: DataFrame) -> None:
    """Raise if `violations_df`, which has one (table, rule, row count) row per violated rule, is not empty."""
    if violations := sorted(violations_df.collect()):
        details = ", ".join(
            f"{count} times {rule} in {table}" for table, rule, count in violations
        )
        raise TableValidationError(f"Nothing was imported, because of {details}.")
