"""Explicit schemas for every feed and table. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.config import DELTA_COLUMNS, LAG_COLUMNS, TARGET

# Ordered mapping of column names to SQL types.
Schema = dict[str, str]

_POSITION = {"latitude": "double", "longitude": "double"}
_COUNTS = {"free_bikes": "int", "empty_slots": "int"}
_CURRENT_COUNTS = {"free_bikes_current": "int", "empty_slots_current": "int"}
_REQUEST_COUNTS = {"free_bikes_current": "double", "empty_slots_current": "double"}
_STATION_HOUR = {"station_id": "string", "hour_timestamp": "timestamp"}
_LAGS = dict.fromkeys(LAG_COLUMNS, "double")
_DELTAS = dict.fromkeys(DELTA_COLUMNS, "double")
_FEATURES = (
    _REQUEST_COUNTS
    | {"hour_of_day": "int", "is_weekend": "boolean"}
    | _POSITION
    | _LAGS
    | _DELTAS
)
_REQUEST = {"request_id": "bigint", "received_at": "timestamp"}
_RESPONSE_STATUS = {
    "request_id": "bigint",
    "status": "string",
    "invalid_fields": "array<string>",
}

# Inputs

STATIONS = {"station_id": "string", "station_name": "string"} | _POSITION
READINGS = {"station_id": "string", "observed_at": "timestamp"} | _COUNTS
SNAPSHOTS = {"snapshot_id": "bigint", "fetched_at": "timestamp", "payload": "string"}
RECORDS = {"record_id": "bigint", "received_at": "timestamp"} | STATIONS | READINGS
FEATURE_REQUESTS = _REQUEST | _FEATURES
STATE_REQUESTS = (
    _REQUEST | {"station_id": "string", "hour_timestamp": "string"} | _REQUEST_COUNTS
)
EXPORTED_STATIONS = {
    "row_id": "bigint",
    "station_id": "string",
    "name": "string",
} | _POSITION
EXPORTED_HISTORY = {
    "row_id": "bigint",
    "station_id": "string",
    "timestamp": "timestamp",
} | _COUNTS

# Ingestion

# A row's arrival time, source snapshot or record ID, and index within the snapshot, compared in that
# order. Imported rows have a null arrival time, so they sort before all ingested rows.
ARRIVAL = {"arrived_at": "timestamp", "arrival_id": "bigint", "arrival_index": "int"}
# The stations table commit in which the station's position last changed, if any.
LAST_POSITION_CHANGE = {"moved_in": "bigint"}
IMPORT_OUTCOMES = (
    {"table_name": "string", "row_id": "bigint", "outcome": "string"}
    | STATIONS
    | READINGS
)
QUARANTINE = {
    "snapshot_id": "bigint",
    "record_index": "int",
    "error": "string",
    "station_data": "string",
}
SNAPSHOT_COUNTS = {
    "snapshot_id": "bigint",
    "readable": "boolean",
    "total_raw_stations": "bigint",
    "valid_stations": "bigint",
    "valid_observations": "bigint",
    "invalid_records": "bigint",
}
RECORD_FLAGS = {
    "station_valid": "boolean",
    "observation_valid": "boolean",
    "accepted": "boolean",
}

# Datasets

HOUR_STATE = _STATION_HOUR | {"observed_at": "timestamp"} | _COUNTS
HOURLY = HOUR_STATE | {"reading_count": "bigint"}
LABELLED = (
    _STATION_HOUR
    | _CURRENT_COUNTS
    | _POSITION
    | {
        "hour_of_day": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
        TARGET: "int",
    }
)
TRAINING = LABELLED | _LAGS | _DELTAS

# Model runs and predictions

RUNS = {
    "run_id": "string",
    "run_name": "string",
    "experiment_name": "string",
    "feature_set_name": "string",
    "model_name": "string",
    "recorded_at": "timestamp",
    "params": "map<string,string>",
    "metric_name": "string",
    "metric_value": "double",
}
PREDICTION = {
    "predicted_free_bikes_next_hour": "double",
    "model_run_id": "string",
    "model_run_name": "string",
    "feature_set_name": "string",
}
FEATURE_RESPONSES = _RESPONSE_STATUS | PREDICTION
STATE_RESPONSES = (
    _RESPONSE_STATUS
    | {
        "station_id": "string",
        "resolved_hour_timestamp": "timestamp",
        "missing_hours": "array<timestamp>",
    }
    | _FEATURES
    | PREDICTION
)
STATION_FORECASTS = (
    _STATION_HOUR | {"status": "string"} | _CURRENT_COUNTS | _LAGS | PREDICTION
)


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
