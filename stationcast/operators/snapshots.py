"""Parse polled JSON documents into typed station records, rejected records and counts.

`route_snapshots` parses each document once and marks every record as accepted or rejected. The other
functions are cheap views of its result, so a job that needs several of them parses only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from stationcast.functions import documents
from stationcast.functions.documents import (
    is_json_null,
    get_json_type,
    matches_sql_type,
)
from stationcast.functions.times import parse_iso_timestamp
from stationcast.functions.validity import (
    failed_checks,
    is_valid_observation,
    is_valid_station,
)
from stationcast.operators.scaling import filter_without_pushdown, ensure_parallelism
from stationcast.sources import schemas


class Field(NamedTuple):
    key: str
    column: str
    sql_type: str


# Feed schema: the JSON path of the record array and the required keys of each record. If several
# keys are invalid, the first in this order is reported.
RECORDS_PATH = "network.stations"
RECORD_FIELDS = (
    Field("id", "station_id", "string"),
    Field("name", "station_name", "string"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("timestamp", "raw_text", "string"),
    Field("free_bikes", "free_bikes", "bigint"),
    Field("empty_slots", "empty_slots", "bigint"),
)

BAD_SNAPSHOT = "bad_snapshot"
VALIDATION_FAILED = "validation_failed"

# Sentinel `record_index` of the placeholder row for a document with no records.
NO_RECORD_INDEX = -1

_RECORD_KEY = ("snapshot_id", "record_index")
_VALUE_COLUMNS = tuple(schemas.STATIONS | schemas.READINGS)


def explode_stations(snapshots: DataFrame) -> DataFrame:
    """Explode each document's record array into one row per element, in the variant column `record`.

    Where the variant might not preserve a number's original formatting, `spelled` keeps it verbatim.

    A document with no records yields one row, at `NO_RECORD_INDEX`. The payload is retained in
    `unreadable_payload` only if it could not be read, to avoid copying the document onto every record.
    """
    documents.allow_duplicate_keys(snapshots.sparkSession)
    parsed = snapshots.withColumn(
        "document", documents.parse_json_document(col("payload"))
    )
    arrays = parsed.withColumn(
        "records", documents.get_json_array(col("document"), RECORDS_PATH)
    ).select(
        "snapshot_id",
        "fetched_at",
        "records",
        documents.get_verbatim_json_array(col("payload"), RECORDS_PATH).alias(
            "spelled"
        ),
        col("records").isNotNull().alias("readable"),
        when(col("records").isNull(), col("payload")).alias("unreadable_payload"),
    )
    zipped = arrays_zip("records", coalesce("spelled", array()).alias("spelled"))
    exploded = arrays.select(
        "*", posexplode_outer(zipped).alias("record_index", "both")
    )
    records = exploded.withColumns(
        {"record": col("both.records"), "spelled": col("both.spelled")}
    )
    return records.drop("records", "both").fillna({"record_index": NO_RECORD_INDEX})


def route_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse every record into typed columns and add `error`, which is null for accepted records.

    Values are never coerced or trimmed: a value of the wrong JSON type becomes null. Rejected records keep
    their raw JSON in `station_data`. Malformed input never fails this step.
    """
    fields_ddl = ", ".join(f"{field.key}: variant" for field in RECORD_FIELDS)
    json_types = struct(
        *(
            get_json_type(col(f"fields.{field.key}")).alias(field.key)
            for field in RECORD_FIELDS
        )
    )
    record_json = documents.to_verbatim_json(coalesce("spelled", "record"))
    raw_data = when(col("readable"), record_json).otherwise(col("unreadable_payload"))
    return (
        explode_stations(ensure_parallelism(snapshots, "snapshot_id"))
        .withColumn("fields", try_variant_get("record", "$", f"struct<{fields_ddl}>"))
        .withColumn("kinds", json_types)
        .withColumns({field.column: _typed_value(field) for field in RECORD_FIELDS})
        .withColumn("observed_at", parse_iso_timestamp(col("raw_text")))
        .withColumn("error", _first_error())
        .withColumn("station_data", when(col("error").isNotNull(), raw_data))
        .select(
            *_RECORD_KEY,
            "fetched_at",
            "readable",
            *_VALUE_COLUMNS,
            "raw_text",
            "error",
            "station_data",
        )
    )


def _json_type(field: Field) -> Column:
    return col(f"kinds.{field.key}")


def _typed_value(field: Field) -> Column:
    value = try_variant_get(f"fields.{field.key}", "$", field.sql_type)
    return when(matches_sql_type(_json_type(field), field.sql_type), value)


def _first_error() -> Column:
    checks = {
        "not_an_object": col("fields").isNotNull(),
        **{
            f"missing_field:{field.key}": _json_type(field).isNotNull()
            for field in RECORD_FIELDS
        },
        "bad_timestamp": col("observed_at").isNotNull(),
        **{
            f"bad_type:{field.key}": col(field.column).isNotNull()
            | is_json_null(_json_type(field))
            for field in RECORD_FIELDS
        },
    }
    # Any failed check leaves a typed value null, so the checks only need to run on invalid records.
    reason = coalesce(get(failed_checks(checks), 0), lit(VALIDATION_FAILED))
    is_invalid = _is_record() & ~(is_valid_station() & is_valid_observation())
    return when(~col("readable"), BAD_SNAPSHOT).when(is_invalid, reason)


def _is_record() -> Column:
    return col("record_index") != NO_RECORD_INDEX


def _is_accepted() -> Column:
    return _is_record() & col("error").isNull()


def get_mapped_records(routed: DataFrame) -> DataFrame:
    """Return records with all required keys, correct types and a parseable timestamp, whether valid or not."""
    is_mapped = _is_accepted() | (col("error") == VALIDATION_FAILED)
    return filter_without_pushdown(routed, is_mapped).select(
        *_RECORD_KEY, *_VALUE_COLUMNS
    )


def get_parsed_timestamps(routed: DataFrame) -> DataFrame:
    """Return each raw timestamp string in the feed with its parsed value, which is null if parsing failed."""
    return filter_without_pushdown(routed, col("raw_text").isNotNull()).select(
        *_RECORD_KEY, "raw_text", "observed_at"
    )


def get_rejected_records(routed: DataFrame) -> DataFrame:
    """Return rejected documents and records with their raw content and first error."""
    return filter_without_pushdown(routed, col("error").isNotNull()).select(
        *schemas.QUARANTINE
    )


def get_snapshot_arrivals(routed: DataFrame) -> DataFrame:
    """Return accepted records with their arrival order, ready to upsert into the stored tables."""
    arrivals = filter_without_pushdown(routed, _is_accepted()).withColumnsRenamed(
        {
            "fetched_at": "arrived_at",
            "snapshot_id": "arrival_id",
            "record_index": "arrival_index",
        }
    )
    return schemas.conform_to_schema(
        arrivals, schemas.STATIONS | schemas.READINGS | schemas.ARRIVAL
    )


def snapshot_counts(routed: DataFrame) -> DataFrame:
    """Count total, valid and invalid records per snapshot, before deduplication."""
    return routed.groupBy("snapshot_id", "readable").agg(
        count_if(_is_record()).alias("total_raw_stations"),
        count_if(_is_accepted()).alias("valid_stations"),
        count_if(_is_accepted()).alias("valid_observations"),
        count_if(_is_record() & col("error").isNotNull()).alias("invalid_records"),
    )
