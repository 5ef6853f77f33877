"""DuckDB reference queries for the plans in `stationcast.plans.ingestion`."""

from stationcast.plans.inputs_sql import HISTORY, LOADED, RECORDS, instant

_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"

ROUTED_SNAPSHOTS = f"""
documents AS (
    SELECT *, CASE WHEN json_type(document, '$.network.stations') = 'ARRAY'
        THEN json_extract(document, '$.network.stations[*]') END AS elements
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM feed_snapshots)
),
elements AS (
    SELECT snapshot_id, fetched_at, unnest(range(len(elements)))::INT AS record_index, unnest(elements) AS element
    FROM documents
),
typed AS (
    SELECT *,
        CASE WHEN json_type(element, '$.id') = 'VARCHAR' THEN element ->> '$.id' END AS station_id,
        CASE WHEN json_type(element, '$.name') = 'VARCHAR' THEN element ->> '$.name' END AS station_name,
        CASE WHEN json_type(element, '$.timestamp') = 'VARCHAR' THEN element ->> '$.timestamp' END AS raw_text,
        CASE WHEN json_type(element, '$.latitude') IN {_JSON_NUMBER_TYPES}
            THEN try_cast(element ->> '$.latitude' AS DOUBLE) END AS latitude,
        CASE WHEN json_type(element, '$.longitude') IN {_JSON_NUMBER_TYPES}
            THEN try_cast(element ->> '$.longitude' AS DOUBLE) END AS longitude,
        CASE WHEN json_type(element, '$.free_bikes') IN {_JSON_INTEGER_TYPES}
            THEN try_cast(element ->> '$.free_bikes' AS BIGINT) END AS free_bikes,
        CASE WHEN json_type(element, '$.empty_slots') IN {_JSON_INTEGER_TYPES}
            THEN try_cast(element ->> '$.empty_slots' AS BIGINT) END AS empty_slots,
        [key FOR key IN ['id', 'name', 'latitude', 'longitude', 'timestamp', 'free_bikes', 'empty_slots']
            IF NOT list_contains(json_keys(element), key)] AS absent
    FROM elements
),
timed AS (SELECT *, {instant("raw_text")} AS observed_at FROM typed),
routed AS (
    SELECT *, CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN len(absent) > 0 THEN 'missing_field:' || absent[1]
        WHEN observed_at IS NULL THEN 'bad_timestamp'
        WHEN station_id IS NULL AND json_type(element, '$.id') <> 'NULL' THEN 'bad_type:id'
        WHEN station_name IS NULL AND json_type(element, '$.name') <> 'NULL' THEN 'bad_type:name'
        WHEN latitude IS NULL AND json_type(element, '$.latitude') <> 'NULL' THEN 'bad_type:latitude'
        WHEN longitude IS NULL AND json_type(element, '$.longitude') <> 'NULL' THEN 'bad_type:longitude'
        WHEN free_bikes IS NULL AND json_type(element, '$.free_bikes') <> 'NULL' THEN 'bad_type:free_bikes'
        WHEN empty_slots IS NULL AND json_type(element, '$.empty_slots') <> 'NULL' THEN 'bad_type:empty_slots'
        WHEN station_id <> '' AND station_name <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
            AND free_bikes BETWEEN 0 AND 32767 AND empty_slots BETWEEN 0 AND 32767 THEN NULL
        ELSE 'validation_failed' END AS error
    FROM timed
),
arrivals AS (
    SELECT *, fetched_at AS arrived_at, snapshot_id AS arrival_id, record_index AS arrival_index
    FROM routed WHERE error IS NULL
)"""

INGEST_SNAPSHOTS = f"""
WITH {HISTORY}, {ROUTED_SNAPSHOTS}, {LOADED}
SELECT station_id, observed_at, free_bikes, empty_slots, station_name, latitude, longitude
FROM loaded_history LEFT JOIN loaded_stations USING (station_id)"""

MAP_RECORDS = f"""
WITH {ROUTED_SNAPSHOTS}
SELECT snapshot_id, record_index, station_id, station_name, latitude, longitude,
    observed_at, free_bikes, empty_slots
FROM routed WHERE error IS NULL OR error = 'validation_failed'"""

PARSE_TIMESTAMPS = f"""
WITH {ROUTED_SNAPSHOTS}
SELECT snapshot_id, record_index, raw_text, observed_at FROM timed WHERE raw_text IS NOT NULL"""

# `station_data` holds the same JSON value as in `quarantine_records`, but is formatted differently.
REJECTS_AS_WRITTEN = f"""
WITH {ROUTED_SNAPSHOTS}
SELECT snapshot_id, record_index, error, coalesce(element::VARCHAR, 'null') AS station_data
FROM routed WHERE error IS NOT NULL
UNION ALL
SELECT snapshot_id, -1, 'bad_snapshot', payload FROM documents WHERE elements IS NULL"""

INGESTION_SUMMARY = f"""
WITH {ROUTED_SNAPSHOTS}
SELECT snapshot_id, elements IS NOT NULL AS readable, coalesce(len(elements), 0) AS total_raw_stations,
    coalesce(accepted, 0) AS valid_stations, valid_stations AS valid_observations,
    total_raw_stations - valid_stations AS invalid_records
FROM documents
LEFT JOIN (SELECT snapshot_id, count(*) AS accepted FROM arrivals GROUP BY ALL) USING (snapshot_id)"""

VALIDATE_RECORDS = f"""
WITH {RECORDS}
SELECT record_id,
    (station_id <> '' AND station_name <> '' AND latitude + longitude IS NOT NULL) IS TRUE AS station_valid,
    (station_id <> '' AND observed_at IS NOT NULL
        AND free_bikes BETWEEN 0 AND 32767 AND empty_slots BETWEEN 0 AND 32767) IS TRUE AS observation_valid,
    record_id IN (SELECT record_id FROM arrivals) AS accepted
FROM records"""

UPSERT_STATIONS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT merged.*, CASE WHEN old.station_id IS NULL THEN 'inserted'
    WHEN merged.station_name = old.station_name AND merged.latitude = old.latitude
        AND merged.longitude = old.longitude THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM loaded_stations merged LEFT JOIN stations old ON old.station_id = merged.station_id"""

APPEND_OBSERVATIONS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT station_id, observed_at, free_bikes, empty_slots, arrival_id AS record_id FROM loaded_history"""

CONFLICTING_READINGS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT station_id, observed_at, if(kept.arrival_id IS NULL, 'history', 'feed') AS kept_from,
    kept.free_bikes AS kept_free_bikes, kept.empty_slots AS kept_empty_slots,
    count(*) AS conflicting_records, max(abs(a.free_bikes - kept.free_bikes)) AS max_bike_difference
FROM arrivals a JOIN loaded_history kept USING (station_id, observed_at)
WHERE a.free_bikes <> kept.free_bikes OR a.empty_slots <> kept.empty_slots
GROUP BY ALL"""

CHECK_CONSTRAINTS = f"""
WITH {HISTORY}, {RECORDS},
keyed AS (SELECT station_id, observed_at FROM records WHERE station_id IS NOT NULL AND observed_at IS NOT NULL),
totals AS (
    SELECT count(*) AS checked_records,
        count(*) - count(station_id) AS station_id_null, count(*) - count(station_name) AS station_name_null,
        count(*) - count(latitude) AS latitude_null, count(*) - count(longitude) AS longitude_null,
        count(*) - count(observed_at) AS observed_at_null,
        count(*) - count(free_bikes) AS free_bikes_null, count(*) - count(empty_slots) AS empty_slots_null,
        count(*) FILTER (free_bikes NOT BETWEEN 0 AND 32767) AS free_bikes_range,
        count(*) FILTER (empty_slots NOT BETWEEN 0 AND 32767) AS empty_slots_range,
        (SELECT count(*) - count(DISTINCT (station_id, observed_at)) FROM keyed) AS duplicate_key,
        (SELECT count(*) FROM keyed SEMI JOIN history USING (station_id, observed_at)) AS key_already_stored
    FROM records
)
SELECT rule_name, violations, checked_records
FROM totals UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (checked_records))))"""

ORPHAN_OBSERVATIONS = f"""
WITH {RECORDS}
SELECT record_id, station_id, observed_at, free_bikes, empty_slots
FROM records ANTI JOIN stations USING (station_id) WHERE station_id IS NOT NULL"""

STORE_AND_SCAN_HISTORY = f"""
WITH {HISTORY}
SELECT station_id, observed_at, observed_at::DATE AS observed_date, free_bikes, empty_slots, latitude, longitude
FROM history JOIN stations USING (station_id)
WHERE observed_at >= TIMESTAMP '2026-01-01' AND observed_at < TIMESTAMP '2026-03-16'"""

IMPORT_EXPORTED_TABLES = """
WITH checked_stations AS (
    SELECT *, station_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL AS incomplete
    FROM exported_stations
),
judged_stations AS (
    SELECT 'stations' AS table_name, row_id,
        CASE WHEN incomplete THEN 'null_value'
            WHEN row_id < max(row_id) OVER (PARTITION BY station_id, incomplete) THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome,
        station_id, name AS station_name, latitude, longitude
    FROM checked_stations
),
checked_readings AS (
    SELECT *, CASE
        WHEN station_id IS NULL OR timestamp IS NULL OR free_bikes IS NULL OR empty_slots IS NULL THEN 'null_value'
        WHEN least(free_bikes, empty_slots) < 0 OR greatest(free_bikes, empty_slots) > 32767 THEN 'out_of_range'
        WHEN station_id NOT IN (SELECT station_id FROM judged_stations WHERE outcome = 'loaded') THEN 'unknown_station'
        END AS fault
    FROM exported_history
)
FROM judged_stations
UNION ALL BY NAME
SELECT 'availability_history' AS table_name, row_id,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN row_id > min(row_id) OVER (PARTITION BY station_id, timestamp, fault) THEN 'duplicate_key'
        ELSE 'loaded' END AS outcome,
    station_id, make_timestamp(epoch_us(timestamp)) AS observed_at, free_bikes, empty_slots
FROM checked_readings"""
