"""DuckDB SQL equivalents of `stationcast.plans.streams`, for plans that do not train tree models."""

from stationcast.plans.datasets_sql import HOURLY_STATE, LABELLED_DATASET
from stationcast.plans.ingestion_sql import ROUTED_SNAPSHOTS
from stationcast.plans.inputs_sql import HISTORY, LABELLED, LOADED, RECORDS, labelled

STREAM_INGEST = f"""
WITH {HISTORY}, {ROUTED_SNAPSHOTS}, {LOADED}
SELECT station_id, observed_at, free_bikes, empty_slots, arrival_id AS snapshot_id,
    station_name, latitude, longitude
FROM added JOIN loaded_stations USING (station_id)"""

STREAM_APPEND_OBSERVATIONS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT station_id, observed_at, free_bikes, empty_slots, arrival_id AS record_id, arrived_at AS received_at
FROM added"""

STREAM_RECORDS_TO_DATASET = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}, {labelled("loaded_history", "loaded_stations")}
SELECT hourly.*, latitude, longitude, free_bikes_next_hour
FROM hourly LEFT JOIN labelled USING (station_id, hour_timestamp)"""

STREAM_HOURLY_STATE = HOURLY_STATE

STREAM_LABELLED_ROWS = LABELLED_DATASET

STREAM_SETTLED_HOURS = f"""
WITH {LABELLED}, newest AS (SELECT max(observed_at) AS reached FROM history GROUP BY station_id)
SELECT * FROM hourly
WHERE 2 * (SELECT count(*) FROM newest WHERE reached >= hour_timestamp + INTERVAL 3 HOUR)
    > (SELECT count(*) FROM newest)"""

STREAM_CLOSED_HOURS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT DISTINCT ON (station_id, hour_timestamp) station_id, hour_timestamp, observed_at, free_bikes, empty_slots
FROM (SELECT *, date_trunc('hour', observed_at) AS hour_timestamp FROM first_arrivals)
WHERE arrived_at < hour_timestamp + INTERVAL 3 HOUR
    AND hour_timestamp + INTERVAL 3 HOUR <= (SELECT max(received_at) FROM records)
ORDER BY observed_at DESC"""

# The late records that `stream_closed_hours` quarantines.
LATE_FIRST_ARRIVALS = f"""
WITH {HISTORY}, {RECORDS}, {LOADED}
SELECT arrival_id, 'received_late' AS reason
FROM first_arrivals WHERE arrived_at >= date_trunc('hour', observed_at) + INTERVAL 3 HOUR"""
