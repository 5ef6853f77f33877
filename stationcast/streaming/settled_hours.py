"""Emit each station's hourly state once from a deduplicated stream of readings, keeping state only for open hours.

Readings have no receipt timestamp, so progress must be measured in event time. Spark's watermark tracks the maximum
event time, so one station with a fast clock could close every hour, and it silently drops late data. This job derives
its watermark from the latest hour that most stations have reached and writes late readings to a table. Every
reading is therefore counted in a settled or open hour, or stored in `late_readings`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.times import HOUR_SECONDS, hour_start
from stationcast.operators.hourly import hourly_state, merge_states
from stationcast.session import cached
from stationcast.sources.store import Store
from stationcast.streaming import batches

DELAY_HOURS = 2


def start_settled_hours(
    store: Store,
    readings: DataFrame,
    trigger_interval: str | None = None,
    delay_hours: int = DELAY_HOURS,
) -> StreamingQuery:
    """Append an hour's states to `settled_hours` once most stations have reported `delay_hours` past its end."""
    return batches.start(
        readings,
        store,
        "settled_hours",
        partial(settle_hours, delay_hours=delay_hours),
        trigger_interval,
    )


def settle_hours(
    store: Store, readings: DataFrame, delay_hours: int = DELAY_HOURS
) -> None:
    """Merge a batch into the open hours and finalize those at or before the watermark."""
    is_late = unix_seconds(hour_start("observed_at")) <= _get_settled_watermark(store)
    store.late_readings.append(readings.filter(is_late))
    store.unsettled_hours.replace(
        merge_states(open_hours(store), hourly_state(readings.filter(~is_late)))
    )
    with cached(open_hours(store)) as hours_df:
        latest_hours_df = hours_df.groupBy("station_id").agg(
            unix_seconds(F.max("hour_timestamp")).alias("hour")
        )
        # The exact percentile needs only one counter per distinct hour, regardless of the number of stations.
        median_hour = latest_hours_df.selectExpr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY hour)"
        ).first()[0]
        if median_hour is not None and (
            watermark := int(median_hour) - (delay_hours + 1) * HOUR_SECONDS
        ) > _get_settled_watermark(store):
            store.settled_hours.append(
                hours_df.filter(unix_seconds("hour_timestamp") <= watermark),
                until=watermark,
            )


def open_hours(store: Store) -> DataFrame:
    """Return the hourly states that have not been finalized yet."""
    return store.unsettled_hours.read().filter(
        unix_seconds("hour_timestamp") > _get_settled_watermark(store)
    )


def _get_settled_watermark(store: Store) -> float:
    return store.settled_hours.head().notes.get("until", float("-inf"))
