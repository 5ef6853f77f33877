"""Generate a small synthetic export directory covering the edge cases that the feeds allow."""

import os
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.support import FEEDS, at, make_station_record, create_df, payload, record

NAN, INFINITY = float("nan"), float("inf")

STATION_IDS = [
    "a",
    "A",
    " a",
    "a ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "～",
    "\U0001f6b2",
    "x/y=z",
    "null",
    "n" * 300,
]
REQUESTED_IDS = [*STATION_IDS, "silent", "new", "newer", "", None]

# Hour offsets from 1 March 2026, around each default period boundary, a DST transition and the Unix epoch.
_EPOCH_HOUR = int((datetime(1970, 1, 1, tzinfo=UTC) - at(0)) / timedelta(hours=1))
HOURS = [
    boundary + offset
    for boundary in (_EPOCH_HOUR, -59 * 24, 7 * 24 + 5, 240, 288, 360)
    for offset in range(-7, 8)
]


def _random_instant(draw):
    hour = draw.choice(HOURS)
    return draw.choice([at(hour), at(hour, 20), at(hour + 1, microseconds=-1)])


def _random_timestamp_string(draw):
    instant = _random_instant(draw)
    local_time = instant.astimezone(
        timezone(timedelta(minutes=draw.choice([345, -210])))
    )
    return draw.choice(
        [
            instant.isoformat(),
            local_time.isoformat(),
            f"{instant:%F %T}",
            f"{instant:%F}",
            "soon",
            None,
        ]
    )


def _inject_faults(draw, values, faults):
    """Return a copy of `values` in which each field in `faults` is occasionally replaced by one of its fault values."""
    return values | {
        field: draw.choice(choices)
        for field, choices in faults.items()
        if draw.random() < 0.06
    }


def _generate_stations(draw):
    return [
        (station_id, " ", draw.choice([0.0, 999.0, 48.5]), draw.uniform(-9, 9))
        for station_id in [*STATION_IDS, "silent"]
    ]


def _generate_history(draw):
    keys = {(draw.choice(STATION_IDS), _random_instant(draw)) for _ in range(2000)}
    keys |= {("a", at(241, seconds=second)) for second in range(700)}
    counts = [*range(40), 32767]
    return [
        (station_id, observed_at, draw.choice(counts), draw.choice(counts))
        for station_id, observed_at in sorted(keys)
    ]


def _generate_snapshots(draw):
    faults = dict.fromkeys(
        make_station_record(), [None, "", "8", 8.5, -1, 32768, True, [], {}]
    )

    def generate_station_records():
        for _ in range(draw.randrange(12)):
            values = make_station_record(
                id=draw.choice(REQUESTED_IDS),
                timestamp=_random_timestamp_string(draw),
                free_bikes=draw.randrange(40),
            )
            yield (
                _inject_faults(draw, values | {"latitude": draw.randrange(3)}, faults)
                if draw.random() < 0.95
                else None
            )

    payloads = [payload(*generate_station_records()) for _ in range(60)]
    return [
        (-i, at(400, draw.randrange(9)), raw_json)
        for i, raw_json in enumerate([*payloads, payloads[0], None, "{"])
    ]


def _generate_records(draw):
    faults = {
        "station_name": [None, "", " "],
        "latitude": [None, NAN],
        "longitude": [None, 0.0],
        "observed_at": [None, at(9000)],
        "free_bikes": [None, -1, 2**31 - 1],
        "empty_slots": [None, 32767, 32768],
    }
    rows = []
    for i in range(500):
        observed_at = _random_instant(draw)
        received_at = observed_at.replace(
            minute=0, second=0, microsecond=0
        ) + timedelta(hours=draw.randrange(-1, 5))
        values = record(
            i, station_id=draw.choice(REQUESTED_IDS), free_bikes=draw.randrange(3)
        )
        rows.append(
            _inject_faults(
                draw,
                values | {"observed_at": observed_at, "received_at": received_at},
                faults,
            )
        )
    return rows + rows[:50] + rows[:1] * 250


def _generate_state_requests(draw):
    counts = [*map(float, range(30)), 0.5, -0.0, -1.0, NAN, INFINITY, None]
    return [
        (
            i,
            at(0),
            draw.choice(REQUESTED_IDS),
            _random_timestamp_string(draw),
            draw.choice(counts),
            draw.choice(counts),
        )
        for i in range(400)
    ] + [(-i, at(0), "a", "2026-03-11T02:10Z", 3.0, 4.0) for i in range(1, 200)]


def _generate_feature_requests(draw):
    def sample_values(count):
        return draw.choices(
            [*map(float, range(90)), 0.5, 1e12, -1.0, NAN, INFINITY, -INFINITY, None],
            k=count,
        )

    hours = [*range(-1, 25), None]
    flags = [True, False] * 9 + [None]
    return [
        (
            i,
            at(0),
            *sample_values(2),
            draw.choice(hours),
            draw.choice(flags),
            *sample_values(7),
        )
        for i in range(200)
    ]


def _generate_exported_stations(draw):
    names = ["Mill Lane"] * 4 + ["", None]
    coordinates = [48.5] * 4 + [999.0, NAN, None]
    return [
        (
            -i,
            draw.choice(REQUESTED_IDS[3:]),
            draw.choice(names),
            *draw.choices(coordinates, k=2),
        )
        for i in range(40)
    ]


def _generate_exported_history(draw):
    counts = [*range(20), 32767, 32768, -1, None]
    instants = [*(_random_instant(draw) for _ in range(30)), None]
    return [
        (
            i,
            draw.choice(REQUESTED_IDS),
            draw.choice(instants),
            *draw.choices(counts, k=2),
        )
        for i in range(900)
    ]


def write_edge_case_tables(spark, folder, seed=11):
    """Write each feed as three Parquet files, with rows in random order."""
    draw = random.Random(seed)
    builders = (
        _generate_stations,
        _generate_history,
        _generate_snapshots,
        _generate_records,
        _generate_state_requests,
        _generate_feature_requests,
    )
    for feed, build_rows in zip(
        FEEDS,
        (*builders, _generate_exported_stations, _generate_exported_history),
        strict=True,
    ):
        rows = build_rows(draw)
        draw.shuffle(rows)
        os.makedirs(feed.path_in(folder))
        for part in range(3):
            pq.write_table(
                create_df(spark, feed.schema, rows[part::3]).toArrow(),
                f"{feed.path_in(folder)}/{part}.parquet",
            )


def write_empty_tables(spark, folder):
    for feed in FEEDS:
        pq.write_table(
            create_df(spark, feed.schema, []).toArrow(), feed.path_in(folder)
        )
