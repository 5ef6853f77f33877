from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stationcast.config import Periods
from stationcast.functions import times
from tests.support import at, create_df, collect_sorted_rows

VALID_TIMESTAMPS = {
    "2026-03-01T08:30:00Z": at(8, 30),
    "2026-03-01 08:30:00": at(8, 30),
    "2026-03-01T08:30": at(8, 30),
    "2026-03-01T08:30Z": at(8, 30),
    "2026-03-01T10:30+02:00": at(8, 30),
    "2026-03-01T05:00:00-03:30": at(8, 30),
    "2026-03-01T08:00:00-00:30": at(8, 30),
    "2026-03-02T08:29:00+23:59": at(8, 30),
    "2026-03-01": at(0),
    "2026-03-01T08:30:00.5": at(8, 30, microseconds=500_000),
    "2026-03-01T08:59:59.999999999Z": at(9, microseconds=-1),
    "2026-03-01T14:15:07.25+05:45": at(8, 30, seconds=7.25),
    "2026-03-08 02:30:00": at(7 * 24 + 2, 30),
    "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
    "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59, 900_000, tzinfo=UTC),
}

# Synthetic timestamp strings that are deliberately malformed or unsupported.
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2026",
    "2026-03",
    "08:30:00",
    "20260301T083000",
    "2026-W09-7",
    "2026-3-1",
    "2026-02-30",
    "2026-02-29T00:00",
    "2026-13-01",
    "0000-01-01",
    "2026-03-01Z",
    "2026-03-01T",
    "2026-03-01T08",
    "2026-03-01t08:30",
    "2026-03-01T24:00:00",
    "2026-03-01T08:60",
    "2026-03-01T08:30:60",
    "2026-03-01T08:30.5",
    "2026-03-01T08:30:00.",
    "2026-03-01T08:30:00z",
    "2026-03-01T08:30:00+0200",
    "2026-03-01T08:30:00+24:00",
    "2026-03-01T08:30:00+00:00Z",
    "2026-03-01  08:30",
    " 2026-03-01",
    "2026-03-01T08:30:00Z\n",
    "２０２６-03-01",
]


def parse_timestamps(spark, timestamp_strings):
    df = create_df(spark, {"text": "string"}, [(text,) for text in timestamp_strings])
    return dict(
        collect_sorted_rows(df.select("text", times.parse_iso_timestamp(col("text"))))
    )


def test_supported_timestamp_formats_are_parsed(spark):
    assert parse_timestamps(spark, VALID_TIMESTAMPS) == VALID_TIMESTAMPS


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_timestamps(spark, [None, *INVALID_TIMESTAMPS]) == dict.fromkeys(
        [None, *INVALID_TIMESTAMPS]
    )


AWARE_DATETIMES = st.datetimes(
    datetime(2, 1, 1),
    datetime(9998, 1, 1),
    timezones=st.integers(-1439, 1439).map(
        lambda minutes: timezone(timedelta(minutes=minutes))
    ),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(AWARE_DATETIMES, min_size=40, max_size=60))
def test_parsing_and_calendar_fields_match_python_datetime(spark, timestamps):
    df = create_df(
        spark,
        {"text": "string"},
        [(timestamp.isoformat(),) for timestamp in timestamps],
    )
    df = df.withColumn("at", times.parse_iso_timestamp(col("text"))).withColumn(
        "day", times.day_of_week("at")
    )
    calendar_cols = [
        function("at")
        for function in (
            times.hour_start,
            times.utc_date,
            times.hour_of_day,
            times.is_weekend,
        )
    ]

    for text, *actual in collect_sorted_rows(
        df.select("text", "at", *calendar_cols, "day", times.day_name("day"))
    ):
        utc = datetime.fromisoformat(text).astimezone(UTC)
        hour_start = utc.replace(minute=0, second=0, microsecond=0)
        assert actual == [
            utc,
            hour_start,
            utc.date(),
            utc.hour,
            utc.weekday() > 4,
            utc.isoweekday() % 7,
            f"{utc:%A}",
        ]


def test_periods_treat_naive_bounds_as_utc_and_derive_dataset_version():
    periods = Periods(
        start=datetime(2026, 2, 1), end=datetime.fromisoformat("2026-04-01T08:30+02:00")
    )
    assert periods.start == datetime(2026, 2, 1, tzinfo=UTC)
    assert periods.dataset_version == "training_2026-02-01_to_2026-04-01T063000"


@pytest.mark.parametrize(
    "bounds",
    [{"start": at(5), "end": at(5)}, {"train_end": at(5), "validation_end": at(4)}],
)
def test_periods_require_ordered_bounds(bounds):
    with pytest.raises(ValueError):
        Periods(**bounds)
