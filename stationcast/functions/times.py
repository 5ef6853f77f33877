"""UTC calendar arithmetic and ISO-8601 parsing.

Spark's built-in date functions depend on the session time zone. These helpers use epoch seconds
instead, so results are the same in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    element_at,
    floor,
    lit,
    pmod,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from stationcast.config import TimeRange, as_utc

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_8601 = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def hour_start(instant: Column | str) -> Column:
    """Truncate `instant` to the start of its UTC hour."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, HOUR_SECONDS))


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(instant) + hours * (HOUR_SECONDS * MICROS_PER_SECOND)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return floor((unix_seconds(end) - unix_seconds(start)) / HOUR_SECONDS)


def in_time_range(instant: str, time_range: TimeRange) -> Column:
    """Check whether `instant` falls within the half-open `time_range`."""
    start, end = map(as_utc, time_range)
    return (col(instant) >= lit(start)) & (col(instant) < lit(end))


def _epoch_day(instant: Column | str) -> Column:
    return floor(unix_seconds(instant) / DAY_SECONDS).cast("int")


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(_epoch_day(instant))


def hour_of_day(instant: Column | str) -> Column:
    return (pmod(unix_seconds(instant), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def day_of_week(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday). The Unix epoch began on a Thursday."""
    return pmod(_epoch_day(instant) + DAY_NAMES.index("Thursday"), 7)


def is_weekend(instant: Column | str) -> Column:
    return day_of_week(instant).isin(
        DAY_NAMES.index("Saturday"), DAY_NAMES.index("Sunday")
    )


def day_name(day_of_week_col: str) -> Column:
    """Return the English name of a `day_of_week` value, regardless of locale."""
    return element_at(lit(list(DAY_NAMES)), col(day_of_week_col) + 1)


def day_type(is_weekend_col: str) -> Column:
    return when(col(is_weekend_col), "Weekend").otherwise("Weekday")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null for invalid input.

    Accepts a date, optionally followed by `T` or a space and `HH:MM[:SS[.fraction]]`, which may end in
    `Z` or an offset. The zone defaults to UTC, and fractions are truncated to microseconds. A plain cast
    would also accept a bare year or a bare time (using today's date), and would use the session time zone.
    """

    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("long")

    # In a valid string, the fields up to the seconds are at fixed positions from the start and the UTC
    # offset is at a fixed position from the end. Missing fields are never cast, because failed casts are slow.
    epoch_day = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    minutes = when(
        text.contains(":"), parse_two_digits(12) * 60 + parse_two_digits(15)
    ).otherwise(0)
    seconds = when(substring(text, 17, 1) == ":", parse_two_digits(18)).otherwise(0)
    micros = rpad(
        regexp_extract(substring(text, 20, 7), r"^\.([0-9]+)", 1), 6, "0"
    ).cast("long")
    offset_sign = when(text.contains(":"), substring(text, -6, 1))
    offset_minutes = parse_two_digits(-5) * 60 + parse_two_digits(-2)
    utc_adjustment = (
        when(offset_sign == "+", -offset_minutes)
        .when(offset_sign == "-", offset_minutes)
        .otherwise(0)
    )
    epoch_seconds = epoch_day * DAY_SECONDS + (minutes + utc_adjustment) * 60 + seconds
    return when(
        text.rlike(_ISO_8601),
        timestamp_micros(epoch_seconds * MICROS_PER_SECOND + micros),
    )
