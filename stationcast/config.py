"""Forecasting configuration: target column, feature sets and modelling periods."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import UTC, datetime

from stationcast.errors import ConfigurationError

EXPERIMENT_NAME = "station-availability"

TARGET = "free_bikes_next_hour"
HOUR_KEY = ["station_id", "hour_timestamp"]
READING_KEY = ["station_id", "observed_at"]

# Maximum count a station may report: stored counts must fit in a signed 16-bit integer.
MAX_COUNT = 32767

LAG_HOURS = (1, 2, 3)
DELTA_HOURS = (1, 3)


def lag_name(hours: int) -> str:
    return f"free_bikes_t_minus_{hours}"


def delta_name(hours: int) -> str:
    return f"delta_{hours}h"


LAG_COLUMNS = tuple(map(lag_name, LAG_HOURS))
DELTA_COLUMNS = tuple(map(delta_name, DELTA_HOURS))

# Number of working docks, occupied or empty. Computed per row because docks can go out of service.
CAPACITY_SQL = "free_bikes_current + empty_slots_current"

# Candidate feature sets, with columns listed in model input order.
CORE_FEATURES = (
    "free_bikes_current",
    "empty_slots_current",
    "hour_of_day",
    "is_weekend",
)
FEATURE_SETS = {
    "core": CORE_FEATURES,
    "core_plus_capacity": (*CORE_FEATURES, "capacity"),
    "core_plus_lat_lon": (*CORE_FEATURES, "latitude", "longitude"),
    "core_plus_lat_lon_plus_lags": (
        *CORE_FEATURES,
        "latitude",
        "longitude",
        *LAG_COLUMNS,
        *DELTA_COLUMNS,
    ),
}
SERVED_FEATURE_SET = "core_plus_lat_lon_plus_lags"
SERVED_FEATURES = FEATURE_SETS[SERVED_FEATURE_SET]


def uses_lags(feature_set: str) -> bool:
    return any(name in LAG_COLUMNS for name in FEATURE_SETS[feature_set])


# A half-open time range: start inclusive, end exclusive.
TimeRange = tuple[datetime, datetime]
# Like TimeRange, but None leaves that side unbounded.
OpenTimeRange = tuple[datetime | None, datetime | None]


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


@dataclass(frozen=True)
class Periods:
    """The time range used for modelling (`block`) and its train, validation and test split boundaries.

    Train is `[start, train_end)`, validation `[train_end, validation_end)` and test
    `[validation_end, end)`. Train and validation together are the development period.
    """

    start: datetime = datetime(2026, 1, 1, tzinfo=UTC)
    train_end: datetime = datetime(2026, 3, 11, tzinfo=UTC)
    validation_end: datetime = datetime(2026, 3, 13, tzinfo=UTC)
    end: datetime = datetime(2026, 3, 16, tzinfo=UTC)

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(self, field.name, as_utc(getattr(self, field.name)))
        if self.start >= self.end:
            raise ConfigurationError(
                f"The block starts at {self.start}, which is not before its end {self.end}."
            )
        if self.train_end > self.validation_end:
            raise ConfigurationError(
                f"Training ends at {self.train_end}, after validation ({self.validation_end})."
            )

    @property
    def block(self) -> TimeRange:
        return self.start, self.end

    @property
    def train(self) -> TimeRange:
        return self.start, min(self.train_end, self.end)

    @property
    def validation(self) -> TimeRange:
        return max(self.start, self.train_end), min(self.validation_end, self.end)

    @property
    def development(self) -> TimeRange:
        return self.start, min(self.validation_end, self.end)

    @property
    def dataset_version(self) -> str:
        """A path-safe name for the training dataset that includes its start and end times."""
        return "training_{}_to_{}".format(*map(_format_path_timestamp, self.block))


def _format_path_timestamp(moment: datetime) -> str:
    return (
        moment.replace(tzinfo=None)
        .isoformat()
        .removesuffix("T00:00:00")
        .replace(":", "")
    )
