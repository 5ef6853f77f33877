"""Catalog of the tables and artifacts that the jobs store under one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import HOUR_KEY, READING_KEY, Periods
from stationcast.session import create_scratch_folder
from stationcast.sources import feeds, schemas
from stationcast.sources.schemas import ARRIVAL, Schema
from stationcast.sources.table import VersionedTable
from stationcast.sources.versions import VersionStore


class Store:
    """The tables, reports, models and stream checkpoints of one deployment.

    `base` is an optional export folder with `stations.parquet` and `availability_history.parquet`, which
    seed the store without being copied or modified. `tag` is passed to every `VersionedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        tag: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.tag = tag

        self.stations = self.table(
            "stations",
            schemas.STATIONS | ARRIVAL | schemas.LAST_POSITION_CHANGE,
            ["station_id"],
            base=base and feeds.STATIONS.path_in(base),
        )
        self.history = self.table(
            "availability_history",
            schemas.READINGS | ARRIVAL,
            READING_KEY,
            day_of="observed_at",
            base=base and feeds.HISTORY.path_in(base),
        )

        flagged_record_schema = schemas.RECORDS | schemas.RECORD_FLAGS
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, ["snapshot_id", "record_index"]
        )
        self.snapshot_counts = self.table(
            "snapshot_counts", schemas.SNAPSHOT_COUNTS, ["snapshot_id"]
        )
        self.accepted_records = self.table(
            "accepted_records", flagged_record_schema, ["record_id"]
        )
        self.rejected_records = self.table(
            "rejected_records", flagged_record_schema, ["record_id"]
        )
        self.import_quarantine = self.table(
            "import_quarantine", schemas.IMPORT_OUTCOMES, ["table_name", "row_id"]
        )

        self.hourly = self.table(
            "hourly_state", schemas.HOURLY, HOUR_KEY, day_of="hour_timestamp"
        )
        self.labelled = self.table(
            "labelled", schemas.LABELLED, HOUR_KEY, day_of="hour_timestamp"
        )

        self.unsettled_hours = self.table("unsettled_hours", schemas.HOURLY)
        self.settled_hours = self.table(
            "settled_hours", schemas.HOURLY, HOUR_KEY, day_of="hour_timestamp"
        )
        self.late_readings = self.table("late_readings", schemas.READINGS, READING_KEY)

        classified_reading_schema = schemas.READINGS | ARRIVAL | {"reason": "string"}
        self.queue_arrivals = self.table(
            "queue_arrivals",
            classified_reading_schema | {"supersedes": "boolean"},
            READING_KEY,
            day_of="observed_at",
        )
        self.open_hours = self.table("open_hours", schemas.HOUR_STATE | ARRIVAL)
        self.closed_hours = self.table(
            "closed_hours", schemas.HOUR_STATE, HOUR_KEY, day_of="hour_timestamp"
        )
        self.late_records = self.table(
            "late_records", classified_reading_schema, READING_KEY
        )

        self.runs = self.table("runs", schemas.RUNS)
        self.feature_answers = self.table(
            "feature_answers", schemas.FEATURE_RESPONSES, ["request_id"]
        )
        self.state_answers = self.table(
            "state_answers", schemas.STATE_RESPONSES, ["request_id"]
        )
        self.forecasts = self.table(
            "forecasts", schemas.STATION_FORECASTS, HOUR_KEY, day_of="hour_timestamp"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Store:
        """Create a temporary store in the cluster's shared folder. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark), base)

    def table(
        self, name: str, schema: Schema, key: Sequence[str] = (), **options: str | None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, key, tag=self.tag, **options
        )

    def tables(self) -> dict[str, VersionedTable]:
        """Return the store's predefined tables, keyed by attribute name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, VersionedTable)
        }

    def dataset(self, periods: Periods, name: str, schema: Schema) -> VersionedTable:
        """Return a station-hour table for the dataset version of `periods`. Each version is stored separately."""
        return self.table(
            f"datasets/{periods.dataset_version}/{name}", schema, HOUR_KEY
        )

    def training(self, periods: Periods, lag_mode: str = "rows") -> VersionedTable:
        return self.dataset(periods, f"lags_by_{lag_mode}", schemas.TRAINING)

    def save_report(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a report, and return a DataFrame backed by the saved files."""
        with VersionStore(self.spark, f"{self.root}/reports/{name}").write() as folder:
            df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        versions = VersionStore(self.spark, f"{self.root}/reports/{name}")
        if (latest_version := versions.newest()) is None:
            raise FileNotFoundError(
                f"No report named {name!r} has been saved in {self.root}."
            )
        return self.spark.read.parquet(versions.folder(latest_version.name))

    @property
    def models_folder(self) -> str:
        return f"{self.root}/models"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
