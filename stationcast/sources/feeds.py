"""Batch and streaming readers for the input feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader

from stationcast.errors import TableValidationError
from stationcast.sources import files, schemas


@dataclass(frozen=True)
class Feed:
    """A Parquet source, stored in an export folder as the file or folder `<name>.parquet`."""

    name: str
    schema: schemas.Schema

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(schemas.to_ddl(self.schema)).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they arrive in a folder, or replay a single file."""
        reader = _create_stream_reader(spark, files_per_batch).schema(
            schemas.to_ddl(self.schema)
        )
        return reader.parquet(_to_stream_path(spark, path))

    def read_in(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.read(spark, self.path_in(folder))

    def read_checked(self, spark: SparkSession, folder: str) -> DataFrame:
        """Like `read_in`, but raise `TableValidationError` for missing columns instead of reading them as null."""
        actual_columns = {
            name.lower() for name in spark.read.parquet(self.path_in(folder)).columns
        }
        if missing_columns := [
            name for name in self.schema if name not in actual_columns
        ]:
            raise TableValidationError(
                f"{self.path_in(folder)} lacks the columns {', '.join(missing_columns)}."
            )
        return self.read_in(spark, folder)

    def stream_in(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.stream(spark, self.path_in(folder))


STATIONS = Feed("stations", schemas.STATIONS)
HISTORY = Feed("availability_history", schemas.READINGS)
SNAPSHOTS = Feed("feed_snapshots", schemas.SNAPSHOTS)
RECORDS = Feed("feed_records", schemas.RECORDS)
STATE_REQUESTS = Feed("state_requests", schemas.STATE_REQUESTS)
FEATURE_REQUESTS = Feed("feature_requests", schemas.FEATURE_REQUESTS)
EXPORTED_STATIONS = Feed("exported_stations", schemas.EXPORTED_STATIONS)
EXPORTED_HISTORY = Feed("exported_history", schemas.EXPORTED_HISTORY)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 JSON files, each containing one polled document, as rows of the snapshot feed.

    `fetched_at` is the file's modification time. `snapshot_id` is the file name if numeric, as in
    `1042.json`, and otherwise a hash of the path. Spark skips empty files.
    """
    return _to_snapshots(spark.read.text(path, wholetext=True))


def stream_snapshot_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_snapshot_files`, but stream the files as they arrive in the folder."""
    reader = _create_stream_reader(spark, files_per_batch)
    return _to_snapshots(reader.text(_to_stream_path(spark, path), wholetext=True))


def _to_snapshots(text_df: DataFrame) -> DataFrame:
    numeric_id = regexp_extract(
        "_metadata.file_name", r"^([0-9]+)\.json(\.gz)?$", 1
    ).try_cast("bigint")
    return text_df.select(
        coalesce(numeric_id, xxhash64("_metadata.file_path")).alias("snapshot_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a matching glob, since file streams require a folder or a glob pattern."""
    if not files.is_file(spark, path):
        return path
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}"
