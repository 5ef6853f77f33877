"""Spark session setup and helpers for checkpointing, caching and concurrent execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stationcast.errors import ConfigurationError
from stationcast.sources import files

SESSION_SETTINGS = {
    # Results never depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has the min/max statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task decodes this many rows at once, and one snapshot can be half a megabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Lets AQE coalesce the partitions of a small cached batch, producing fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming and iterative jobs reuse more plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Config key and default for the maximum number of independent job steps (e.g. model fits) run concurrently.
CONCURRENCY_SETTING = "spark.stationcast.concurrency"
DEFAULT_CONCURRENCY = 9

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("stationcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stationcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/stationcast-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so executor loss cannot change the result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet, so each reader benefits from column pruning and predicate pushdown."""
    folder = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, step: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `step` on a background thread in the caller's job group, and wait for it when the `with` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future
        future.result()


def get_step_parallelism(spark: SparkSession, max_workers: int | None = None) -> int:
    concurrency = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    return min(concurrency, max_workers or concurrency)


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Key, Callable[[], Result]],
    max_workers: int | None = None,
) -> dict[Key, Result]:
    """Run independent steps concurrently in the caller's job group, and return their results by key.

    Fitting a tree model, for example, runs many short Spark jobs in sequence, and other steps can use the
    idle time between them. Pending steps are cancelled once a failure is raised.
    """
    pool = ThreadPoolExecutor(get_step_parallelism(spark, max_workers))
    try:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
