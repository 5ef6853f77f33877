"""Input loaders and defaults shared across plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import Periods, TimeRange
from stationcast.jobs.life_cycle import release_model
from stationcast.models.registry import SavedModel
from stationcast.operators.datasets import labelled_rows
from stationcast.sources import feeds
from stationcast.sources.store import Store

DEFAULT_PERIODS = Periods()

# A scratch store holds a single model, so a fixed run ID is sufficient and keeps plan results deterministic.
RUN_ID = "evaluated"


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the history and stations tables from an export directory."""
    return feeds.HISTORY.read_in(spark, data_dir), feeds.STATIONS.read_in(
        spark, data_dir
    )


def labelled(
    spark: SparkSession, data_dir: str, block: TimeRange | None = None
) -> DataFrame:
    return labelled_rows(*read_stored_tables(spark, data_dir), block)


def create_serving_store(
    spark: SparkSession, data_dir: str, periods: Periods
) -> tuple[Store, SavedModel]:
    """Create a scratch store over an export directory, then evaluate, promote and load a model from it."""
    store = Store.scratch(spark, data_dir)
    return store, release_model(store, periods, run_id=RUN_ID)
