"""Plans that turn readings into hourly states, supervised datasets, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import HOUR_KEY, Periods
from stationcast.jobs.datasets import (
    build_labelled,
    build_training,
    refresh_labelled,
    write_splits,
)
from stationcast.jobs.ingestion import upsert_accepted_records
from stationcast.operators import datasets, hourly, splits
from stationcast.operators.records import get_record_arrivals
from stationcast.plans.inputs import DEFAULT_PERIODS, read_stored_tables
from stationcast.sources import feeds
from stationcast.sources.store import Store


def hourly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading for every hour in which it reported."""
    return hourly.hourly_state(feeds.HISTORY.read_in(spark, data_dir))


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table: hourly state, coordinates, calendar features and the next hour's bike count."""
    return build_labelled(Store.scratch(spark, data_dir))


def refresh_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table, load the record queue, then upsert and return the changed rows."""
    store = Store.scratch(spark, data_dir)
    build_labelled(store)
    arrivals = get_record_arrivals(feeds.RECORDS.read_in(spark, data_dir))
    upsert_accepted_records(store, arrivals)
    return refresh_labelled(store, arrivals)


def training_dataset(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write the training dataset: labelled rows in the block that have all three row lags and both deltas."""
    return build_training(Store.scratch(spark, data_dir), periods)


def clock_lag_dataset(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return training rows with exact clock-hour lags, matching those used at scoring time."""
    return datasets.clock_lag_rows(*read_stored_tables(spark, data_dir), periods.block)


def lag_skew_report(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Report training-serving skew between row lags (training) and clock lags (scoring)."""
    return datasets.lag_skew_report(*read_stored_tables(spark, data_dir), periods.block)


def lag_null_report(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count null lags and deltas, and the rows dropped from training as a result."""
    return datasets.lag_null_report(
        datasets.lagged_rows(*read_stored_tables(spark, data_dir), periods.block)
    )


def chronological_split(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write the train, validation and test splits of both datasets, and return their sizes and time ranges."""
    return write_splits(Store.scratch(spark, data_dir), periods)


def expanding_folds(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each development row's chronological position and validation fold."""
    development = datasets.training_rows(
        *read_stored_tables(spark, data_dir), periods.development
    )
    return splits.expanding_folds(development.select(*HOUR_KEY)).rows


def feature_set_vectors(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the feature vector and target of each row in the block, for each of the four feature sets."""
    return datasets.feature_set_vectors(
        datasets.lagged_rows(*read_stored_tables(spark, data_dir), periods.block)
    )
