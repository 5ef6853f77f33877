"""Plans that profile data coverage, seasonality and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.config import Periods
from stationcast.jobs.exploration import explore
from stationcast.operators import hourly, profiles, shortages
from stationcast.plans.inputs import DEFAULT_PERIODS, labelled
from stationcast.session import materialize
from stationcast.sources import feeds
from stationcast.sources.store import Store


def _load_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hour_tally(labelled(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pair_tally(labelled(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write all coverage, seasonality and station tables, and return the summary statistics."""
    return explore(Store.scratch(spark, data_dir), periods)


def dataset_profile(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Profile size, completeness, stations and hours for the full labelled dataset and the modelling block."""
    labelled_df = materialize(labelled(spark, data_dir))
    return profiles.dataset_profile(
        profiles.hour_tally(labelled_df),
        profiles.station_tally(labelled_df, periods.block),
        periods.block,
    )


def daily_counts(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count labelled rows per day, omitting days with none."""
    return profiles.daily_counts(_load_hourly_counts(spark, data_dir), periods.block)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days within the dataset's date range that have no labelled rows."""
    return profiles.missing_days(_load_hourly_counts(spark, data_dir))


def station_coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of consecutive observed hours, which determine what can be labelled and scored."""
    return hourly.find_coverage_runs(
        hourly.hourly_state(feeds.HISTORY.read_in(spark, data_dir))
    )


def empty_and_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a station had no bikes or no free docks, which rebalancing aims to prevent."""
    return shortages.find_shortage_spells(feeds.HISTORY.read_in(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reading counts and approximate station and station-hour counts for low-cost monitoring."""
    return hourly.approx_daily_coverage(feeds.HISTORY.read_in(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean current and next-hour bike counts by hour of day."""
    return profiles.hourly_profile(_load_hourly_counts(spark, data_dir))


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean availability by hour of day, separately for weekdays and weekends."""
    return profiles.weekend_profile(_load_hourly_counts(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean bike count by day of week and hour of day."""
    return profiles.day_of_week_profile(_load_hourly_counts(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between current and next-hour bike counts."""
    return profiles.target_correlation(_pairs(spark, data_dir))


def current_vs_next_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of current and next-hour bike counts."""
    return profiles.current_vs_next_counts(_pairs(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of next-hour bike counts with 30 equal-width bins."""
    return profiles.target_histogram(_pairs(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's labelled row count, mean bike count and capacity."""
    return profiles.station_summary(profiles.station_tally(labelled(spark, data_dir)))


def capacity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between capacity and mean bike count across stations."""
    return profiles.capacity_correlation(station_summary(spark, data_dir))


def station_active_days(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count the days on which each station has labelled rows in the modelling block."""
    return profiles.count_station_active_days(labelled(spark, data_dir, periods.block))


def station_distributions(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return mean, standard deviation and exact quartiles of station coverage, bikes, capacity and active days."""
    return profiles.station_distributions(
        profiles.station_tally(labelled(spark, data_dir), periods.block)
    )


def station_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of station coverage, mean bike count and capacity."""
    return profiles.station_histograms(station_summary(spark, data_dir))


def sample_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series for a deterministic sample of three stations."""
    labelled_df = labelled(spark, data_dir)
    return profiles.get_station_series(
        labelled_df, profiles.sample_stations(labelled_df)
    )
