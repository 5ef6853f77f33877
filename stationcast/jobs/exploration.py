"""Run the exploratory analysis of the labelled dataset as a single job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct, try_divide

from stationcast.config import Periods
from stationcast.jobs.datasets import build_labelled
from stationcast.operators import profiles
from stationcast.session import run_concurrently, materialize
from stationcast.sources.store import Store


def explore(store: Store, periods: Periods) -> DataFrame:
    """Save all coverage, seasonality and station tables as reports, and return the key findings.

    The history is read once and the labelled table three times. All reports use the same version of that table,
    so they stay consistent with each other during concurrent ingestion.
    """
    labelled = build_labelled(store)
    aggregations = (
        profiles.hour_tally,
        partial(profiles.station_tally, block=periods.block),
        profiles.pair_tally,
    )
    tasks = {
        aggregate: partial(materialize, aggregate(labelled))
        for aggregate in aggregations
    }
    hour_stats, station_stats, pair_stats = run_concurrently(
        store.spark, tasks
    ).values()
    station_summary = profiles.station_summary(station_stats)
    builders = {
        "station_distributions": partial(profiles.station_distributions, station_stats),
        "station_histograms": partial(profiles.station_histograms, station_summary),
        "target_histogram": partial(profiles.target_histogram, pair_stats),
        "current_vs_next_counts": partial(profiles.current_vs_next_counts, pair_stats),
        "dataset_profile": partial(
            profiles.dataset_profile, hour_stats, station_stats, periods.block
        ),
        "daily_counts": partial(profiles.daily_counts, hour_stats, periods.block),
        "missing_days": partial(profiles.missing_days, hour_stats),
        "hourly_profile": partial(profiles.hourly_profile, hour_stats),
        "weekend_profile": partial(profiles.weekend_profile, hour_stats),
        "day_of_week_profile": partial(profiles.day_of_week_profile, hour_stats),
        "station_summary": partial(profiles.station_summary, station_stats),
    }

    def build_and_save(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return store.save_report(name, builder())

    reports = run_concurrently(
        store.spark,
        {
            name: partial(build_and_save, name, builder)
            for name, builder in builders.items()
        },
    )
    return store.save_report(
        "findings", _summarize_findings(pair_stats, station_summary, reports)
    )


def _summarize_findings(
    pair_stats: DataFrame, station_summary: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    block_row_count = (
        reports["dataset_profile"].filter("extent = 'block'").select("row_count")
    )
    lowest_hour = min_by("hour_of_day", struct("avg_free_bikes_current", "hour_of_day"))
    capacity_stats = reports["station_distributions"].filter(
        "measure_name = 'capacity'"
    )
    overall_stats = profiles.target_correlation(pair_stats).toDF(
        "labelled_rows", "target_correlation"
    )
    return overall_stats.select(
        "labelled_rows",
        capacity_stats.select("station_count").scalar().alias("station_count"),
        reports["missing_days"].agg(count("*")).scalar().alias("missing_day_count"),
        try_divide(block_row_count.scalar(), "labelled_rows").alias("block_share"),
        reports["hourly_profile"].agg(lowest_hour).scalar().alias("lowest_hour"),
        "target_correlation",
        capacity_stats.select("median_value").scalar().alias("median_capacity"),
        profiles.capacity_correlation(station_summary)
        .select("correlation")
        .scalar()
        .alias("capacity_correlation"),
    )
