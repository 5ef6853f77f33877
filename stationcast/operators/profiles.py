"""Coverage, seasonality and station profiles of the labelled dataset.

Every station-hour has equal weight, regardless of its reading count. Each profile is derived from one of three
small pre-aggregations, so computing all of them takes three scans of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lit,
    md5,
    nullifzero,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from stationcast.config import CAPACITY_SQL, HOUR_KEY, TARGET, TimeRange
from stationcast.functions import times
from stationcast.functions.statistics import pearson, weighted_pearson
from stationcast.operators.datasets import with_calendar_features
from stationcast.operators.distributions import describe, histogram
from stationcast.operators.hourly import station_window
from stationcast.session import materialize
from stationcast.sources.schemas import LABELLED


def _sum_row_counts() -> Column:
    return F.sum("row_count").alias("row_count")


def _mean(name: str) -> Column:
    return (F.sum(f"total_{name}") / F.sum("row_count")).alias(f"avg_{name}")


def _sum_as_total(name: str) -> Column:
    return F.sum(name).alias(f"total_{name}")


def _utc_date() -> Column:
    return times.utc_date("hour_timestamp")


# Pre-aggregations


def hour_tally(labelled: DataFrame) -> DataFrame:
    """Aggregate by hour: row count, complete row count, and total current and next-hour bikes."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in LABELLED))
    hours = labelled.groupBy("hour_timestamp").agg(
        F.count("*").alias("row_count"),
        count_if(is_complete).alias("complete_rows"),
        _sum_as_total("free_bikes_current"),
        _sum_as_total(TARGET),
    )
    return with_calendar_features(hours)


def station_tally(labelled: DataFrame, block: TimeRange | None = None) -> DataFrame:
    """Aggregate by station: the `station_summary` columns, plus the number of active days in `block` if given."""
    block_day = (
        when(times.in_time_range("hour_timestamp", block), _utc_date())
        if block
        else lit(None)
    )
    station_days = labelled.groupBy("station_id", block_day.alias("block_day")).agg(
        F.count("*").alias("row_count"),
        _sum_as_total("free_bikes_current"),
        F.max(expr(CAPACITY_SQL)).alias("capacity"),
    )
    return station_days.groupBy("station_id").agg(
        _sum_row_counts(),
        _mean("free_bikes_current").alias("avg_free_bikes"),
        F.max("capacity").alias("capacity"),
        nullifzero(F.count("block_day")).alias("active_days"),
    )


def pair_tally(labelled: DataFrame) -> DataFrame:
    """Count rows for each observed pair of current and next-hour bike counts."""
    return labelled.groupBy("free_bikes_current", TARGET).agg(
        F.count("*").alias("row_count")
    )


# Coverage


def dataset_profile(
    hours: DataFrame, stations: DataFrame, block: TimeRange
) -> DataFrame:
    """Summarize size, completeness, stations and hours for the whole dataset and for `block`.

    `stations` must be the output of `station_tally` for the same block.
    """

    def build_extent_stats(
        extent: str, in_extent: Column, station_count_col: str
    ) -> Column:
        hour = when(in_extent, col("hour_timestamp"))
        return struct(
            lit(extent).alias("extent"),
            *(
                zeroifnull(F.sum(when(in_extent, col(name)))).alias(name)
                for name in ("row_count", "complete_rows")
            ),
            F.count(station_count_col).alias("station_count"),
            F.count(hour).alias("hour_count"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
        )

    in_block = times.in_time_range("hour_timestamp", block)
    extents = array(
        build_extent_stats("all", lit(True), "station_id"),
        build_extent_stats("block", in_block, "active_days"),
    )
    combined = hours.unionByName(
        stations.select("station_id", "active_days"), allowMissingColumns=True
    )
    return combined.agg(extents.alias("extents")).select(inline("extents"))


def daily_counts(hours: DataFrame, block: TimeRange) -> DataFrame:
    """Count rows per observed day, and flag the days that have any rows in the block."""
    in_block = bool_or(times.in_time_range("hour_timestamp", block)).alias("in_block")
    return hours.groupBy(_utc_date().alias("utc_date")).agg(_sum_row_counts(), in_block)


def get_observed_days(hours: DataFrame) -> DataFrame:
    return hours.select(_utc_date().alias("utc_date")).distinct()


def missing_days(hours: DataFrame) -> DataFrame:
    """Return the days with no rows for any station, between the first and last observed days."""
    # The arrays stay small: one element per calendar day.
    missing = array_except(sequence(F.min("day"), F.max("day")), collect_list("day"))
    gaps = (
        get_observed_days(hours)
        .select(unix_date("utc_date").alias("day"))
        .agg(missing.alias("absent"))
    )
    days = gaps.select(
        size("absent").cast("bigint").alias("missing_day_count"),
        explode("absent").alias("day"),
    )
    return days.select(
        date_from_unix_date("day").alias("utc_date"), "missing_day_count"
    )


def count_station_active_days(labelled: DataFrame) -> DataFrame:
    """Count the days with data for each station, along with the days with data for any station."""
    station_days = materialize(
        labelled.select("station_id", _utc_date().alias("day")).distinct()
    )
    block_days = station_days.agg(count_distinct("day")).scalar()
    active_days = station_days.groupBy("station_id").agg(
        F.count("*").alias("active_days")
    )
    return active_days.withColumn("block_days", block_days)


# Seasonality


def hourly_profile(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_of_day").agg(
        _sum_row_counts(), _mean("free_bikes_current"), _mean(TARGET)
    )


def weekend_profile(hours: DataFrame) -> DataFrame:
    grouped = hours.groupBy(
        "is_weekend", "hour_of_day", times.day_type("is_weekend").alias("day_type")
    )
    return grouped.agg(_sum_row_counts(), _mean("free_bikes_current"), _mean(TARGET))


def day_of_week_profile(hours: DataFrame) -> DataFrame:
    return hours.groupBy("day_of_week", "hour_of_day").agg(
        times.day_name("day_of_week").alias("day_name"),
        bool_or("is_weekend").alias("is_weekend"),
        _sum_row_counts(),
        _mean("free_bikes_current"),
    )


# Target variable


def target_correlation(pairs: DataFrame) -> DataFrame:
    correlation = weighted_pearson("free_bikes_current", TARGET, "row_count")
    return pairs.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        correlation.alias("correlation"),
    )


def current_vs_next_counts(pairs: DataFrame) -> DataFrame:
    """Return transition frequencies from current to next-hour bike counts, as bounded-size scatter plot data."""
    total_for_current = F.sum("row_count").over(
        Window.partitionBy("free_bikes_current")
    )
    return pairs.withColumn("share_of_current", col("row_count") / total_for_current)


def target_histogram(pairs: DataFrame) -> DataFrame:
    return histogram(
        pairs.withColumn("series", lit(0)), "series", TARGET, weight="row_count"
    ).drop("series")


# Stations


def station_summary(stations: DataFrame) -> DataFrame:
    """Return each station's row count, mean bike count and capacity (maximum observed working docks)."""
    return stations.drop("active_days")


def capacity_correlation(summary: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between capacity and mean bike count across stations."""
    correlation = pearson("capacity", "avg_free_bikes")
    return summary.agg(
        F.count("*").alias("station_count"), correlation.alias("correlation")
    )


def _unpivot_measures(summary: DataFrame) -> DataFrame:
    return summary.withColumnRenamed("row_count", "coverage").unpivot(
        "station_id", None, "measure_name", "amount"
    )


def station_distributions(stations: DataFrame) -> DataFrame:
    """Compute summary statistics across stations for coverage, mean bikes, capacity and active days in the block."""
    measure_names = lit(["coverage", "avg_free_bikes", "capacity", "active_days"])
    all_measures = stations.sparkSession.tvf.explode(measure_names).toDF("measure_name")
    stats = all_measures.join(
        describe(_unpivot_measures(stations), "measure_name", "amount"),
        "measure_name",
        "left",
    )
    return stats.fillna({"row_count": 0}).withColumnRenamed(
        "row_count", "station_count"
    )


def station_histograms(summary: DataFrame) -> DataFrame:
    """Compute histograms of coverage, mean bikes and capacity across stations."""
    bins = histogram(_unpivot_measures(summary), "measure_name", "amount")
    return bins.withColumnRenamed("row_count", "station_count")


def sample_stations(labelled: DataFrame, count: int = 3, seed: int = 42) -> list[str]:
    """Sample `count` station IDs uniformly. The sample depends only on the seed and the IDs."""
    sort_key = md5(concat(lit(str(seed)), "station_id"))
    sampled = (
        labelled.select("station_id")
        .distinct()
        .orderBy(sort_key, "station_id")
        .limit(count)
    )
    return [row.station_id for row in sampled.collect()]


def get_station_series(labelled: DataFrame, station_ids: Sequence[str]) -> DataFrame:
    """Return the full time series of current and next-hour bikes for a few stations, ranked in the order given."""
    station_id_array = lit(list(station_ids)).cast("array<string>")
    return labelled.filter(col("station_id").isin(list(station_ids))).select(
        *HOUR_KEY,
        array_position(station_id_array, col("station_id"))
        .cast("int")
        .alias("sample_rank"),
        row_number().over(station_window()).alias("series_index"),
        "free_bikes_current",
        TARGET,
    )
