"""Chronological splits and folds, so that a model is never evaluated on hours earlier than its training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stationcast.config import Periods
from stationcast.errors import ConfigurationError, NotEnoughDataError
from stationcast.operators.scaling import add_global_row_number

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DEVELOPMENT = "development"

FOLD_COUNT = 3


def in_split(split: str, periods: Periods) -> Column:
    """Return a predicate for whether a row in the block belongs to `split`. Development is train plus validation."""
    hour = col("hour_timestamp")
    train_end = lit(periods.train_end)
    validation_end = lit(periods.validation_end)
    conditions = {
        TRAIN: hour < train_end,
        VALIDATION: (hour >= train_end) & (hour < validation_end),
        TEST: hour >= validation_end,
        DEVELOPMENT: hour < validation_end,
    }
    return conditions[split]


def with_split(df: DataFrame, periods: Periods) -> DataFrame:
    """Add `split_name`. Train, validation and test are disjoint and contiguous."""
    split_name = (
        when(in_split(TRAIN, periods), TRAIN)
        .when(in_split(TEST, periods), TEST)
        .otherwise(VALIDATION)
    )
    return df.withColumn("split_name", split_name)


def summarize_splits(df: DataFrame, periods: Periods) -> DataFrame:
    """Return the row count and the first and last hour of every split, including empty ones."""

    def split_stats(split: str) -> Column:
        hour = when(in_split(split, periods), col("hour_timestamp"))
        return struct(
            lit(split).alias("split_name"),
            count(hour).alias("row_count"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
        )

    splits = array(*map(split_stats, (TRAIN, VALIDATION, TEST, DEVELOPMENT)))
    return df.agg(splits.alias("splits")).select(inline("splits"))


def get_split_sizes(df: DataFrame, periods: Periods) -> dict[str, int]:
    return dict(
        summarize_splits(df, periods).select("split_name", "row_count").collect()
    )


@dataclass(frozen=True)
class Folds:
    """Cross-validation rows with their chronological `row_position` and `validation_fold` (0 if training only)."""

    rows: DataFrame
    row_count: int
    fold_count: int

    @property
    def numbers(self) -> range:
        return range(1, self.fold_count + 1)

    @property
    def validation_size(self) -> int:
        return self.row_count // (self.fold_count + 1)

    def train_size(self, fold: int) -> int:
        return self.row_count - (self.fold_count + 1 - fold) * self.validation_size

    def train(self, fold: int) -> DataFrame:
        return self.rows.filter(col("validation_fold") < fold)

    def validation(self, fold: int) -> DataFrame:
        return self.rows.filter(col("validation_fold") == fold)


def expanding_folds(df: DataFrame, fold_count: int = FOLD_COUNT) -> Folds:
    """Build expanding-window folds with equal-sized validation sets, ordered by hour and then station.

    Each fold trains on all rows before its validation set. Remainder rows go to the first training set,
    and a fold boundary may fall within an hour.
    """
    if fold_count < 1:
        raise ConfigurationError(f"At least one fold is needed, not {fold_count}.")
    numbered, row_count = add_global_row_number(
        df, ["hour_timestamp", "station_id"], "row_position"
    )
    if row_count <= fold_count:
        raise NotEnoughDataError(
            f"{fold_count} folds need at least {fold_count + 1} development rows, but there are {row_count}."
        )
    folds_after = expr(
        f"({row_count - 1} - row_position) DIV {row_count // (fold_count + 1)}"
    )
    fold = greatest(fold_count - folds_after, lit(0)).cast("int")
    return Folds(numbered.withColumn("validation_fold", fold), row_count, fold_count)
