"""Joins, row numbering and filters that scale to large and skewed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    unix_seconds,
    when,
    xxhash64,
)

from stationcast.config import OpenTimeRange
from stationcast.functions.times import DAY_SECONDS, hour_start
from stationcast.session import materialize
from stationcast.sources.schemas import create_small_df

# Number of salt buckets per join key in `salted_left_join`.
SALTS = 1024
# Target number of buckets per task in `skew_aware_join`. Keys with more rows than one bucket are salted to fit.
SHARES_PER_TASK = 32

# Size of the Bloom filter that `apply_bloom_filter` broadcasts, in 64-bit words. The false positive rate
# is about 3% at 8 million keys, and much lower with fewer keys.
FILTER_WORDS = 1 << 20

# Approximate maximum number of rows per partition in `repartition_by_row_count`.
ROWS_PER_PART = 500_000

# Maximum number of time ranges that `get_covering_spans` returns for a filter.
MAX_SPANS = 16
# A faulty clock can produce timestamps that cannot be used as filter bounds: Python's datetime ends in year
# 9999, and Spark's Parquet filters skip the days dropped by the Gregorian calendar reform of 1582.
_FILTERABLE = (datetime(1600, 1, 1, tzinfo=UTC), datetime(9999, 1, 1, tzinfo=UTC))

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def ensure_parallelism(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition across all cores ahead of expensive processing, if the input has too few partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, partition_col)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def repartition_by_row_count(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by a nearly unique `key` before grouping by it, scaling the partition count with the row count.

    Otherwise, partial aggregation would hold all of a file's keys in one task without reducing the data.
    """
    num_partitions = max(
        rows.count() // ROWS_PER_PART + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *key)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply `rows.where(condition)` without predicate pushdown, for conditions on expensive columns.

    Spark pushes a plain filter below the projections it depends on by inlining their expressions, which
    would re-parse a document or timestamp for every reference. A generator is not pushed down.
    """
    return rows.withColumn("kept", explode(when(condition, array(lit(True))))).drop(
        "kept"
    )


def flag_bloom_matches(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `probable`: true for keys in `lookup_keys` and a few false positives, otherwise false or null.

    `rows` is not shuffled. The keys are aggregated into a Bloom filter of at most `FILTER_WORDS` rows, which is
    safe to broadcast regardless of the number of keys.
    """
    key_hash = xxhash64(*key).alias("digest")
    bloom_cols = [
        pmod("digest", FILTER_WORDS).alias("word"),
        expr(
            " | ".join(
                f"shiftleft(1L, int((digest >> {bit}) & 63))"
                for bit in (32, 40, 48, 56)
            )
        ).alias("bits"),
    ]
    bloom = (
        lookup_keys.select(key_hash)
        .select(*bloom_cols)
        .groupBy("word")
        .agg(bit_or("bits").alias("wanted_bits"))
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", *bloom_cols)
        .join(broadcast(bloom), "word", "left")
    )
    return probed.select(
        *rows.columns, expr("(bits & wanted_bits) = bits").alias("probable")
    )


def apply_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by `flag_bloom_matches`, to prefilter a large table before an exact join with a batch."""
    return (
        flag_bloom_matches(rows, lookup_keys, key).filter("probable").drop("probable")
    )


def salted_left_join(
    rows: DataFrame, key: Sequence[str], salt_by: str, *tables: DataFrame
) -> DataFrame:
    """Left-join `tables` to `rows`, using salting to handle skew in `key`.

    Each table joins on the key columns it contains and must be unique on them. The tables are joined to the
    distinct keys only. The result is replicated once per salt that actually occurs for a key and joined back
    on key and salt, so hot keys are spread over many tasks without inflating rare ones.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), SALTS).cast("int"))
    lookup = salted.groupBy(*key).agg(collect_set("salt").alias("salt"))
    for table in tables:
        lookup = lookup.join(
            table, [name for name in key if name in table.columns], "left"
        )
    return salted.join(
        lookup.withColumn("salt", explode("salt")), [*key, "salt"], "left"
    ).drop("salt")


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join a `table` that is unique on `key`, salting only the hot keys that exceed one bucket of `rows`.

    Pass `keys` to count key frequencies from a cheaper source of the same column. There are fewer hot keys than
    buckets, so they are safe to broadcast. `table` also gains fewer rows than that, so it may still be broadcast.
    """
    num_buckets = SHARES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = materialize((rows if keys is None else keys).groupBy(key).count())
    num_salts = ceil(
        col("count") * num_buckets / key_counts.agg(F.sum("count")).scalar()
    ).cast("int")
    hot_keys = broadcast(
        key_counts.select(col(key).alias("heavy"), num_salts.alias("pieces")).filter(
            "pieces > 1"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col("heavy")), "left").fillna(
            {"pieces": 1}
        )
        return joined.select(*df.columns, salt.alias("salt"))

    lookup = add_salt(table, explode(sequence(lit(0), col("pieces") - 1)))
    return (
        add_salt(rows, pmod(xxhash64(salt_by), "pieces").cast("int"))
        .join(lookup, [key, "salt"], how)
        .drop("salt")
    )


def with_running_sum(
    rows: DataFrame, by: Sequence[str], order: str, amount: str, cumsum: str, total: str
) -> DataFrame:
    """Add the inclusive running sum of `amount` in `order` as `cumsum`, and its `total`, within each `by` group.

    A plain window would put a whole group in one task. Instead, each range partition is summed independently
    and only the subtotals are combined. `rows` is scanned twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, order).withColumn("part", spark_partition_id())
    )
    subtotals = partitioned.groupBy(*by, "part").agg(F.sum(amount).alias("size"))
    window = Window.partitionBy(*by)
    offset = F.sum("size").over(window.orderBy("part")) - col("size")
    subtotals = subtotals.select(
        *by, "part", offset.alias(cumsum), F.sum("size").over(window).alias(total)
    )
    local_sum = F.sum(amount).over(Window.partitionBy(*by, "part").orderBy(order))
    return (
        partitioned.join(subtotals, [*by, "part"])
        .withColumn(cumsum, col(cumsum) + local_sum)
        .drop("part")
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number following a total `order`, and return the result with its row count.

    An unpartitioned window would move every row to one task. Instead, each sorted range partition is numbered
    independently, and only the partition sizes (one row per partition) are collected and broadcast.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(partitioned.withColumn(name, monotonically_increasing_id()))
    indexed = indexed.withColumn("part", shiftright(name, _ROW_BITS))
    partition_sizes = sorted(indexed.groupBy("part").count().collect())
    *starts, row_count = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = create_small_df(
        rows.sparkSession,
        (
            {"part": part, "shift": start - (part << _ROW_BITS)}
            for (part, _), start in zip(partition_sizes, starts)
        ),
        {"part": "bigint", "shift": "bigint"},
    )
    joined = indexed.join(broadcast(offsets), "part")
    return (
        joined.select(*rows.columns, (col(name) + col("shift")).alias(name)),
        row_count,
    )


def get_covering_spans(
    rows: DataFrame, instant: str, offsets: Sequence[int] = (0,)
) -> list[OpenTimeRange]:
    """Return up to `MAX_SPANS` time ranges for `Table.read` that cover all of a batch's lookups.

    The ranges cover the clock hours at `offsets` from each row's hour and skip the largest gaps between the rows'
    days, so they prune the scan without changing results. Timestamps outside the filterable bounds make the range
    at that end open-ended, while the other ranges are still pruned.
    """
    min_epoch, max_epoch = (int(bound.timestamp()) for bound in _FILTERABLE)
    seconds = least(
        greatest(unix_seconds(hour_start(instant)), lit(min_epoch)), lit(max_epoch)
    )
    by_day = rows.filter(col(instant).isNotNull()).groupBy(floor(seconds / DAY_SECONDS))
    day_bounds = by_day.agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"))
    # These windows are unpartitioned, but their input is only one row per calendar day.
    prev_end = lag("last").over(Window.orderBy("first"))
    max_end = F.max("last").over(Window.partitionBy())
    gaps = day_bounds.select("first", prev_end.alias("before"), max_end.alias("end"))
    top_gaps = sorted(
        gaps.orderBy((col("first") - col("before")).desc_nulls_first(), "first").take(
            MAX_SPANS
        )
    )
    span_ends = [gap.before for gap in top_gaps[1:]] + [gap.end for gap in top_gaps[:1]]

    def to_range_bound(seconds: int, hours: int, limit: int) -> datetime | None:
        return (
            None
            if seconds == limit
            else datetime.fromtimestamp(seconds, UTC) + timedelta(hours=hours)
        )

    return [
        (
            to_range_bound(gap.first, min(offsets), min_epoch),
            to_range_bound(end, max(offsets) + 1, max_epoch),
        )
        for gap, end in zip(top_gaps, span_ends)
    ]
