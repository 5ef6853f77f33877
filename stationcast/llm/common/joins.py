"""Joins that avoid shuffling a whole corpus for a few matching rows, or sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stationcast.operators.scaling import flag_bloom_matches

# Number of salt values per key in `with_group_aggregates`: one for each bit of a 64-bit mask.
_NUM_SALTS = 64


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `right_df` to a large `left_df` in which few rows match, shuffling only the Bloom filter matches.

    Both sides are read twice, so `right_df` should be materialized.
    """
    flagged_df = flag_bloom_matches(left_df, right_df, join_keys)
    may_match = col("probable").eqNullSafe(True)
    joined_df = (
        flagged_df.filter(may_match)
        .drop("probable")
        .join(right_df, list(join_keys), "left")
    )
    return joined_df.unionByName(
        flagged_df.filter(~may_match).drop("probable"), allowMissingColumns=True
    )


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join `decisions` on `doc_id`, nesting each row of `docs` in a `doc` struct to avoid name collisions."""
    nested_df = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    return sparse_left_join(nested_df, decisions, ["doc_id"])


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window function would put a whole group in one task. This uses partial aggregation instead, then joins the
    result back on key and salt, replicated once per salt present in the group. Rows with a null key are dropped.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), _NUM_SALTS).cast("int"))
    agg_df = (
        salted_df.groupBy(key)
        .agg(expr("bit_or(shiftleft(1L, salt))").alias("salt"), *aggregates)
        .filter(having)
    )
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda bit: getbit("salt", bit) == 1
    )
    return salted_df.join(
        agg_df.withColumn("salt", explode(used_salts)), [key, "salt"]
    ).drop("salt")
