"""Vectorized inference for large ensembles of shallow boosted trees.

Spark ML traverses every tree node by node for every row. This module instead evaluates each distinct split once per
batch of rows, and looks up each tree's prediction by a bitmask of its split outcomes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, col

# With fewer trees, scoring in Spark ML is cheaper than transferring the rows to Python.
MIN_TREES = 50
# A tree's split outcomes must fit in one byte.
MAX_DEPTH = 3

# A tree's splits as (feature, threshold), and its predictions indexed by a one-byte bitmask of the splits that go left.
TreeLookup = tuple[list[tuple[int, float]], np.ndarray]

# `toDebugString` lists all nodes in preorder (node, left subtree, right subtree) at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def build_tree_lookups(model: object) -> list[TreeLookup] | None:
    """Return a weighted lookup table for each tree of a boosted model, or None if Spark ML should score the model."""
    if (
        not isinstance(model, GBTRegressionModel)
        or model.getNumTrees < MIN_TREES
        or model.getMaxDepth() > MAX_DEPTH
    ):
        return None
    matches = _NODE_PATTERN.findall(model.toDebugString)
    # Categorical splits use a different format and do not match the pattern.
    if len(matches) != model.totalNumNodes:
        return None
    nodes, lookups = iter(matches), []
    for weight in model.treeWeights:
        splits = []
        lookups.append((splits, weight * _parse_subtree(nodes, splits)))
    return lookups


def prediction(lookups: Sequence[TreeLookup], features: Sequence[str]) -> Column:
    """Return a column that sums the trees' predictions. As in Spark ML, null and NaN take the right branch."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        columns = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(features))
            .T.copy()
        )
        distinct_splits = {split for splits, _ in lookups for split in splits}
        goes_left = {
            (feature, threshold): (columns[feature] <= threshold).view(np.uint8)
            for feature, threshold in distinct_splits
        }
        total = np.zeros(len(vectors))
        for splits, values in lookups:
            bitmask = np.zeros(len(vectors), np.uint8)
            for split in reversed(splits):
                bitmask += bitmask
                bitmask += goes_left[split]
            total += values.take(bitmask, mode="wrap")
        return pa.array(total)

    return arrow_udf(predict_batch, "double")(
        array(*(col(name).cast("double") for name in features))
    )


def _parse_subtree(
    nodes: Iterator[tuple[str, str, str]], splits: list[tuple[int, float]]
) -> np.ndarray:
    """Parse the next subtree from `nodes` into a lookup table, appending its splits to `splits`."""
    feature, threshold, value = next(nodes)
    if value:
        return np.full(256, float(value))
    goes_left = np.arange(256) >> len(splits) & 1
    splits.append((int(feature), float(threshold)))
    return np.where(
        goes_left, _parse_subtree(nodes, splits), _parse_subtree(nodes, splits)
    )
