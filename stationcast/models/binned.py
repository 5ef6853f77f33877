"""Fit Spark ML's tree ensembles on large tables, from columns of one-byte bins.

Spark ML visits an object for every row on each level of each tree, and boosting caches new ones for every tree.
Here one shuffle merges all rows into blocks of cells (see `histograms`), which are kept at 16 to 20 bytes each.
A job adds up the blocks' histograms for one level, or in boosting for several (see `foresight`). The result is an
ordinary Spark ML model.
"""

from __future__ import annotations

import json
import logging
import math
import pickle
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, array, col, pmod, xxhash64

from stationcast.config import TARGET
from stationcast.models import boosting, histograms, mapped
from stationcast.models.boosting import BlockState
from stationcast.models.foresight import SpeculativeTreeBuilder
from stationcast.models.groups import get_current_fit_group
from stationcast.models.histograms import Block, Cells, init_worker
from stationcast.session import run_concurrently, create_scratch_folder
from stationcast.sources import files

log = logging.getLogger(__name__)

# Executors need not have the library installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(mapped)

# As in Spark ML, the borders of the bins come from a sample. Trees are fitted on all rows.
THRESHOLD_ROWS = 100_000

# A block's arrays fit into a processor's cache.
BLOCK_CELLS = 50_000
# The most cells, about 40 MB, on which a task boosts by itself. With more, the other cores are worth their jobs.
MAX_HELD_CELLS = 2_000_000
# A forest keeps all cores busy with one tree to a task, so only memory limits its cells: about 250 MB with a sample.
MAX_FOREST_CELLS = 6_000_000
# The fewest and the most cells that a task gets when they are shared.
MIN_TASK_CELLS = 300_000
MAX_TASK_CELLS = 5_000_000
# A task merges so many rows at a time before the shuffle.
MERGE_ROWS = 500_000
# Boosting caches new residuals and samples after so many trees. Until then, each pass applies these trees again.
TREES_PER_CACHE = 8
# Mapped files are renewed without their bins, which is cheap enough to do sooner.
TREES_PER_FILE = 4
# The histograms of more leaves than this are added up on the executors first.
MANY_LEAVES = 32
# A task writes about so many nodes of a finished model.
NODES_PER_FILE = 50_000

# With the usual level, every pass would decompress the blocks.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

_SAVED_NODES = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def fit_boosting(
    regressor: GBTRegressor, rows: DataFrame, row_count: int, tasks: int | None
) -> GBTRegressionModel:
    """Boost with squared loss. `rows` has finite features, the target and a `row_hash`, in this order."""
    group = get_current_fit_group()
    by_target = regressor.getSubsamplingRate() < 1
    # Beside other fits, jobs on all cores cost as much as ever but win only a share of the cores.
    most_held = min(group.width * MAX_HELD_CELLS, MAX_TASK_CELLS)
    layout = row_count, tasks, by_target, most_held
    thresholds, blocks = group.once(
        rows,
        (regressor.getMaxBins(), *layout),
        partial(_binned, regressor, rows, *layout),
    )
    states = blocks.map(boosting.started)
    grow = _make_tree_builder(regressor)
    advance = partial(
        boosting.advanced, seed=regressor.getSeed(), rate=regressor.getSubsamplingRate()
    )
    widths = [len(borders) + 1 for borders in thresholds]
    # As in Spark ML, the first tree has full weight and the others follow the gradient, which is twice the residual.
    factors = [1.0] + [2 * regressor.getStepSize()] * (regressor.getMaxIter() - 1)

    def boost_here(held: Iterable[BlockState]) -> Iterator[np.ndarray]:
        init_worker()
        steps = []
        for number, factor in enumerate(factors):
            held = list(advance(held, steps, range(number, number + 1)))
            yield (
                tree := grow(
                    partial(boosting.histograms_of, held, steps=(), widths=widths)
                )
            )
            steps = [(tree, factor)]

    if blocks.getNumPartitions() == 1:
        trees = states.mapPartitions(boost_here).collect()
    else:
        trees = _boost_across(
            _Residuals(rows.sparkSession, states), advance, widths, grow, factors
        )
    return _build_spark_model(
        rows.sparkSession, GBTRegressionModel, regressor, trees, factors, thresholds
    )


def fit_forest(
    regressor: RandomForestRegressor, rows: DataFrame, row_count: int, tasks: int | None
) -> RandomForestRegressionModel:
    """Grow trees on bootstrap samples and all features. `rows` are as for `fit_boosting`."""
    spark = rows.sparkSession
    numbers = range(regressor.getNumTrees())
    thresholds, blocks = _binned(
        regressor, rows, row_count, tasks, by_target=True, most_held=MAX_FOREST_CELLS
    )
    grow_here, grow_across = _make_forest_builders(regressor, thresholds)
    blocks.persist(_UNCOMPRESSED)
    try:
        if blocks.getNumPartitions() == 1:
            by_tree = blocks.glom().cartesian(
                spark.sparkContext.parallelize(numbers, len(numbers))
            )
            trees = by_tree.map(lambda pair: grow_here(*pair)).collect()
        else:
            trees = list(
                run_concurrently(
                    spark, {n: partial(grow_across, blocks, n) for n in numbers}, 4
                ).values()
            )
    finally:
        blocks.unpersist()
    return _build_spark_model(
        spark,
        RandomForestRegressionModel,
        regressor,
        trees,
        [1.0] * len(trees),
        thresholds,
    )


def _binned(
    regressor: GBTRegressor | RandomForestRegressor,
    rows: DataFrame,
    row_count: int,
    tasks: int | None,
    by_target: bool,
    most_held: int = MAX_HELD_CELLS,
) -> tuple[list[np.ndarray], RDD[Block]]:
    """Each feature's thresholds, and all rows as blocks. Both depend on the rows' content alone."""
    features = rows.columns[:-2]
    sample = (
        rows.filter(pmod("row_hash", math.ceil(row_count / THRESHOLD_ROWS)) == 0)
        .select(*features)
        .toArrow()
    )
    thresholds = [
        histograms.compute_bin_thresholds(column.to_numpy(), regressor.getMaxBins())
        for column in sample.columns
    ]
    distinct = approx_count_distinct(
        xxhash64(*features, *([TARGET] if by_target else []))
    )
    cell_count = rows.agg(distinct).first()[0]
    block_count = math.ceil(cell_count / BLOCK_CELLS)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = tasks or _choose_task_count(cell_count, most_held, cores)
    log.info(
        "Merging %d rows into about %d cells or fewer, for %d tasks",
        row_count,
        cell_count,
        tasks,
    )

    def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Cells]]:
        held, size = [], 0
        for batch in batches:
            *columns, targets = (
                batch.column(0)
                .flatten()
                .to_numpy()
                .reshape(-1, len(thresholds) + 1)
                .T.copy()
            )
            bins = np.array(
                [histograms.assign_bins(*pair) for pair in zip(columns, thresholds)]
            )
            held.append((bins, np.ones(len(targets), np.int8), targets.astype(float)))
            if (size := size + len(targets)) >= MERGE_ROWS:
                yield held
                held, size = [], 0
        if size:
            yield held

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        init_worker()
        for portion in portions(batches):
            numbers, pieces = zip(
                *histograms.partition_cells(
                    histograms.merge_cells(portion, by_target), block_count
                )
            )
            yield pa.record_batch(
                {"block": list(numbers), "cells": list(map(pickle.dumps, pieces))}
            )

    def gather(held: list[Cells], more: list[Cells]) -> list[Cells]:
        held += more
        return [histograms.merge_cells(held, by_target)] if len(held) > 64 else held

    # Spark hands one array to Python much faster than as many columns.
    vectors = rows.select(array(*features, col(TARGET).cast("double")).alias("values"))
    pieces = vectors.mapInArrow(deal, "block long, cells binary").rdd
    # The pieces grow with the rows even if the cells are few, so all cores merge them.
    mergers = max(tasks, min(block_count, cores))
    gathered = pieces.map(
        lambda piece: (piece.block, [pickle.loads(piece.cells)])
    ).reduceByKey(gather, mergers, int)
    return thresholds, gathered.mapValues(
        lambda held: histograms.merge_cells(held, by_target)
    ).partitionBy(tasks, int)


def _choose_task_count(cell_count: int, most_held: int, cores: int) -> int:
    """Cells that one task can hold are left to it, which saves a job for every level. More fill whole waves."""
    if cell_count <= most_held:
        return 1
    return min(
        cell_count // MIN_TASK_CELLS,
        cores * math.ceil(cell_count / MAX_TASK_CELLS / cores),
    )


def _make_tree_builder(
    regressor: GBTRegressor | RandomForestRegressor,
) -> Callable[..., np.ndarray]:
    return partial(
        histograms.grown,
        max_depth=regressor.getMaxDepth(),
        min_leaf=regressor.getMinInstancesPerNode(),
    )


def _summed_across(
    blocks: RDD, add_up: Callable[..., np.ndarray], leaves: Sized
) -> np.ndarray:
    """One job for the histograms of some leaves, of which `add_up(held, leaves)` gives a task's share."""

    def in_task(held: Iterable) -> Iterator[np.ndarray]:
        init_worker()
        yield add_up(held, leaves)

    parts = blocks.mapPartitions(in_task)
    return (
        parts.treeReduce(np.add) if len(leaves) > MANY_LEAVES else sum(parts.collect())
    )


def _make_forest_builders(
    regressor: RandomForestRegressor, thresholds: Sequence[np.ndarray]
) -> tuple[Callable[..., np.ndarray], Callable[..., np.ndarray]]:
    """Two ways to the same numbered tree: inside a task that holds every block, and by jobs over any number."""
    draw = partial(
        histograms.drawn,
        seed=regressor.getSeed(),
        rate=regressor.getSubsamplingRate(),
        bootstrap=True,
    )
    grow = _make_tree_builder(regressor)
    feature_count = len(thresholds)
    width = max(map(len, thresholds)) + 1

    def sample(block: Block, number: int) -> tuple[np.ndarray, np.ndarray]:
        values = draw(block, number)
        cells = np.flatnonzero(values.imag > 0)
        return block[1][0].take(cells, axis=1), values.take(cells)

    def grow_here(blocks: Sequence[Block], number: int) -> np.ndarray:
        init_worker()
        bins, values = zip(*(sample(block, number) for block in blocks))
        nodes = [np.zeros(len(part), int) for part in values]

        def histograms_of(tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
            if histograms.is_small_tree(tree):
                nodes[:] = map(
                    histograms.make_leaf_lookup(tree, np.arange(len(tree))), bins
                )
            else:
                nodes[:] = map(partial(histograms.descended, tree), bins, nodes)
            slots = map(histograms.get_leaf_slots(tree, leaves).take, nodes)
            return histograms.build_histograms(
                zip(bins, values, slots), (feature_count, len(leaves), width)
            )

        return grow(histograms_of)

    def grow_across(blocks: RDD[Block], number: int) -> np.ndarray:
        def add_up(
            tree: np.ndarray, held: Iterable[Block], leaves: np.ndarray
        ) -> np.ndarray:
            slots = histograms.make_leaf_lookup(
                tree, histograms.get_leaf_slots(tree, leaves)
            )
            samples = (
                (bins, values, slots(bins))
                for bins, values in (sample(block, number) for block in held)
            )
            return histograms.build_histograms(
                samples, (feature_count, len(leaves), width)
            )

        return grow(
            lambda tree, leaves: _summed_across(blocks, partial(add_up, tree), leaves)
        )

    return grow_here, grow_across


class _Residuals:
    """The states of a fit's blocks between its passes, as one generation after another.

    In a mounted shared folder they are `mapped` files, which outlast any executor. Otherwise they are cached, and
    lost ones are recomputed from the shuffle or from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, states: RDD[BlockState]):
        self.folder = files.mounted_path(spark, create_scratch_folder(spark))
        self.held = states
        self.trees_per_generation = TREES_PER_FILE if self.folder else TREES_PER_CACHE
        self.generations: list[tuple[RDD, str | None]] = []
        self.count = 0

    def advance(
        self, advance: Callable[[Iterable[BlockState]], Iterator[BlockState]]
    ) -> None:
        folder = self.folder and f"{self.folder}/{self.count}"
        if not folder:
            held = self.held.mapPartitions(advance)
        elif not self.count:
            held = self.held.mapPartitions(
                lambda states: mapped.write_mapped_values(advance(states), folder)
            )
        else:
            held = self.held.mapPartitions(
                partial(mapped.revised, change=advance, folder=folder)
            )
        self.held = held.persist(_UNCOMPRESSED)
        # Nothing may depend on files that are to go, and a long lineage would overflow the stack of a serializer.
        if folder or (self.count and self.count % 25 == 0):
            self.held.checkpoint()
        # The first files also hold the bins, so they stay to the end.
        self.generations.append((self.held, folder if self.count else None))
        self.count += 1

    def states(self) -> RDD[BlockState]:
        return self.held.mapPartitions(mapped.as_revised) if self.folder else self.held

    def release(self, but: int = 0) -> None:
        """Free all but so many of the newest generations, which a job must have computed."""
        while len(self.generations) > but:
            held, folder = self.generations.pop(0)
            held.unpersist()
            if folder:
                shutil.rmtree(folder, ignore_errors=True)
        if self.folder and not but:
            shutil.rmtree(f"{self.folder}/0", ignore_errors=True)


def _boost_across(
    residuals: _Residuals,
    advance: Callable[..., Iterator[BlockState]],
    widths: Sequence[int],
    grow: Callable[..., np.ndarray],
    factors: Sequence[float],
) -> list[np.ndarray]:
    """Boost by jobs over all blocks."""
    trees, steps = [], []
    try:
        for number, factor in enumerate(factors):
            if number % residuals.trees_per_generation == 0:
                coming = range(
                    number, min(number + residuals.trees_per_generation, len(factors))
                )
                residuals.advance(partial(advance, steps=steps, coming=coming))
                states, steps = residuals.states(), []
            if not number:
                # Counting computes the states on all executors at once.
                log.info("Boosting over %d blocks", states.count())
                foresight = SpeculativeTreeBuilder(
                    states.map(boosting.cells_of).first(), max(widths), grow
                )
            add_up = partial(boosting.histograms_along, steps=steps, widths=widths)
            trees.append(
                foresight.next_tree(partial(_summed_across, states, add_up), factor)
            )
            steps.append((trees[-1], factor))
            residuals.release(but=1)
    finally:
        residuals.release()
    return trees


def _build_spark_model(
    spark: SparkSession,
    kind: type[GBTRegressionModel | RandomForestRegressionModel],
    regressor: GBTRegressor | RandomForestRegressor,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel | RandomForestRegressionModel:
    """Spark ML takes given trees only from a saved model, so this writes one. Impurities are unknown, and NaN."""

    def metadata(name: str, params: dict[str, object], **more: int) -> str:
        about = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            about
            | {"uid": regressor.uid, "paramMap": params, "defaultParamMap": {}}
            | more
        )

    def node_rows(numbered: tuple[int, np.ndarray]) -> Iterator[tuple]:
        number, tree = numbered
        for node, (feature, cut, left, gain, size, total) in enumerate(tree.tolist()):
            if left == node:
                split = (-1.0, -1, -1, (-1, [], -1))
            else:
                split = (
                    gain,
                    left,
                    left + 1,
                    (feature, [float(thresholds[feature][cut])], -1),
                )
            yield number, (
                node,
                total / max(size, 1),
                math.nan,
                [size, total, math.nan],
                int(size),
                *split,
            )

    folder = create_scratch_folder(spark)
    params = {
        param.name: value for param, value in regressor.extractParamMap().items()
    } | {"labelCol": TARGET}
    about = metadata(
        kind.__name__, params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    files.write_text(spark, f"{folder}/metadata/part-00000", about)
    about_trees = [metadata("DecisionTreeRegressionModel", {})] * len(trees)
    by_tree = pa.table(
        {
            "_1": pa.array(range(len(trees)), pa.int32()),
            "_2": about_trees,
            "_3": weights,
        }
    )
    spark.createDataFrame(by_tree).coalesce(1).write.parquet(f"{folder}/treesMetadata")
    writers = math.ceil(sum(map(len, trees)) / NODES_PER_FILE)
    nodes = spark.sparkContext.parallelize(list(enumerate(trees)), writers).flatMap(
        node_rows
    )
    spark.createDataFrame(nodes, _SAVED_NODES, verifySchema=False).write.parquet(
        f"{folder}/data"
    )
    return kind.read().session(spark).load(folder)
