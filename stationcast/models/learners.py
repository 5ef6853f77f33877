"""The model families. Each fits a Spark ML `PipelineModel` that adds a `prediction` column."""

from __future__ import annotations

import dataclasses
import itertools
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, least, lit, xxhash64

from stationcast.config import CAPACITY_SQL, FEATURE_SETS, SERVED_FEATURE_SET, TARGET
from stationcast.errors import ConfigurationError, NotEnoughDataError
from stationcast.models import binned, columnar
from stationcast.models.moments import Moments, moments_of
from stationcast.session import materialize

log = logging.getLogger(__name__)

SEED = 42

# Maximum bins per feature for tree models: enough to distinguish all typical bike counts.
TREE_BINS = 128

# Maximum rows per task in a tree fit, unless the learner sets `partitions`.
MAX_ROWS_PER_TASK = 2_000_000

# At or above this row count, `binned` trains the trees instead of Spark ML, with the same rules but its own sampling.
MIN_ROWS_FOR_BINNED_FIT = 50_000

# Maximum cached rows per core across all concurrent fits.
CACHED_ROWS_PER_CORE = 12_000_000


class Learner(ABC):
    """A model family with its hyperparameters. Subclass it as a frozen dataclass to add another regressor."""

    name: ClassVar[str]
    needs_rows: ClassVar[bool] = True

    @abstractmethod
    def fit(
        self, df: DataFrame, features: Sequence[str], row_count: int
    ) -> PipelineModel:
        """Fit on all `row_count` rows of `df`, which is non-empty if `needs_rows` is set."""

    def params(self) -> dict[str, object]:
        return dataclasses.asdict(self)

    def arranged(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return `df` in the row order that gives the fastest inference for this model family."""
        return df


@dataclass(frozen=True)
class Persistence(Learner):
    """The naive baseline forecast that every model has to beat."""

    name: ClassVar[str] = "persistence"
    needs_rows: ClassVar[bool] = False

    def fit(
        self, df: DataFrame, features: Sequence[str], row_count: int
    ) -> PipelineModel:
        return PipelineModel(
            [_make_sql_transformer("prediction", "CAST(free_bikes_current AS DOUBLE)")]
        )

    def params(self) -> dict[str, object]:
        return {
            "rule": "the next hour equals this one",
            "features": "free_bikes_current",
        }


@dataclass(frozen=True)
class Linear(Learner):
    """Least-squares regression with an intercept. `penalty` is the ridge (L2) regularization strength.

    Fitting takes a single aggregation, and the model is a single SQL expression. Spark ML's `LinearRegression`
    gives the same weights, but builds a vector for every row and scans the data twice.
    """

    name: ClassVar[str] = "linear"

    penalty: float = 0.0

    def fit(
        self, df: DataFrame, features: Sequence[str], row_count: int
    ) -> PipelineModel:
        intercept, weights = Moments.from_row(
            df.agg(moments_of(features)).first()[0]
        ).solve(self.penalty)
        terms = (
            f"{weight!r}D * CAST({name} AS DOUBLE)"
            for name, weight in zip(features, weights)
            if weight
        )
        return PipelineModel(
            [
                _make_sql_transformer(
                    "prediction", " + ".join((f"{intercept!r}D", *terms))
                )
            ]
        )


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest in which each tree is trained on a bootstrap sample and may split on any feature.

    Spark's bootstrap samples vary in size and can be empty on small datasets. Empty trees are excluded from the mean.
    """

    name: ClassVar[str] = "forest"

    trees: int = 100
    max_depth: int = 12
    min_leaf: int = 1
    seed: int = SEED
    partitions: int | None = None

    def fit(
        self, df: DataFrame, features: Sequence[str], row_count: int
    ) -> PipelineModel:
        regressor = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="all",
            bootstrap=True,
            cacheNodeIds=True,
            maxBins=TREE_BINS,
        )
        if row_count >= MIN_ROWS_FOR_BINNED_FIT:
            forest_model = binned.fit_forest(
                regressor.setSeed(self.seed),
                _prepare_tree_inputs(df, features),
                row_count,
                self.partitions,
            )
            return PipelineModel([_make_assembler(features), forest_model])
        train_df = _repartition_deterministically(
            _prepare_tree_inputs(df, features), row_count, self.partitions
        )
        seeds = itertools.count(self.seed)
        non_empty_tree_count = 0
        while not non_empty_tree_count:
            model = fit_regressor(regressor.setSeed(next(seeds)), train_df, features)
            non_empty_tree_count = sum(map(_has_training_rows, model.stages[-1].trees))
        if non_empty_tree_count == self.trees:
            return model
        model.stages[-1].setPredictionCol("mean_of_all")
        # An empty tree predicts 0. Rounding the reconstructed sum keeps the mean within the target range.
        sql_expr = f"round(mean_of_all * {self.trees}, 8) / {non_empty_tree_count}"
        return PipelineModel(
            [*model.stages, _make_sql_transformer("prediction", sql_expr)]
        )

    def arranged(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        # Sort for cache locality: a forest is far larger than the CPU cache, but similar rows follow the same branches.
        return df.sortWithinPartitions(
            *(name for name in features if name in df.columns)
        )


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees with squared loss."""

    name: ClassVar[str] = "boosted"

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int = 1
    subsample: float = 1.0
    seed: int = SEED
    partitions: int | None = None

    def fit(
        self, df: DataFrame, features: Sequence[str], row_count: int
    ) -> PipelineModel:
        regressor = GBTRegressor(
            lossType="squared",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            subsamplingRate=self.subsample,
            maxBins=TREE_BINS,
            seed=self.seed,
        )
        train_df = _prepare_tree_inputs(df, features)
        if row_count >= MIN_ROWS_FOR_BINNED_FIT:
            gbt_model = binned.fit_boosting(
                regressor, train_df, row_count, self.partitions
            )
            return PipelineModel([_make_assembler(features), gbt_model])
        if self.subsample < 1 or self.min_leaf > 1:
            return fit_regressor(
                regressor,
                _repartition_deterministically(train_df, row_count, self.partitions),
                features,
            )

        # Rows with identical features always share a leaf, so under squared loss their count and mean target
        # are sufficient statistics. The hundreds of training passes then scan only the distinct feature vectors.
        aggregated_df = materialize(
            train_df.groupBy(*features).agg(
                avg(TARGET).alias(TARGET), count("*").alias("weight")
            )
        )
        repartitioned_df = _repartition_deterministically(
            aggregated_df, aggregated_df.count(), self.partitions
        )
        return fit_regressor(
            regressor.setWeightCol("weight"), repartitioned_df, features
        )


# The boosting hyperparameters compared during tuning. The first is the untuned baseline and the last is served.
BOOSTING_PRESETS = {
    1: Boosting(trees=100, learning_rate=0.1, max_depth=3, min_leaf=1, subsample=1.0),
    2: Boosting(trees=200, learning_rate=0.05, max_depth=3, min_leaf=1, subsample=1.0),
    3: Boosting(trees=300, learning_rate=0.03, max_depth=3, min_leaf=1, subsample=1.0),
    4: Boosting(trees=200, learning_rate=0.05, max_depth=2, min_leaf=5, subsample=1.0),
    5: Boosting(trees=200, learning_rate=0.05, max_depth=3, min_leaf=5, subsample=0.8),
}
SELECTED_BOOSTING = BOOSTING_PRESETS[5]

BASELINE_LEARNERS = (Persistence(), Linear(), Forest(), BOOSTING_PRESETS[1])


@dataclass(frozen=True)
class Recipe:
    """The configuration needed to train a model: a learner and a feature set name."""

    learner: Learner
    feature_set: str = "core"

    def __post_init__(self) -> None:
        if self.feature_set not in FEATURE_SETS:
            raise ConfigurationError(
                f"Unknown feature set {self.feature_set!r}; choose from {list(FEATURE_SETS)}."
            )

    @property
    def features(self) -> Sequence[str]:
        return FEATURE_SETS[self.feature_set]

    def fit(self, df: DataFrame, row_count: int | None = None) -> PipelineModel:
        return fit(self.learner, df, self.features, row_count)

    def arranged(self, df: DataFrame) -> DataFrame:
        return self.learner.arranged(df, self.features)


SERVED_MODEL_SPEC = Recipe(SELECTED_BOOSTING, SERVED_FEATURE_SET)


def fit(
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    row_count: int | None = None,
) -> PipelineModel:
    """Fit on all rows of `df`. It is scanned several times, so pass a stored or materialized DataFrame."""
    row_count = df.count() if row_count is None else row_count
    if learner.needs_rows and not row_count:
        raise NotEnoughDataError(
            f"There are no rows to fit the {learner.name} model on."
        )
    log.info("Fitting %s on %d rows of %d features", learner, row_count, len(features))
    if "capacity" not in features:
        return learner.fit(df, features, row_count)
    # Neither datasets nor requests include this feature, so the model pipeline derives it.
    capacity_stage = _make_sql_transformer("capacity", CAPACITY_SQL)
    return PipelineModel(
        [
            capacity_stage,
            *learner.fit(capacity_stage.transform(df), features, row_count).stages,
        ]
    )


def get_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Return how many fits may run concurrently. Each caches its own copy of the data, so large fits run sequentially."""
    return max(
        spark.sparkContext.defaultParallelism
        * CACHED_ROWS_PER_CORE
        // max(row_count, 1),
        1,
    )


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the raw prediction, neither rounded nor clipped. It is meaningless for rows with a null feature."""
    *feature_stages, final_stage = model.stages
    if (
        feature_stages
        and isinstance(feature_stages[-1], VectorAssembler)
        and (lookups := columnar.build_tree_lookups(final_stage))
    ):
        prediction_expr = columnar.prediction(
            lookups, feature_stages[-1].getInputCols()
        )
        return (
            PipelineModel(feature_stages[:-1])
            .transform(df)
            .select(*df.columns, prediction_expr.alias(output_col))
        )
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))


def fit_regressor(
    regressor: Predictor, df: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Fit any Spark ML regressor to the target and return it in a pipeline with its `VectorAssembler`."""
    assembler = _make_assembler(features)
    return PipelineModel(
        [assembler, regressor.setLabelCol(TARGET).fit(assembler.transform(df))]
    )


def _make_assembler(features: Sequence[str]) -> VectorAssembler:
    # Keeping rows with nulls lets rejected requests pass through the model in the same scan as valid ones.
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def _make_sql_transformer(output_col: str, sql_expr: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {sql_expr} AS {output_col} FROM __THIS__"
    )


def _has_training_rows(tree: DecisionTreeRegressionModel) -> bool:
    # The Python API does not expose a node's row count.
    return tree._java_obj.rootNode().impurityStats().count() > 0


def _prepare_tree_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the features and target, plus a hash that distinguishes otherwise identical rows.

    Ingestion accepts NaN and infinite coordinates, which Spark ML rejects during fitting. Trees only compare
    values, so these are clamped to a large finite number on the same side of every threshold.
    """
    clamped_cols = (
        greatest(least(col(n).cast("double"), lit(1e30)), lit(-1e30)).alias(n)
        for n in features
    )
    return df.select(
        *clamped_cols,
        TARGET,
        xxhash64("station_id", "hour_timestamp").alias("row_hash"),
    )


def _repartition_deterministically(
    df: DataFrame, row_count: int, partitions: int | None
) -> DataFrame:
    """Repartition and sort rows by content alone. `partitions` overrides the count, e.g. on a cluster with many cores.

    Spark ML samples by position within a partition. A deterministic layout makes a seeded fit reproducible,
    regardless of the input files, the session or executor failures. Sorting by the features also sends
    adjacent rows down the same branches, which makes deep trees faster to fit.
    """
    # Each pass has a per-task overhead as well as a per-row cost. The square root balances the two.
    num_partitions = partitions or math.ceil(
        max(math.sqrt(row_count) / 75, row_count / MAX_ROWS_PER_TASK)
    )
    return materialize(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
    )
