"""Train models on earlier rows and evaluate them on later ones (time-series cross-validation)."""

from __future__ import annotations

import statistics
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stationcast.functions.statistics import regression_metrics, rmse
from stationcast.models.learners import Recipe, predict
from stationcast.operators.residuals import PERSISTENCE_COLUMN
from stationcast.operators.splits import Folds

METRICS = ("rmse", "mae", "r2")

# Output schemas for `Score` and `CrossValidationResult.means`.
SCORE_SCHEMA = {"train_rows": "bigint", "validation_rows": "bigint"} | dict.fromkeys(
    ("persistence_rmse", *METRICS), "double"
)
CV_MEANS_SCHEMA = {f"cv_{name}_mean": "double" for name in METRICS}


@dataclass(frozen=True)
class Score:
    """A model's metrics on held-out rows, along with the RMSE of the persistence baseline."""

    train_rows: int
    validation_rows: int
    persistence_rmse: float | None
    rmse: float | None
    mae: float | None
    r2: float | None

    def metrics(self, prefix: str) -> dict[str, float | None]:
        return {f"{prefix}_{name}": getattr(self, name) for name in METRICS}


@dataclass(frozen=True)
class CrossValidationResult:
    """Cross-validation scores for a model spec, keyed by fold number."""

    recipe: Recipe
    dev_rows: int
    scores: dict[int, Score]

    def mean(self, metric: str) -> float | None:
        """Return the unweighted mean across folds (not the pooled error), or None if any fold's value is None."""
        values = [getattr(score, metric) for score in self.scores.values()]
        return None if None in values else statistics.fmean(values)

    def means(self) -> dict[str, float | None]:
        return {f"cv_{name}_mean": self.mean(name) for name in METRICS}

    @property
    def score(self) -> Score:
        """The aggregate score across folds: largest training set size, total validation rows and mean metrics."""
        return Score(
            max(score.train_rows for score in self.scores.values()),
            sum(score.validation_rows for score in self.scores.values()),
            *map(self.mean, ("persistence_rmse", *METRICS)),
        )

    def metrics(self) -> dict[str, float | None]:
        fold_metrics = {}
        for fold, score in self.scores.items():
            fold_metrics |= score.metrics(f"fold_{fold}")
        return fold_metrics | self.means()


def evaluate_predictions(predictions: DataFrame, train_rows: int) -> Score:
    metrics = predictions.agg(
        count("*").alias("validation_rows"),
        rmse(PERSISTENCE_COLUMN).alias("persistence_rmse"),
        *regression_metrics("prediction"),
    )
    return Score(train_rows, **metrics.first().asDict())


def score_fold(recipe: Recipe, folds: Folds, fold: int) -> Score:
    """Fit a new model on all rows before the fold's validation set, then evaluate it on that set."""
    model = recipe.fit(folds.train(fold), folds.train_size(fold))
    return evaluate_predictions(
        predict(model, recipe.arranged(folds.validation(fold))), folds.train_size(fold)
    )
