"""Experiment tracking: record the model, dataset and metrics of each run in the results table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from stationcast.models.learners import Recipe
from stationcast.models.registry import ModelCard
from stationcast.sources.schemas import create_small_df
from stationcast.sources.table import VersionedTable


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Run:
    """One evaluation of a model spec. `setting` describes the dataset and the validation method."""

    name: str
    recipe: Recipe
    setting: Mapping[str, object]
    metrics: Mapping[str, float | None]
    run_id: str = field(default_factory=new_run_id)

    @property
    def card(self) -> ModelCard:
        return ModelCard(
            run_id=self.run_id,
            run_name=self.name,
            feature_set_name=self.recipe.feature_set,
            model_name=self.recipe.learner.name,
        )

    @property
    def params(self) -> dict[str, str]:
        params = {
            **self.setting,
            "features": ",".join(self.recipe.features),
            **self.recipe.learner.params(),
        }
        return {name: str(value) for name, value in params.items()}


def record_runs(table: VersionedTable, runs: Sequence[Run]) -> None:
    """Append one row per run and metric, preserving earlier runs."""
    now = datetime.now(UTC)
    rows = (
        asdict(run.card)
        | {
            "recorded_at": now,
            "params": run.params,
            "metric_name": name,
            "metric_value": value,
        }
        for run in runs
        for name, value in run.metrics.items()
    )
    table.append(create_small_df(table.spark, rows, table.schema).hint("rebalance"))


def read_runs(table: VersionedTable, run_ids: Sequence[str]) -> DataFrame:
    return table.read().filter(col("run_id").isin(list(run_ids)))


def leaderboard(runs_df: DataFrame, metric: str) -> DataFrame:
    """Return the runs that recorded `metric`, best first: descending for R-squared, ascending for error metrics."""
    sort_order = desc_nulls_last if "r2" in metric else asc_nulls_last
    ranked_df = runs_df.filter(col("metric_name") == metric).orderBy(
        sort_order("metric_value"), "run_id"
    )
    return ranked_df.select(
        "run_id",
        "run_name",
        "model_name",
        "feature_set_name",
        "recorded_at",
        "metric_value",
    )
