"""The end-to-end pipeline, from snapshot ingestion to serving forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationcast.config import Periods
from stationcast.jobs.ingestion import ingest_snapshots
from stationcast.jobs.serving import answer_state_requests
from stationcast.jobs.training import evaluate, get_registry
from stationcast.models.learners import SERVED_MODEL_SPEC, Recipe
from stationcast.models.registry import SavedModel
from stationcast.sources.store import Store


def release_model(
    store: Store,
    periods: Periods,
    model_spec: Recipe = SERVED_MODEL_SPEC,
    run_id: str | None = None,
) -> SavedModel:
    """Evaluate a model spec on the stored tables, promote the candidate, and load the promoted model."""
    trial = evaluate(store, periods, model_spec, run_id)
    registry = get_registry(store)
    registry.promote(trial.run.run_id)
    return registry.load_promoted()


def run_life_cycle(
    store: Store,
    raw_snapshots: DataFrame,
    state_requests: DataFrame,
    periods: Periods,
    model_spec: Recipe = SERVED_MODEL_SPEC,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest snapshots, train and evaluate a model, promote it and score state requests.

    The stages share data only through the store, and rerunning them never duplicates a reading or a response.
    After an interruption at any point, rerun the whole pipeline.
    """
    ingest_snapshots(store, raw_snapshots)
    return answer_state_requests(
        store, release_model(store, periods, model_spec, run_id), state_requests
    )
