"""Score streams of forecast requests with exactly-once semantics.

A stream uses the model it was started with. A newly promoted model takes effect when the stream is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.jobs.serving import score_feature_requests, answer_state_requests
from stationcast.models.registry import SavedModel
from stationcast.sources.store import Store
from stationcast.streaming import batches


def start_feature_scoring(
    store: Store,
    model: SavedModel,
    requests_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score precomputed feature vectors. Invalid vectors are rejected without failing the stream."""

    def score_batch(batch_store: Store, batch_df: DataFrame) -> None:
        score_feature_requests(batch_store, model, batch_df)

    return batches.start(
        requests_df, store, "feature_requests", score_batch, trigger_interval
    )


def start_state_scoring(
    store: Store,
    model: SavedModel,
    requests_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score station-state requests using the stations and readings available when each batch runs."""

    def score_batch(batch_store: Store, batch_df: DataFrame) -> None:
        answer_state_requests(batch_store, model, batch_df)

    return batches.start(
        requests_df, store, "state_requests", score_batch, trigger_interval
    )
