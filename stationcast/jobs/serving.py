"""Batch-score forecast requests with a saved model."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from stationcast.config import LAG_HOURS, as_utc
from stationcast.errors import NotEnoughDataError
from stationcast.models.learners import predict
from stationcast.models.registry import SavedModel
from stationcast.operators import requests
from stationcast.operators.scaling import get_covering_spans
from stationcast.session import materialize
from stationcast.sources.store import Store


def with_forecast(df: DataFrame, served: SavedModel) -> DataFrame:
    """Add the model's metadata to every row, and its prediction to the rows whose `status` is ok."""
    forecast_columns = {
        "predicted_free_bikes_next_hour": when(requests.is_ok(), col("prediction")),
        "model_run_id": lit(served.card.run_id),
        "model_run_name": lit(served.card.run_name),
        "feature_set_name": lit(served.card.feature_set_name),
    }
    return predict(served.model, df).withColumns(forecast_columns).drop("prediction")


def score_feature_requests(
    store: Store, served: SavedModel, asked: DataFrame
) -> DataFrame:
    """Score precomputed feature vectors and upsert one response, a prediction or a rejection, per request."""
    return store.feature_answers.upsert(
        with_forecast(requests.check_feature_requests(asked), served)
    )


def build_request_features(store: Store, asked: DataFrame) -> DataFrame:
    """Rebuild the features of station-state requests from the currently stored data.

    The history is read only for the time ranges that cover the lags of the valid requests.
    """
    validated_df = materialize(
        requests.validate_state_requests(asked).drop("received_at", "hour_timestamp")
    )
    spans = get_covering_spans(
        validated_df.filter(requests.is_ok()),
        requests.RESOLVED_HOUR,
        requests.LAG_OFFSETS,
    )
    return requests.rebuild_features(
        validated_df, store.history.read(spans), store.stations.read()
    )


def answer_state_requests(
    store: Store, served: SavedModel, asked: DataFrame
) -> DataFrame:
    """Score station-state requests and upsert one response, a prediction or a rejection, per request.

    Predictions are stored with the features used, and rejections with the invalid fields or the missing hours.
    """
    return store.state_answers.upsert(
        with_forecast(build_request_features(store, asked), served)
    )


def forecast_network(
    store: Store, served: SavedModel, as_of: datetime | None = None
) -> DataFrame:
    """Forecast every station from its state in the hour containing `as_of`, by default the latest stored hour.

    Rerunning overwrites that hour's forecasts and keeps those of other hours.
    """
    hour = as_utc(as_of or _get_latest_reading_time(store)).replace(
        minute=0, second=0, microsecond=0
    )
    recent_readings = store.history.read(
        [(hour - timedelta(hours=max(LAG_HOURS)), hour + timedelta(hours=1))]
    )
    features = requests.build_network_features(
        recent_readings, store.stations.read(), lit(hour)
    )
    return store.forecasts.upsert(with_forecast(features, served))


def _get_latest_reading_time(store: Store) -> datetime:
    """Return the latest reading time. A live store has readings from the last day, so a full scan is the fallback."""
    since_yesterday = (datetime.now(UTC) - timedelta(days=1), None)
    for spans in ([since_yesterday], None):
        epoch_seconds = (
            store.history.read(spans).agg(unix_seconds(F.max("observed_at"))).first()[0]
        )
        if epoch_seconds is not None:
            return datetime.fromtimestamp(epoch_seconds, UTC)
    raise NotEnoughDataError("The history has no readings to forecast from.")
