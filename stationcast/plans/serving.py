"""Plans that validate and score forecast requests.

An export folder contains no model, so the scoring plans first evaluate and promote one.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationcast.config import (
    CORE_FEATURES,
    HOUR_KEY,
    LAG_COLUMNS,
    SERVED_FEATURES,
    TARGET,
    Periods,
)
from stationcast.errors import ModelNotFoundError
from stationcast.jobs import serving
from stationcast.jobs.life_cycle import run_life_cycle
from stationcast.jobs.training import get_registry
from stationcast.models.learners import Learner, Linear, Persistence, Recipe
from stationcast.models.registry import ModelCard
from stationcast.operators import requests
from stationcast.operators.datasets import training_rows
from stationcast.operators.drift import compute_feature_drift
from stationcast.operators.requests import RESOLVED_HOUR
from stationcast.plans.inputs import (
    DEFAULT_PERIODS,
    RUN_ID,
    labelled,
    create_serving_store,
    read_stored_tables,
)
from stationcast.session import materialize
from stationcast.sources import feeds
from stationcast.sources.schemas import PREDICTION
from stationcast.sources.store import Store

FEATURE_ANSWER = ("request_id", "status", *PREDICTION)
STATE_ANSWER = ("request_id", "status", "station_id", RESOLVED_HOUR, *PREDICTION)

_PREDICTED = "predicted_free_bikes_next_hour"


def _load_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.build_request_features(
        Store.scratch(spark, data_dir), feeds.STATE_REQUESTS.read_in(spark, data_dir)
    )


def validate_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and all invalid fields for each feature vector."""
    validated_df = requests.check_feature_requests(
        feeds.FEATURE_REQUESTS.read_in(spark, data_dir)
    )
    return validated_df.select("request_id", "status", "invalid_fields")


def resolve_state_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and resolved UTC hour for each station-state request."""
    validated_df = requests.validate_state_requests(
        feeds.STATE_REQUESTS.read_in(spark, data_dir)
    )
    return validated_df.select("request_id", "status", "invalid_fields", RESOLVED_HOUR)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's eleven point-in-time correct features for each station-state request."""
    return _load_request_features(spark, data_dir).drop(
        "invalid_fields", "missing_hours"
    )


def missing_lag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests rejected for missing lag history, each with its missing hours."""
    return requests.get_missing_history_rejections(
        _load_request_features(spark, data_dir)
    )


def score_features(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Score precomputed feature vectors with the promoted model, rejecting invalid ones."""
    store, promoted_model = create_serving_store(spark, data_dir, periods)
    requests_df = feeds.FEATURE_REQUESTS.read_in(spark, data_dir)
    return serving.score_feature_requests(store, promoted_model, requests_df).select(
        *FEATURE_ANSWER
    )


def score_station_states(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Score station-state requests with the promoted model, using lag features from the stored history."""
    store, promoted_model = create_serving_store(spark, data_dir, periods)
    requests_df = feeds.STATE_REQUESTS.read_in(spark, data_dir)
    return serving.answer_state_requests(store, promoted_model, requests_df).select(
        *STATE_ANSWER
    )


def forecast_all_stations(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Forecast the next hour for every station from the latest stored state, for use in bike rebalancing."""
    store, promoted_model = create_serving_store(spark, data_dir, periods)
    forecasts = serving.forecast_network(store, promoted_model)
    return forecasts.select(
        *HOUR_KEY,
        "status",
        "free_bikes_current",
        "empty_slots_current",
        *LAG_COLUMNS,
        _PREDICTED,
    )


def snapshots_to_forecasts(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Ingest the snapshots, evaluate and promote a model on the result, and score the state requests."""
    snapshots_df = feeds.SNAPSHOTS.read_in(spark, data_dir)
    requests_df = feeds.STATE_REQUESTS.read_in(spark, data_dir)
    responses_df = run_life_cycle(
        Store.scratch(spark, data_dir),
        snapshots_df,
        requests_df,
        periods,
        run_id=RUN_ID,
    )
    return responses_df.select(
        "request_id",
        "status",
        RESOLVED_HOUR,
        "latitude",
        "longitude",
        *LAG_COLUMNS,
        _PREDICTED,
        "model_run_id",
    )


def promote_and_score(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Simulate a model rollout, scoring the valid feature vectors with the promoted model at two stages.

    At stage 1 the persistence baseline is promoted and a linear candidate is saved but not promoted. At
    stage 2 that candidate has been promoted, and an attempt to promote an unknown run has been rejected.
    """
    store = Store.scratch(spark, data_dir)
    registry = get_registry(store)
    requests_df = feeds.FEATURE_REQUESTS.read_in(spark, data_dir)
    train_df = materialize(
        labelled(spark, data_dir, periods.train).select(*CORE_FEATURES, TARGET)
    )

    def fit_and_save_candidate(learner: Learner) -> None:
        spec = Recipe(learner)
        card = ModelCard(
            learner.name,
            "rehearsal",
            feature_set_name=spec.feature_set,
            model_name=learner.name,
        )
        registry.save_candidate(spec.fit(train_df), card)

    def score(stage: int) -> DataFrame:
        scored_df = serving.score_feature_requests(
            store, registry.load_promoted(), requests_df
        ).filter(requests.is_ok())
        return scored_df.select(
            lit(stage).alias("stage"), "request_id", "model_run_id", _PREDICTED
        )

    fit_and_save_candidate(Persistence())
    registry.promote(Persistence.name)
    fit_and_save_candidate(Linear())
    baseline_scores_df = score(1)

    registry.promote(Linear.name)
    with suppress(ModelNotFoundError):
        registry.promote("never-saved")
    return baseline_scores_df.unionByName(score(2))


def feature_drift_report(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Measure daily drift of valid feature vectors from the served model's training data, to guide retraining."""
    reference_df = training_rows(
        *read_stored_tables(spark, data_dir), periods.development
    )
    validated_df = requests.check_feature_requests(
        feeds.FEATURE_REQUESTS.read_in(spark, data_dir)
    )
    return compute_feature_drift(
        reference_df, validated_df.filter(requests.is_ok()), SERVED_FEATURES
    )
