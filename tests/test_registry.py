import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from stationcast.errors import ModelNotFoundError
from stationcast.models.registry import ModelCard, Registry


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path))


def save(registry, run_id, prediction):
    model = PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {prediction} AS prediction FROM __THIS__"
            )
        ]
    )
    registry.save_candidate(model, ModelCard(run_id, f"always {prediction}"))


def describe(spark, saved_model):
    return (
        saved_model.card.run_id,
        saved_model.card.run_name,
        saved_model.model.transform(spark.range(1)).first().prediction,
    )


def test_load_promoted_raises_before_first_promotion(registry):
    save(registry, "first", 1)
    with pytest.raises(ModelNotFoundError, match="No model is promoted"):
        registry.load_promoted()


def test_served_model_changes_only_on_promotion(spark, registry):
    save(registry, "first", 1)
    registry.promote("first")
    save(registry, "second", 2)
    save(registry, "first", 3)
    assert describe(spark, registry.load_promoted()) == ("first", "always 1", 1)

    registry.promote("second")
    assert describe(spark, registry.load_promoted()) == ("second", "always 2", 2)
    assert describe(spark, registry.load_candidate("first")) == ("first", "always 3", 3)


def test_promote_rejects_unknown_run_id(registry):
    save(registry, "first", 1)
    registry.promote("first")
    for run_id in ("second", "", "../promoted", "f*"):
        with pytest.raises(ModelNotFoundError):
            registry.promote(run_id)
    assert registry.promoted_card().run_id == "first"


def test_save_rejects_path_traversal_in_run_id(registry):
    with pytest.raises(ValueError, match="run id"):
        save(registry, "../elsewhere", 1)


def test_missing_model_card_falls_back_to_defaults(registry, tmp_path):
    save(registry, "first", 1)
    registry.promote("first")
    [card_path] = tmp_path.rglob("card.json")
    card_path.unlink()
    card = registry.load_promoted().card
    assert (card.run_id, card.run_name, card.feature_set_name) == (
        "",
        "",
        "core_plus_lat_lon_plus_lags",
    )
