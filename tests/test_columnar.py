import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from stationcast.config import CORE_FEATURES, TARGET
from stationcast.models import columnar
from stationcast.models.learners import Boosting, Recipe, predict
from stationcast.models.registry import ModelCard, Registry


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data for 60,000 synthetic stations."""
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), {high}) AS {name}"
        for name, high in zip(CORE_FEATURES, (12, 6, 24))
    )
    df = spark.range(60_000).selectExpr(
        "id station_id", "0 hour_timestamp", *feature_exprs, "id % 7 < 2 is_weekend"
    )
    return df.withColumn(
        TARGET,
        expr("free_bikes_current + hour_of_day % 5 + int(is_weekend) + station_id % 3"),
    )


@pytest.mark.parametrize(
    ("max_depth", "min_leaf"), [(3, 1), (3, 14_000), (3, 40_000), (4, 1)]
)
def test_large_ensemble_of_shallow_trees_uses_columnar_scoring_and_matches_spark_ml(
    spark, rows, tmp_path, max_depth, min_leaf
):
    learner = Boosting(trees=columnar.MIN_TREES, max_depth=max_depth, min_leaf=min_leaf)
    model = Recipe(learner, "core_plus_capacity").fit(rows)
    registry = Registry(spark, str(tmp_path))
    registry.save_candidate(model, ModelCard("many"))
    edge_cases = "array(free_bikes_current, free_bikes_current + 0.5D, NULL, double('nan'), double('inf'), double('-inf'))"
    input_df = rows.filter("station_id < 500").withColumn(
        "free_bikes_current", explode(expr(edge_cases))
    )

    scored_dfs = [
        predict(model, input_df),
        predict(registry.load_candidate("many").model, input_df),
        model.transform(input_df),
    ]
    actual, reloaded, expected = (
        df.select("prediction").toArrow()[0].to_numpy() for df in scored_dfs
    )
    assert (
        "ArrowEvalPython"
        in scored_dfs[1]._jdf.queryExecution().executedPlan().toString()
    ) == (max_depth == 3)
    assert len(actual) == 3000 and np.array_equal(actual, reloaded)
    assert np.abs(actual - expected).max() < 1e-12
