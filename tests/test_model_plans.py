"""Check the plans that train tree models against each other and against NumPy and SQL references.

The checks hold for any number of trees, so the fast run uses two. The slow run uses full ensembles and also checks accuracy.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from stationcast.config import HOUR_KEY, SERVED_FEATURE_SET, SERVED_FEATURES, TARGET
from stationcast.models.learners import Boosting, Forest
from stationcast.plans import datasets_sql, serving_sql
from stationcast.plans.catalogue import PLANS
from stationcast.plans.inputs_sql import TRAIN_END, VALIDATION_END
from stationcast.session import run_concurrently
from tests.support import assert_same_table, run_sql

PREDICTION_COLUMN = "predicted_free_bikes_next_hour"

TRAINING_SQL = f"({datasets_sql.TRAINING_DATASET})"
OBSERVED_SQL = f"SELECT station_id, hour_timestamp, free_bikes_current, {TARGET} FROM {TRAINING_SQL}"


@pytest.fixture(
    scope="module",
    params=[False, pytest.param(True, marks=pytest.mark.slow)],
    ids=["few", "all"],
)
def all_trees(request):
    def with_two_trees(fit):
        return lambda learner, *args: fit(replace(learner, trees=2), *args)

    with pytest.MonkeyPatch.context() as patch:
        for learner_cls in () if request.param else (Boosting, Forest):
            patch.setattr(learner_cls, "fit", with_two_trees(learner_cls.fit))
        yield request.param


@pytest.fixture(scope="module")
def data_dir(all_trees, data_dir, tiny_dir):
    return data_dir if all_trees else tiny_dir


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a function that fetches plan results as cached Arrow tables, running uncached plans concurrently."""
    cache = {}

    def run_plan(name):
        return PLANS[name](spark, data_dir).toArrow()

    def get_results(*names):
        cache.update(
            run_concurrently(
                spark,
                {name: partial(run_plan, name) for name in names if name not in cache},
            )
        )
        return [cache[name] for name in names]

    return get_results


def assert_columns_match_sql(table, folder, sql):
    expected = run_sql(folder, sql)
    assert_same_table(table.select(expected.column_names), expected)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def pooled_rmse(metrics_pdf, rmse_col, count_col):
    return np.sqrt(
        (metrics_pdf[rmse_col] ** 2 * metrics_pdf[count_col]).sum()
        / metrics_pdf[count_col].sum()
    )


def assert_valid_forecasts(forecasts_pdf):
    """Assert that predictions exist exactly where status is "ok" and correlate with the current bike count."""
    assert (
        np.isfinite(forecasts_pdf[PREDICTION_COLUMN]) == (forecasts_pdf.status == "ok")
    ).all()
    scored_pdf = forecasts_pdf[forecasts_pdf.status == "ok"]
    assert (
        scored_pdf[PREDICTION_COLUMN].rank().corr(scored_pdf.free_bikes_current.rank())
        > 0.8
    )


def test_both_lag_modes_are_evaluated_on_same_clock_lag_rows(
    results, all_trees, data_dir
):
    [table] = results("lag_skew_cost")
    baseline_sql = f"""SELECT unnest(['rows', 'clock']) AS lag_mode, count(*) AS validation_rows,
        sqrt(avg(({TARGET} - free_bikes_current) ^ 2)) AS persistence_rmse
        FROM ({datasets_sql.CLOCK_LAG_DATASET})
        WHERE hour_timestamp >= {TRAIN_END} AND hour_timestamp < {VALIDATION_END}"""
    assert_columns_match_sql(table, data_dir, baseline_sql)
    metrics_pdf = table.to_pandas().set_index("lag_mode")
    assert metrics_pdf.train_rows["rows"] > metrics_pdf.train_rows["clock"]
    if all_trees:
        assert metrics_pdf.eval("rmse < persistence_rmse").all()


def test_residual_reports_match_numpy(results, data_dir):
    residuals, summary, worst_residuals = results(
        "residual_outliers", "residual_summary", "worst_residuals"
    )
    validation_sql = f"{OBSERVED_SQL} WHERE hour_timestamp >= {TRAIN_END} AND hour_timestamp < {VALIDATION_END}"
    assert_columns_match_sql(residuals, data_dir, validation_sql)

    pdf = residuals.to_pandas()
    q1, q3 = np.quantile((pdf[TARGET] - pdf.prediction).abs(), [0.25, 0.75])
    assert pdf.fence.unique() == pytest.approx([q3 + 1.5 * (q3 - q1)], rel=1e-12)
    assert (pdf.is_outlier == (pdf.abs_residual > pdf.fence)).all()

    boosted_summary = summary.to_pandas().set_index("model_name").loc["boosted"]
    expected = [
        *pdf.abs_residual.describe(),
        pdf.fence[0],
        pdf.is_outlier.sum(),
        pdf.is_outlier.mean(),
    ]
    assert boosted_summary.tolist() == pytest.approx(expected, rel=1e-9)

    top_outliers_pdf = (
        pdf[pdf.is_outlier]
        .sort_values(["abs_residual", *HOUR_KEY], ascending=[False, True, True])
        .head(20)
    )
    columns = [*HOUR_KEY, "residual"]
    assert (
        worst_residuals.to_pandas().sort_values("error_rank")[columns].values.tolist()
        == top_outliers_pdf[columns].values.tolist()
    )


@pytest.mark.parametrize(
    ("batch", "stream", "features_sql"),
    [
        (
            "score_features",
            "stream_feature_scores",
            f"FROM ({serving_sql.VALIDATE_FEATURE_REQUESTS}) JOIN feature_requests USING (request_id)",
        ),
        ("score_station_states", "stream_station_scores", serving_sql.REQUEST_FEATURES),
    ],
    ids=["vectors", "states"],
)
def test_batch_and_streaming_predictions_match_and_are_valid(
    results, data_dir, batch, stream, features_sql
):
    batch_table, stream_table = results(batch, stream)
    assert_columns_match_sql(
        batch_table, data_dir, f"SELECT request_id, status FROM ({features_sql})"
    )
    assert_same_table(batch_table, stream_table)

    features_pdf = (
        run_sql(data_dir, features_sql)
        .select(["request_id", *SERVED_FEATURES])
        .to_pandas()
    )
    forecasts_pdf = batch_table.to_pandas().merge(features_pdf)
    assert_valid_forecasts(forecasts_pdf)
    assert (
        forecasts_pdf[forecasts_pdf.status == "ok"]
        .groupby(list(SERVED_FEATURES))[PREDICTION_COLUMN]
        .nunique()
        .max()
        == 1
    )
    assert set(forecasts_pdf.feature_set_name) == {SERVED_FEATURE_SET}
    assert forecasts_pdf.model_run_id.nunique() == 1


def test_forecasts_from_stored_and_freshly_ingested_readings(
    results, all_trees, data_dir
):
    network_forecasts, snapshot_forecasts, backtest = results(
        "forecast_all_stations", "snapshots_to_forecasts", "request_backtest"
    )

    assert_columns_match_sql(
        network_forecasts, data_dir, serving_sql.NEWEST_STATION_STATES
    )
    assert_valid_forecasts(network_forecasts.to_pandas())

    assert_columns_match_sql(
        snapshot_forecasts, data_dir, serving_sql.FEATURES_AFTER_INGESTION
    )
    requests_pdf = run_sql(
        data_dir, "SELECT request_id, free_bikes_current FROM state_requests"
    ).to_pandas()
    assert_valid_forecasts(snapshot_forecasts.to_pandas().merge(requests_pdf))

    assert_columns_match_sql(backtest, data_dir, serving_sql.REQUEST_OUTCOMES_BY_DAY)
    daily_metrics_pdf = backtest.to_pandas()
    if all_trees:
        assert pooled_rmse(
            daily_metrics_pdf, "rmse", "matched_requests"
        ) <= 1.1 * pooled_rmse(
            daily_metrics_pdf, "persistence_rmse", "matched_requests"
        )
