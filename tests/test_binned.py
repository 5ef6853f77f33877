import os
import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from stationcast.config import CORE_FEATURES, TARGET
from stationcast.models import binned, boosting, histograms, mapped
from stationcast.models.foresight import SpeculativeTreeBuilder
from stationcast.models.groups import run_fits_concurrently
from stationcast.models.learners import (
    TREE_BINS,
    Boosting,
    Forest,
    Recipe,
    fit_regressor,
    predict,
)
from stationcast.models.registry import ModelCard, Registry
from stationcast.session import materialize
from tests.support import at, jobs_run


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data for 60,000 synthetic stations, with a target six bikes higher before noon."""
    rng, num_rows = np.random.default_rng(5), 60_000
    pdf = pd.DataFrame(
        {
            name: rng.integers(0, high, num_rows)
            for name, high in zip(CORE_FEATURES, (12, 6, 24, 2))
        }
    )
    pdf[TARGET] = (
        pdf.free_bikes_current
        + 6 * (pdf.hour_of_day < 12)
        + rng.integers(0, 3, num_rows)
    )
    pdf["latitude"], pdf["longitude"] = rng.choice(
        [1, np.inf, -np.inf, np.nan], num_rows
    ), rng.random(num_rows)
    return materialize(
        spark.createDataFrame(
            pdf.assign(station_id=pdf.index.astype(str), hour_timestamp=at(0))
        )
    )


def collect_predictions(model, df):
    return (
        predict(model, df)
        .select("station_id", TARGET, "prediction")
        .toArrow()
        .sort_by("station_id")
        .to_pandas()
    )


def test_boosting_on_large_input_matches_spark_ml(rows):
    spark_gbt = GBTRegressor(
        maxIter=4, maxDepth=3, minInstancesPerNode=6000, maxBins=TREE_BINS
    )
    actual = collect_predictions(
        Recipe(Boosting(trees=4, min_leaf=6000)).fit(rows), rows
    )
    expected = collect_predictions(fit_regressor(spark_gbt, rows, CORE_FEATURES), rows)
    assert (actual.prediction - expected.prediction).abs().max() < 1e-6


def test_boosting_on_low_cardinality_features_runs_fewer_jobs_than_trees(spark, rows):
    with jobs_run(spark) as jobs:
        model = Recipe(Boosting(trees=40, min_leaf=5, subsample=0.8)).fit(rows)
    scored = collect_predictions(model, rows)
    assert len(jobs) < model.stages[1].getNumTrees == 40
    assert (scored[TARGET] - scored.prediction).std() < 0.85


def test_forest_on_large_input_bootstraps_from_all_rows_and_can_be_saved(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "stationcast.models.learners.fit_regressor",
        lambda *_: pytest.fail("fitted row by row"),
    )
    model = Recipe(Forest(trees=4)).fit(rows)
    registry = Registry(spark, str(tmp_path))
    registry.save_candidate(model, ModelCard("large"))
    scored = collect_predictions(model, rows)
    trees = model.stages[1].trees
    sample_sizes = [tree._java_obj.rootNode().impurityStats().count() for tree in trees]

    assert scored.equals(
        collect_predictions(registry.load_candidate("large").model, rows)
    )
    assert (scored[TARGET] - scored.prediction).std() < 0.82
    assert [tree.depth for tree in trees] == [12] * 4
    assert len(set(sample_sizes)) == 4 and sample_sizes == pytest.approx(
        [60_000] * 4, rel=0.02
    )


@pytest.mark.parametrize(
    "learner", [Boosting(trees=6, subsample=0.8), Forest(trees=1, max_depth=9)], ids=str
)
def test_distributed_fit_matches_single_task_fit(rows, learner, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_CELLS", 10_000)
    expected = collect_predictions(Recipe(learner, "core_plus_lat_lon").fit(rows), rows)
    distributed_model = Recipe(replace(learner, partitions=3), "core_plus_lat_lon").fit(
        rows.repartition(5)
    )
    assert np.isfinite(expected.prediction).all()
    assert expected.equals(collect_predictions(distributed_model, rows))


@pytest.mark.parametrize(
    ("rate", "bootstrap", "variance"), [(0.8, False, 0.16), (1.0, True, 1.0)]
)
@pytest.mark.parametrize("size", [1, 50])
def test_sampling_aggregated_rows_matches_per_row_distribution(
    rate, bootstrap, variance, size
):
    counts = np.full(100_000, size, np.int8)
    values = histograms.drawn((0, (None, counts, 3.0 * counts)), 0, 42, rate, bootstrap)
    assert (values.imag.mean(), values.imag.var()) == pytest.approx(
        (rate * size, variance * size), rel=0.03
    )
    assert (values.real == 3 * values.imag).all()


def test_boosting_state_uses_under_17_bytes_per_row_for_11_features_and_8_samples():
    rng, num_rows = np.random.default_rng(1), 20_000
    cells = (
        rng.integers(0, 128, (11, num_rows), np.uint8),
        np.ones(num_rows, np.int8),
        rng.integers(0, 90, num_rows) * 1.0,
    )
    [state] = boosting.advanced([boosting.started((0, cells))], (), range(8), 42, 0.8)
    assert len(pickle.dumps(state)) < 17 * num_rows


@pytest.mark.parametrize("rate", [0.8, 1.0])
@pytest.mark.parametrize("largest_target", [90, 32767])
def test_compact_blocks_give_exact_histograms_with_pending_or_applied_steps(
    rate, largest_target
):
    rng = np.random.default_rng(2)
    size = 3000
    bin_counts = (128, 90, 24, 2, 1, 128)
    bins = np.array(
        [rng.integers(0, num_bins, size) for num_bins in bin_counts], np.uint8
    )
    counts = rng.choice(
        np.int16([1, 1, 1, 3, 200]), size, p=[0.3, 0.3, 0.3, 0.09, 0.01]
    )
    sums = 1.0 * counts * rng.integers(0, largest_target, size) + (
        rate == 1
    ) * rng.integers(0, counts)
    initial_states = list(
        boosting.advanced(
            [boosting.started((7, (bins, counts, sums)))], (), range(2), 42, rate
        )
    )
    tree = histograms.grown(
        lambda *args: boosting.histograms_of(initial_states, *args, (), bin_counts),
        2,
        1,
    )
    steps, leaves = [(tree, 0.1)], np.arange(3, 7)

    nodes = histograms.make_leaf_lookup(tree, np.arange(len(tree)))(bins)
    residuals = (
        sums
        - counts
        * np.rint(histograms.compute_node_means(tree) * 0.1 * 2**22)[nodes]
        / 2**22
    )
    values = (
        residuals + 1j * counts
        if rate == 1
        else histograms.drawn((7, (bins, counts, residuals)), 1, 42, rate, False)
    )
    expected = histograms.build_histograms(
        [(bins, values, histograms.get_leaf_slots(tree, leaves)[nodes])],
        (len(bin_counts), 4, 128),
    )
    updated_states = boosting.advanced(initial_states, steps, range(1, 2), 42, rate)
    assert np.array_equal(
        boosting.histograms_of(initial_states, tree, leaves, steps, bin_counts),
        expected,
    )
    assert np.array_equal(
        boosting.histograms_of(updated_states, tree, leaves, (), bin_counts), expected
    )


def test_distributed_boosting_across_cache_refreshes_matches_single_task_fit(rows):
    learner = Boosting(trees=2 * binned.TREES_PER_CACHE + 1, subsample=0.8)
    expected = collect_predictions(Recipe(learner).fit(rows), rows)
    assert expected.equals(
        collect_predictions(Recipe(replace(learner, partitions=2)).fit(rows), rows)
    )


def test_distributed_boosting_runs_fewer_jobs_than_total_tree_levels(spark, rows):
    with jobs_run(spark) as jobs:
        model = Recipe(Boosting(trees=30, subsample=0.8, partitions=2)).fit(rows)
    assert len(jobs) < sum(tree.depth for tree in model.stages[1].trees) == 90


@pytest.mark.parametrize(
    ("max_depth", "min_leaf"), [(1, 1), (3, 5), (3, 1500), (3, 5000), (5, 1)]
)
@pytest.mark.parametrize("rehearsed", [1, 300, 4000])
def test_speculative_trees_match_level_wise_trees(max_depth, min_leaf, rehearsed):
    rng = np.random.default_rng(3)
    size = 4000
    bin_counts = (128, 40, 24, 2, 1)
    bins = np.array(
        [rng.integers(0, num_bins, size) for num_bins in bin_counts], np.uint8
    )
    cells = (
        bins,
        np.ones(size, np.int8),
        bins[1] + 4.0 * (bins[2] < 9) + rng.integers(0, 9, size),
    )
    states = list(
        boosting.advanced([boosting.started((0, cells))], (), range(8), 42, 0.8)
    )
    grow_tree = partial(histograms.grown, max_depth=max_depth, min_leaf=min_leaf)
    steps = []
    builder = SpeculativeTreeBuilder(
        tuple(array[..., :rehearsed] for array in cells), max(bin_counts), grow_tree
    )
    for _ in range(8):
        tree = builder.next_tree(
            partial(boosting.histograms_along, states, steps=steps, widths=bin_counts),
            0.5,
        )
        assert np.array_equal(
            tree,
            grow_tree(
                partial(boosting.histograms_of, states, steps=steps, widths=bin_counts)
            ),
        )
        steps.append((tree, 0.5))


@pytest.mark.parametrize("odd_value", [0.0, -9.0, 2.25, 1e30, -1e30])
def test_assign_bins_matches_searchsorted(odd_value):
    values = np.append(np.arange(200.0) % 13 - 4, odd_value)
    thresholds = np.array([-3.5, 0.0, 2.1, 7.5])
    assert np.array_equal(
        histograms.assign_bins(values, thresholds), np.searchsorted(thresholds, values)
    )


def test_cells_for_single_partition_are_aggregated_in_parallel(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(binned, "BLOCK_CELLS", 2000)
    input_df = rows.selectExpr(
        *(f"double({name})" for name in CORE_FEATURES),
        TARGET,
        "xxhash64(station_id) AS row_hash",
    )
    _, blocks = binned._binned(
        GBTRegressor(maxBins=TREE_BINS), input_df, 60_000, None, by_target=False
    )
    with jobs_run(spark) as jobs:
        [partition] = blocks.glom().collect()
    merge_stage = spark.sparkContext.statusTracker().getStageInfo(
        sorted(jobs[0].stageIds)[1]
    )
    assert (
        len(partition) == 2
        and sum(counts.sum() for _, (_, counts, _) in partition) == 60_000
    )
    assert merge_stage.numTasks == min(2, spark.sparkContext.defaultParallelism)


def test_forest_above_boosting_cell_limit_avoids_per_level_jobs(spark, monkeypatch):
    monkeypatch.setattr(
        binned, "_summed_across", lambda *_: pytest.fail("grown level by level")
    )
    num_rows = 2_500_000
    feature_names = (*CORE_FEATURES, "latitude", "longitude")
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 50) AS {name}" for name in feature_names
    )
    large_df = spark.range(num_rows).selectExpr(
        "id AS station_id", "0 AS hour_timestamp", *feature_exprs, f"id % 9 AS {TARGET}"
    )
    [tree] = (
        Recipe(Forest(trees=1, max_depth=4), "core_plus_lat_lon")
        .fit(large_df, num_rows)
        .stages[1]
        .trees
    )
    assert tree._java_obj.rootNode().impurityStats().count() == pytest.approx(
        num_rows, rel=0.005
    )


@pytest.mark.parametrize("feature_set", ["core", "core_plus_capacity"])
def test_forest_prediction_input_is_sorted_by_features(rows, feature_set):
    actual = (
        Recipe(Forest(), feature_set)
        .arranged(rows.coalesce(1))
        .select(*CORE_FEATURES)
        .collect()
    )
    assert actual == sorted(rows.select(*CORE_FEATURES).collect())


def test_concurrent_fits_use_one_task_each_and_match_standalone_fit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(binned, "MAX_HELD_CELLS", 40_000)
    monkeypatch.setattr(binned, "MIN_TASK_CELLS", 20_000)
    fit = partial(
        Recipe(Boosting(trees=3, subsample=0.8), "core_plus_lat_lon").fit, rows
    )
    expected = collect_predictions(fit(), rows)
    monkeypatch.setattr(
        binned, "_boost_across", lambda *_: pytest.fail("boosted by jobs on all cores")
    )
    for model in run_fits_concurrently(spark, {1: fit, 2: fit}, 2).values():
        assert expected.equals(collect_predictions(model, rows))


def test_concurrent_fits_bin_shared_input_once(spark, rows, monkeypatch):
    def fit(rate, excluded_hour):
        return Recipe(Boosting(trees=3, learning_rate=rate)).fit(
            rows.where(f"hour_of_day != {excluded_hour}"), 57_000
        )

    calls, bin_rows = [], binned._binned
    monkeypatch.setattr(
        binned, "_binned", lambda *args: calls.append(args) or bin_rows(*args)
    )
    models = run_fits_concurrently(
        spark, {key: partial(fit, *key) for key in [(0.1, 0), (0.3, 0), (0.1, 23)]}, 3
    )
    assert len(calls) == 2
    for key, model in models.items():
        assert collect_predictions(model, rows).equals(
            collect_predictions(fit(*key), rows)
        )
    assert len(calls) == 5


@pytest.mark.parametrize("sizes", [(), (0,), (3, 100_001)])
def test_memory_mapped_arrays_round_trip_and_stay_aligned(tmp_path, sizes):
    values = [
        (np.arange(size).astype(np.uint8), None, np.arange(size) / 3) for size in sizes
    ]
    files = list(mapped.write_mapped_values(values, str(tmp_path / "arrays")))
    loaded = list(mapped.read_mapped_values(files))
    np.testing.assert_equal(loaded, values)
    assert len(pickle.dumps(files)) < 2000 and all(
        value[2].flags.aligned for value in loaded
    )


def test_residual_store_caches_only_file_references_and_survives_cache_eviction(spark):
    residual_store = binned._Residuals(
        spark, spark.sparkContext.parallelize([("bins", np.zeros(100_000))] * 2, 2)
    )
    for step in (1, 2, 3):
        residual_store.advance(
            lambda states: (
                (static_data, residuals + 1) for static_data, residuals in states
            )
        )
        assert residual_store.states().values().map(np.mean).collect() == [step] * 2
        residual_store.release(but=1)
        residual_store.held.unpersist(blocking=True)
    assert len(pickle.dumps(residual_store.held.collect())) < 2000
    assert set(os.listdir(residual_store.folder)) - {"0"} == {"2"}
    residual_store.release()
    assert not os.listdir(residual_store.folder)


def test_boosting_predictions_match_without_mounted_path(rows, monkeypatch):
    spec = Recipe(
        Boosting(trees=binned.TREES_PER_CACHE + 1, subsample=0.8, partitions=2)
    )
    expected = collect_predictions(spec.fit(rows), rows)
    monkeypatch.setattr("stationcast.sources.files.mounted_path", lambda *_: None)
    assert expected.equals(collect_predictions(spec.fit(rows), rows))


def test_residual_updates_do_not_rewrite_bins(spark):
    bins = np.arange(1_000_000).astype(np.uint8)
    residual_store = binned._Residuals(
        spark, spark.sparkContext.parallelize([(bins, np.zeros(100))], 2)
    )
    for step in (1, 2, 3):
        residual_store.advance(
            lambda states: (
                (static_data, residuals + 1) for static_data, residuals in states
            )
        )
        np.testing.assert_equal(
            residual_store.states().collect(), [(bins, np.full(100, step))]
        )
        residual_store.release(but=1)
    assert (
        sum(file.stat().st_size for file in os.scandir(f"{residual_store.folder}/2"))
        < 2000
    )
    residual_store.release()
