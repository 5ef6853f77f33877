import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stationcast.llm.common import storage
from stationcast.llm.common.classifier import PlattCalibration, HashedNgrams
from stationcast.llm.common.components import connected_components
from stationcast.llm.common.joins import sparse_left_join, with_group_aggregates
from stationcast.llm.common.words import hash_words
from stationcast.operators import scaling
from tests.llm.corpus import find_connected_components, prose
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@hypothesis_settings(deadline=None)
@given(st.lists(st.text("aaaaaab\x00é \n", max_size=40), max_size=5))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_ngram_features_are_independent_of_other_rows_in_batch():
    texts = [prose(1), "", "ab", prose(2)]
    columns, values, offsets = HashedNgrams()(pa.array(texts))
    for row, text in enumerate(texts):
        single_row_features = HashedNgrams()(pa.array([text]))
        assert (
            columns[offsets[row] : offsets[row + 1]].tolist()
            == single_row_features[0].tolist()
        )
        assert (values[offsets[row] : offsets[row + 1]] ** 2).sum() == pytest.approx(
            float(bool(text))
        )


def test_platt_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    true_probs = 1 / (1 + np.exp(1 - 3 * scores))
    margins = np.column_stack([0 * scores, 10 * scores])
    calibration = PlattCalibration.fit(
        margins, (rng.random(len(scores)) < true_probs).astype(int)
    )
    assert np.abs(calibration(margins)[:, 1] - true_probs).max() < 0.02


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(100, 300)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    components_df = connected_components(
        create_df(spark, {"left": "bigint", "right": "bigint"}, [*edges, (90, None)])
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 3) AS key")
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "10"}):
        result_df = with_group_aggregates(df, "key", "id", F.min("id").alias("first"))
        assert (
            max(
                size
                for _, size in collect_sorted_rows(
                    result_df.groupBy(spark_partition_id()).count()
                )
            )
            < 5000
        )
    assert_same_rows(
        result_df,
        df.selectExpr("key", "id", "min(id) OVER (PARTITION BY key) AS first"),
    )


@pytest.mark.parametrize("words", [1, scaling.FILTER_WORDS])
def test_sparse_join_matches_left_join_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(scaling, "FILTER_WORDS", words)
    left_df = spark.range(3000).selectExpr("nullif(id, 5) AS id")
    right_df = spark.range(0, 9000, 7).selectExpr("id", "-id AS x")
    assert_same_rows(
        sparse_left_join(left_df, right_df, ["id"]),
        left_df.join(right_df, "id", "left"),
    )


def test_writes_are_atomic_and_non_empty_output_dir_is_rejected(spark, tmp_path):
    output_dir = storage.create_output_dir(spark, str(tmp_path / "with space é"))
    with pytest.raises(InterruptedError), storage.atomic_writer(
        f"{output_dir}/part"
    ) as stream:
        stream.write(b"lost")
        raise InterruptedError
    assert not (tmp_path / "with space é/part").exists()
    for payload in (b"first", b"second"):
        with storage.atomic_writer(f"{output_dir}/part") as stream:
            stream.write(payload)
    assert (tmp_path / "with space é/part").read_bytes() == b"second"
    with pytest.raises(FileExistsError):
        storage.create_output_dir(spark, str(tmp_path))
