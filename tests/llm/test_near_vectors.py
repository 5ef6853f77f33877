from dataclasses import replace

import numpy as np
import pytest

from stationcast.llm import queries
from stationcast.llm.dedup.hnsw import HnswIndex
from stationcast.llm.dedup.near_vectors import (
    VectorShard,
    VectorDedupSettings,
    tune_beam_width,
    cluster_near_duplicate_vectors,
)
from tests.llm.corpus import find_connected_components
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<double>"}
SMALL_SETTINGS = VectorDedupSettings(
    shard_vectors=400, block_queries=250, audit_queries=64
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def deduplicate_brute_force(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (node, int(adjacency[node].sum()) - 1, roots[node], roots[node] == node)
        for node in roots
    ]


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors, pairs above and below the threshold, a transitive chain, and near and exact duplicate clusters."""
    rng = np.random.default_rng(4)
    noise = rng.normal(size=(600, 32))
    angles = np.arange(6)[:, None] * 0.4
    pairs = noise[:150] + 0.47 * rng.normal(size=(150, 32))
    cluster = noise[200] + 0.25 * rng.normal(size=(300, 32))
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return rng.permutation(
        np.vstack(
            [
                noise,
                pairs,
                chain,
                cluster,
                np.tile(noise[0], (200, 1)),
                3 * noise[300:310],
            ]
        )
    )


@pytest.mark.parametrize(
    "settings",
    [SMALL_SETTINGS, replace(SMALL_SETTINGS, max_beam=1)],
    ids=["graphs", "failed audits"],
)
def test_edge_counts_and_components_match_brute_force(spark, vectors, settings):
    embeddings = create_df(
        spark, EMBEDDINGS, list(enumerate(vectors.tolist()))
    ).selectExpr("*", "1 AS shard", "1 AS content")
    assert collect_sorted_rows(
        cluster_near_duplicate_vectors(embeddings, settings)
    ) == deduplicate_brute_force(vectors)


def test_tuned_beam_width_reaches_target_recall_on_hard_unseen_queries():
    rng = np.random.default_rng(1)
    indexed_vectors = normalize_vectors(rng.normal(size=(4000, 48)))
    shard = VectorShard(
        0,
        np.arange(4000),
        np.ones(4000),
        indexed_vectors,
        HnswIndex.build(indexed_vectors, 5, 16),
    )
    query_vectors = normalize_vectors(
        indexed_vectors[:1000] + 0.06 * rng.normal(size=(1000, 48))
    )

    def compute_recall(beam_width):
        return (
            shard.graph.search(query_vectors, beam_width)[0][:, 0] == np.arange(1000)
        ).mean()

    tuned_width = tune_beam_width(shard, indexed_vectors, VectorDedupSettings())
    assert len(shard.graph.layers) > 2
    assert (
        compute_recall(VectorDedupSettings().first_beam)
        < 0.9
        <= compute_recall(tuned_width)
    )


def test_edge_case_vectors_are_singletons_or_match_only_true_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
        (24, [3.0]),
    ]
    embeddings = create_df(
        spark,
        EMBEDDINGS,
        [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 1.0])],
    )
    assert collect_sorted_rows(cluster_near_duplicate_vectors(embeddings)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert cluster_near_duplicate_vectors(embeddings.limit(0)).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, tiny_dir):
    embedding_rows = collect_sorted_rows(
        queries.read_table(spark, tiny_dir, "embeddings"), *EMBEDDINGS
    )
    assert collect_sorted_rows(
        queries.near_duplicate_vectors(spark, tiny_dir)
    ) == deduplicate_brute_force(np.array([row[1] for row in embedding_rows]))
