import pyarrow as pa
import pytest

from stationcast.llm import queries
from stationcast.llm.dedup.darts import WeightedSets, dart_signatures
from stationcast.llm.dedup.near_texts import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE_TEXT = prose(0, 200)


@pytest.mark.parametrize(
    "pair",
    [
        (BASE_TEXT, edited(BASE_TEXT, 4, 1)),
        (BASE_TEXT, f"{BASE_TEXT} " * 2),
        (BASE_TEXT, f"{BASE_TEXT} " * 9),
        (BASE_TEXT, prose(1)),
        ("a b c d e f", "A b c d e"),
        (prose(2, 50_000), prose(2, 30_000)),
    ],
    ids=["edited", "twice", "nine times", "unrelated", "tiny", "long"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    signature_a, signature_b = dart_signatures(
        WeightedSets.of_shingles(pa.array(pair), 5), 3000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        corpus.weighted_jaccard_similarity(*map(corpus.shingle_weights, pair)), abs=0.03
    )
    assert (
        signature_a.tolist()
        == dart_signatures(WeightedSets.of_shingles(pa.array(pair[:1]), 5), 3000)[
            0
        ].tolist()
    )


def test_clusters_match_brute_force_when_skewed_buckets_are_split(spark):
    edit_chain = [prose(5, 200)]
    for seed in range(12):
        edit_chain.append(edited(edit_chain[-1], 3, seed))
    texts = [
        *(edited(BASE_TEXT, 1 + seed % 7, seed) for seed in range(120)),
        *(edited(prose(7, 200), 2 + seed % 2, seed) for seed in range(60)),
        *(f"{prose(6, 100)} {prose(seed, 10 + seed % 9)}" for seed in range(100, 140)),
        *edit_chain[::2],
        *edit_chain[1::2],
        *[BASE_TEXT.upper()] * 100,
        *map(prose, range(200, 240)),
    ]
    expected = corpus.find_near_duplicate_clusters(dict(enumerate(texts)))
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateSettings(block_docs=16)
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]
    assert 60 < len(set(expected.values())) < 200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = prose(1, 150_000)
    expected_rows = [
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[3:],
        (-7, long_text),
        (20, BASE_TEXT),
        (None, BASE_TEXT),
        (30, "one two"),
    ]
    duplicate_rows = [
        (1, ""),
        (2, " \n"),
        (10, edited(long_text, 50, 1)),
        (20, BASE_TEXT),
        (21, edited(BASE_TEXT, 1, 1)),
        (31, "One\ttwo"),
    ]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    assert_same_rows(
        drop_near_duplicates(docs),
        with_conflicting_columns(documents(spark, expected_rows)),
    )


def test_clusters_match_brute_force_on_sample_data(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    clusters_df = queries.near_duplicate_classes(spark, tiny_dir)
    assert dict(
        collect_sorted_rows(clusters_df, "doc_id", "class_id")
    ) == corpus.find_near_duplicate_clusters(texts)
