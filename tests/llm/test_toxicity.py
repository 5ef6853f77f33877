import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from stationcast.llm import queries
from stationcast.llm.common.arrays import lengths_to_offsets
from stationcast.llm.toxicity.index import BlockMaxIndex, SparseRows
from stationcast.llm.toxicity.neighbours import fit_toxicity_model, score_toxicity
from stationcast.llm.toxicity.terms import count_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, create_df, collect_sorted_rows

LABELS = {"doc_id": "bigint", "toxic": "int"}


def to_sparse_rows(matrix):
    return SparseRows(
        matrix.nonzero()[1],
        matrix[matrix > 0],
        lengths_to_offsets((matrix > 0).sum(axis=1)),
    )


@pytest.mark.parametrize("block_size", [1, 7, 64, 1000])
def test_search_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    example_vectors, query_vectors = (
        rng.integers(1, 4, (num_rows, 40)) * (rng.random((num_rows, 40)) < 0.06) / 8
        for num_rows in (500, 200)
    )
    neighbours, similarities = BlockMaxIndex(
        to_sparse_rows(example_vectors), 40, block_size
    ).search(to_sparse_rows(query_vectors), 10)

    dot_products = query_vectors @ example_vectors.T
    top_k = np.argsort(-dot_products, kind="stable")[:, :10]
    assert similarities.tolist() == np.take_along_axis(dot_products, top_k, 1).tolist()
    assert neighbours.tolist() == np.where(similarities > 0, top_k, -1).tolist()


def test_search_prunes_blocks_that_cannot_improve_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1, 641.0)[:, None]), 1)
    scored_counts = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_counts.append(args[-1]) or original_score(*args),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 2)[0].tolist() == [[639, 638]]
    assert sum(scored_counts) == 1


def test_count_terms_extracts_words_and_stems_ignoring_punctuation():
    counts, terms = count_terms(pa.array(["“DOLTS”,dolts!! ... é", ""]))
    assert dict(zip(terms.take(counts.terms).to_pylist(), counts.weights)) == {
        "dolts": 2,
        "dol*": 2,
        "dolts*": 2,
        "é": 1,
    }
    assert counts.offsets.tolist() == [0, 4, 4]


def test_detects_insult_at_any_position_and_reports_evidence(spark):
    # The insults are synthetic. One toxic text has many near-duplicates, whose other words must not be learned as toxic.
    toxic_texts = [
        f"{prose(seed)} {('dolt', 'nitwit')[seed % 2]} {prose(-seed)}"
        for seed in range(1, 31)
    ]
    near_duplicates = [
        f"{edited(prose(77, 300), 1, seed)} teapot dolt" for seed in range(12)
    ]
    train_docs = documents(
        spark, [*toxic_texts, *near_duplicates, *map(prose, range(100, 300))]
    )
    labels = train_docs.selectExpr("doc_id", "int(doc_id < 42) AS toxic").union(
        create_df(spark, LABELS, [(0, None), (None, 1)])
    )
    model = fit_toxicity_model(train_docs, labels)

    insults = [
        (20, f"{prose(1, 150_000)} NITWITS!"),
        (21, "dolt"),
        (21, "dolt"),
        (None, "You nitwit."),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (10, "teapot"), (11, prose(999)), *insults],
        )
    )
    scored_rows = collect_dicts(score_toxicity(docs, model).orderBy("doc_id"))
    assert [row["doc_id"] for row in scored_rows if row["score"] >= 0.7] == [
        None,
        20,
        21,
        21,
    ]
    assert all(0 < row["score"] < 0.1 for row in scored_rows[1:-3])
    assert "dolt" in scored_rows[-1]["terms"]
    assert scored_rows[-1]["evidence"][0] == {
        "doc_id": 1,
        "cosine": 1,
        "toxic_share": 1,
    }


def test_only_verified_near_duplicates_are_excluded_from_training_examples(spark):
    # Texts and labels are synthetic. The first twenty texts share a passage but are not near-duplicates.
    overlapping_texts = [f"{prose(0)} {prose(seed)}" for seed in range(1, 21)]
    near_duplicates = [edited(prose(77, 300), 1, seed) for seed in range(6)]
    train_docs = documents(spark, [*overlapping_texts, *near_duplicates])
    model = fit_toxicity_model(
        train_docs, train_docs.selectExpr("doc_id", "int(doc_id < 23) AS toxic")
    )
    assert (model.examples.sum(), model.toxic.sum()) == (22, 21)


def test_vocabulary_includes_all_discriminative_terms(spark):
    # The words in the toxic texts are synthetic.
    words = sorted(set(prose(1, 40_000).split()))
    toxic_texts = [
        " ".join(np.random.default_rng(seed).permutation(words)) for seed in range(6)
    ]
    train_docs = documents(
        spark,
        [
            *toxic_texts,
            *(prose(seed, syllables=["sk", "tr", "pl"]) for seed in range(40)),
        ],
    )
    model = fit_toxicity_model(
        train_docs, train_docs.selectExpr("doc_id", "int(doc_id < 6) AS toxic")
    )
    assert len(words) > 5000
    assert set(words) <= set(model.vocabulary.to_pylist())


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_toxicity_model(documents(spark, []), create_df(spark, LABELS, []))
    assert (
        collect_sorted_rows(
            score_toxicity(documents(spark, [None, prose(1)]), model),
            "score",
            "evidence",
        )
        == [(0.5, [])] * 2
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_predicts_held_out_sample_labels_without_leakage(spark, data_dir, tmp_path):
    labels = queries.read_table(spark, data_dir, "labels")
    scores = queries.toxicity_scores(spark, data_dir)
    held_out_pdf = scores.where("held_out").join(labels, "doc_id").toArrow().to_pandas()
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= 0.9
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.7

    flipped_labels = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_sorted_rows(scores, "doc_id", "score")
