"""Score toxicity by a k-nearest-neighbour vote over labelled examples, using TF-IDF cosine similarity.

An insult is typically a few words in a long text, so with the full vocabulary the nearest neighbours would simply
share the topic. The vectors are therefore restricted to terms associated with the toxic label, plus one dimension
that represents all other words. The search is exact within that feature space.

A score depends only on the text as a whole. Null text is treated as empty and scores like any other text with no
vocabulary terms. If there are no labelled documents, all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, log

from stationcast.llm.common.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from stationcast.llm.common.classifier import PlattCalibration, sample_labelled_docs
from stationcast.llm.common.tasks import (
    apply_to_slices,
    select_id_and_text,
    map_batches,
    iter_slices,
    sanitize_text,
)
from stationcast.llm.dedup.near_texts import (
    NearDuplicateSettings,
    find_redundant_documents,
)
from stationcast.llm.toxicity.index import BlockMaxIndex, SparseRows
from stationcast.llm.toxicity.terms import count_terms
from stationcast.session import materialize

# Term 0 represents all out-of-vocabulary words. Its fixed weight lets cosine similarity distinguish one occurrence
# of a term from many.
_REST, _REST_WEIGHT = "", 3.0
# Each neighbour's vote is weighted by 1 / (distance + _MIN_DISTANCE), where distance is 1 - cosine.
_MIN_DISTANCE = 0.05
_SLICE_BYTES = 4 << 20

_SCORE_SCHEMA = (
    "score double, vote double, terms array<string>, "
    "evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. `max_examples` caps the labelled sample, and therefore the vocabulary and model size.

    A term is selected if at least `min_toxic_share` of the examples containing it are toxic, and the probability
    of seeing that many toxic examples by chance is below `significance`.
    """

    neighbours: int = 15
    evidence: int = 3
    max_examples: int = 30_000
    min_toxic_share: float = 0.8
    significance: float = 5e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model. Examples with identical vectors share an index entry with their count, toxic count and min id."""

    settings: ToxicitySettings
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    examples: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    calibration: PlattCalibration | None = None

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `score`, `vote`, `terms` and `evidence` for each text."""
        counts, _ = count_terms(texts, self.vocabulary)
        neighbour_ids, cosines = self.index.search(
            tf_idf(counts, self.idf), self.settings.neighbours
        )
        votes = self.votes(
            self.examples[neighbour_ids], self.toxic[neighbour_ids], cosines
        )
        evidence_mask = (cosines > 0) & (
            np.arange(neighbour_ids.shape[1]) < self.settings.evidence
        )
        evidence_ids = neighbour_ids[evidence_mask]
        evidence = {
            "doc_id": self.doc_ids[evidence_ids],
            "cosine": cosines[evidence_mask],
            "toxic_share": self.toxic[evidence_ids] / self.examples[evidence_ids],
        }
        predictions = {
            "score": self.calibration(_votes_to_margins(votes))[:, 1],
            "vote": votes,
            "terms": to_list_array(self.vocabulary.take(counts.terms), counts.offsets),
            "evidence": to_list_array(
                pa.record_batch(evidence).to_struct_array(),
                lengths_to_offsets(evidence_mask.sum(axis=1)),
            ),
        }
        return pa.record_batch(predictions).to_struct_array()

    def votes(
        self, example_counts: np.ndarray, toxic_counts: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the distance-weighted toxic fraction of the k nearest examples.

        If an entry's examples exceed the remaining top-k slots, they share those slots equally.
        """
        matched_counts = example_counts * (cosines > 0)
        top_k_counts = np.diff(
            np.minimum(matched_counts.cumsum(axis=1), self.settings.neighbours),
            prepend=0,
        )
        weights = top_k_counts / (1 - cosines + _MIN_DISTANCE)
        return (weights * toxic_counts / np.maximum(example_counts, 1)).sum(
            axis=1
        ) / np.maximum(weights.sum(axis=1), 1e-9)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Index a bounded sample of the documents whose `labels.toxic` is 0 or 1. IDF is computed over all of `docs`.

    Scores are calibrated on the leave-one-out votes of the sampled examples.
    """
    valid_labels_df = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample_df = materialize(
        _deduplicate_examples(
            materialize(
                sample_labelled_docs(docs, valid_labels_df, settings.max_examples)
            )
        )
    )
    vocabulary = _select_vocabulary(sample_df, settings)
    idf = _compute_idf(docs, vocabulary)

    def vectorize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, _ = count_terms(batch["text"], vocabulary)
        vector_columns = {
            "terms": to_list_array(counts.terms, counts.offsets),
            "counts": to_list_array(counts.weights, counts.offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"]} | vector_columns
        )

    entries_df = map_batches(
        sample_df,
        vectorize_batch,
        "doc_id long, label int, terms array<long>, counts array<long>",
    )
    entries_df = entries_df.groupBy("terms", "counts").agg(
        F.count("*").alias("examples"),
        F.sum("label").alias("toxic"),
        F.min("doc_id").alias("doc_id"),
    )
    return _build_model(entries_df.toArrow(), vocabulary, idf, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, calibrated `score`, raw `vote`, matched `terms` and nearest examples (`evidence`)."""
    prediction = apply_to_slices(
        sanitize_text(), model.judge, _SCORE_SCHEMA, _SLICE_BYTES
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized vectors of (1 + ln count) * idf, with term 0 prepended to each row."""
    terms = np.insert(counts.terms, counts.offsets[:-1], 0)
    offsets = counts.offsets + np.arange(len(counts) + 1)
    weights = np.insert(
        (1 + np.log(counts.weights)) * idf[counts.terms],
        counts.offsets[:-1],
        _REST_WEIGHT,
    )
    return SparseRows(
        terms,
        weights
        / np.sqrt(row_sums(weights**2, offsets, np.float64))[
            offsets_to_row_indices(offsets)
        ],
        offsets,
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one example per label and cluster of verified near-duplicates.

    Otherwise every word of a heavily duplicated text would appear statistically significant.
    """
    clusters_df = sample_df.select("doc_id", "label").join(
        find_redundant_documents(sample_df, NearDuplicateSettings()), "doc_id", "left"
    )
    representatives_df = clusters_df.groupBy(
        "label", coalesce("class_id", "doc_id")
    ).agg(F.min("doc_id").alias("doc_id"))
    deduplicated_df = sample_df.join(
        broadcast(representatives_df.select("doc_id")), "doc_id", "semi"
    )
    return deduplicated_df.select("doc_id", "text", "label").distinct()


def _select_vocabulary(sample_df: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Select terms associated with toxicity, ranked by the Chernoff bound on their toxic count arising by chance."""

    def count_examples_per_term(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, terms = count_terms(batch["text"])
        is_toxic = (
            batch["label"].to_numpy()[offsets_to_row_indices(counts.offsets)] == 1
        )
        toxic_counts = np.bincount(counts.terms[is_toxic], minlength=len(terms))
        yield pa.record_batch(
            {
                "term": terms,
                "examples": np.bincount(counts.terms),
                "toxic": toxic_counts,
            }
        )

    prior = min(max(sample_df.agg(avg("label")).first()[0] or 0, 1e-9), 1 - 1e-9)
    counts_by_term = map_batches(
        sample_df, count_examples_per_term, "term string, examples long, toxic long"
    ).groupBy("term")
    term_stats_df = counts_by_term.agg(
        F.sum("examples").alias("examples"),
        (F.sum("toxic") / F.sum("examples")).alias("share"),
    )
    toxic_share = col("share")
    kl_divergence = toxic_share * log(toxic_share / prior) + coalesce(
        (1 - toxic_share) * log((1 - toxic_share) / (1 - prior)), lit(0)
    )
    chernoff_exponent = col("examples") * kl_divergence
    significant_df = term_stats_df.filter(
        (toxic_share >= max(settings.min_toxic_share, prior))
        & (chernoff_exponent >= -np.log(settings.significance))
    )
    ranked_df = significant_df.orderBy(chernoff_exponent.desc(), "term")
    return pa.array([_REST, *(row.term for row in ranked_df.collect())], pa.string())


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_docs_per_term(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.bincount(
            count_terms(batch["text"], vocabulary)[0].terms, minlength=len(vocabulary)
        )
        doc_freqs[0] = len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    doc_freqs = np.zeros(len(vocabulary))
    partial_counts_df = map_batches(
        select_id_and_text(docs), count_docs_per_term, "term long, holders long"
    )
    for term, count in partial_counts_df.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))


def _build_model(
    entries: pa.Table, vocabulary: pa.Array, idf: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    # Sort by terms so that similar entries share blocks, which keeps the block upper bounds tight.
    sort_keys = list(zip(entries["terms"].to_pylist(), entries["doc_id"].to_pylist()))
    entries = entries.take(
        np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64)
    )
    (terms, offsets), (counts, _) = (
        flatten_lists(entries[name].combine_chunks()) for name in ("terms", "counts")
    )
    vectors = tf_idf(SparseRows(terms.to_numpy(), counts.to_numpy(), offsets), idf)
    # Append a sentinel entry with zero examples for the -1 padding in search results to index into.
    example_counts, toxic_counts, doc_ids = (
        np.append(entries[name].to_numpy(), 0)
        for name in ("examples", "toxic", "doc_id")
    )
    model = ToxicityModel(
        settings,
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(vocabulary)),
        example_counts,
        toxic_counts,
        doc_ids,
    )

    votes = [np.zeros(0)]
    labels = [np.zeros(0, np.int64)]
    for rows in iter_slices(np.diff(vectors.offsets), 1 << 12):
        entry_ids = np.arange(rows.start, rows.stop)
        neighbour_ids, cosines = model.index.search(
            vectors.take(entry_ids), settings.neighbours + 1
        )
        is_self_match = neighbour_ids == entry_ids[:, None]
        for label, label_counts in enumerate(
            (
                example_counts[entry_ids] - toxic_counts[entry_ids],
                toxic_counts[entry_ids],
            )
        ):
            votes.append(
                np.repeat(
                    model.votes(
                        example_counts[neighbour_ids] - is_self_match,
                        toxic_counts[neighbour_ids] - label * is_self_match,
                        cosines,
                    ),
                    label_counts,
                )
            )
            labels.append(np.full(label_counts.sum(), label))
    return replace(
        model,
        calibration=PlattCalibration.fit(
            _votes_to_margins(np.concatenate(votes)), np.concatenate(labels)
        ),
    )


def _votes_to_margins(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(votes)), votes])
