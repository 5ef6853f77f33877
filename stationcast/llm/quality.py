"""Quality filtering: heuristic word-count rules followed by a calibrated n-gram logistic regression.

Null text is treated as empty and fails the rules. Each row is scored independently on its full text, so duplicate
rows get the same result, ids may be null, and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationcast.llm.common.arrays import (
    flatten_bytes,
    is_duplicated,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from stationcast.llm.common.classifier import (
    HashedNgrams,
    SampleLimits,
    TextClassifier,
    fit_classifier,
)
from stationcast.llm.common.tasks import apply_to_slices, sanitize_text
from stationcast.llm.common.words import hash_ngrams, hash_spans, find_word_spans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double, tier string"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Limits for the heuristic rules, and the minimum model probabilities to keep a text and to rank it `high`."""

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    high: float = 0.9


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> TextClassifier:
    """Fit a classifier for `labels.quality` (1 good, 0 bad) on a bounded sample. Without labels, all texts score 0.5."""
    training_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    return fit_classifier(docs, training_labels, HashedNgrams(), (0, 1), limits)


def assess_quality(
    docs: DataFrame,
    model: TextClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, the counts from `compute_text_statistics`, and its quality assessment.

    `base_failed` flags texts with too few words or too many repeated words. `probability` is the predicted
    probability that the text is good, and `tier` buckets it into `low`, `medium` or `high`. `kept` is true unless
    the text failed the rules or its tier is `low`.
    """
    return docs.select(
        "doc_id", _assess_text(model, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    model: TextClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all their original columns."""
    return docs.filter(_assess_text(model, thresholds)["kept"])


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text.

    - `n_words` and `word_chars`: words, and the code points they contain.
    - `n_symbols`: characters that are in `SYMBOLS`.
    - `n_dup_lines`: lines that contain at least one word and duplicate an earlier line.
    - `n_repeat_words`: words covered by any `REPEAT_WINDOW`-word n-gram that occurs more than once in the text.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    whitespace_counts = np.diff(offsets) - row_sums(ends - starts, word_offsets)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(data, offsets, starts),
        "n_repeat_words": _count_repeated_words(
            hash_spans(data, starts, ends), word_offsets
        ),
    }


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(word_starts, line_offsets)))
    starts = line_offsets[nonblank_lines]
    ends = line_offsets[nonblank_lines + 1]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    hashes = hash_spans(data, starts, ends - (data[ends - 1] == ord("\n")))
    _, first_occurrences = np.unique(
        mix64(hashes) + row_indices.astype(np.uint64), return_index=True
    )
    return np.bincount(
        np.delete(row_indices, first_occurrences), minlength=len(offsets) - 1
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, ngram_offsets = hash_ngrams(hashes, offsets, REPEAT_WINDOW)
    is_repeated = is_duplicated(
        mix64(ngram_hashes) + offsets_to_row_indices(ngram_offsets).astype(np.uint64)
    )
    repeat_starts = concat_ranges(offsets[:-1], np.diff(ngram_offsets))[is_repeated]
    covered = np.zeros(len(hashes), bool)
    for step in range(REPEAT_WINDOW):
        covered[repeat_starts + step] = True
    return row_sums(covered, offsets)


def _assess_text(model: TextClassifier, thresholds: QualityThresholds) -> Column:
    def assess_slice(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        n_words = counts["n_words"]
        probability = model.probabilities(texts)[:, 1]
        is_repetitive = (
            100 * counts["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        fails_rules = (n_words < thresholds.min_words) | is_repetitive
        passes_model = probability >= thresholds.keep
        tier = np.select(
            [~passes_model, probability < thresholds.high], ["low", "medium"], "high"
        )
        assessment = {
            "base_failed": fails_rules,
            "kept": passes_model & ~fails_rules,
            "probability": probability,
            "tier": tier,
        }
        return pa.record_batch(counts | assessment).to_struct_array()

    return apply_to_slices(sanitize_text(), assess_slice, _ASSESSMENT_SCHEMA)
