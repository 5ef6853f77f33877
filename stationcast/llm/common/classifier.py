"""Calibrated binary or multiclass logistic regression on hashed word and character n-grams.

A model is fitted on a bounded sample of labelled texts. Its size depends only on its configuration, so it is safe
to send to every task, where it scores slices of Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length, xxhash64

from stationcast.errors import ConfigurationError
from stationcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from stationcast.llm.common.tasks import (
    SLICE_ROWS,
    select_id_and_text,
    get_value_lengths,
    release_memory,
    iter_slices,
)
from stationcast.llm.common.words import hash_ngrams, hash_words
from stationcast.sources.schemas import create_small_df

MAX_CLASSES = 256

# Fold count (out-of-fold margins calibrate the averaged model), SGD updates per fold, and initial learning rate.
_FOLDS, _UPDATES, _FIRST_STEP = 3, 8000, 4.0

_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_FEATURE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample. Rows are taken in ascending order of id hash until either limit is reached.

    Texts are never truncated, but any text larger than one sixteenth of `max_bytes` is excluded.
    """

    max_rows: int = 4000
    max_bytes: int = 16 << 20


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that produces L2-normalized square roots of n-gram frequencies in `2**bits` columns."""

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (3, 4)
    bits: int = 18

    def __post_init__(self) -> None:
        if SLICE_ROWS << self.bits > _NO_FEATURE:
            raise ConfigurationError(
                f"{self.bits} bits leave no room for a row number in a 32-bit key."
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize one slice of texts into CSR column indices, values and row offsets."""
        row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << self.bits
        keys = np.concatenate(
            [
                *self._word_keys(texts, row_prefixes[:-1]),
                *self._character_keys(texts, row_prefixes[:-1]),
            ]
        )
        keys.sort()
        key_offsets = np.searchsorted(keys, row_prefixes)
        runs = run_offsets(keys[: key_offsets[-1]])
        offsets = np.searchsorted(runs, key_offsets)
        totals = np.repeat(np.diff(key_offsets).astype(np.float32), np.diff(offsets))
        return (
            keys[runs[:-1]] & ((1 << self.bits) - 1),
            np.sqrt(np.diff(runs).astype(np.float32) / totals),
            offsets,
        )

    def _word_keys(self, texts: pa.Array, row_prefixes: np.ndarray) -> list[np.ndarray]:
        words, keys = hash_words(texts), []
        for size in self.word_sizes:
            hashes, offsets = hash_ngrams(*words, size)
            keys.append(
                np.repeat(row_prefixes, np.diff(offsets))
                | (hashes * GOLDEN_GAMMA >> 64 - self.bits).astype(np.uint32)
            )
        return keys

    def _character_keys(
        self, texts: pa.Array, row_prefixes: np.ndarray
    ) -> list[np.ndarray]:
        if not self.character_sizes:
            return []
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(texts).to_numpy()
        key_prefixes = np.repeat(row_prefixes, lengths)
        rolling_hashes = np.zeros(len(code_points), np.uint32)
        keys = []
        for size in range(1, max(self.character_sizes) + 1):
            last_chars = code_points[size - 1 :]
            rolling_hashes[: len(last_chars)] += last_chars
            rolling_hashes *= _CHARACTER_MULTIPLIER
            if size in self.character_sizes:
                keys.append(key_prefixes | rolling_hashes >> 32 - self.bits)
                incomplete_counts = np.minimum(lengths, size - 1)
                keys[-1][
                    concat_ranges(
                        lengths_to_offsets(lengths)[1:] - incomplete_counts,
                        incomplete_counts,
                    )
                ] = _NO_FEATURE
        return keys


@dataclass(frozen=True)
class PlattCalibration:
    """Multiclass Platt scaling: the softmax of `scale * margins + shifts`."""

    scale: float
    shifts: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return _softmax(self.scale * margins + self.shifts)

    @classmethod
    def fit(
        cls,
        margins: np.ndarray,
        labels: np.ndarray,
        class_sizes: np.ndarray | None = None,
    ) -> PlattCalibration:
        """Fit the calibration to out-of-fold margins. With no rows, all classes are equally likely.

        As in Platt's method, the targets are smoothed so that separable classes do not yield probabilities of 0 or 1.
        If the population `class_sizes` are given, each row is weighted by the inverse of its class's sampling rate.
        """
        num_rows, num_classes = margins.shape
        sample_counts = np.bincount(labels, minlength=num_classes)
        row_class_sizes = (sample_counts if class_sizes is None else class_sizes)[
            labels, None
        ]
        smoothing = 1 / (row_class_sizes + num_classes)
        weights = row_class_sizes / sample_counts[labels, None]
        targets = smoothing + np.eye(num_classes)[labels] * (
            1 - num_classes * smoothing
        )
        fitted = cls(0.0, np.zeros(num_classes))
        for _ in range(50 if num_rows else 0):
            step = fitted._newton_step(margins, targets, weights)
            candidates = [
                cls(
                    fitted.scale - step_size * step[0],
                    fitted.shifts - step_size * step[1:],
                )
                for step_size in (1, 0.25, 0.05, 0)
            ]
            fitted = min(
                candidates,
                key=lambda candidate: -(
                    weights * targets * np.log(candidate(margins) + 1e-300)
                ).sum(),
            )
            if np.abs(step).max() < 1e-6:
                break
        return fitted

    def _newton_step(
        self, margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        probs = self(margins)
        centred = margins - (probs * margins).sum(1, keepdims=True)
        errors = weights * (probs - targets)
        weighted_probs = weights * probs
        gradient = np.append((errors * margins).sum(), errors.sum(0))
        cross_terms = (weighted_probs * centred).sum(0, keepdims=True)
        hessian = np.block(
            [
                [(weighted_probs * centred**2).sum(), cross_terms],
                [
                    cross_terms.T,
                    np.diag(weighted_probs.sum(0)) - weighted_probs.T @ probs,
                ],
            ]
        )
        return np.linalg.solve(hessian + 1e-6 * np.eye(len(gradient)), gradient)


@dataclass(frozen=True)
class TextClassifier:
    """A calibrated linear text classifier. `weights` has one row per class and one column per hashed feature."""

    features: HashedNgrams
    classes: tuple
    weights: np.ndarray
    calibration: PlattCalibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class probabilities for one slice of texts, with one row per text and one column per class."""
        columns, values, offsets = self.features(texts)
        columns = columns.astype(np.intp)
        margins = [
            row_sums(weights[columns] * values, offsets, np.float32)
            for weights in self.weights
        ]
        return self.calibration(np.column_stack(margins).astype(np.float64))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text`, `label` and `draw` (the id hash) of the `max_rows` labelled documents that hash lowest.

    `labels` has `doc_id` and `label`. Null labels are ignored, and an id with several labels gets the smallest.
    Only ids are shuffled: the sampled ids are broadcast for the join with the texts.
    """
    sampled_labels = _get_valid_labels(docs, labels).orderBy("draw").limit(max_rows)
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    vectorizer: HashedNgrams,
    classes: Sequence | None = None,
    bound: SampleLimits = SampleLimits(),
) -> TextClassifier:
    """Fit a classifier on a sample of the `docs` whose label in `labels` (`doc_id`, `label`) is one of `classes`.

    By default the classes are all labels of `docs`, however rare, and the sample is stratified by class.
    The result does not depend on how rows are partitioned.
    """
    if classes is None:
        valid_labels = _get_valid_labels(docs, labels)
        class_counts = dict(
            sorted(
                valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
            )
        )
        classes = tuple(class_counts)
        class_sizes = np.array(list(class_counts.values()))
        sampled_docs = select_id_and_text(docs).join(
            broadcast(_sample_stratified(valid_labels, class_counts, bound.max_rows)),
            "doc_id",
        )
    else:
        selected_labels = labels.filter(col("label").isin(*classes))
        class_sizes = None
        sampled_docs = sample_labelled_docs(
            docs, selected_labels, bound.max_rows
        ).withColumn("turn", lit(1))
    if len(classes) > MAX_CLASSES:
        raise ConfigurationError(
            f"There are more classes than the {MAX_CLASSES} that a model can hold."
        )
    sample = _collect_bounded_sample(sampled_docs, bound.max_bytes)
    # Rows are assigned to folds round-robin, so sorting by label spreads even a small class across all folds.
    model = _fit_on_sample(
        sample if class_sizes is None else sample.sort_by("label"),
        vectorizer,
        tuple(classes),
        class_sizes,
    )
    release_memory()
    return model


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    return valid_labels.withColumn("draw", xxhash64("doc_id"))


def _sample_stratified(
    labels: DataFrame, class_counts: dict, max_rows: int
) -> DataFrame:
    """Sample each class's rows with the lowest `draw`, ranked in `turn`. Larger classes split unused quota evenly."""
    quotas, remaining_rows = [], max_rows
    for label in sorted(class_counts, key=class_counts.get):
        quota = min(
            class_counts[label],
            max(remaining_rows // (len(class_counts) - len(quotas)), 1),
        )
        # Hashes are uniform, so this threshold keeps well over `quota` rows, and no task has to rank a whole large class.
        hash_threshold = (
            min(((2 * quota + 64) << 64) // class_counts[label], 2**64 - 1) - 2**63
        )
        quotas.append((label, quota, hash_threshold))
        remaining_rows -= quota
    schema = {
        "label": dict(labels.dtypes)["label"],
        "quota": "bigint",
        "last_draw": "bigint",
    }
    quotas_df = create_small_df(
        labels.sparkSession, (dict(zip(schema, row)) for row in quotas), schema
    )
    candidates_df = labels.join(broadcast(quotas_df), "label").filter(
        "draw <= last_draw"
    )
    ranked_df = candidates_df.withColumn(
        "turn", expr("row_number() OVER (PARTITION BY label ORDER BY draw)")
    )
    return ranked_df.filter("turn <= quota").select(*labels.columns, "turn")


def _fit_on_sample(
    sample: pa.Table,
    vectorizer: HashedNgrams,
    classes: tuple,
    class_sizes: np.ndarray | None,
) -> TextClassifier:
    texts = sample["text"].combine_chunks()
    vectors = []
    for row_slice in iter_slices(get_value_lengths(texts)):
        columns, values, offsets = vectorizer(texts[row_slice])
        vectors += [
            (columns[start:stop], values[start:stop])
            for start, stop in pairwise(offsets)
        ]
    targets = np.array(
        [classes.index(label) for label in sample["label"].to_pylist()], np.int64
    )

    shape = (len(classes), 1 << vectorizer.bits)
    fold_ids = np.arange(len(targets)) % _FOLDS
    weights = np.zeros(shape, np.float32)
    margins = np.zeros((len(targets), len(classes)))
    for fold in range(_FOLDS):
        fold_weights = _run_sgd(
            vectors, targets, np.flatnonzero(fold_ids != fold), shape
        )
        for row in np.flatnonzero(fold_ids == fold):
            margins[row] = fold_weights.take(vectors[row][0], axis=1) @ vectors[row][1]
        weights += fold_weights / _FOLDS
    return TextClassifier(
        vectorizer,
        classes,
        weights,
        PlattCalibration.fit(margins, targets, class_sizes),
    )


def _collect_bounded_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect one text per id by `turn` and `draw`, up to `max_bytes`. The global window sees only the bounded sample."""
    eligible_df = sample.filter(octet_length("text") <= max_bytes // 16)
    deduplicated_df = eligible_df.groupBy("turn", "draw", "label").agg(
        F.min("text").alias("text")
    )
    cumulative_df = deduplicated_df.withColumn(
        "so_far", expr("sum(octet_length(text)) OVER (ORDER BY turn, draw)")
    )
    return cumulative_df.filter(col("so_far") <= max_bytes).toArrow().sort_by("draw")


def _run_sgd(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    train_rows: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Run stochastic gradient descent on the log loss of `train_rows`, decaying the learning rate linearly to zero."""
    weights = np.zeros(shape, np.float32)
    for step, row in enumerate(
        np.random.default_rng(0).choice(train_rows, _UPDATES) if len(train_rows) else ()
    ):
        columns = vectors[row][0].astype(np.intp)
        values = vectors[row][1]
        active_weights = weights.take(columns, axis=1)
        errors = _softmax(active_weights @ values)
        errors[targets[row]] -= 1
        active_weights -= np.outer(
            errors * (_FIRST_STEP * (1 - step / _UPDATES)), values
        )
        for class_weights, updated_weights in zip(weights, active_weights):
            class_weights[columns] = updated_weights
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(-1, keepdims=True)
