"""Resampling a corpus to target domain weights when domain membership is probabilistic.

A classifier gives each document its posteriors p over the domains. Sampled r times on average, a document of n tokens
adds r * n * p to the domains' expected token totals. The per-document sampling rates r, bounded between 0 and a
maximum, are fitted by projected gradient descent on the squared distance between these totals and their targets.

With documents weighted by token count, a gradient step changes each rate by dot(p, g) for a single vector g shared by
all documents. The list of these vectors therefore defines every rate: each step is one aggregation over the
documents, and no per-document state is stored or shuffled.

Null text is treated as empty and has no tokens. A row's number of copies depends only on its id, its text and the
seed, so duplicate rows get the same result and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from stationcast.errors import ConfigurationError
from stationcast.llm.common.arrays import flatten_bytes, to_list_array
from stationcast.llm.common.classifier import (
    HashedNgrams,
    SampleLimits,
    TextClassifier,
    fit_classifier,
)
from stationcast.llm.common.tasks import apply_to_slices, sanitize_text
from stationcast.llm.common.words import find_word_spans
from stationcast.session import materialize

# Fallback domain for a corpus with no labelled documents.
UNLABELLED = "unlabelled"

_DOMAIN_FEATURES = HashedNgrams(word_sizes=(1,), character_sizes=(), bits=16)

# Eigenvalue floor: how separable domains must be, from 0 to 1, for a step to fully correct an error between them.
_MIN_CONTRAST = 0.05


@dataclass(frozen=True)
class MixSettings:
    """Settings for the target mixture and for fitting the sampling rates.

    `weights` are the domains' relative token shares; an omitted domain has a target of zero. If unset, the natural
    shares are raised to the power `flattening`. `total_tokens` defaults to the corpus total, or less if a domain
    would otherwise need a rate above `max_rate`. Fitting stops once every total is within `tolerance` of its target,
    as a fraction of all tokens, or changes by no more than that in a step.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.7
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [1.0] if self.weights is None else list(self.weights.values())
        if not (self.max_rate > 0 and 0 < sum(weights) < np.inf and min(weights) >= 0):
            raise ConfigurationError(
                "The greatest rate and some weight must be positive, and no weight negative."
            )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the `natural`, `target` and `expected` token counts per domain.

    `expected` differs from `target` if the targets are infeasible, e.g. when the classifier cannot separate two domains.
    """

    domains: tuple[str, ...]
    natural: np.ndarray
    target: np.ndarray
    expected: np.ndarray
    first_rate: float
    steps: tuple[np.ndarray, ...]
    settings: MixSettings

    def rate(self, posteriors: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps, clipping to [0, `max_rate`] after each."""

        def apply_step(rate: Column, step: Column) -> Column:
            delta = aggregate(
                zip_with(posteriors, step, lambda p, g: p * g),
                lit(0.0),
                lambda acc, x: acc + x,
            )
            return least(
                greatest(rate + delta, lit(0.0)), lit(float(self.settings.max_rate))
            )

        steps = array(*(lit(step) for step in self.steps)).cast("array<array<double>>")
        return aggregate(steps, lit(self.first_rate), apply_step)

    def copies(self, rate: Column, sampling_hash: Column) -> Column:
        """Round `rate` stochastically, preserving its expected value. `sampling_hash` identifies the document."""
        uniform = shiftrightunsigned(
            xxhash64(sampling_hash, lit(self.settings.seed)), 11
        ) / float(1 << 53)
        return floor(rate + uniform).cast("int")


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domain_col: str,
    sample_limits: SampleLimits = SampleLimits(),
) -> TextClassifier:
    """Train a classifier to predict `domain_col` of `labels` from the words of a bounded sample of `docs`.

    `labels` may be `docs` itself. Every domain that labels a document becomes a class, and the sample is stratified
    by class.
    """
    labels_df = labels.select("doc_id", col(domain_col).cast("string").alias("label"))
    model = fit_classifier(docs, labels_df, _DOMAIN_FEATURES, bound=sample_limits)
    return (
        model
        if model.classes
        else fit_classifier(
            docs.limit(0), labels_df.limit(0), _DOMAIN_FEATURES, (UNLABELLED,)
        )
    )


def compute_mixing_rates(
    docs: DataFrame,
    model: TextClassifier,
    settings: MixSettings = MixSettings(),
    token_count_col: str | None = None,
) -> tuple[DataFrame, Mixture]:
    """Return the per-row sampling rates and the fitted mixture.

    Each row has `doc_id`, `n_tokens`, `posteriors`, the most likely `domain`, `rate` and the sampled `copies`.
    Token counts come from `token_count_col` if given, and are word counts otherwise.
    """
    classified_df = _classify_documents(docs, model, token_count_col)
    mixture = fit_mixture(classified_df, model.classes, settings)
    predicted_domain = element_at(
        lit(list(model.classes)),
        array_position("posteriors", array_max("posteriors")).cast("int"),
    )
    rates_df = classified_df.withColumns(
        {"domain": predicted_domain, "rate": mixture.rate(col("posteriors"))}
    )
    return (
        rates_df.withColumn("copies", mixture.copies(col("rate"), col("draw"))).drop(
            "draw"
        ),
        mixture,
    )


def mix_documents(
    docs: DataFrame,
    model: TextClassifier,
    settings: MixSettings = MixSettings(),
    token_count_col: str | None = None,
) -> DataFrame:
    """Resample `docs`, emitting each row with all its columns as many times as `compute_mixing_rates` samples it.

    Texts are classified a second time, which is cheaper than shuffling them to join with their rates.
    """
    mixture = fit_mixture(
        _classify_documents(docs, model, token_count_col), model.classes, settings
    )
    classified_df = docs.select(
        struct("*").alias("doc"),
        _sampling_hash().alias("draw"),
        _predict_posteriors(model)["posteriors"].alias("posteriors"),
    )
    return classified_df.select(
        inline(
            array_repeat(
                "doc", mixture.copies(mixture.rate(col("posteriors")), col("draw"))
            )
        )
    )


def fit_mixture(
    classified_df: DataFrame, domains: tuple[str, ...], settings: MixSettings
) -> Mixture:
    """Fit sampling rates to `classified_df` (`n_tokens`, `posteriors`), starting from a uniform rate.

    Errors are weighted by the inverse of the domains' Gram matrix. The gradient's Lipschitz constant is then 1,
    and a full step reaches the targets unless the projection clips it.
    """
    exploded_df = classified_df.select(
        "n_tokens", "posteriors", posexplode("posteriors").alias("row", "share")
    )
    gram = np.zeros((len(domains), len(domains)))
    for row, totals in (
        exploded_df.groupBy("row")
        .agg(_sum_tokens_by_domain(col("share"), len(domains)))
        .collect()
    ):
        gram[row] = totals
    natural = gram.sum(axis=1)
    target = _compute_target_tokens(natural, domains, settings)
    initial_rate = float(
        min(target.sum() / natural.sum() if natural.any() else 1, settings.max_rate)
    )
    mixture = Mixture(
        domains, natural, target, initial_rate * natural, initial_rate, (), settings
    )

    preconditioner = _damped_inverse(gram)
    abs_tolerance = settings.tolerance * target.sum()
    while (
        len(mixture.steps) < settings.max_steps
        and natural.any()
        and np.abs(target - mixture.expected).max() > abs_tolerance
    ):
        prev_expected = mixture.expected
        mixture = replace(
            mixture, steps=(*mixture.steps, preconditioner @ (target - prev_expected))
        )
        rates_df = classified_df.withColumn("rate", mixture.rate(col("posteriors")))
        mixture = replace(
            mixture,
            expected=np.array(
                rates_df.agg(_sum_tokens_by_domain(col("rate"), len(domains))).first()[
                    0
                ]
            ),
        )
        if np.abs(mixture.expected - prev_expected).max() <= abs_tolerance:
            break
    return mixture


def _damped_inverse(gram: np.ndarray) -> np.ndarray:
    """Invert `gram`, damping the directions in which documents barely differ to avoid amplifying noise."""
    scale = 1 / np.sqrt(np.maximum(gram.sum(axis=1), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    return (
        eigenvectors
        / np.maximum(eigenvalues, _MIN_CONTRAST)
        @ eigenvectors.T
        * np.outer(scale, scale)
    )


def _compute_target_tokens(
    natural: np.ndarray, domains: tuple[str, ...], settings: MixSettings
) -> np.ndarray:
    if not natural.any():
        return natural
    if settings.weights is None:
        weights = natural**settings.flattening
    elif unknown := sorted(set(settings.weights) - set(domains)):
        raise ConfigurationError(
            f"No labelled document belongs to {', '.join(unknown)}."
        )
    else:
        weights = np.array([settings.weights.get(domain, 0.0) for domain in domains])
    shares = weights / weights.sum()
    feasible_total = min(
        natural.sum(),
        settings.max_rate * (natural[shares > 0] / shares[shares > 0]).min(),
    )
    return shares * (
        feasible_total if settings.total_tokens is None else settings.total_tokens
    )


def _sum_tokens_by_domain(factor: Column, num_domains: int) -> Column:
    """Sum each domain's expected tokens, weighted by `factor`, into an array."""
    return array(
        *(
            F.sum(factor * col("n_tokens") * col("posteriors")[domain_idx])
            for domain_idx in range(num_domains)
        )
    )


def _classify_documents(
    docs: DataFrame, model: TextClassifier, token_count_col: str | None
) -> DataFrame:
    prediction = _predict_posteriors(model)
    token_count = (
        greatest(col(token_count_col).cast("long"), lit(0))
        if token_count_col
        else prediction["n_words"]
    )
    return materialize(
        docs.select(
            "doc_id",
            token_count.alias("n_tokens"),
            prediction["posteriors"].alias("posteriors"),
            _sampling_hash().alias("draw"),
        )
    )


def _predict_posteriors(model: TextClassifier) -> Column:
    def classify(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        word_counts = np.diff(
            np.searchsorted(find_word_spans(data, offsets)[0], offsets)
        )
        posteriors = to_list_array(
            model.probabilities(texts).ravel(),
            np.arange(len(texts) + 1) * len(model.classes),
        )
        return pa.record_batch(
            {"n_words": word_counts, "posteriors": posteriors}
        ).to_struct_array()

    return apply_to_slices(
        sanitize_text(), classify, "n_words long, posteriors array<double>"
    )


def _sampling_hash() -> Column:
    return xxhash64("doc_id", "text")
