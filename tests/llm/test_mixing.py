import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stationcast.errors import ConfigurationError
from stationcast.llm import mixing, queries
from stationcast.llm.common.classifier import MAX_CLASSES, SampleLimits
from stationcast.llm.mixing import MixSettings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

MEMBERS = {"n_tokens": "bigint", "posteriors": "array<double>"}


def fitted(spark, rows, **settings):
    """Fit a mixture to (n_tokens, posteriors) rows and return it with arrays of token counts, posteriors and rates."""
    members_df = create_df(spark, MEMBERS, rows)
    mixture = mixing.fit_mixture(
        members_df, tuple("abc"[: len(rows[0][1])]), MixSettings(**settings)
    )
    return mixture, *map(
        np.array,
        zip(
            *collect_sorted_rows(
                members_df.withColumn("rate", mixture.rate(col("posteriors")))
            )
        ),
    )


def test_soft_memberships_meet_targets_when_rates_are_clipped(spark):
    rng = np.random.default_rng(2)
    rows = list(
        zip(
            rng.integers(1, 500, 600).tolist(),
            rng.dirichlet([0.9, 0.3, 0.2], 600).tolist(),
        )
    )
    mixture, tokens, posteriors, rates = fitted(
        spark, rows, weights={"a": 3, "b": 3, "c": 4}, total_tokens=70_000, max_rate=2
    )

    assert (rates.min(), rates.max()) == (0, 2)
    assert (rates * tokens) @ posteriors == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx([21_000, 21_000, 28_000], rel=0.01)


def test_default_token_budget_is_largest_allowed_by_max_rate(spark):
    mixture, _, _, rates = fitted(
        spark,
        [(100, [0.0, 1.0]), (900, [1.0, 0.0])],
        weights={"a": 1, "b": 1},
        max_rate=1,
    )
    assert rates == pytest.approx([1, 1 / 9])
    assert mixture.target == pytest.approx([100, 100])


def test_infeasible_targets_are_reported_and_rates_stay_bounded(spark):
    mixture, _, _, rates = fitted(
        spark, [(10, [0.8, 0.2])] * 5, weights={"a": 1, "b": 1}
    )
    assert rates == pytest.approx([rates[0]] * 5) and 0.5 < rates[0] <= 1
    assert mixture.expected[0] == pytest.approx(4 * mixture.expected[1])


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {"z": 1}},
        {"weights": {"a": -1, "b": 2}},
        {"weights": {}},
        {"max_rate": 0},
    ],
)
def test_invalid_settings_raise_configuration_error(spark, settings):
    with pytest.raises(ConfigurationError):
        fitted(spark, [(10, [0.8, 0.2])], **settings)


def test_documents_are_sampled_at_their_mixing_rates(spark):
    minority_syllables = "sk tr pl zz mn".split()
    texts = [
        *(prose(seed) for seed in range(270)),
        *(prose(seed, syllables=minority_syllables) for seed in range(30)),
    ]
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (299, texts[-1]),
        (None, texts[-1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = docs.where("doc_id % 2 = 0").selectExpr(
        "doc_id",
        "CASE WHEN doc_id < 270 THEN 'big' WHEN doc_id < 300 THEN 'small' END AS kind",
    )
    model = mixing.fit_domain_model(docs, labels, "kind")
    settings = MixSettings(weights={"big": 0.7, "small": 0.3})

    rates_pdf = (
        mixing.compute_mixing_rates(docs, model, settings)[0].toArrow().to_pandas()
    )
    assert (
        rates_pdf[rates_pdf.doc_id < 300].eval("(domain == 'big') == (doc_id < 270)")
    ).all()
    sampled_tokens = (
        (rates_pdf.copies * rates_pdf.n_tokens).groupby(rates_pdf.domain).sum()
    )
    assert sampled_tokens["small"] / sampled_tokens.sum() == pytest.approx(
        0.3, abs=0.04
    )

    mixed_df = mixing.mix_documents(docs, model, settings)
    assert mixed_df.columns == docs.columns
    assert sorted(mixed_df.toArrow().to_pandas().doc_id.fillna(-1)) == sorted(
        rates_pdf.doc_id.fillna(-1).repeat(rates_pdf.copies)
    )


def test_domain_too_rare_for_uniform_sampling_gets_token_count_and_rate(spark):
    rare_texts = [prose(seed, syllables="sk tr pl zz mn".split()) for seed in range(6)]
    docs = documents(spark, [*map(prose, range(3000)), *rare_texts])
    labels = docs.selectExpr("doc_id", "if(doc_id < 3000, 'common', 'rare') AS kind")
    model = mixing.fit_domain_model(docs, labels, "kind", SampleLimits(max_rows=60))
    assert model.classes == ("common", "rare")

    rates_df, mixture = mixing.compute_mixing_rates(
        docs, model, MixSettings(weights={"common": 0.994, "rare": 0.006})
    )
    assert collect_sorted_rows(
        rates_df.where("domain = 'rare' AND rate > 2"), "doc_id"
    ) == [(n,) for n in range(3000, 3006)]
    assert mixture.natural == pytest.approx([3000 * 60, 6 * 60], rel=0.25)


def test_too_many_domains_raise_instead_of_being_dropped(spark):
    docs = documents(spark, ["x"] * (MAX_CLASSES + 1))
    with pytest.raises(ConfigurationError, match="more classes"):
        mixing.fit_domain_model(docs, docs, "doc_id", SampleLimits(max_rows=60))


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [prose(1), prose(2, 100_000)]],
    ids=["no rows", "no tokens", "no labels"],
)
def test_keeps_each_row_once_without_training_data(spark, texts):
    docs = documents(spark, texts).withColumn("kind", lit(None))
    model = mixing.fit_domain_model(docs, docs, "kind")
    assert collect_sorted_rows(mixing.mix_documents(docs.drop("kind"), model)) == list(
        enumerate(texts)
    )


def test_mixing_smooths_language_distribution_on_sample_data(spark, tiny_dir):
    rates_pdf = queries.mixing_rates(spark, tiny_dir).toArrow().to_pandas()
    natural_tokens = rates_pdf.n_tokens.to_numpy() @ np.stack(rates_pdf.posteriors)
    expected_tokens = (rates_pdf.n_tokens * rates_pdf.rate).to_numpy() @ np.stack(
        rates_pdf.posteriors
    )
    assert expected_tokens == pytest.approx(
        natural_tokens.sum() * natural_tokens**0.7 / (natural_tokens**0.7).sum(),
        rel=1e-3,
    )
