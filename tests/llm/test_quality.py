import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import quality, queries
from stationcast.llm.common.classifier import SampleLimits
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

LABELS = {"doc_id": "bigint", "quality": "int"}
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a " * 4, "a", "é#", "\n", " ", "\r", "\x1c\xa0"]),
            max_size=25,
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_text_statistics_match_reference_implementation(texts):
    assert list(
        zip(*quality.compute_text_statistics(pa.array(texts)).values())
    ) == list(map(counted, texts))


def test_model_rejects_held_out_low_quality_documents_and_is_calibrated(
    spark, data_dir
):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out_pdf = (
        quality.assess_quality(docs, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    passed_rules_pdf = held_out_pdf[~held_out_pdf.base_failed]
    assert (passed_rules_pdf.quality == 0).sum() >= 5
    assert (passed_rules_pdf.kept == passed_rules_pdf.quality).mean() >= 0.98
    assert (
        (passed_rules_pdf.probability - passed_rules_pdf.quality) ** 2
    ).mean() < 0.02


def test_classifies_edge_case_rows_and_preserves_columns(spark):
    low_quality_texts = [prose(seed).replace(" ", "$$$ ") for seed in range(100, 130)]
    label_rows = [
        *((doc_id, int(doc_id >= 30)) for doc_id in range(60)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    train_docs = documents(spark, [*low_quality_texts, *map(prose, range(30))])
    labels = create_df(spark, LABELS, label_rows)
    model = quality.fit_quality_model(train_docs, labels, SampleLimits(max_rows=50))
    assert np.array_equal(
        model.weights,
        quality.fit_quality_model(
            train_docs.coalesce(1), labels, SampleLimits(max_rows=50)
        ).weights,
    )

    accepted_rows = [
        (10, prose(50, 200_000)),
        (11, prose(51, 20)),
        (11, prose(51, 20)),
        (None, prose(52)),
    ]
    rejected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (12, prose(53, 19)),
        (13, f"{prose(54)} " * 2),
        (14, prose(55).replace(" ", "$$$ ")),
    ]
    docs = with_conflicting_columns(documents(spark, accepted_rows + rejected_rows))
    assert_same_rows(
        quality.filter_by_quality(docs, model),
        with_conflicting_columns(documents(spark, accepted_rows)),
    )
    model_rejected_df = quality.assess_quality(docs, model).where(
        "NOT kept AND NOT base_failed"
    )
    assert collect_sorted_rows(model_rejected_df, "doc_id", "tier") == [(14, "low")]
    assert quality.assess_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marked", [[], [(0, 1)]], ids=["no labels", "one good label"])
def test_only_heuristic_rules_reject_without_negative_examples(spark, marked):
    docs = documents(spark, [prose(1), prose(2), "short"])
    model = quality.fit_quality_model(docs, create_df(spark, LABELS, marked))
    assert collect_sorted_rows(quality.filter_by_quality(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]


def test_quality_results_follow_rules_on_sample_data(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    results = collect_sorted_rows(queries.quality_verdicts(spark, tiny_dir))
    assert [row[:6] for row in results] == [
        (doc_id, *counted(text or "")) for doc_id, text in texts.items()
    ]
    for (
        _,
        word_count,
        _,
        _,
        _,
        repeated_word_count,
        failed_rules,
        is_accepted,
        probability,
        _,
    ) in results:
        assert failed_rules == (
            word_count < 20 or 100 * repeated_word_count > 30 * word_count
        )
        assert is_accepted == (not failed_rules and probability >= 0.5)
