import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationcast.errors import ConfigurationError
from stationcast.llm import queries
from stationcast.llm.tokens import encoding
from stationcast.llm.tokens.bpe import SpeculativeEncoder
from stationcast.llm.tokens.plain_words import supports_fast_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, get_physical_plan, collect_sorted_rows

# Synthetic texts covering normalization, pre-tokenization, added tokens, merge ties and words of any length.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 12,345.6 ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x ß\x1c\x85\N{EM SPACE}y 'LL",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> </w> a</w>",
    " ".join("a" * size + "!" * size for size in range(1, 40)),
    "ab" * 20_000,
    "".join(random.Random(1).choices("etaoinshr", k=5000)),
    prose(1, 60_000),
]


@pytest.fixture(scope="module")
def encoder():
    return SpeculativeEncoder(
        encoding.read_tokenizer_definition(queries.resolve_tokenizer_path())
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aeinst' 1", max_size=30), max_size=6))
def test_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected
    assert (
        encoding.CachedWordEncoder(encoder)(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


@pytest.fixture(scope="module")
def encoders_with_shortcut():
    definition = encoding.read_tokenizer_definition(queries.resolve_tokenizer_path())
    return encoding.speculative_encoder(definition), encoding.library_encoder(
        definition
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("aeSTßÀÞÿ×÷ªµİ\N{COMBINING ACUTE ACCENT}.,;:!?'1  \n", max_size=30),
        max_size=6,
    )
)
def test_fast_path_preserves_token_ids(encoders_with_shortcut, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encode in encoders_with_shortcut:
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_fast_path_requires_compatible_tokenizer():
    default, cased, extended = (
        Tokenizer.from_file(queries.resolve_tokenizer_path()) for _ in range(3)
    )
    cased.normalizer = None
    extended.add_tokens(["bikeshare"])
    assert [
        supports_fast_path(tokenizer) for tokenizer in (default, cased, extended)
    ] == [True, False, False]


def test_pair_compatibility_check_accepts_proposal_iff_correct(encoder):
    words = sorted(
        {*prose(3, 3000, "th e an d ing re a aa s".split()).split(), "the", "station"}
    )
    symbols = encoder.symbols_of(words)
    (proposed, proposed_word_ids), (merged, merged_word_ids) = encoder.merges.propose(
        *symbols
    ), encoder.merges.merge(*symbols)
    outcomes = set()
    for word_id in range(len(words)):
        tokens = proposed[proposed_word_ids == word_id]
        outcomes.add(
            (
                encoder.merges.compatible(tokens[:-1], tokens[1:]).all(),
                np.array_equal(tokens, merged[merged_word_ids == word_id]),
            )
        )
    assert outcomes == {(True, True), (False, False)}


def test_cache_eviction_preserves_token_ids(encoder):
    cached_encoder = encoding.CachedWordEncoder(encoder, capacity=40)
    for seed in range(4):
        texts = pa.array([prose(seed), prose(0)])
        assert cached_encoder(texts) == encoder(texts)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_column_encode_and_decode_match_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoded_df = documents(spark, TEXTS).select(
        "doc_id", encoding.encode("text", path).alias("ids")
    )
    reference = Tokenizer.from_file(path)
    for (_, ids, decoded), text in zip(
        collect_sorted_rows(encoded_df.select("*", encoding.decode("ids", path))),
        TEXTS,
        strict=True,
    ):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_df(
        spark, {"ids": "array<int>"}, [(None,), ([],), ([0, None, -1, 10**6, 1],)]
    )
    assert collect_sorted_rows(
        ids_df.select(encoding.decode("ids", queries.resolve_tokenizer_path()))
    ) == [("",), ("",), ('! "',)]
    assert (
        documents(spark, [])
        .select(encoding.encode("text", queries.resolve_tokenizer_path()))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer_model(tmp_path):
    (tmp_path / "tokenizer.json").write_text(
        json.dumps({"model": {"type": "WordPiece", "vocab": {}}})
    )
    with pytest.raises(ConfigurationError, match="byte-level BPE"):
        encoding.encode("text", str(tmp_path / "tokenizer.json"))


def test_sample_round_trip_digests_match_reference_tokenizer(
    spark, tiny_dir, tokenizer
):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = queries.bpe_round_trip(spark, tiny_dir)
    docs_df = queries.read_table(spark, tiny_dir, "documents")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 2
    assert collect_sorted_rows(result_df) == [
        build_expected_row(*row)
        for row in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
