import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stationcast.llm import queries
from stationcast.llm.tokens import shards
from stationcast.llm.tokens.grammar import (
    MIN_PAIR_FREQUENCY,
    Grammar,
    pack,
    unpack_arrays,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000, 2**31 - 1]), max_size=6),
        st.integers(1, 200),
    ),
    max_size=8,
)


@settings(deadline=None)
@given(PHRASES, st.data())
def test_compression_round_trips_any_token_range(phrases, data):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.int32
    )
    grammar = Grammar(*unpack_arrays(pack(Grammar.compress(ids).arrays())))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_compress_to_nested_rules_and_random_tokens_do_not():
    random_ids = np.random.default_rng(0).integers(0, 50_000, 1000, np.int32)
    grammar = Grammar.compress(
        np.concatenate([np.tile(random_ids, 100), random_ids[::-1]])
    )
    assert len(pack(grammar.arrays())) < 10_000
    assert grammar.lengths.max() >= 1000
    assert grammar.extract(99_998, 100_600).tolist() == [
        *random_ids[-2:],
        *random_ids[::-1][:600],
    ]
    assert len(Grammar.compress(random_ids).left) == 0


def test_small_repeat_in_large_shard_compresses_to_single_symbol():
    random_ids = np.random.default_rng(0).permutation(100_000).astype(np.int32)
    ids = np.concatenate(
        [
            part
            for unique_chunk in np.split(random_ids[500:], 4)
            for part in (random_ids[:500], unique_chunk)
        ]
    )
    grammar = Grammar.compress(ids)
    assert (grammar.lengths.max(), len(grammar.sequence)) == (500, 99_500 + 4)
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()


@settings(deadline=None)
@given(PHRASES, st.lists(st.integers(0, 2), max_size=200))
def test_remaining_pairs_are_below_min_pair_frequency(phrases, tail):
    ids = np.array(
        [*(token for phrase, repeats in phrases for token in phrase * repeats), *tail],
        np.int32,
    )
    compressed = "".join(map(chr, Grammar.compress(ids).sequence))
    assert all(
        compressed.count(first + second) < MIN_PAIR_FREQUENCY
        for first, second in pairwise(compressed)
    )


def expected_rows(rows, tokenizer):
    start, expected = 0, []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            queries.EOS_TOKEN_ID,
        ]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    return expected


def test_edge_case_documents_round_trip_in_order_with_random_access(
    spark, tmp_path, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>\nb",
        prose(0, 30_000),
        *map(prose, range(40)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (2**63 - 1, "last"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    shard_dir = str(tmp_path)
    index_df = shards.write_token_shards(
        docs,
        shard_dir,
        queries.resolve_tokenizer_path(),
        queries.EOS_TOKEN_ID,
        shard_tokens=700,
    )

    expected = expected_rows(rows, tokenizer)
    assert collect_sorted_rows(shards.read_token_shards(spark, shard_dir)) == expected
    assert index_df.count() > len(list(tmp_path.glob("*.tokens"))) == 3
    all_tokens = [token for row in expected for token in row[-1]]
    for start, stop in (
        (3, 3),
        (5000, 5001),
        (len(all_tokens) - 3000, len(all_tokens) + 9),
    ):
        chunks = collect_sorted_rows(
            shards.read_token_range(spark, shard_dir, start, stop)
        )
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:stop]


def test_empty_input_writes_readable_empty_output(spark, tmp_path):
    shards.write_token_shards(
        documents(spark, []), str(tmp_path), queries.resolve_tokenizer_path(), 2
    )
    assert shards.read_token_shards(spark, str(tmp_path)).collect() == []


def test_corrupt_shard_raises_on_read(spark, tmp_path):
    shards.write_token_shards(
        documents(spark, [prose(1)]), str(tmp_path), queries.resolve_tokenizer_path(), 2
    )
    [path] = tmp_path.glob("*.tokens")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="is damaged"):
        shards.read_token_shards(spark, str(tmp_path)).collect()


def test_sample_documents_round_trip(spark, tiny_dir, tokenizer):
    expected = expected_rows(
        collect_sorted_rows(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        ),
        tokenizer,
    )
    assert collect_sorted_rows(queries.compressed_token_shards(spark, tiny_dir)) == [
        row[:-1] for row in expected
    ]
