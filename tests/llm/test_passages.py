import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from stationcast.llm import queries
from stationcast.llm.common.arrays import flatten_bytes, concat_ranges
from stationcast.llm.dedup.anchors import find_anchored_runs
from stationcast.llm.dedup.passages import (
    _emit_anchor_runs,
    _make_runs,
    _resolve_repeats,
    _find_shared_runs,
    remove_repeated_bytes,
    remove_repeated_passages,
)
from stationcast.llm.dedup.suffix_sort import SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    find_removed_byte_offsets,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

REPETITIVE_TEXTS = st.lists(
    st.tuples(st.text("ab\x00é", max_size=5), st.integers(1, 25)), max_size=8
).map(lambda parts: "".join(part * repeats for part, repeats in parts))


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_TEXTS, st.integers(1, 40), st.sampled_from([0, 8, 16, 64]))
def test_suffixes_are_sorted_at_any_shallow_depth(text, length, shallow_depth):
    data = text.encode() + b"z" * length
    starts = np.arange(len(data) - length + 1)
    order, is_new_key = SuffixSorter(
        np.frombuffer(data, np.uint8), length, shallow_depth
    ).sort(starts, starts % 2)
    keys = [(start % 2, data[start : start + length]) for start in starts[order]]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert is_new_key.tolist() == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1, max_size=3), st.integers(1, 50))
def test_runs_cover_each_window_once_and_duplicates_share_flagged_anchor(texts, length):
    data, offsets = flatten_bytes(pa.array(texts))
    anchors, starts, counts, repeat_flags = find_anchored_runs(data, offsets, length)
    window_starts = concat_ranges(starts, counts)
    anchor_by_window = {}
    assert (
        window_starts.tolist()
        == concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        ).tolist()
    )
    for start, anchor, is_flagged in zip(
        window_starts, np.repeat(anchors, counts), np.repeat(repeat_flags, counts)
    ):
        window = data[start : start + length].tobytes()
        assert window not in anchor_by_window or (
            is_flagged and anchor_by_window[window] == anchor
        )
        anchor_by_window[window] = anchor


def deduplicate_brute_force(texts, length):
    """Return (doc_id, byte count, removed byte count, removed span count, retained bytes) for each document."""
    expected = []
    for doc_id, removed_offsets in find_removed_byte_offsets(texts, length).items():
        data = (texts[doc_id] or "").encode()
        retained_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(removed_offsets),
                sum(offset - 1 not in removed_offsets for offset in removed_offsets),
                retained_bytes,
            )
        )
    return expected


@pytest.mark.parametrize(
    ("length", "bucket_windows"),
    [(100, 1 << 20), (100, 500), (9, 1 << 20)],
    ids=["plain", "split", "short"],
)
def test_removal_matches_brute_force(spark, length, bucket_windows):
    passage = prose(1, 50)
    ascii_text = prose(2).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed % 30)} {passage} {prose(-seed, 20)}"
            for seed in range(10, 90)
        ),
        *(edited(prose(3, 200), 4, seed) for seed in range(5)),
        *(f"{delimiter}{ascii_text[:100]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[120:219]}{delimiter}" for delimiter in "34"),
        ascii_text[230:280],
        ascii_text[280:330],
        ascii_text[230:330],
        "a" * 101,
        "xyz" * 200_000,
        f"{prose(4, 30_000)} {prose(4, 40)}",
    ]
    texts_by_id = dict(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts)
    )
    result_df = remove_repeated_bytes(
        documents(spark, texts_by_id.items()), length, bucket_windows
    )
    assert collect_sorted_rows(
        result_df.withColumn("spans", size("spans"))
    ) == deduplicate_brute_force(texts_by_id, length)


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    def create_docs_df(rows):
        return with_conflicting_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    passage = prose(1, 40)
    # The characters around the repeated passage share their last or first UTF-8 byte with those around its first occurrence.
    unchanged_rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, None),
        (3, ""),
        (None, passage),
    ]
    result_df = remove_repeated_passages(
        create_docs_df(
            [*unchanged_rows, (4, f"start ©{passage}è end"), (5, f"{passage}\n")]
        )
    )
    assert_same_rows(result_df, create_docs_df([*unchanged_rows, (4, "start  end")]))


def test_removes_same_byte_ranges_from_rows_with_duplicate_id(spark):
    rows = [(1, prose(1)), (2, f"abc{prose(1)}"), (2, "shorter")]
    assert collect_sorted_rows(
        remove_repeated_bytes(documents(spark, rows)).filter("doc_id = 2"), "kept"
    ) == [(b"abc",), (b"sho",)]


def test_removal_matches_brute_force_on_sample_data(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (*stats, hashlib.sha256(retained_bytes).hexdigest())
        for *stats, retained_bytes in deduplicate_brute_force(texts, 100)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, tiny_dir)) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(REPETITIVE_TEXTS | st.text("abc", max_size=120), min_size=1, max_size=3),
    st.integers(1, 40),
    st.randoms(),
)
def test_resolve_repeats_finds_same_windows_as_brute_force(originals, length, rng):
    mutated = [
        text[: (position := rng.randint(0, len(text)))] + "x" + text[position + 1 :]
        for text in originals
    ]
    data, offsets = flatten_bytes(pa.array([*originals, *mutated, *originals]))
    anchors, position, counts, _ = find_anchored_runs(data, offsets, length)
    doc_indices = np.searchsorted(offsets, position, "right") - 1
    window_starts = concat_ranges(position, counts).tolist()
    first_occurrence = {}
    duplicate_starts = {
        start
        for start in window_starts
        if first_occurrence.setdefault(data[start : start + length].tobytes(), start)
        < start
    }
    for is_final in (False, True):
        runs, starts = _resolve_repeats(
            _make_runs(
                anchors, doc_indices, position - offsets[doc_indices], counts, False
            ),
            position,
            data,
            length,
            is_final,
        )
        resolved_starts = set(
            concat_ranges(
                starts[runs["settled"]], runs["count"][runs["settled"]]
            ).tolist()
        )
        assert sorted(concat_ranges(starts, runs["count"])) == window_starts
        assert (
            resolved_starts == duplicate_starts
            if is_final
            else resolved_starts <= duplicate_starts
        )


def test_shared_anchor_windows_are_counted_once_across_batches():
    texts = [f"{prose(seed, 30)} {prose(1, 60)}".encode() for seed in range(10, 40)]
    docs = pa.record_batch({"doc_id": [-(2**63), *range(28), 2**63 - 1], "text": texts})
    anchor_runs = pa.concat_batches(
        [
            batch
            for offset in (0, 10, 20)
            for batch in _emit_anchor_runs(docs[offset : offset + 10], 100, 4)
        ]
    )
    buckets = (
        anchor_runs.filter(anchor_runs["bucket"].to_numpy() == bucket)
        for bucket in range(4)
    )
    shared_runs = pa.concat_batches(
        [batch for bucket in buckets for batch in _find_shared_runs(bucket)]
    ).to_pylist()
    expected = Counter()
    for run in shared_runs:
        expected[run["anchor"]] += run["count"]
    assert sorted(
        (run["anchor"], run["windows"]) for run in shared_runs if run["windows"]
    ) == sorted(expected.items())
    assert {run["doc_id"] for run in shared_runs} == set(docs["doc_id"].to_pylist())
