"""Exact substring deduplication with a partitioned suffix array (based on Lee et al., 2022).

A window is `length` consecutive bytes of one document. A byte is removed if it lies in a window that also occurs
earlier: in a smaller `doc_id`, or earlier in the same document. All windows are evaluated against the original input.

Shuffling every suffix would move a hundred times the corpus size, so the suffix array is built in three steps:

1. Each run of windows that share an anchor is shuffled by that anchor, without its text. A run whose anchor is
   unique cannot contain a repeat and is filtered out.
2. The task that holds a document sorts the suffixes of the other runs and resolves the repeats within its batch.
3. The text of the remaining runs is partitioned into buckets by anchor, where the suffixes are sorted again.

Hashes are used only for partitioning. Window equality is always decided by sorting bytes: those of the windows
themselves, or those of the first and last windows of their runs, which cover them.

Null text is treated as empty. Rows with a null id are left unchanged and ignored when matching. Rows that share an
id are one document: they are not repeats of each other at the same position, and all lose the same byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from stationcast.errors import ConfigurationError
from stationcast.llm.common.arrays import (
    flatten_bytes,
    flatten_lists,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from stationcast.llm.common.joins import join_decisions
from stationcast.llm.common.tasks import (
    get_value_lengths,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    iter_slices,
)
from stationcast.llm.dedup.anchors import (
    MAX_RUN_LENGTH,
    find_anchored_runs,
    hash_windows,
)
from stationcast.llm.dedup.suffix_sort import SuffixSorter
from stationcast.operators.scaling import apply_bloom_filter
from stationcast.session import materialize

WINDOW_BYTES = 100

# Target number of windows per bucket in step 3. A hot anchor with more is split by hashing its full windows.
WINDOWS_PER_BUCKET = 1 << 20
# Maximum number of hot anchors sent to all tasks, most frequent first. The rest stay unsplit; results are unaffected.
MAX_SPLIT_ANCHORS = 1 << 20

# Text bytes covered by one step 1 bucket, text bytes per hashing batch, and suffixes per sorting batch.
_ANNOUNCED_BYTES = 16 << 20
_HASHED_BYTES = 1 << 16
_SORTED_WINDOWS = 1 << 17

# A run is `count` windows from byte `start` of a document. A `settled` run needs no comparison in its bucket, since
# its anchor (step 1) or each of its windows (step 3) is known to repeat. `weight` counts the windows with its anchor.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("weight", "<i4"),
        ("settled", "?"),
    ]
)
_PACKED_SCHEMA = "bucket long, runs binary, text binary"


def find_repeated_spans(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return `doc_id` and the `starts` and `ends` of the merged byte ranges to remove, for each affected document."""
    if length < 1:
        raise ConfigurationError("A window needs at least one byte.")
    texts_df = docs.select(
        col("doc_id").cast("long"), col("text").cast("binary")
    ).dropna()
    min_buckets = 2 * get_shuffle_partitions(docs.sparkSession)

    buckets = max(
        min_buckets, _collect_sum(texts_df, F.length("text")) // _ANNOUNCED_BYTES
    )
    anchor_runs_df = map_batches(
        texts_df,
        partial(_emit_anchor_runs, length=length, buckets=buckets),
        _PACKED_SCHEMA,
    )
    shared_runs_df = materialize(
        map_groups(
            anchor_runs_df,
            "bucket",
            _find_shared_runs,
            "anchor long, doc_id long, start int, count int, windows long",
        )
    )

    hot_anchors = _find_hot_anchors(shared_runs_df, windows_per_bucket)
    buckets = max(
        min_buckets, _collect_sum(shared_runs_df, col("count")) // windows_per_bucket
    )
    doc_runs_df = shared_runs_df.groupBy("doc_id").agg(
        collect_list(struct("anchor", "start", "count")).alias("runs")
    )
    candidates_df = apply_bloom_filter(texts_df, shared_runs_df, ["doc_id"]).join(
        doc_runs_df, "doc_id"
    )
    bucketed_df = map_batches(
        candidates_df,
        partial(
            _presort_and_partition, length=length, buckets=buckets, split=hot_anchors
        ),
        _PACKED_SCHEMA,
    )
    spans_df = map_groups(
        bucketed_df,
        "bucket",
        partial(_find_bucket_repeats, length=length),
        "doc_id long, start int, end int",
    )
    return materialize(_merged(spans_df))


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, the removed `spans` (`start`, `end`) and the `kept` bytes of each row."""
    joined_df = join_decisions(
        docs.select("doc_id", "text"),
        find_repeated_spans(docs, length, windows_per_bucket),
    )
    deduped_df = _with_bytes(joined_df).withColumn(
        "kept", _remove_byte_ranges(col("starts"), col("ends"))
    )
    n_bytes = F.length("bytes").cast("long")
    spans = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        spans.alias("spans"),
        "kept",
    )


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated passages from `text`, dropping rows that the removal leaves empty or whitespace-only.

    A character is removed if any of its bytes is, so the text stays valid UTF-8. `n_chars` is updated if present.
    """
    joined_df = _with_bytes(join_decisions(docs, find_repeated_spans(docs, length)))
    starts = transform("starts", lambda start: _snap_to_char_boundary(start, -1))
    ends = transform("ends", lambda end: _snap_to_char_boundary(end, 1))
    has_repeats = size("starts") > 0
    deduped_df = joined_df.withColumn(
        "text", when(has_repeats, _remove_byte_ranges(starts, ends).cast("string"))
    )
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = when(~has_repeats, array("doc")).when(
        col("text").rlike(r"\S"), array(updated_doc)
    )
    return deduped_df.select(inline(output_rows))


def _emit_anchor_runs(
    docs: pa.RecordBatch, length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Step 1: partition runs into buckets. To avoid skew, only one run per anchor and batch is partitioned by anchor."""
    chunks = [np.zeros(0, _RUN_DTYPE)]
    for row_slice in iter_slices(get_value_lengths(docs["text"]), _HASHED_BYTES):
        data, offsets = flatten_bytes(docs["text"][row_slice])
        anchors, starts, counts, anchor_repeats = find_anchored_runs(
            data, offsets, length
        )
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        chunks.append(
            _make_runs(
                anchors,
                docs["doc_id"].to_numpy()[row_slice][doc_idx],
                starts - offsets[doc_idx],
                counts,
                anchor_repeats,
            )
        )
    runs = np.concatenate(chunks)
    _, first_idx, anchor_idx, anchor_counts = np.unique(
        runs["anchor"], True, True, True
    )
    runs["settled"] |= anchor_counts[anchor_idx] > 1
    runs["weight"][first_idx] = np.bincount(anchor_idx, runs["count"])
    partition_keys = _hash_by_position(runs)
    partition_keys[first_idx] = runs["anchor"][first_idx]
    yield _pack_buckets(partition_keys % buckets, runs)


def _find_shared_runs(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the runs whose anchor repeats. An anchor's weights all land in its bucket, where one run gets their sum."""
    runs = _unpack_runs(bucket)
    runs = runs[runs["settled"] | is_duplicated(runs["anchor"].copy())]
    weighted_idx = np.flatnonzero(runs["weight"])
    window_counts = np.zeros(len(runs), np.int64)
    _, first_idx, anchor_idx = np.unique(runs["anchor"][weighted_idx], True, True)
    window_counts[weighted_idx[first_idx]] = np.bincount(
        anchor_idx, runs["weight"][weighted_idx]
    )
    columns = {name: runs[name] for name in ("anchor", "doc_id", "start", "count")}
    yield pa.record_batch(columns | {"windows": window_counts})


def _presort_and_partition(
    docs: pa.RecordBatch, length: int, buckets: int, split: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Step 2: deduplicate map-side, so that only a window's first occurrence in the batch is shuffled with its text."""
    data, offsets = flatten_bytes(docs["text"])
    run_structs, list_offsets = flatten_lists(docs["runs"])
    doc_idx, (anchors, starts, counts) = offsets_to_row_indices(list_offsets), (
        field.to_numpy() for field in run_structs.flatten()
    )
    runs = _make_runs(
        anchors, docs["doc_id"].to_numpy()[doc_idx], starts, counts, False
    )
    data_starts = offsets[doc_idx] + starts
    in_bounds = data_starts + counts + length - 1 <= offsets[doc_idx + 1]
    runs, data_starts = _resolve_repeats(
        runs[in_bounds], data_starts[in_bounds], data, length, final=False
    )

    is_hot = np.isin(runs["anchor"], split) & ~runs["settled"]
    window_offsets = concat_ranges(0, runs["count"][is_hot])
    run_idx = np.repeat(np.flatnonzero(is_hot), runs["count"][is_hot])
    hashes = hash_windows(data, data_starts[run_idx] + window_offsets, length)
    window_runs = _make_runs(
        hashes,
        runs["doc_id"][run_idx],
        runs["start"][run_idx] + window_offsets,
        1,
        False,
    )
    runs = np.concatenate([runs[~is_hot], window_runs])
    data_starts = np.concatenate(
        [data_starts[~is_hot], data_starts[run_idx] + window_offsets]
    )

    partition_keys = np.where(runs["settled"], _hash_by_position(runs), runs["anchor"])
    yield _pack_buckets(
        partition_keys % buckets,
        runs,
        (data, data_starts, _run_text_sizes(runs, length)),
    )


def _find_bucket_repeats(
    bucket: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Step 3: yield the byte ranges covered by the bucket's repeated windows."""
    runs = _unpack_runs(bucket)
    data = np.frombuffer(b"".join(_decompress(bucket["text"])), np.uint8)
    data_starts = lengths_to_offsets(_run_text_sizes(runs, length))[:-1]
    resolved_runs, _ = _resolve_repeats(
        runs[~runs["settled"]], data_starts[~runs["settled"]], data, length, final=True
    )
    repeats = np.concatenate(
        [runs[runs["settled"]], resolved_runs[resolved_runs["settled"]]]
    )
    ends = repeats["start"] + repeats["count"] + (length - 1)
    yield pa.record_batch(
        {"doc_id": repeats["doc_id"], "start": repeats["start"], "end": ends}
    )


def _resolve_repeats(
    runs: np.ndarray,
    data_starts: np.ndarray,
    data: np.ndarray,
    length: int,
    final: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Split `runs`, located at `data_starts` in `data`, into settled runs of repeats and unsettled runs of the rest.

    The `final` sort must process all runs of an anchor together. An earlier sort only reduces shuffle volume, so it
    may split an anchor across batches, and it skips short runs whose anchor no other pending run has.
    """
    sorter = SuffixSorter(data, length)
    anchor_order = np.argsort(runs["anchor"])
    runs = runs[anchor_order]
    data_starts = data_starts[anchor_order]
    positions = pd.factorize(runs["doc_id"], sort=True)[0] << 32 | runs["start"]
    runs["settled"][
        _find_duplicate_runs(runs, data_starts, positions, sorter, length)
    ] = True
    pending = ~runs["settled"]
    if not final:
        pending[pending] = is_duplicated(runs["anchor"][pending]) | (
            runs["count"][pending] > length
        )
    output_runs = [runs[~pending]]
    output_starts = [data_starts[~pending]]
    runs = runs[pending]
    data_starts = data_starts[pending]
    positions = positions[pending]

    anchor_offsets = run_offsets(runs["anchor"])
    group_ids = offsets_to_row_indices(anchor_offsets)
    split_points = anchor_offsets if final else np.arange(len(runs) + 1)
    for chunk in iter_slices(
        np.diff(lengths_to_offsets(runs["count"])[split_points]),
        _SORTED_WINDOWS,
        _SORTED_WINDOWS,
    ):
        counts = runs["count"][split_points[chunk.start] : split_points[chunk.stop]]
        run_idx = split_points[chunk.start] + offsets_to_row_indices(
            lengths_to_offsets(counts)
        )
        window_offsets = concat_ranges(0, counts)
        is_repeat = _has_earlier_duplicate(
            positions[run_idx] + window_offsets,
            *sorter.sort(data_starts[run_idx] + window_offsets, group_ids[run_idx]),
        )
        bounds = run_offsets(run_idx, is_repeat)
        parent_runs = runs[run_idx[bounds[:-1]]]
        sub_offsets = window_offsets[bounds[:-1]]
        output_runs.append(
            _make_runs(
                parent_runs["anchor"],
                parent_runs["doc_id"],
                parent_runs["start"] + sub_offsets,
                np.diff(bounds),
                is_repeat[bounds[:-1]],
            )
        )
        output_starts.append(data_starts[run_idx[bounds[:-1]]] + sub_offsets)
    return np.concatenate(output_runs), np.concatenate(output_starts)


def _find_duplicate_runs(
    runs: np.ndarray,
    data_starts: np.ndarray,
    positions: np.ndarray,
    sorter: SuffixSorter,
    length: int,
) -> np.ndarray:
    """Return the indices of the short runs that fully duplicate an earlier run. `runs` must be sorted by anchor.

    The first and last windows of a short run cover all its bytes, so sorting those two resolves every window between.
    """
    short_idx = np.flatnonzero((runs["count"] > 2) & (runs["count"] <= length + 1))
    counts = runs["count"][short_idx]
    group_ids = (
        offsets_to_row_indices(run_offsets(runs["anchor"][short_idx]))
        * (MAX_RUN_LENGTH + 1)
        + counts
    )
    for window_offset in (0, counts - 1):
        order, is_group_start = sorter.sort(
            data_starts[short_idx] + window_offset, group_ids
        )
        group_ids[order] = np.cumsum(is_group_start)
    return short_idx[
        _has_earlier_duplicate(positions[short_idx], order, is_group_start)
    ]


def _has_earlier_duplicate(
    positions: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return a mask, in input order, of the suffixes that have an equal suffix at an earlier position."""
    sorted_positions = positions[order]
    group_starts = np.flatnonzero(is_group_start)
    min_positions = np.repeat(
        np.minimum.reduceat(sorted_positions, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = sorted_positions > min_positions
    return is_repeat


def _make_runs(
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
    settled: np.ndarray | bool,
) -> np.ndarray:
    runs = np.zeros(len(anchors), _RUN_DTYPE)
    runs["anchor"], runs["doc_id"], runs["start"] = (
        anchors.view(np.int64),
        doc_ids,
        starts,
    )
    runs["count"], runs["settled"] = counts, settled
    return runs


def _hash_by_position(runs: np.ndarray) -> np.ndarray:
    """Return partition keys that spread out runs which do not need to be co-located with any other."""
    return mix64(runs["doc_id"].astype(np.uint64)).view(np.int64) + (
        runs["start"] >> 16
    )


def _run_text_sizes(runs: np.ndarray, length: int) -> np.ndarray:
    return np.where(runs["settled"], 0, runs["count"] + (length - 1))


def _pack_buckets(
    buckets: np.ndarray, runs: np.ndarray, text: tuple[np.ndarray, ...] | None = None
) -> pa.RecordBatch:
    """Serialize one row per bucket, holding its compressed runs and their `text`, given as (data, starts, sizes).

    The overhead of one Spark row per run would exceed the size of the run itself. Runs are byte-transposed (all first
    bytes, then all second bytes, and so on), which compresses well because the high bytes of their fields rarely vary.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(buckets, kind="stable")
    groups = [
        order[start:stop] for start, stop in pairwise(run_offsets(buckets[order]))
    ]
    run_bytes = runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)
    texts = (
        text[0][concat_ranges(text[1][rows], text[2][rows])].tobytes() if text else b""
        for rows in groups
    )
    return pa.record_batch(
        {
            "bucket": pa.array([buckets[rows[0]] for rows in groups], pa.int64()),
            "runs": pa.array(
                [compress(run_bytes.take(rows, axis=0).T.ravel()) for rows in groups],
                pa.binary(),
            ),
            "text": pa.array(map(compress, texts), pa.binary()),
        }
    )


def _unpack_runs(bucket: pa.RecordBatch) -> np.ndarray:
    byte_planes = [
        np.frombuffer(blob, np.uint8).reshape(_RUN_DTYPE.itemsize, -1)
        for blob in _decompress(bucket["runs"])
    ]
    return np.hstack(byte_planes).T.ravel().view(_RUN_DTYPE)


def _decompress(blobs: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())


def _find_hot_anchors(shared_runs_df: DataFrame, windows_per_bucket: int) -> np.ndarray:
    hot_df = shared_runs_df.where(col("windows") > windows_per_bucket).orderBy(
        desc("windows"), "anchor"
    )
    return (
        hot_df.select("anchor").limit(MAX_SPLIT_ANCHORS).toArrow()["anchor"].to_numpy()
    )


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _merged(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    bounds_df = spans_df.groupBy("doc_id").agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return bounds_df.selectExpr(
        "doc_id",
        "filter(start, (at, index) -> coalesce(at > get(end, index - 1), true)) AS starts",
        "filter(end, (at, index) -> coalesce(at < get(start, index + 1), true)) AS ends",
    )


def _with_bytes(joined_df: DataFrame) -> DataFrame:
    empty_array = array().cast("array<int>")
    return joined_df.withColumns(
        {
            "bytes": coalesce(col("doc")["text"].cast("binary"), lit(b"")),
            "starts": coalesce("starts", empty_array),
            "ends": coalesce("ends", empty_array),
        }
    )


def _remove_byte_ranges(starts: Column, ends: Column) -> Column:
    """Return the `bytes` column with the given ranges removed."""
    kept_segments = zip_with(
        array_prepend(ends, 0),
        array_append(starts, F.length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return concat_ws("", kept_segments).cast("binary")


def _snap_to_char_boundary(byte_offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `bytes`, searching from `byte_offset` in the given direction."""
    offsets = [byte_offset + direction * step for step in range(4)]
    continuation_flags = [
        substring("bytes", offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for offset in offsets
    ]
    return coalesce(
        *(
            when((offset <= 0) | ~is_continuation, offset)
            for offset, is_continuation in zip(offsets, continuation_flags)
        ),
        byte_offset,
    )
