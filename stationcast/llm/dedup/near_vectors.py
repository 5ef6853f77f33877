"""Near-duplicate detection for embeddings, using one HNSW index per bounded-size shard.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into shards, whose indexes are
built once and saved to the shared folder. Every vector then queries every shard, one block of queries per task:

1. A recall check against brute-force search finds the beam width at which the index reaches the target recall.
2. The approximate search returns candidates, which become links if their double-precision cosine meets the threshold.
3. A high-degree query may have more links than its beam can hold, so it falls back to an exact scan of the shard and
   emits a link count and a spanning forest instead of all pairs.

A vector is never linked if it is null or zero, has a null or non-finite component, or has a null id.
Vectors of different dimensions are never linked. Rows with the same id and vector are counted once.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.errors import ConfigurationError
from stationcast.llm.common import storage
from stationcast.llm.common.arrays import mix64, label_components
from stationcast.llm.common.components import connected_components
from stationcast.llm.common.tasks import map_batches, map_groups, get_shuffle_partitions
from stationcast.llm.dedup.hnsw import HnswIndex
from stationcast.operators.scaling import salted_left_join
from stationcast.session import materialize, create_scratch_folder

# Error bound on the index's single-precision cosines, and the number of queries per batch in an exact scan.
_SINGLE_PRECISION, _SCANNED = 1e-4, 32

# A result row for `vec_id` in `shard` is one of: a link to `other`, which represents `n_links` identical vectors; an
# exact `n_links` count, with a null `other`; or a spanning forest edge, with a null `shard` and `n_links`.
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["vec_id", "shard", "other", "n_links"], pa.int64())
)


@dataclass(frozen=True)
class VectorDedupSettings:
    """Settings for building and searching the HNSW indexes.

    `degree` and `build_beam` control index construction. The search beam width doubles from `first_beam` until the
    recall check passes; if no width up to `max_beam` does, the shard is scanned exactly.

    The recall check uses `audit_queries` real queries and as many synthetic probes. `min_recall` applies per
    direction, and a link is lost only if the searches from both endpoints miss it.
    A query with at least `crowd` links in a shard is treated as high-degree.
    """

    threshold: float = 0.9
    shard_vectors: int = 1 << 15
    block_queries: int = 1 << 13
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    max_beam: int = 512
    min_recall: float = 0.95
    audit_queries: int = 256
    crowd: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 2 <= self.degree <= self.build_beam
            and 0 < self.crowd <= self.first_beam
        ):
            raise ConfigurationError(
                "The threshold must lie in (0, 1], and the beams must hold a degree and a crowd."
            )


@dataclass(frozen=True)
class VectorShard:
    """A shard of distinct double-precision unit vectors, with their ids, duplicate counts and HNSW index."""

    number: int
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswIndex

    def save(self, folder: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.copies, self.vectors, *self.graph.layers)
        with storage.atomic_writer(f"{folder}/{self.number}.npz") as stream:
            stream.write(buffer.getbuffer())

    @classmethod
    def load(cls, folder: str, shard_id: int) -> VectorShard:
        with storage.open_file(f"{folder}/{shard_id}.npz") as stream:
            ids, copies, vectors, *layers = np.load(io.BytesIO(stream.read())).values()
        return cls(
            shard_id,
            ids,
            copies,
            vectors,
            HnswIndex(vectors.astype(np.float32), layers),
        )


def cluster_near_duplicate_vectors(
    embeddings: DataFrame, settings: VectorDedupSettings = VectorDedupSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`).

    `n_links` is the number of other vectors directly linked to the row's vector. `component_id` is the smallest id in
    its connected component, and `kept` is true for the vector with that id.
    """
    hashed_df = _with_content_hash(embeddings)
    by_content = (
        hashed_df.dropna(subset="content")
        .dropDuplicates(["content", "vec_id"])
        .groupBy("content")
    )
    distinct_df = materialize(
        by_content.agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    matches_df = _search_all_shards(distinct_df, settings)
    components_df = connected_components(
        matches_df.selectExpr("vec_id AS left", "other AS right")
    ).toDF("first", "component")
    results_df = (
        distinct_df.drop("vector")
        .join(_count_links(matches_df), "first", "left")
        .join(components_df, "first", "left")
    )

    component_id = coalesce("component", "first", "vec_id")
    return salted_left_join(
        hashed_df.drop("vector"), ["content"], "vec_id", results_df
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def tune_beam_width(
    shard: VectorShard, queries: np.ndarray, settings: VectorDedupSettings
) -> int | None:
    """Return the smallest beam width tried whose mean recall reaches `min_recall`, or None if none does.

    Links are rare, so a sample of real queries may have none. The sample is therefore extended with synthetic probes
    that lie just within the threshold of a vector in the shard, since those are the hardest links to find.
    """
    rng = np.random.default_rng(shard.number)
    base_vectors = rng.choice(shard.vectors, settings.audit_queries)
    orthogonal = rng.standard_normal(base_vectors.shape)
    orthogonal -= base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    probes = _l2_normalize(
        base_vectors
        + math.tan(0.999 * math.acos(settings.threshold)) * _l2_normalize(orthogonal)
    )
    eval_queries = np.vstack(
        [
            probes,
            rng.choice(
                queries, min(settings.audit_queries, len(queries)), replace=False
            ),
        ]
    )
    # Exclude self-matches from the ground truth.
    true_counts = np.concatenate(
        [
            (is_link & (cosines < 1 - 1e-12)).sum(axis=1)
            for _, cosines, is_link in _scan(shard, eval_queries, settings)
        ]
    )
    eval_queries, true_counts, beam_width = (
        eval_queries[true_counts > 0],
        true_counts[true_counts > 0],
        settings.first_beam,
    )
    while beam_width <= settings.max_beam:
        query_idx, _, cosines = _find_verified_links(
            shard, eval_queries, beam_width, settings
        )
        hits = np.bincount(query_idx[cosines < 1 - 1e-12], minlength=len(eval_queries))
        if np.where(
            hits >= settings.crowd, 1, hits / true_counts
        ).sum() >= settings.min_recall * len(eval_queries):
            return beam_width
        beam_width *= 2
    return None


def _with_content_hash(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id`, `vector` and `content`, a 128-bit hash of the vector that is null if the row cannot be linked."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = concat_ws(" ", xxhash64(vector), xxhash64(lit(1), vector))
    content_hash = when(is_valid & col("vec_id").isNotNull(), digest)
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        content_hash.alias("content"),
    )


def _search_all_shards(
    distinct_df: DataFrame, settings: VectorDedupSettings
) -> DataFrame:
    folder = storage.qualify_path(
        distinct_df.sparkSession, create_scratch_folder(distinct_df.sparkSession)
    )
    build = partial(_build_shard, folder, settings)
    search = partial(_run_searches, folder, settings)
    shards_df = materialize(
        map_groups(
            _assign_shards(distinct_df, settings),
            "shard",
            build,
            "shard long, size long, peers long",
        )
    )
    return materialize(
        map_batches(
            _plan_searches(shards_df, settings),
            search,
            from_arrow_schema(_SEARCH_RESULT_SCHEMA).toDDL(),
        )
    )


def _count_links(matches_df: DataFrame) -> DataFrame:
    """Sum each vector's links over shards, using the exact count if scanned, else the links found from either end."""
    link_count = expr(
        "coalesce(max(n_links) FILTER (WHERE other IS NULL), sum(n_links)) AS n_links"
    )
    per_shard_df = (
        matches_df.dropna(subset="shard")
        .distinct()
        .groupBy("vec_id", "shard")
        .agg(link_count)
    )
    return per_shard_df.groupBy(col("vec_id").alias("first")).agg(
        F.sum("n_links").alias("n_links")
    )


def _assign_shards(distinct_df: DataFrame, settings: VectorDedupSettings) -> DataFrame:
    """Add `shard`, whose upper 32 bits hold the vector dimension, and `peers`, the shard count for that dimension."""
    with_length_df = distinct_df.withColumn("length", size("vector").cast("long"))
    shard_counts_df = with_length_df.groupBy("length").agg(
        ceil(count("*") / settings.shard_vectors).alias("peers")
    )
    # Safe to broadcast: there is one row per distinct dimension, and n rows would need about n^2 / 2 input values.
    joined_df = with_length_df.join(broadcast(shard_counts_df), "length")
    return joined_df.withColumn(
        "shard", expr("shiftleft(length, 32) + pmod(xxhash64(first), peers)")
    ).drop("content")


def _plan_searches(shards_df: DataFrame, settings: VectorDedupSettings) -> DataFrame:
    """Return the search tasks: each query block of each `home` shard, paired with every `shard` of the same dimension."""
    blocks_df = shards_df.select(
        "shard", "peers", ceil(col("size") / settings.block_queries).alias("blocks")
    )
    blocks_df = blocks_df.selectExpr(
        "shard AS home", "peers", "blocks", "explode(sequence(0, blocks - 1)) AS block"
    )
    num_partitions = get_shuffle_partitions(shards_df.sparkSession)
    pairs_df = blocks_df.selectExpr(
        "home", "block", "blocks", "explode(sequence(0, peers - 1)) AS shard"
    )
    return pairs_df.withColumn(
        "shard", expr("shiftleft(shiftright(home, 32), 32) + shard")
    ).repartition(num_partitions)


def _build_shard(
    folder: str, settings: VectorDedupSettings, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    rows = rows.take(np.argsort(mix64(rows["first"].to_numpy().astype(np.uint64))))
    vectors = _l2_normalize(rows["vector"].flatten().to_numpy().reshape(len(rows), -1))
    graph = HnswIndex.build(vectors, settings.degree, settings.build_beam)
    VectorShard(
        rows["shard"][0].as_py(),
        rows["first"].to_numpy(),
        rows["copies"].to_numpy(),
        vectors,
        graph,
    ).save(folder)
    yield pa.record_batch(
        {"shard": rows["shard"][:1], "size": [len(rows)], "peers": rows["peers"][:1]}
    )


def _run_searches(
    folder: str, settings: VectorDedupSettings, searches: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for search in searches.to_pylist():
        query_shard = VectorShard.load(folder, search["home"])
        shard = VectorShard.load(folder, search["shard"])
        block_idx = np.arange(search["block"], len(query_shard.ids), search["blocks"])
        needs_scan = np.ones(len(block_idx), bool)
        if beam_width := tune_beam_width(
            shard, query_shard.vectors[block_idx], settings
        ):
            query_idx, node_idx, _ = _find_verified_links(
                shard, query_shard.vectors[block_idx], beam_width, settings
            )
            needs_scan = (
                np.bincount(query_idx, minlength=len(block_idx)) >= settings.crowd
            )
            should_emit = ~needs_scan[query_idx] & (
                query_shard.ids[block_idx[query_idx]] != shard.ids[node_idx]
            )
            query_idx = block_idx[query_idx[should_emit]]
            node_idx = node_idx[should_emit]
            yield _to_result_batch(
                query_shard.ids[query_idx],
                shard.number,
                shard.ids[node_idx],
                shard.copies[node_idx],
            )
            yield _to_result_batch(
                shard.ids[node_idx],
                query_shard.number,
                query_shard.ids[query_idx],
                query_shard.copies[query_idx],
            )
        yield from _count_and_connect(
            shard, query_shard, block_idx[needs_scan], settings
        )


def _find_verified_links(
    shard: VectorShard,
    queries: np.ndarray,
    beam_width: int,
    settings: VectorDedupSettings,
) -> tuple[np.ndarray, ...]:
    """Search the index and return the query index, node index and exact cosine of each link found."""
    candidates, approx_cosines = shard.graph.search(queries, beam_width)
    query_idx, rank = np.nonzero(
        approx_cosines[:, : 2 * settings.crowd]
        >= settings.threshold - _SINGLE_PRECISION
    )
    node_idx = candidates[query_idx, rank]
    cosines = np.einsum("ld,ld->l", queries[query_idx], shard.vectors[node_idx])
    is_link = cosines >= settings.threshold
    return query_idx[is_link], node_idx[is_link], cosines[is_link]


def _count_and_connect(
    shard: VectorShard,
    query_shard: VectorShard,
    scan_idx: np.ndarray,
    settings: VectorDedupSettings,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact link count in `shard`, followed by a spanning forest of those links."""
    ids = np.concatenate([shard.ids, query_shard.ids[scan_idx]])
    roots = np.arange(len(ids))
    for start, _, is_link in _scan(shard, query_shard.vectors[scan_idx], settings):
        batch_idx = len(shard.ids) + start + np.arange(len(is_link))
        query_idx, node_idx = np.nonzero(is_link & (ids[batch_idx, None] != shard.ids))
        yield _to_result_batch(
            ids[batch_idx],
            shard.number,
            None,
            np.bincount(query_idx, shard.copies[node_idx], len(batch_idx)).astype(
                np.int64
            ),
        )
        roots = label_components(
            len(ids), roots[batch_idx[query_idx]], roots[node_idx]
        )[roots]
    non_root_idx = np.flatnonzero(roots != np.arange(len(ids)))
    yield _to_result_batch(ids[non_root_idx], None, ids[roots[non_root_idx]], None)


def _scan(
    shard: VectorShard, queries: np.ndarray, settings: VectorDedupSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start in range(0, len(queries), _SCANNED):
        cosines = queries[start : start + _SCANNED] @ shard.vectors.T
        yield start, cosines, cosines >= settings.threshold


def _to_result_batch(*columns: np.ndarray | int | None) -> pa.RecordBatch:
    arrays = (
        (
            column
            if np.ndim(column)
            else pa.repeat(pa.scalar(column, pa.int64()), len(columns[0]))
        )
        for column in columns
    )
    return pa.record_batch(list(arrays), schema=_SEARCH_RESULT_SCHEMA)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length, dividing by the largest absolute component first to avoid overflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
