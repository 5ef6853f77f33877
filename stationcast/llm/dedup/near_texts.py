"""Near-duplicate detection using LSH over DartMinHash signatures, with every match verified on the full text.

Two documents share an edge if the weighted Jaccard similarity of their word shingles meets the threshold. A cluster
(`class_id`) is a connected component of that graph. Candidates are documents in the same LSH bucket, meaning that
they match on all values of one band. Buckets are not capped and candidate pairs are never materialized. Instead:

1. Documents with identical shingles are deduplicated to one representative.
2. Each document is compared with the bucket leader (smallest id) that it shares the most bands with. This merges
   most of any large group of duplicates in linear time.
3. In each bucket that still spans several clusters, members outside the largest one are compared with all others.

Comparisons run in tiles, which are pairs of bounded-size blocks. Each tile first compares signatures, fetches text
only for the members of candidate pairs, and returns a spanning forest of the verified edges.

Null text is treated as empty, and all texts without words form one cluster. Rows with a null id are kept and have
no cluster. Rows that share an id are treated as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from stationcast.errors import ConfigurationError
from stationcast.llm.common.arrays import (
    rows_to_binary,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from stationcast.llm.common.components import connected_components
from stationcast.llm.common.joins import join_decisions, with_group_aggregates
from stationcast.llm.common.tasks import (
    select_id_and_text,
    get_value_lengths,
    map_batches,
    map_groups,
    iter_slices,
)
from stationcast.llm.dedup.darts import WeightedSets, dart_signatures
from stationcast.operators.scaling import skew_aware_join, apply_bloom_filter
from stationcast.session import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """LSH and blocking settings. The default false negative rate at the threshold is about 1 in 15,000 pairs.

    A block holds about `block_docs` documents, or fewer if their text exceeds `block_bytes`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_docs: int = 512
    block_bytes: int = 3 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.block_docs) < 1
        ):
            raise ConfigurationError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_size

    @property
    def min_agreements(self) -> float:
        """Minimum matching signature values: 4.5 standard deviations below the mean for a pair at the threshold."""
        expected = self.signature_size * self.threshold
        return expected - 4.5 * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its cluster) and `kept` (whether it has that id)."""
    joined_df = docs.select(col("doc_id").cast("long")).join(
        find_redundant_documents(docs, settings), "doc_id", "left"
    )
    return joined_df.selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id", "class_id IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. If that id repeats, keep one row."""
    ids_df = docs.select(col("doc_id").cast("long")).dropna()
    duplicate_ids_df = ids_df.groupBy("doc_id").count().where("count > 1")
    joined_df = join_decisions(
        docs,
        materialize(
            find_redundant_documents(docs, settings).join(
                duplicate_ids_df, "doc_id", "full"
            )
        ),
    )
    retained_df = joined_df.where("class_id IS NULL")
    tiebreaker = xxhash64(col("doc").cast("string"))
    deduplicated_df = (
        retained_df.where("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(min_by("doc", tiebreaker).alias("doc"))
    )
    return (
        retained_df.where("count IS NULL")
        .select("doc.*")
        .union(deduplicated_df.select("doc.*"))
    )


def find_redundant_documents(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return `doc_id` and `class_id` for every document except the one with the smallest id in each cluster."""
    texts_df = select_id_and_text(docs).where("doc_id IS NOT NULL")
    schema = "doc_id long, content binary, n_bytes long, signature binary"
    signatures_df = materialize(
        map_batches(texts_df, partial(_compute_signatures, settings=settings), schema)
    )
    exact_matches_df = _with_leader(
        signatures_df.select("doc_id", "content"), "content"
    )
    distinct_df = signatures_df.groupBy("content").agg(
        *(F.min(name).alias(name) for name in ("doc_id", "n_bytes", "signature"))
    )
    distinct_df = materialize(distinct_df.drop("content"))
    bands_df = distinct_df.select(
        "doc_id", "n_bytes", posexplode(_lsh_buckets(settings)).alias("band", "bucket")
    )
    members_df = materialize(_with_leader(bands_df, "bucket"))

    def find_edges(groups_df: DataFrame) -> DataFrame:
        tiled_df = _assign_tiles(materialize(groups_df), settings).join(
            distinct_df.select("doc_id", "signature"), "doc_id"
        )
        candidates_df = materialize(
            map_groups(
                tiled_df,
                "tile",
                partial(_screen_candidates, settings=settings),
                tiled_df.schema.toDDL(),
            )
        )
        candidate_texts_df = apply_bloom_filter(
            texts_df, candidates_df, ["doc_id"]
        ).join(candidates_df, "doc_id")
        return map_groups(
            candidate_texts_df,
            "tile",
            partial(_verify_candidates, settings=settings),
            "left long, right long",
        )

    clusters_df = connected_components(find_edges(_group_by_leader(members_df)))
    edges_df = (
        find_edges(_group_unresolved_buckets(members_df, clusters_df))
        .union(clusters_df)
        .union(exact_matches_df.select("doc_id", "leader"))
    )
    return connected_components(edges_df).toDF("doc_id", "class_id")


def _with_leader(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is duplicated, and add the smallest `doc_id` for that key as `leader`."""
    aggregates = F.min("doc_id").alias("leader"), count("*").alias("sharing")
    return with_group_aggregates(
        df, key, "doc_id", *aggregates, having="sharing > 1"
    ).drop("sharing")


def _lsh_buckets(settings: NearDuplicateSettings) -> Column:
    band_bytes = 2 * settings.band_size
    return array(
        *(
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(settings.bands)
        )
    )


def _group_by_leader(members_df: DataFrame) -> DataFrame:
    """Build groups for `_assign_tiles` that pair each document with the leader it shares the most bands with."""
    band_counts_df = (
        members_df.where("doc_id != leader")
        .groupBy("doc_id", "n_bytes", "leader")
        .count()
    )
    best_leader = max_by("leader", struct("count", bitwise_not("leader"))).alias(
        "group"
    )
    assignments_df = band_counts_df.groupBy("doc_id", "n_bytes").agg(best_leader)
    groups_df = assignments_df.selectExpr(
        "group",
        "stack(2, doc_id, n_bytes, false, group, 0L, true) AS (doc_id, n_bytes, seeks)",
    )
    return groups_df.distinct().withColumns({"class_id": col("doc_id"), "band": lit(0)})


def _group_unresolved_buckets(
    members_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Build groups for `_assign_tiles` from multi-cluster buckets, skipping comparisons within the largest cluster."""
    labeled_df = members_df.join(
        clusters_df.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    labeled_df = materialize(
        labeled_df.selectExpr(
            "bucket AS group",
            "doc_id",
            "n_bytes",
            "band",
            "coalesce(class_id, doc_id) AS class_id",
        )
    )
    cluster_sizes_df = labeled_df.groupBy("group", "class_id").count()
    largest_cluster = max_by("class_id", struct("count", "class_id")).alias("largest")
    mixed_buckets_df = (
        cluster_sizes_df.groupBy("group")
        .agg(largest_cluster, count("*").alias("classes"))
        .where("classes > 1")
    )
    unresolved_df = skew_aware_join(labeled_df, mixed_buckets_df, "group", "doc_id")
    return unresolved_df.select(
        *labeled_df.columns, (col("class_id") != col("largest")).alias("seeks")
    )


def _assign_tiles(groups_df: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Assign the members of each `group` to tiles so that each probe row (`seeks`) shares a tile with every other row.

    Probe and non-probe rows are hash-partitioned into separate blocks. A tile pairs a probe block with another block
    or with itself; `side` distinguishes the two blocks and is 0 for a self-pairing.
    """
    effective_bytes = greatest(
        "n_bytes", lit(math.ceil(settings.block_bytes / settings.block_docs))
    )
    block_counts = (
        ceil(
            F.sum(when(col("seeks") == is_probe, effective_bytes).otherwise(0))
            / settings.block_bytes
        ).alias(name)
        for is_probe, name in ((True, "seeking"), (False, "resting"))
    )
    with_counts_df = with_group_aggregates(groups_df, "group", "doc_id", *block_counts)
    block_pairs_df = with_counts_df.selectExpr(
        "*",
        "if(seeks, pmod(xxhash64(doc_id), seeking), seeking + pmod(xxhash64(doc_id), resting)) AS block",
        "explode(sequence(0, if(seeks, seeking + resting, seeking) - 1)) AS other",
    )
    tile_expr = "xxhash64(group, least(block, other), greatest(block, other)) AS tile"
    return block_pairs_df.selectExpr(
        tile_expr, "int(sign(block - other)) AS side", "doc_id", "class_id", "band"
    )


def _compute_signatures(
    docs: pa.RecordBatch, settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    sizes = get_value_lengths(docs["text"]).astype(np.int64)
    for row_slice in iter_slices(sizes, max_rows=256):
        sets = WeightedSets.of_shingles(docs["text"][row_slice], settings.shingle_words)
        signatures = rows_to_binary(dart_signatures(sets, settings.signature_size))
        columns = [
            docs["doc_id"][row_slice],
            rows_to_binary(sets.digests()),
            sizes[row_slice],
            signatures,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "content", "n_bytes", "signature"]
        )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, settings: NearDuplicateSettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidates: rows of the tile in another cluster that have a similar signature.

    Pairs that also match on an earlier band are skipped, since that band's bucket handles them.
    """
    side, class_id, band = (
        tile[name].to_numpy() for name in ("side", "class_id", "band")
    )
    signatures = flatten_bytes(tile["signature"])[0].view("<u2").reshape(len(tile), -1)
    for row in np.flatnonzero(side <= 0):
        should_compare = side > 0 if side[row] else np.arange(len(tile)) > row
        candidates = np.flatnonzero(should_compare & (class_id != class_id[row]))
        matches = signatures[candidates] == signatures[row]
        similar_idx = np.flatnonzero(
            matches.sum(axis=1, dtype=np.uint16) >= settings.min_agreements
        )
        if len(similar_idx):
            earlier_band_matches = matches[similar_idx].reshape(
                len(similar_idx), settings.bands, -1
            )[:, : band[row]]
            if len(
                candidates := candidates[
                    similar_idx[~earlier_band_matches.all(axis=2).any(axis=1)]
                ]
            ):
                yield row, candidates


def _screen_candidates(
    tile: pa.RecordBatch, settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair and therefore need their text fetched."""
    if len(tile) > 1:
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidate_pairs(tile, settings):
            is_candidate[row] = is_candidate[candidates] = True
        yield tile.filter(is_candidate)


def _verify_candidates(
    tile: pa.RecordBatch, settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the tile's candidate pairs whose exact similarity meets the threshold."""
    sets = WeightedSets.of_shingles(tile["text"], settings.shingle_words)
    shingle_ids, vocabulary = pd.factorize(sets.elements)
    totals = sets.totals()
    sizes = np.diff(sets.offsets)
    dense_weights = np.zeros(len(vocabulary))
    old_labels = tile["class_id"].to_numpy()
    new_labels = old_labels.copy()
    for row, candidates in _iter_candidate_pairs(tile, settings):
        candidates = candidates[new_labels[candidates] != new_labels[row]]
        row_span = slice(*sets.offsets[row : row + 2])
        candidate_spans = concat_ranges(sets.offsets[candidates], sizes[candidates])
        dense_weights[shingle_ids[row_span]] = sets.weights[row_span]
        intersection = row_sums(
            np.minimum(
                dense_weights[shingle_ids[candidate_spans]],
                sets.weights[candidate_spans],
            ),
            lengths_to_offsets(sizes[candidates]),
            np.float64,
        )
        dense_weights[shingle_ids[row_span]] = 0
        is_similar = (
            intersection / (totals[row] + totals[candidates] - intersection)
            >= settings.threshold - 1e-12
        )
        new_labels[np.isin(new_labels, new_labels[candidates[is_similar]])] = (
            new_labels[row]
        )
    yield pa.record_batch(
        {
            "left": old_labels[old_labels != new_labels],
            "right": new_labels[old_labels != new_labels],
        }
    )
