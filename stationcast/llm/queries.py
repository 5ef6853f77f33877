"""Queries that run each operator with its production settings. Each is a function of `(spark, data_dir)`.

`data_dir` contains the `documents`, `labels`, `pages` and `embeddings` tables as `<name>.parquet` and is never
modified. Queries that write files use a scratch folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from stationcast.errors import ConfigurationError
from stationcast.llm import mixing, quality
from stationcast.llm.dedup import near_texts, near_vectors, passages
from stationcast.llm.tokens import encoding, shards
from stationcast.llm.toxicity import neighbours
from stationcast.llm.web import extraction, warc_reader, warc_writer
from stationcast.operators.scaling import ensure_parallelism
from stationcast.session import create_scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7

# Column of `documents` with the domain label for mixing. The domain must be predictable from the text, e.g. language.
DOMAIN_COLUMN = "lang"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path to `TOKENIZER_FILENAME` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}."
        )
    return os.path.join(folder, TOKENIZER_FILENAME)


def compressed_token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as grammar-compressed token ids, then read back each document's location and checksum."""
    folder = create_scratch_folder(spark)
    shards.write_token_shards(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return shards.read_token_shards(spark, folder, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and return each document's statistics and keep decision."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(ensure_parallelism(docs, "doc_id"), model)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(tokenizer_dir)
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    return docs.select(
        "doc_id", encoding.encode("text", tokenizer_path).alias("ids")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(encoding.decode("ids", tokenizer_path), 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with revisit records for duplicate payloads, then read back each record's metadata."""
    archives = warc_writer.write_warc(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark)
    )
    return warc_reader.resolve_revisits(warc_reader.read_warc(archives))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the cluster's representative."""
    return near_texts.cluster_near_duplicates(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte substring, and hash the remaining bytes."""
    return passages.remove_repeated_bytes(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a domain-balanced mix."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.compute_mixing_rates(
        ensure_parallelism(docs, "doc_id"),
        mixing.fit_domain_model(docs, docs, DOMAIN_COLUMN),
    )[0]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. Labels for a third of the documents are held out."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    model = neighbours.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return neighbours.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "evidence",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether it is the representative."""
    return near_vectors.cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
