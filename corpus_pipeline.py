"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, domain mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

Each stage takes the Spark session, the previous stage's output, and the folder containing the input tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stationcast.llm import mixing, quality
from stationcast.llm.dedup import near_texts, passages
from stationcast.llm.queries import DOMAIN_COLUMN, read_table, resolve_tokenizer_path
from stationcast.llm.tokens import encoding
from stationcast.operators.scaling import ensure_parallelism
from stationcast.session import build_session, create_scratch_folder
from stationcast.sources.versions import VersionStore

# Only downsample large domains. Upsampling small ones would reintroduce duplicates.
MIX = mixing.MixSettings(max_rate=1.0)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or the quality model."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(ensure_parallelism(docs, "doc_id"), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return near_texts.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return passages.remove_repeated_passages(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain's expected token count matches its target."""
    return mixing.mix_documents(
        docs, mixing.fit_domain_model(docs, docs, DOMAIN_COLUMN), MIX
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `token_ids` and `n_tokens`."""
    encoded_df = docs.select(
        "doc_id", encoding.encode("text", resolve_tokenizer_path()).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_to_target_weights", mix_domains),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet to `output_dir/<stage name>` and read back. `output_dir`
    defaults to a scratch folder. Stages already completed there by an earlier run are skipped.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        version_store = VersionStore(spark, f"{output_dir}/{name}")
        if version_store.newest() is None:
            with version_store.write() as folder:
                stage(spark, docs, sf_dir).write.parquet(folder)
        docs = read_stage_output(spark, output_dir, name)
    return docs


def read_stage_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output of a completed stage, ignoring files from interrupted attempts."""
    version_store = VersionStore(spark, f"{output_dir}/{name}")
    return spark.read.parquet(version_store.folder(version_store.newest().name))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    result = run(build_session(), arguments.tables, arguments.output)
    print(
        result.selectExpr(
            "to_json(struct(count(*) AS documents, sum(n_tokens) AS tokens))"
        ).first()[0]
    )
