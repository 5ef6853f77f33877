"""Store a corpus as grammar-compressed token ids in files that support random access.

A token directory contains one `part-*.tokens` file per `doc_id` range and a Parquet `index` with one row per
shard. Each file is a sequence of shards. A shard contains whole documents and is compressed independently:

    "RPAIRv01", body size (uint64), body CRC-32 (uint32), body

The body consists of bit-packed arrays: the document ids, their null mask, the document end offsets, and the
fields of `Grammar`.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from stationcast.llm.common import storage
from stationcast.llm.common.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from stationcast.llm.common.memory import reusing_memory
from stationcast.llm.common.tasks import (
    select_id_and_text,
    get_value_lengths,
    map_batches,
    map_partitions,
    get_shuffle_partitions,
    iter_slices,
)
from stationcast.llm.tokens.encoding import library_encoder, read_tokenizer_definition
from stationcast.llm.tokens.grammar import Grammar, pack, unpack_arrays
from stationcast.session import materialize
from stationcast.sources.schemas import create_small_df

SHARD_TOKENS = 1 << 19

_MAGIC = b"RPAIRv01"
_HEADER = struct.Struct("<8sQI")
_INDEX_SCHEMA = (
    "file string, offset long, n_bytes long, start long, n_tokens long, n_rules long, "
    "first_doc_id long, last_doc_id long"
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode `docs` with the tokenizers library, append `eos_id` to each, and write them sorted by `doc_id`.

    Null text is treated as empty, null ids sort first, and rows with duplicate ids are all written, sorted by
    text. A shard holds at most `shard_tokens` tokens unless a single document exceeds that. `folder` must be empty.
    The index is written last, marking the output as complete, and is also returned.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer_definition(tokenizer_file)
    uri = storage.create_output_dir(spark, folder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(
                library_encoder(tokenizer_definition)(batch["text"])
            )
            ids_with_eos = to_list_array(
                np.insert(ids.to_numpy(), offsets[1:], eos_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard_file(
            uri, _rebatch_into_shards(encode_batches(batches), shard_tokens)
        )

    partitioned_df = select_id_and_text(docs).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    index_df = map_partitions(sorted_df, write_partition, _INDEX_SCHEMA, reusing_memory)
    _to_global_offsets(materialize(index_df)).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard index: each shard's file location, token `start`, token and rule counts, and `doc_id` range."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_shards(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a token directory into `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `token_ids`.

    `start` is the document's global token offset. The checksum is computed over the ids as little-endian uint32.
    A corrupt shard fails the job.
    """
    uri = storage.qualify_path(spark, folder)

    def decode_shards(index_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in index_batch.to_pylist():
            doc_ids, offsets, grammar = _read_shard(uri, shard)
            ids = grammar.extract(0, offsets[-1])
            checksums = [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
            columns = {
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": checksums,
            }
            optional_columns = (
                {"token_ids": to_list_array(ids, offsets)} if with_ids else {}
            )
            yield pa.record_batch({"doc_id": doc_ids} | columns | optional_columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", token_ids array<int>" if with_ids else ""
    )
    index_df = read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(index_df, decode_shards, schema, reusing_memory)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets [`start`, `stop`), as one row of `start` and `token_ids` per shard.

    Only shards that overlap the range are read, and only their overlapping symbols are expanded.
    """
    uri = storage.qualify_path(spark, folder)

    def decode_range(index_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in index_batch.to_pylist():
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = _read_shard(uri, shard)[2].extract(local_start, local_stop)
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "token_ids": to_list_array(ids, lengths_to_offsets([len(ids)])),
                }
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards_df = (
        read_index(spark, folder)
        .filter(overlaps_range)
        .repartition(get_shuffle_partitions(spark), "start")
    )
    return map_batches(shards_df, decode_range, "start long, token_ids array<int>")


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into shards whose boundaries are independent of the input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_shards, remainder = (
            batch[rows]
            for rows in iter_slices(
                get_value_lengths(batch["ids"]), shard_tokens, shard_tokens
            )
        )
        yield from full_shards
        pending = [remainder]
    yield from pending


def _write_shard_file(
    folder: str, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's shards, if any, and yield their index rows with `start` relative to the file."""
    if (first_shard := next(shards, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08}.tokens"
    index_rows = []
    byte_offset = 0
    token_offset = 0
    with storage.atomic_writer(f"{folder}/{file_name}") as stream:
        for shard in chain([first_shard], shards):
            doc_ids, (ids, offsets) = shard["doc_id"], flatten_lists(shard["ids"])
            grammar = Grammar.compress(ids.to_numpy())
            null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
            body = pack(
                [
                    doc_ids.fill_null(0).to_numpy(),
                    null_mask,
                    offsets[1:],
                    *grammar.arrays(),
                ]
            )
            n_bytes = stream.write(
                _HEADER.pack(_MAGIC, len(body), zlib.crc32(body)) + body
            )
            index_rows.append(
                (
                    byte_offset,
                    n_bytes,
                    token_offset,
                    len(ids),
                    len(grammar.left),
                    doc_ids[0].as_py(),
                    doc_ids[-1].as_py(),
                )
            )
            byte_offset, token_offset = byte_offset + n_bytes, token_offset + len(ids)
    columns = [
        pa.repeat(file_name, len(index_rows)),
        *(pa.array(column, pa.int64()) for column in zip(*index_rows)),
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in _INDEX_SCHEMA.split(", ")]
    )


def _to_global_offsets(index_df: DataFrame) -> DataFrame:
    """Add the token count of all preceding files to each `start`. Collects and broadcasts one row per task."""
    file_totals = sorted(index_df.groupBy("file").agg(F.sum("n_tokens")).collect())
    file_starts = accumulate((total for _, total in file_totals), initial=0)
    shift_rows = (
        {"file": file_name, "shift": start}
        for (file_name, _), start in zip(file_totals, file_starts)
    )
    joined_df = index_df.join(
        broadcast(
            create_small_df(
                index_df.sparkSession, shift_rows, {"file": "string", "shift": "bigint"}
            )
        ),
        "file",
    )
    return joined_df.withColumn("start", col("start") + col("shift")).drop("shift")


def _read_shard(folder: str, shard: dict) -> tuple[pa.Array, np.ndarray, Grammar]:
    """Read and validate the shard for an index row, returning its document ids, document offsets and grammar."""
    with storage.open_file(f"{folder}/{shard['file']}") as stream:
        shard_bytes = stream.read_at(shard["n_bytes"], shard["offset"])
    body = shard_bytes[_HEADER.size :]
    if shard_bytes[: _HEADER.size] != _HEADER.pack(_MAGIC, len(body), zlib.crc32(body)):
        raise ValueError(
            f"The shard at byte {shard['offset']} of {shard['file']} is damaged."
        )
    doc_ids, null_mask, end_offsets, *grammar_arrays = unpack_arrays(body)
    return (
        pa.array(doc_ids, mask=null_mask.astype(bool)),
        np.append(0, end_offsets),
        Grammar(*grammar_arrays),
    )
