"""Read WARC files in parallel byte ranges, ignoring false record boundaries inside payloads.

A task cannot tell where the first record of its range begins, since a payload may contain the magic bytes or a whole
archive. Each task therefore reports every candidate record with the offset of its successor, and only candidates
reachable from the start of the file are accepted. Pointer jumping resolves the successor chains in a logarithmic
number of steps, first within each range and then, using joins, across ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.errors import StationcastError
from stationcast.llm.common import storage
from stationcast.llm.common.joins import with_group_aggregates
from stationcast.llm.common.tasks import (
    BATCH_BYTES,
    SLICE_ROWS,
    map_batches,
    get_shuffle_partitions,
)
from stationcast.llm.web import warc_format
from stationcast.llm.web.warc_writer import PAGE_ID_FIELD, payload_digest
from stationcast.session import materialize

RANGE_BYTES = 8 << 20

# Maps output column names to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "page_id": pa.int64()}
    | dict.fromkeys(_HEADER_FIELDS, pa.string())
    | {"payload": pa.binary(), "payload_digest": pa.string()}
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_INTEGER = re.compile(r"-?[0-9]{1,19}")


class BrokenArchiveError(StationcastError, ValueError):
    """Raised when a corrupt or truncated archive's records stop before the end of the file."""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `length` of the `.warc` and `.warc.gz` files under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        col("_metadata.file_path").alias("path"), "length"
    )


def read_warc(
    archives: DataFrame, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from `archives` (`path`, `length`). The result does not depend on `range_bytes`.

    Each row has the `path`, the `page_id` if present, the main header fields, and the `payload` with its computed
    `payload_digest`. The payload of an HTTP record is its body as stored; revisit records have no payload.

    A corrupt or truncated file raises `BrokenArchiveError`. If `strict` is false, the records before the corruption
    are returned instead.
    """
    archives = materialize(
        archives.select("path", "length").where("length > 0").distinct()
    )
    splits = find_verified_splits(archives, range_bytes)
    if strict:
        end_offsets = splits.groupBy("path").agg(F.max("exit").alias("end"))
        corrupt_files = (
            archives.join(end_offsets, "path", "left")
            .fillna(0, "end")
            .where("end != length")
        )
        if (
            example := corrupt_files.agg(F.min(struct("path", "end"))).first()[0]
        ) is not None:
            raise BrokenArchiveError(
                f"No complete record starts at byte {example.end} of {example.path}."
            )
    repartitioned = splits.repartition(
        get_shuffle_partitions(archives.sparkSession), "path", "offset"
    )
    return map_batches(
        repartitioned, _read_splits, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response and revisit.

    A revisit inherits the size and digest of the response it references, and `refers_to` is that response's
    `page_id`. All three are null if the response is missing from `records`.
    """
    is_response = col("record_type") == "response"
    response_id = when(is_response, col("record_id")).otherwise(col("refers_to_record"))
    payload_info = struct(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    projected = records.where(col("record_type").isin("response", "revisit")).select(
        "page_id",
        "record_type",
        coalesce(response_id, "record_type").alias("response_id"),
        when(is_response, payload_info).alias("own"),
    )
    resolved = with_group_aggregates(
        materialize(projected), "response_id", "page_id", F.min("own").alias("named")
    )
    response = coalesce("own", "named")
    return resolved.select(
        "page_id",
        response["payload_bytes"].alias("payload_bytes"),
        response["payload_digest"].alias("payload_digest"),
        "record_type",
        when(~is_response, response["page_id"]).alias("refers_to"),
    )


def find_verified_splits(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Return the `path`, `offset` and `exit` of record-aligned splits, at most one per byte range of each file."""
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(range_bytes).cast("long")
    )
    ranges = archives.select("path", explode(starts).alias("start")).withColumn(
        "stop", col("start") + range_bytes
    )
    ranges = ranges.repartition(
        get_shuffle_partitions(archives.sparkSession), "path", "start"
    )
    candidates = materialize(
        map_batches(
            ranges,
            _find_candidates,
            "path string, offset long, successor long, exit long",
        )
    )

    # A chain can enter a range only at the start of the file or at the exit offset of another chain.
    entry_points = candidates.select(
        "path", explode(array("exit", lit(0))).alias("offset")
    ).distinct()
    chain = candidates.join(entry_points, ["path", "offset"], "semi")
    chain = materialize(
        chain.selectExpr(
            "path", "offset", "exit", "exit AS jump", "offset = 0 AS reached"
        )
    )
    max_hops = ((archives.agg(F.max("length")).first()[0] or 1) - 1) // range_bytes
    for _ in range(max_hops.bit_length()):
        chain = materialize(_pointer_jumping_step(chain))
    return chain.where("reached").select("path", "offset", "exit")


def _pointer_jumping_step(chain: DataFrame) -> DataFrame:
    """Mark the jump targets of reached entry points as reached, and double every jump distance."""
    targets = (
        chain.where("reached")
        .selectExpr("path", "jump AS offset", "true AS landed")
        .distinct()
    )
    next_jumps = chain.selectExpr("path", "offset AS jump", "jump AS further")
    joined = chain.join(targets, ["path", "offset"], "left").join(
        next_jumps, ["path", "jump"], "left"
    )
    return joined.selectExpr(
        "path",
        "offset",
        "exit",
        "further AS jump",
        "reached OR landed IS NOT NULL AS reached",
    )


def _find_candidates(ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with its successor and the `exit` offset where its chain leaves the range or ends."""
    for path, start, stop in zip(*ranges.to_pydict().values()):
        with storage.open_file(path) as stream:
            candidates = list(
                warc_format.find_record_candidates(
                    stream, start, stop, path.endswith(".gz")
                )
            )
        if not candidates:
            continue
        offsets, successors = np.array(candidates).T
        next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            last_idx = last_idx[last_idx]
        paths = pa.repeat(path, len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": successors[last_idx],
            }
        )


def _read_splits(stretches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start, stop in zip(*stretches.to_pydict().values()):
        with storage.open_file(path) as stream:
            for fields, block in warc_format.records(
                stream, start, stop, path.endswith(".gz")
            ):
                rows.append({"path": path} | _parse_record(fields, block))
                buffered_bytes += len(block)
                if buffered_bytes >= BATCH_BYTES or len(rows) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(fields: dict[str, str], block: bytes) -> dict[str, object]:
    row: dict[str, object] = {
        column: fields.get(name) for column, name in _HEADER_FIELDS.items()
    }
    page_id = fields.get(PAGE_ID_FIELD.lower(), "")
    if _INTEGER.fullmatch(page_id) and -(1 << 63) <= int(page_id) < 1 << 63:
        row["page_id"] = int(page_id)
    if row["record_type"] != "revisit":
        if fields.get("content-type", "").startswith("application/http"):
            block = (
                block[separator.end() :]
                if (separator := _BLANK_LINE.search(block))
                else b""
            )
        row |= {"payload": block, "payload_digest": payload_digest(block)}
    return row
