"""Write pages as WARC files, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from stationcast.llm.common import storage
from stationcast.llm.common.joins import sparse_left_join, with_group_aggregates
from stationcast.llm.common.tasks import map_partitions
from stationcast.llm.web.warc_format import MAX_HEADER_BYTES, serialize_record
from stationcast.session import materialize

# The header field that stores `page_id`, and the standard WARC revisit profile for identical payloads.
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = False,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`), and return the files' `path` and `length`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at least
    `min_revisit_bytes`, the smallest `page_id` is written as a response and the others as revisits of it. Duplicate
    rows produce duplicate records, and a row with a null ID is always a response. A URL that is missing or too long
    for a header is replaced with a URN.

    `folder` must be empty. Digests are shuffled to find duplicates; other pages are written without a shuffle.
    """
    uri = storage.create_output_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256. The archive stores SHA-1 digests, as readers expect, but SHA-1 is not collision resistant.
    df = df.withColumn("content", unhex(sha2("payload", 256)))

    eligible = materialize(
        df.filter(F.length("payload") >= min_revisit_bytes).select("page_id", "content")
    )
    aggregates = F.min("page_id").alias("original"), count("*").alias("copies")
    duplicates = with_group_aggregates(
        eligible, "content", "page_id", *aggregates, having="copies > 1"
    )
    revisits = materialize(
        duplicates.filter("page_id != original")
        .select("page_id", "content", "original")
        .distinct()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first := next(pages, None)) is None:
            return
        path = f"{uri}/part-{TaskContext.get().partitionId():08}.warc{'.gz' if compressed else ''}"
        records = chain(
            [_build_warcinfo_record(path, date)],
            (_build_page_record(page, date) for page in chain([first], pages)),
        )
        with storage.atomic_writer(path) as stream:
            length = sum(
                stream.write(serialize_record(*record, compressed))
                for record in records
            )
        yield pa.record_batch({"path": [path], "length": [length]})

    joined = sparse_left_join(df, revisits, ["page_id", "content"])
    return materialize(
        map_partitions(joined, write_partition, "path string, length long")
    )


def _build_warcinfo_record(path: str, date: str) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(path),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return fields, b"software: stationcast\r\nformat: WARC File Format 1.1\r\n"


def _build_page_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    content_hash = page["content"].hex()
    is_revisit = page["original"] is not None
    url = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"] or "")
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(f"{page['page_id']}/{content_hash}"),
        "WARC-Date": date,
        "WARC-Target-URI": (
            url
            if 0 < len(url.encode()) < MAX_HEADER_BYTES // 2
            else f"urn:page:{page['page_id']}"
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(f"{page['original']}/{content_hash}")
            if is_revisit
            else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (b"" if is_revisit else payload)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of `payload` in uppercase base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
