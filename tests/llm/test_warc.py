import base64
import gzip
import hashlib
import re

import pytest

from stationcast.llm import queries
from stationcast.llm.web.warc_format import serialize_record
from stationcast.llm.web.warc_reader import (
    BrokenArchiveError,
    list_archives,
    read_warc,
    resolve_revisits,
)
from stationcast.llm.web.warc_writer import write_warc
from tests.llm.corpus import prose
from tests.support import create_df, collect_sorted_rows

PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

# Synthetic pages. Some embed complete WARC records, or a header whose Content-Length points at the next real record.
EMBEDDED_WARC_RECORD = serialize_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", False
).decode()
ROWS = [
    (5, "https://example.org/a b\r\nWARC-Type: revisit", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (None, "", "<p>é</p>"),
    (3, "https://example.org/" + "x" * 600_000, None),
    (4, "https://example.org/4", ""),
    (6, "https://example.org/6", f"\r\n\r\n{EMBEDDED_WARC_RECORD * 60}"),
    (
        7,
        "https://example.org/7",
        EMBEDDED_WARC_RECORD * 3 + EMBEDDED_WARC_RECORD.removesuffix("\r\n\r\n"),
    ),
    (
        8,
        "https://example.org/8",
        "WARC/1.0\r\n" * 300 + "WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
    ),
    *(
        (page_id, f"https://example.org/{page_id}", prose(page_id % 9))
        for page_id in range(10, 40)
    ),
]


def build_expected_rows(rows, min_bytes=0):
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", original_id)
            if page_id not in (original_id, None) and len(payload) >= min_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sorted(expected, key=lambda row: (row[0] is not None, row[0]))


@pytest.mark.parametrize(("compressed", "min_bytes"), [(False, 0), (True, 10)])
def test_ignores_records_embedded_in_payloads_across_split_boundaries(
    spark, tmp_path, compressed, min_bytes
):
    pages = (
        create_df(spark, PAGES, ROWS)
        .coalesce(1)
        .selectExpr("*", "1 AS content", "1 AS original", "1 AS payload")
    )
    write_warc(pages, str(tmp_path / "crawl 1"), min_bytes, compressed)
    records = read_warc(list_archives(spark, str(tmp_path)), range_bytes=900)

    expected = build_expected_rows(ROWS, min_bytes)
    assert collect_sorted_rows(resolve_revisits(records)) == expected
    response_ids = {
        page_id
        for page_id, _, _, record_type, _ in expected
        if record_type == "response"
    }
    stored_payloads = set(
        collect_sorted_rows(
            records.filter("record_type = 'response'"), "page_id", "payload"
        )
    )
    assert stored_payloads == {
        (page_id, (html or "").encode())
        for page_id, _, html in ROWS
        if page_id in response_ids
    }
    assert records.filter("stated_digest != 'sha1:' || payload_digest").isEmpty()


def test_output_file_is_sequence_of_standard_warc_records(spark, tmp_path):
    write_warc(
        create_df(spark, PAGES, [(1, "https://example.org/", "x" * 9_000_000)]),
        str(tmp_path),
        compressed=True,
    )
    [path] = tmp_path.iterdir()
    remaining = gzip.decompress(path.read_bytes())
    record_types = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and re.fullmatch(
            r"<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"]
        )
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        remaining = remaining[int(fields["Content-Length"]) :]
        assert remaining.startswith(b"\r\n\r\n")
        remaining = remaining[4:]
        record_types = [*record_types, fields["WARC-Type"]]
    assert record_types == ["warcinfo", "response"]
    assert collect_sorted_rows(
        resolve_revisits(read_warc(list_archives(spark, str(tmp_path)))),
        "payload_bytes",
    ) == [(9_000_000,)]


def test_truncated_file_raises_when_strict_and_returns_valid_records_otherwise(
    spark, tmp_path
):
    third_party_record = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: folded\r\n  line\r\ncontent-length:0\r\n\r\n\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(
        third_party_record + EMBEDDED_WARC_RECORD.encode()[:-3]
    )
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(
        BrokenArchiveError, match=f"byte {len(third_party_record)} of .*cut.warc"
    ):
        read_warc(archives)
    records = read_warc(archives, strict=False)
    assert collect_sorted_rows(records, "url") == [("folded line",)]
    assert collect_sorted_rows(resolve_revisits(records)) == [
        (None, None, None, "revisit", None)
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        resolve_revisits(
            read_warc(write_warc(create_df(spark, PAGES, []), str(tmp_path)))
        ).collect()
        == []
    )


def test_sample_pages_round_trip(spark, tiny_dir):
    pages = collect_sorted_rows(queries.read_table(spark, tiny_dir, "pages"), *PAGES)
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, tiny_dir)
    ) == build_expected_rows(pages)
