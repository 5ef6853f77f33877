"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

# Record headers longer than this are not recognized.
MAX_HEADER_BYTES = 1 << 20

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER = re.compile(
    _MAGIC.pattern + rb"((?:[^\r\n:]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 1 << 14


def serialize_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    header_lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, 3, _GZIP_FRAMING) if compressed else record


def find_record_candidates(
    stream: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[tuple[int, int]]:
    """Yield each offset in [`start`, `stop`) where a complete record appears to begin, with the next record's offset.

    A payload can contain arbitrary bytes, including whole records, so candidates may be false positives.
    """
    file_size = stream.size()
    buffer = stream.read_at(min(stop + MAX_HEADER_BYTES, file_size) - start, start)
    for magic_match in (_GZIP_MAGIC if compressed else _MAGIC).finditer(buffer):
        offset = start + magic_match.start()
        if offset >= stop:
            break
        if compressed:
            record, next_offset = _decompress_member(
                stream, offset, keep=MAX_HEADER_BYTES
            )
            if _parse_record_header(record, 0):
                yield offset, next_offset
        elif parsed_header := _parse_record_header(buffer, magic_match.start()):
            block_end = start + parsed_header[2]
            if (
                block_end < file_size
                and stream.read_at(len(_RECORD_TERMINATOR), block_end)
                == _RECORD_TERMINATOR
            ):
                yield offset, block_end + len(_RECORD_TERMINATOR)


def records(
    stream: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block. The byte range must hold whole records."""
    buffer = stream.read_at(stop - start, start)
    offset = 0
    while offset < len(buffer):
        uncompressed, offset = (
            _decompress_member(pa.BufferReader(buffer), offset)
            if compressed
            else (buffer, len(buffer))
        )
        block_end = -len(_RECORD_TERMINATOR)
        while parsed_header := _parse_record_header(
            uncompressed, block_end + len(_RECORD_TERMINATOR)
        ):
            header, block_start, block_end = parsed_header
            header_lines = (
                line.partition(":")
                for line in _HEADER_FOLD.sub(
                    " ", header.decode(errors="replace")
                ).split("\r\n")[:-1]
            )
            yield {
                name.lower(): value.strip(" \t") for name, _, value in header_lines
            }, uncompressed[block_start:block_end]


def _parse_record_header(data: bytes, offset: int) -> tuple[bytes, int, int] | None:
    """Return the raw header fields and the block's start and end, or None if no record header begins at `offset`."""
    header_match = _HEADER.match(data, offset, offset + MAX_HEADER_BYTES)
    length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
    return (
        (header_match[1], header_match.end(), header_match.end() + int(length_match[1]))
        if length_match
        else None
    )


def _decompress_member(
    stream: pa.NativeFile, offset: int, keep: float = float("inf")
) -> tuple[bytes, int]:
    """Decompress the gzip member at `offset`, returning at least its first `keep` bytes and its end offset.

    A corrupt or truncated member returns empty bytes.
    """
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    content = bytearray()
    while not decompressor.eof and (
        chunk := stream.read_at(_DECOMPRESS_CHUNK_BYTES, offset)
    ):
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        if len(content) < keep:
            content += decompressed
        offset += len(chunk)
    return bytes(content) if decompressor.eof else b"", offset - len(
        decompressor.unused_data
    )
