"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

Fields = dict[str, object]

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$"
)


def encode_record(fields: Fields, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if a record is malformed or truncated.
    """
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("the file ends inside a record")
        yield fields, block


def split_into_segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the record unchanged if its block fits, otherwise a first segment and continuations."""
    if len(block) <= segment_bytes:
        yield fields, block
        return
    origin_id = fields["WARC-Record-ID"]
    yield fields | {"WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        stop = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{origin_id}#{segment_number}')}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield continuation_fields, block[start:stop]


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if ``payload`` exceeds ``chunk_bytes``."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (headers, len(payload), payload)
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s0\r\n\r\n" % (headers, body)


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the response body with any chunked encoding removed, or None if framing is invalid."""
    headers, separator, body = response.partition(b"\r\n\r\n")
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body if separator else None
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    return None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the first blank line, unfolding indented continuation lines."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            value = f"{fields[name.lower()]} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields
