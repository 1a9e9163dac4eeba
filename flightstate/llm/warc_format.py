"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
CHUNK_BYTES = 4096
CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n")
HEADER_END = re.compile(rb"\r?\n\r?\n")
CHUNKED = re.compile(rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE)
MAX_BLOCK_BYTES = 2**31 - 1


class FramingError(ValueError):
    """Raised when a record or response is malformed or does not match its declared length."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as written after `sha1:` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes) -> bytes:
    """Wrap a page in an HTTP response with chunked transfer encoding."""
    chunks = (
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    )
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    return b"".join(
        [
            header,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return an HTTP response body, decoding any chunked transfer encoding. Chunk extensions and trailers are skipped."""
    if not (header_end := HEADER_END.search(response)):
        raise FramingError("the HTTP head has no end")
    offset, chunks = header_end.end(), []
    if not CHUNKED.search(response, 0, offset):
        return response[offset:]
    while chunk_header := CHUNK_HEADER.match(response, offset):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        if chunk_size > len(response) or not (
            terminator := LINE_END.match(response, chunk_header.end() + chunk_size)
        ):
            break
        chunks.append(response[chunk_header.end() : terminator.start()])
        offset = terminator.end()
    raise FramingError(f"no whole chunk at byte {offset}")


def serialize_records(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, omitting None headers. Blocks over `segment_bytes` are split using continuation records."""
    if len(block) <= segment_bytes:
        yield _serialize_record(headers, block)
        return
    yield _serialize_record(
        {**headers, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def record_id(name: str) -> str:
    """Derive a deterministic record ID from `name`, formatted as a version 5 UUID."""
    digest = hashlib.sha1(name.encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-8{digest[17:20]}-{digest[20:32]}>"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Extra lines between records are skipped."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while header_line := stream.readline().strip():
            name, _, value = header_line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        length = parse_int64(headers.get("content-length"))
        if (
            length is None
            or not 0 <= length <= MAX_BLOCK_BYTES
            or len(block := stream.read(length)) < length
        ):
            raise FramingError("a record does not have its declared length")
        yield headers, block


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if it is missing, invalid or out of range."""
    number = int(value) if value and re.fullmatch("-?[0-9]{1,19}", value) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF
        + CRLF
    )
