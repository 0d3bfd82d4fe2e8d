"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class MalformedRecordError(ValueError):
    """Raised when a record has invalid framing. The message is the fault code."""


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Read header fields up to a blank line, lowercasing their names. Return None if the stream ends first."""
    fields, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line:
            return None
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record."""
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields and block. The block is None if truncated or without a valid Content-Length.

    Data between records is skipped, so parsing resumes after a corrupt record.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        fields = _read_fields(stream) or {}
        remaining = parse_int_field(fields.get("content-length"))
        parts = []
        # Cap the read size so that a corrupt Content-Length cannot trigger a huge allocation.
        while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
            parts.append(part)
            remaining -= len(part)
        yield fields, b"".join(parts) if remaining == 0 else None


def parse_int_field(field: str | None) -> int | None:
    """Parse a non-negative integer field of up to 18 digits. Return None if it is missing or invalid."""
    return int(field) if field and re.fullmatch(r"[0-9]{1,18}", field) else None


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize a payload as an HTTP response, using chunked transfer encoding if it exceeds ``chunk_bytes``."""
    fields = {"Content-Type": "text/html; charset=utf-8"}
    if len(payload) <= chunk_bytes:
        return (
            _format_header(
                "HTTP/1.1 200 OK", {**fields, "Content-Length": len(payload)}
            )
            + payload
        )
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return (
        _format_header("HTTP/1.1 200 OK", {**fields, "Transfer-Encoding": "chunked"})
        + body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailer fields."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        position = line_end.end()
    raise MalformedRecordError("bad_chunking")


def extract_response_payload(block: bytes) -> bytes:
    """Return an HTTP response body with chunked encoding removed. Content encoding, such as gzip, is left as is.

    Raises:
        MalformedRecordError: The block is not an HTTP response, or its chunked encoding is invalid.
    """
    stream = io.BytesIO(block)
    if (
        not stream.readline().startswith(b"HTTP/")
        or (fields := _read_fields(stream)) is None
    ):
        raise MalformedRecordError("bad_http")
    body = stream.read()
    return (
        _decode_chunked_body(body)
        if fields.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )


def matches_digest(payload: bytes, expected_digest: str | None) -> bool:
    """Check a payload against a hex or Base32 digest. Return True for a missing digest or unsupported algorithm."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
