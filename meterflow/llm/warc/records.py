"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
from collections.abc import Mapping
from typing import NamedTuple

from meterflow.llm.warc.zips import DamagedPackage

RESPONSE, REVISIT = "response", "revisit"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and ``payload`` is None for revisits.

    ``http_headers`` is set only for HTTP messages, and ``http_status`` only for HTTP responses.
    """

    headers: dict[str, str]
    payload: bytes | None
    http_status: str | None
    http_headers: dict[str, str] | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_headers(payload: bytes) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML payload."""
    fields = "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"
    return "\r\n".join(["HTTP/1.1 200 OK", *fields]).encode() + _BLANK_LINE


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting ``headers`` whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    raw_headers = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        _BLANK_LINE.join([raw_headers, block, b""]), _COMPRESSION_LEVEL, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse one record, gzipped or not. For an HTTP message, the payload is the raw body."""
    uncompressed = gzip.decompress(data) if data.startswith(_GZIP_SIGNATURE) else data
    raw_headers, _, rest = uncompressed.partition(_BLANK_LINE)
    version, headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise DamagedPackage(
            "the index points at something that is not a whole WARC record"
        )
    payload = rest[: int(length)]
    status = None
    http_headers = None
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = payload.partition(_BLANK_LINE)
        first_line, http_headers = _parse_headers(raw_headers)
        status = (
            first_line.partition(" ")[2][:3] if first_line.startswith("HTTP/") else None
        )
    is_revisit = headers.get("warc-type") == REVISIT
    return Record(headers, None if is_revisit else payload, status, http_headers)


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip(" \t") for name, _, value in fields}
