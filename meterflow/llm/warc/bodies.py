"""Decode archived HTTP response bodies from their wire format to text."""

import codecs
import re
import zlib
from collections.abc import Mapping

import pyarrow as pa

_STREAM_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_READ_BYTES = 1 << 18
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
# Browsers scan this many leading bytes for a <meta> charset declaration.
_DECLARATION_BYTES = 1024
# Allowlist of web charsets. Python also has codecs that are not charsets, such as escape codecs.
_WEB_CODEC = re.compile(
    r"utf-(8|16)|cp\d|iso8859-|iso2022_|koi8-|euc_|gb18030|big5|mac-"
)
# Charsets that browsers treat as aliases for a superset.
_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "tis-620": "cp874",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class UnreadableBodyError(ValueError):
    """A response body cannot be decoded as its headers specify, or decompresses past the limit."""


def decode_body(body: bytes, headers: Mapping[str, str], max_bytes: int) -> bytes:
    """Decode transfer and content encodings, limiting each decompression to ``max_bytes``."""
    encodings = ",".join(
        headers.get(name, "") for name in ("content-encoding", "transfer-encoding")
    )
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if encoding == "chunked":
            body = _dechunk(body)
        elif body and encoding not in ("identity", "none"):
            body = _decompress(body, encoding, max_bytes)
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode text using the BOM, Content-Type charset or ``<meta>`` charset, in that order.

    If none is present, try UTF-8 and fall back to Windows-1252. Undecodable bytes are replaced
    with U+FFFD.
    """
    bom_codec = next(
        (name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)), None
    )
    meta_codec = _find_declared_charset(
        rf"<meta\s[^>]*?{_CHARSET}", body[:_DECLARATION_BYTES].decode("latin-1")
    )
    # A page whose <meta> tag is readable as single-byte text cannot really be UTF-16.
    meta_codec = (
        "utf-8" if meta_codec and meta_codec.startswith("utf-16") else meta_codec
    )
    if (
        codec := bom_codec
        or _find_declared_charset(_CHARSET, content_type)
        or meta_codec
    ):
        return body.decode(codec, "replace")
    try:
        return body.decode()
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace")


def _find_declared_charset(pattern: str, text: str) -> str | None:
    if not (match := re.search(pattern, text, re.IGNORECASE | re.ASCII)):
        return None
    try:
        name = codecs.lookup(match[1]).name
    except LookupError:
        return None
    name = _SUPERSETS.get(name, name)
    return name if _WEB_CODEC.match(name) else None


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Unchunked bodies are returned unchanged, because some crawlers dechunk but keep the header.
    """
    if not _CHUNK_HEADER.match(body):
        return body
    chunks, offset = [], 0
    while offset < len(body) and (header := _CHUNK_HEADER.match(body, offset)):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    raise UnreadableBodyError("the chunks break off")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    decompressed = bytearray()
    try:
        if encoding == "deflate":
            # Servers send deflate data both with and without the zlib header.
            has_header = (
                body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
            )
            stream = zlib.decompressobj(
                zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
            )
            decompressed += stream.decompress(body, max_bytes + 1)
            if not stream.eof and len(decompressed) <= max_bytes:
                raise UnreadableBodyError("the deflate data are damaged")
        elif encoding in _STREAM_CODECS:
            stream = pa.CompressedInputStream(
                pa.BufferReader(body), _STREAM_CODECS[encoding]
            )
            while len(decompressed) <= max_bytes and (
                chunk := stream.read(_READ_BYTES)
            ):
                decompressed += chunk
        else:
            raise UnreadableBodyError(f"{encoding} is no known coding")
    except (OSError, zlib.error) as error:
        raise UnreadableBodyError(f"the {encoding} data are damaged") from error
    if len(decompressed) > max_bytes:
        raise UnreadableBodyError(f"the body unpacks to over {max_bytes} bytes")
    return bytes(decompressed)
