"""Test page extraction from crawler-style WARC records. All sites and responses are synthetic."""

import gzip
import json
import zipfile
import zlib
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterflow.llm import warc
from meterflow.llm.warc import bodies
from tests.llm.support import (
    collect_by_id,
    collect_dicts,
    table,
    with_conflicting_columns,
)
from tests.llm.test_warc import SCHEMA, pages

TEXT = "<p>Съешь ещё булок</p>"


def chunked(data):
    chunks = (
        b"%X;x=1\r\n%s\r\n" % (len(chunk), bytes(chunk)) for chunk in batched(data, 11)
    )
    return b"".join(chunks) + b"0\r\nExpires: never\r\n\r\n"


CONTENT_ENCODERS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
    ("br", lambda data: pa.compress(data, "brotli", asbytes=True)),
    ("zstd", lambda data: pa.compress(data, "zstd", asbytes=True)),
]


def record(name, body=b"", http=(), status=200, kind="response", **fields):
    block = "\r\n".join([f"HTTP/1.1 {status} Whatever", *http, "", ""]).encode() + body
    warc_headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Target-URI": name,
        "WARC-Payload-Digest": fields.get("digest", f"sha1:{name}"),
        "WARC-Refers-To": fields.get("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{key}: {value}\r\n"
        for key, value in warc_headers.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"
    )


def write_crawl(path, warc_records):
    archive, lines = b"", []
    for warc_record in warc_records:
        location = {
            "filename": "a.warc.gz",
            "offset": len(archive),
            "length": len(warc_record),
        }
        lines.append(f"key 2025 {json.dumps(location)}")
        archive += warc_record
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", archive)
        package.writestr("indexes/index.cdxj", "\n".join(lines))


@given(
    st.binary(max_size=300),
    st.lists(st.sampled_from(CONTENT_ENCODERS), max_size=3),
    st.booleans(),
)
def test_decodes_stacked_encodings(payload, encoders, is_chunked):
    body = payload
    headers = {"content-encoding": ", ".join(name for name, _ in encoders)}
    for _, encoder in encoders:
        body = encoder(body)
    if is_chunked:
        body, headers["transfer-encoding"] = chunked(body), "chunked"
    assert bodies.decode_body(body, headers, 1000) == payload


@pytest.mark.parametrize("coding, pack", [*CONTENT_ENCODERS[1:], ("chunked", chunked)])
def test_rejects_truncated_body(coding, pack):
    body = pack(str(list(range(500))).encode())
    with pytest.raises(bodies.UnreadableBodyError, match="damaged|break off"):
        bodies.decode_body(
            body[: len(body) // 2], {"transfer-encoding": coding}, 10_000
        )


@pytest.mark.parametrize("coding, pack", CONTENT_ENCODERS[1:])
def test_enforces_decompressed_size_limit(coding, pack):
    body = pack(bytes(1_000_000))
    headers = {"content-encoding": coding}
    assert len(bodies.decode_body(body, headers, 1_000_000)) == 1_000_000
    with pytest.raises(bodies.UnreadableBodyError, match="over 999999 bytes"):
        bodies.decode_body(body, headers, 999_999)


@pytest.mark.parametrize(
    "text, codec, content_type",
    [
        (TEXT, "utf-8", ""),
        (TEXT, "koi8-r", 'text/html; Charset="KOI8-R"'),
        (TEXT, "utf-16", "text/html; charset=koi8-r"),
        (TEXT, "utf-8-sig", "text/html; charset=koi8-r"),
        (f"<meta charset=koi8-r>{TEXT}", "cp1251", "text/html; charset=windows-1251"),
        (
            f"<META content='text/html; charset=cp1251'>{TEXT}",
            "cp1251",
            "charset=unheard-of",
        ),
        (f"<meta charset=utf-16>{TEXT}", "utf-8", "text/html"),
        ("“café”", "cp1252", "text/html; charset=iso-8859-1"),
        ("“café”", "cp1252", "text/html"),
        ("日本語①", "cp932", "text/html; charset=Shift_JIS"),
        ("\\ud800", "utf-8", "text/html; charset=unicode_escape"),
    ],
)
def test_charset_detection_follows_browser_rules(text, codec, content_type):
    assert bodies.decode_text(text.encode(codec), content_type) == text


def test_extracts_pages_from_crawl_and_reports_unreadable_records(spark, tmp_path):
    http_headers = ["Content-Type: text/html; charset=koi8-r", "Content-Encoding: gzip"]
    body = chunked(gzip.compress(TEXT.encode("koi8-r")))
    warc_records = [
        record("packed", body, [*http_headers, "Transfer-Encoding: chunked"]),
        record("joined", TEXT.encode(), ["Transfer-Encoding: chunked"]),
        record("by id", kind="revisit", refers_to="<urn:packed>"),
        *[record("by digest", kind="revisit", digest="sha1:packed")] * 2,
        record("empty", http=http_headers),
        record("damaged", b"no gzip", http_headers),
        record("damaged again", kind="revisit", digest="sha1:damaged"),
        record("bomb", gzip.compress(bytes(5000)), http_headers),
        record("orphan", kind="revisit", digest=None),
        record("picture", b"GIF89a", ["Content-Type: image/gif"]),
        record("gone", b"<p>Not found</p>", status=404),
        record("asked", kind="request"),
    ]
    write_crawl(tmp_path / "crawl.wacz", warc_records)
    records_df = with_conflicting_columns(
        warc.read_packages(spark, str(tmp_path)), "html", "fault", "original"
    )
    results = collect_dicts(warc.pages_of(records_df, max_unpacked_bytes=4000))
    assert sorted((row["url"], row["html"], row["fault"]) for row in results) == [
        ("bomb", None, "the body unpacks to over 4000 bytes"),
        ("by digest", TEXT, None),
        ("by digest", TEXT, None),
        ("by id", TEXT, None),
        ("damaged", None, "the gzip data are damaged"),
        ("damaged again", None, "the gzip data are damaged"),
        ("empty", "", None),
        ("joined", TEXT, None),
        ("orphan", None, "the original is missing"),
        ("packed", TEXT, None),
    ]
    assert warc.pages_of(records_df.limit(0)).isEmpty()


def test_pages_round_trip_through_packages(spark, tmp_path):
    rows = [
        *pages(),
        (None, "urn:long", "ab" * 3_000_000),
        (999, "urn:own", "<meta charset=gbk>é"),
    ]
    warc.write_packages(table(spark, SCHEMA, rows), str(tmp_path))
    results = collect_by_id(
        warc.pages_of(warc.read_packages(spark, str(tmp_path))), "page_id"
    )
    assert {
        page_id: (row["url"], row["html"], row["fault"])
        for page_id, row in results.items()
    } == {page_id: (url, html or "", None) for page_id, url, html in rows}
