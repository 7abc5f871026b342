"""Test lossless WACZ round trips and reading externally created packages. All pages are synthetic."""

import gzip
import json
import zipfile
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1, sha256
from io import BytesIO
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from meterflow.llm import frames, warc
from meterflow.llm.warc import zips
from meterflow.llm.warc.reading import coalesce_ranges
from tests.llm.support import (
    collect_by_id,
    generate_paragraph,
    collect_dicts,
    table,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 2, 20, 12, tzinfo=UTC)


def pages():
    rng = Random(30)
    bodies = [generate_paragraph(rng, 20, "bb") for _ in range(80)]
    bodies += [bodies[0]] * 40 + [bodies[1], None, "", "x", "x", "é" * 3_000_000]
    bodies.append("a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00😀")
    rng.shuffle(bodies)
    return [
        (i - 5, f"https://www.example.org/{i}", body) for i, body in enumerate(bodies)
    ]


def read_back(spark, package_dir):
    return warc.with_originals(
        warc.read_packages(spark, str(package_dir)), "page_id", "payload"
    )


def write_external_package(
    path, index_name, compression=zipfile.ZIP_STORED, offset_shift=0
):
    """Write a gzipped and an uncompressed WARC, plus an index with string offsets and lengths."""
    lines = [b'!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        for name, encoder in (("a.warc.gz", gzip.compress), ("ü.warc", bytes)):
            archive = b""
            for url in (f"urn:{name}:1", f"urn:{name}:2"):
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                record = encoder(
                    f"{header}Content-Length: 4\r\n\r\nbody\r\n\r\n".encode()
                )
                location = {
                    "offset": str(len(archive) + offset_shift),
                    "length": str(len(record) - offset_shift),
                }
                lines.append(
                    b"key 2025 " + json.dumps(location | {"filename": name}).encode()
                )
                archive += record
            package.writestr(f"archive/{name}", archive, compression)
        index = b"\n".join(lines)
        if index_name.endswith(".gz"):
            index = gzip.compress(index[:50]) + gzip.compress(index[50:])
        package.writestr(index_name, index)


@pytest.mark.parametrize("broadcast_rows, min_bytes", [(0, 0), (999, 2)])
def test_round_trip_preserves_every_page(
    spark, tmp_path, monkeypatch, broadcast_rows, min_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = pages()
    pages_df = table(spark, SCHEMA, rows).coalesce(2)
    assert (
        warc.write_packages(
            pages_df, str(tmp_path), CAPTURED_AT, min_bytes, 9000
        ).count()
        > 8
    )
    results = collect_by_id(read_back(spark, tmp_path), "page_id")
    last_id_by_html = {html or "": page_id for page_id, _, html in rows}
    assert len(results) == len(rows)
    for page_id, url, html in rows:
        row = results[page_id]
        payload = (html or "").encode()
        last_id = last_id_by_html[html or ""]
        assert (row["url"], row["date"]) == (url, CAPTURED_AT)
        if page_id == last_id or len(payload) < min_bytes:
            assert (row["record_type"], row["original"]) == ("response", None)
            assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
            assert row["payload_digest"] == b32encode(sha1(payload).digest()).decode()
        else:
            assert (row["record_type"], row["payload"]) == ("revisit", None)
            assert row["original"] == {"page_id": last_id, "payload": payload}


def test_package_is_readable_with_standard_tools(spark, tmp_path):
    warc.write_packages(
        table(spark, SCHEMA, pages()).coalesce(1), str(tmp_path), CAPTURED_AT
    )
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            content = package.read(resource["path"])
            assert resource["hash"] == f"sha256:{sha256(content).hexdigest()}"
        archive = gzip.decompress(package.read("archive/data.warc.gz"))
        lines = package.read("indexes/index.cdxj").splitlines()
    assert (
        archive.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(lines) == len(pages())
    )
    assert lines == sorted(lines)
    assert lines[0].startswith(b"org,example)/0 20250220120000 {")


def test_handles_edge_case_rows_and_ignores_files_from_failed_tasks(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (2, "", "a"),
        (None, "#x", "a"),
        (None, "!y", "b"),
    ]
    rows.append((3, "x\r\nWARC-Type: é", "c"))
    warc.write_packages(
        with_conflicting_columns(table(spark, SCHEMA, rows), "sha", "payload"),
        str(tmp_path),
    )
    (tmp_path / "unfinished.wacz").write_bytes(b"PK")
    result_df = read_back(spark, tmp_path).select(
        "page_id", "url", "record_type", "original.page_id"
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (1, "about:blank", "revisit", 2): 1,
        (2, "about:blank", "response", None): 2,
        (None, "#x", "revisit", 2): 1,
        (None, "!y", "response", None): 1,
        (3, "x%0D%0AWARC-Type:%20é", "response", None): 1,
    }
    with pytest.raises(Exception, match="already exists"):
        warc.write_packages(table(spark, SCHEMA, rows), str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert warc.write_packages(table(spark, SCHEMA, []), str(tmp_path)).count() == 0
    assert read_back(spark, tmp_path).count() == 0


def test_package_read_is_parallel_and_skips_filtered_records(spark, tmp_path):
    warc.write_packages(table(spark, SCHEMA, pages()).coalesce(1), str(tmp_path))
    index_df = frames.materialize(
        warc.read_index(warc.list_packages(spark, str(tmp_path)))
    )
    partition_ids_df = warc.read_records(index_df, span_bytes=2000).select(
        spark_partition_id()
    )
    assert partition_ids_df.distinct().count() > 1

    (path,), corrupt_entry = tmp_path.glob("*.wacz"), index_df.first()
    with path.open("r+b") as file:
        # Deliberately corrupt one record.
        file.seek(corrupt_entry.start + corrupt_entry.length // 2)
        file.write(b"broken")
    valid_df = warc.read_packages(spark, str(tmp_path), col("url") != corrupt_entry.url)
    assert valid_df.count() == len(pages()) - 1
    with pytest.raises(Exception, match=f"DamagedPackage: .*{path.name}"):
        warc.read_records(index_df).count()


def test_reads_external_packages(spark, tmp_path, monkeypatch):
    write_external_package(tmp_path / "plain one.zip", "indexes/index.cdx")
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_external_package(tmp_path / "wide.wacz", "indexes/index.cdx.gz")
    results = collect_dicts(warc.read_packages(spark, str(tmp_path)))
    urls = [f"urn:{name}:{i}" for name in ("a.warc.gz", "ü.warc") for i in (1, 1, 2, 2)]
    assert sorted(row["url"] for row in results) == urls
    assert {(row["record_type"], row["payload"]) for row in results} == {
        ("resource", b"body")
    }


@pytest.mark.parametrize(
    "settings, fault",
    [
        (["notes.txt"], "has no index"),
        (["index.cdxj", zipfile.ZIP_DEFLATED], "no stored archive holds"),
        (["index.cdxj", zipfile.ZIP_STORED, 3], "not a whole WARC record"),
    ],
)
def test_raises_if_package_does_not_support_random_access(
    spark, tmp_path, settings, fault
):
    write_external_package(tmp_path / "bad.wacz", *settings)
    with pytest.raises(Exception, match=f"bad.wacz: .*{fault}"):
        warc.read_packages(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zip64_limit", [10, 2000, zipfile.ZIP64_LIMIT])
def test_reads_members_from_zip_and_zip64_central_directories(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "empty": b"",
        "ü/noise": Random(1).randbytes(3000),
        "large": b"ab" * 3_000_000,
    }
    file = BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"PK\x05\x06" + b"\x00" * 40
        for compression in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            for name, content in contents.items():
                package.writestr(f"{compression}{name}", content, compression)
    assert (b"PK\x06\x06" in file.getvalue()[-200:]) == (zip64_limit <= 2000)
    reader = pa.BufferReader(file.getvalue())
    extracted = {
        member.name: b"".join(zips.read_member(reader, member))
        for member in zips.iter_members(reader)
    }
    assert extracted == {
        f"{compression}{name}": contents[name]
        for compression in (0, 8)
        for name in contents
    }
    for truncated in (b"", file.getvalue()[:-100]):
        with pytest.raises(zips.DamagedPackage, match="cut short"):
            list(zips.iter_members(pa.BufferReader(truncated)))


def test_reads_member_beyond_4_gib_offset(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"content")
    with pa.OSFile(file.name) as reader:
        (member,) = zips.iter_members(reader)
        assert member.start > 5 << 30
        assert zips.read_range(reader, member.start, member.length) == b"content"


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 10), (90, 500), (590, 5), (900_000, 1)]
    assert list(coalesce_ranges(ranges, 100)) == [ranges[:3], [ranges[3]], [ranges[4]]]
    assert list(coalesce_ranges(ranges, 1 << 20)) == [ranges[:4], [ranges[4]]]
