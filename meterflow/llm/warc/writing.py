"""Write pages to WACZ packages, deduplicating identical payloads.

Each task streams its pages into its own packages. A package contains one WARC file, stored without
ZIP compression to allow range reads, and an index of record offsets. Spark commits the list of
completed packages as a manifest, so readers never see the output of failed or duplicate task
attempts.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, octet_length, sha2, struct, when

from meterflow.llm.arrays import iter_chunks
from meterflow.llm.files import resolve_filesystem
from meterflow.llm.frames import (
    broadcast_if_small,
    materialize,
    text_or_empty,
    valid_text,
)
from meterflow.llm.warc import records
from meterflow.llm.warc.reading import MANIFEST, list_packages
from meterflow.sources.scratch import scratch_scope

PACKAGE_BYTES = 1 << 30

_ARCHIVE_NAME = "data.warc.gz"
# The index is sorted in memory, so roll over to a new package when it reaches this size.
_INDEX_BYTES = 32 << 20
_URL_BYTES_PER_ROW = 128
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"(?:[^:/]*://(?:www\.)?([^/?#]*))?([^#]*)")


class _Capture(NamedTuple):
    url: str
    mime: str
    digest: str
    record: bytes


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per page and return the paths of the resulting packages.

    Among pages with identical payloads, the one with the largest ``page_id`` is written as a
    response record and the rest as revisit records that refer to it. Rows tied for the largest ID,
    such as duplicate rows, are all written as responses. Null IDs sort lowest.

    The payload is the bytes of ``html``, with no size limit, or empty if ``html`` is null. Null or
    empty URLs are written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Empty input produces no packages, and extra columns are ignored.

    Args:
        pages: DataFrame with integer ``page_id``, ``url`` and ``html`` columns. Scanned twice.
        folder: Output folder. Must be accessible to all executors and contain no existing archive.
        captured_at: Capture time for all records. Defaults to now.
        min_revisit_bytes: Smaller payloads are not deduplicated, since a reference saves no space.
        package_bytes: Size at which a task rolls over to a new package.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch)
            for row in chunk.to_pylist()
        )
        captures = (_build_capture(date=date, **row) for row in rows)
        for first in captures:
            name = f"{uuid4().hex}.wacz"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                n_records = _write_package(
                    stream, chain([first], captures), date, package_bytes
                )
            yield pa.record_batch([[name], [n_records]], ["name", "n_records"])

    with scratch_scope(spark):
        annotated_pages = _with_originals(pages, min_revisit_bytes)
        manifest = annotated_pages.mapInArrow(
            write_partition, "name string, n_records long"
        )
        manifest.write.parquet(f"{folder}/{MANIFEST}")
    return list_packages(spark, folder)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ID and URL of the ``original`` to each page that will be written as a revisit.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long").alias("page_id")
    url = valid_text("url").alias("url")
    hashed = pages.select(
        page_id, url, payload.alias("payload"), sha2(payload, 256).alias("sha")
    )
    originals = materialize(
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_copies"),
        )
        .where("n_copies > 1")
    )
    (size,) = originals.agg(
        F.sum(1 + octet_length("original.url") / _URL_BYTES_PER_ROW)
    ).first()
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return (
        hashed.join(broadcast_if_small(originals, size or 0), "sha", "left")
        .withColumn("original", when(is_revisit, col("original")))
        .drop("n_copies")
    )


def _build_capture(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha: str,
    original: dict | None,
    date: str,
) -> _Capture:
    digest = f"sha1:{records.payload_digest(payload)}"
    http_headers = records.build_http_headers(payload)
    headers = {
        "WARC-Type": records.REVISIT if original else records.RESPONSE,
        "WARC-Record-ID": _record_id(sha, date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(sha, date, **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    record = records.serialize_record(
        headers, http_headers if original else http_headers + payload
    )
    return _Capture(
        _target_uri(url), "warc/revisit" if original else "text/html", digest, record
    )


def _record_id(sha: str, date: str, page_id: int | None, url: str) -> str:
    """Return a deterministic ID, so a revisit can refer to an original that is not yet written."""
    return f"<{uuid5(NAMESPACE_URL, f'{url} {date} {page_id} {sha}').urn}>"


def _target_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) or "about:blank"


def _write_package(
    stream: pa.NativeFile, captures: Iterable[_Capture], date: str, package_bytes: int
) -> int:
    """Write captures until the package is full and return the number written."""
    lines = []
    urls = []
    offset = 0
    index_bytes = 0
    archive_hash = hashlib.sha256()
    archive_path = f"archive/{_ARCHIVE_NAME}"
    with ZipFile(stream, "w") as package:
        with package.open(archive_path, "w", force_zip64=True) as archive:
            for capture in captures:
                archive.write(capture.record)
                archive_hash.update(capture.record)
                urls.append(capture.url)
                lines.append(_index_line(capture, date, offset))
                offset, index_bytes = offset + len(capture.record), index_bytes + len(
                    lines[-1]
                )
                if offset >= package_bytes or index_bytes >= _INDEX_BYTES:
                    break
        resources = [
            _resource_descriptor(archive_path, archive_hash.hexdigest(), offset)
        ]
        pages = chain([_PAGE_LIST_HEADER], ({"url": url, "ts": date} for url in urls))
        entries_by_path = {
            "indexes/index.cdxj": sorted(lines),
            "pages/pages.jsonl": map(json.dumps, pages),
        }
        for path, entries in entries_by_path.items():
            content = "".join(f"{entry}\n" for entry in entries).encode()
            package.writestr(path, content, ZIP_DEFLATED)
            resources.append(
                _resource_descriptor(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        metadata = {"profile": "data-package", "wacz_version": "1.1.1", "created": date}
        package.writestr(
            "datapackage.json", json.dumps(metadata | {"resources": resources})
        )
    return len(lines)


def _index_line(capture: _Capture, date: str, offset: int) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host so a site's URLs sort together."""
    host, rest = _HOST_AND_REST.match(capture.url.lower()).groups()
    key = (
        rest if host is None else f"{','.join(reversed(host.split('.')))}){rest or '/'}"
    )
    metadata = {
        "url": capture.url,
        "mime": capture.mime,
        "status": 200,
        "digest": capture.digest,
    }
    location = {
        "filename": _ARCHIVE_NAME,
        "offset": offset,
        "length": len(capture.record),
    }
    return (
        f"{key or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(metadata | location)}"
    )


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
