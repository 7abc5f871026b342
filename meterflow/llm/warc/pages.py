"""Extract HTML pages from WARC records for URL filtering and text extraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_element_at, when

from meterflow.llm.frames import materialize, workspace
from meterflow.llm.warc import bodies, records
from meterflow.llm.warc.reading import with_originals

MAX_DECOMPRESSED_BYTES = 64 << 20

_BATCH_CHARACTERS = 4 << 20
_HTML_TYPE = r"(?i)^\s*(text/html|application/xhtml\+xml|)\s*(;|$)"
_PASSTHROUGH_COLUMNS = (
    "page_id",
    "url",
    "date",
    "record_type",
    "record_id",
    "refers_to_id",
    "stated_digest",
)


def pages_of(
    warc_records: DataFrame, max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Return the ``page_id``, ``url``, ``date``, ``html`` and ``fault`` of each archived page.

    A page is a response or revisit record with a 2xx status and an HTML content type; a missing
    status or content type is also accepted. Bodies are dechunked, decompressed (gzip, deflate,
    Brotli or Zstandard) and decoded to text. A revisit takes the HTML of its original, matched by
    record id or, if it has no ``refers_to_id``, by payload digest. If several originals share that
    digest, the one with the smallest record id is used.

    Pages are never dropped or truncated. ``html`` is null and ``fault`` gives the reason if the
    body is corrupt, it decompresses to more than ``max_unpacked_bytes``, or the original is not
    among the input pages. An empty or null payload produces an empty page, duplicate records
    produce duplicate rows, and empty input returns no rows. Other columns are ignored. HTML is
    shuffled only to join originals to their revisits.
    """
    content_type = try_element_at("http_headers", lit("content-type"))
    captures = warc_records.where(
        col("record_type").isin(records.RESPONSE, records.REVISIT)
        & coalesce(col("http_status").between(200, 299), lit(True))
        & coalesce(content_type.rlike(_HTML_TYPE), lit(True))
    )
    with workspace(warc_records.sparkSession) as persist:
        decoded = materialize(_decode_payloads(captures, max_unpacked_bytes))
        is_unmatched_revisit = (col("record_type") == records.REVISIT) & isnull(
            "original"
        )
        missing_original_error = when(is_unmatched_revisit, "the original is missing")
        return persist(
            with_originals(
                _resolve_revisit_references(decoded), "html", "fault"
            ).select(
                "page_id",
                "url",
                "date",
                coalesce("html", "original.html").alias("html"),
                coalesce("fault", "original.fault", missing_original_error).alias(
                    "fault"
                ),
            )
        )


def _decode_payloads(captures: DataFrame, max_bytes: int) -> DataFrame:
    """Decode each payload into ``html`` or a ``fault``, in batches of bounded decoded size."""

    def decode_record(
        record_type: str, http_headers: list | None, payload: bytes | None
    ) -> tuple:
        if record_type == records.REVISIT:
            return None, None
        headers = dict(http_headers or [])
        try:
            body = bodies.decode_body(payload or b"", headers, max_bytes)
        except bodies.UnreadableBodyError as error:
            return None, str(error)
        return bodies.decode_text(body, headers.get("content-type", "")), None

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_chars = [], 0
            rows = zip(batch["record_type"], batch["http_headers"], batch["payload"])
            for end, row in enumerate(rows, 1):
                results.append(decode_record(*(value.as_py() for value in row)))
                n_chars += len(results[-1][0] or "")
                if n_chars >= _BATCH_CHARACTERS or end == len(batch):
                    passthrough = batch.select(_PASSTHROUGH_COLUMNS)[
                        end - len(results) : end
                    ].columns
                    decoded = (
                        pa.array(column, pa.string()) for column in zip(*results)
                    )
                    yield pa.record_batch(
                        [*passthrough, *decoded],
                        [*_PASSTHROUGH_COLUMNS, "html", "fault"],
                    )
                    results, n_chars = [], 0

    schema = (
        captures.select(*_PASSTHROUGH_COLUMNS)
        .schema.add("html", "string")
        .add("fault", "string")
    )
    return captures.select(*_PASSTHROUGH_COLUMNS, "http_headers", "payload").mapInArrow(
        decode_batches, schema
    )


def _resolve_revisit_references(decoded: DataFrame) -> DataFrame:
    """Fill in ``refers_to_id`` for revisits that reference their original only by digest."""
    is_unresolved = (col("record_type") == records.REVISIT) & isnull("refers_to_id")
    unresolved = decoded.where(is_unresolved).drop("refers_to_id")
    originals = (
        decoded.where(col("record_type") == records.RESPONSE)
        .groupBy("stated_digest")
        .agg(F.min("record_id").alias("refers_to_id"))
    )
    return decoded.where(~is_unresolved).unionByName(
        unresolved.join(originals, "stated_digest", "left")
    )
