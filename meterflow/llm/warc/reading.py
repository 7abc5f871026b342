"""Read WARC records from ZIP packages in place, without extracting them.

Each stage returns a DataFrame: packages, ZIP members, index entries and records. Index entries are
partitioned by byte range, so many tasks can read one large package in parallel, and filtering the
entries means that only the matching ranges are fetched.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from gzip import BadGzipFile
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    from_json,
    get,
    lit,
    raise_error,
    regexp_replace,
    split,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow.llm.files import resolve_filesystem
from meterflow.llm.frames import broadcast_if_small, materialize, workspace
from meterflow.llm.warc import records, zips
from meterflow.sources.filesystem import HadoopFolder

MANIFEST = "manifest"
# Records that start within one span are fetched in one read, unless a large gap separates them.
SPAN_BYTES = 1 << 20

_TASK_BYTES = 64 << 20
_MAX_GAP_BYTES = 32 << 10
_ROWS_PER_BATCH = 4096
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_ARCHIVE = r"(?i)\.warc(\.gz)?$"
_INDEX = r"(?i)\.cdxj?(\.gz)?$"
_INDEX_FIELDS = "url", "mime", "digest", "filename", "offset", "length"


def read_packages(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read a folder's records, optionally filtering :func:`read_index` rows by ``predicate``."""
    with workspace(spark) as persist:
        entries = read_index(list_packages(spark, folder))
        return read_records(
            persist(entries if predicate is None else entries.where(predicate))
        )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's manifest, falling back to all its ZIP files."""
    if HadoopFolder(spark, folder).has(MANIFEST):
        path = concat(lit(f"{folder}/"), "name")
        return spark.read.parquet(f"{folder}/{MANIFEST}").select(path.alias("package"))
    reader = spark.read.options(pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select(col("path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """List members per ``package``, with ``name``, ``method``, ``start``, ``length``, ``crc``."""

    def parse_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package,) in _iter_rows(batches):
            with _open_package(package) as file:
                for members in batched(zips.iter_members(file), _ROWS_PER_BATCH):
                    columns = [[package] * len(members), *zip(*members)]
                    yield pa.record_batch(columns, ["package", *zips.Member._fields])

    schema = (
        "package string, name string, method long, start long, length long, crc long"
    )
    return (
        _repartition_reads(packages.select("package"))
        .distinct()
        .mapInArrow(parse_members, schema)
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Read the CDXJ indexes of each ``package``, returning one row per index line.

    Each row has the record's ``url``, ``timestamp``, ``mime`` and ``digest``, plus its byte range
    in the package as ``start`` and ``length``. To avoid silently dropping records, the job fails if
    a package has archives but no index, or if a line does not point into an archive that is stored
    without ZIP compression.
    """
    members = materialize(list_members(packages))
    archives, indexes = (
        members.where(col("name").rlike(pattern)) for pattern in (_ARCHIVE, _INDEX)
    )
    if unindexed := archives.join(indexes, "package", "anti").first():
        raise zips.DamagedPackage(f"{unindexed.package}: {unindexed.name} has no index")

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, *member in _iter_rows(batches):
            with _open_package(package) as file:
                for lines in batched(
                    _iter_index_lines(file, zips.Member(*member)), _ROWS_PER_BATCH
                ):
                    yield pa.record_batch(
                        [[package] * len(lines), lines], ["package", "line"]
                    )

    parts = split(col("line").cast("string"), " ", 3)
    fields = from_json(
        get(parts, 2), ", ".join(f"{name} string" for name in _INDEX_FIELDS)
    )
    entries = (
        _repartition_reads(indexes)
        .mapInArrow(read_lines, "package string, line binary")
        .select("package", get(parts, 1).alias("timestamp"), fields.alias("entry"))
        .withColumn("filename", col("entry.filename"))
    )
    stored_archives = archives.where(col("method") == zips.STORED).withColumn(
        "filename", regexp_replace("name", "^archive/", "")
    )
    offset, length = (
        col("entry")[name].try_cast("long") for name in ("offset", "length")
    )
    in_bounds = (offset >= 0) & (length > 0) & (offset + length <= col("length"))
    error_message = format_string(
        "%s: no stored archive holds %s", "package", to_json("entry")
    )
    return entries.join(
        broadcast_if_small(stored_archives), ["package", "filename"], "left"
    ).select(
        "entry.url",
        "timestamp",
        "entry.mime",
        "entry.digest",
        "package",
        when(in_bounds, col("start") + offset)
        .otherwise(raise_error(error_message))
        .alias("start"),
        length.alias("length"),
    )


def read_records(entries: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Fetch and parse the record for each row of a materialized :func:`read_index` result.

    Returns ``package`` and ``start``; ``page_id``, ``url``, ``date``, ``record_type``,
    ``record_id``, ``refers_to_id`` and ``stated_digest`` from the WARC headers; ``http_status``
    and ``http_headers`` from the HTTP message; and the raw ``payload``, with its
    ``payload_bytes`` and ``payload_digest``.

    The three payload columns are null for revisits; see :func:`with_originals`. Missing headers are
    also null. Records are read in full regardless of size, duplicate entries produce duplicate
    rows, and empty input produces no rows. A corrupt record fails the job with an error that names
    its package.
    """
    header_by_column = {
        "page_id": "warc-page-id",
        "url": "warc-target-uri",
        "date": "warc-date",
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "refers_to_id": "warc-refers-to",
        "stated_digest": "warc-payload-digest",
    }
    schema = pa.schema(
        dict.fromkeys([*header_by_column, "payload_digest", "package"], pa.string())
        | {"payload": pa.binary(), "start": pa.int64()}
        | {
            "http_status": pa.string(),
            "http_headers": pa.map_(pa.string(), pa.string()),
        }
    )

    def fetch_batch(
        file: pa.NativeFile, package: str, ranges: list[tuple[int, int]]
    ) -> pa.RecordBatch:
        span_start = ranges[0][0]
        data = zips.read_range(file, span_start, max(map(sum, ranges)) - span_start)
        rows = []
        for start, length in ranges:
            headers, payload, *http = records.parse_record(
                data[start - span_start : start - span_start + length]
            )
            digest = None if payload is None else records.payload_digest(payload)
            rows.append(
                (
                    *map(headers.get, header_by_column.values()),
                    digest,
                    package,
                    payload,
                    start,
                    *http,
                )
            )
        return pa.record_batch(list(zip(*rows)), schema=schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, rows in groupby(_iter_rows(batches), itemgetter(0)):
            with _open_package(package) as file:
                for ranges in coalesce_ranges((row[1:] for row in rows), span_bytes):
                    yield fetch_batch(file, package, ranges)

    # Size partitions by bytes to fetch: Spark cannot estimate the work from the tiny index rows.
    (n_bytes,) = entries.agg(F.sum("length")).first()
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil((n_bytes or 0) / _TASK_BYTES))
    fetched = (
        entries.select("package", "start", "length")
        .repartition(n_tasks, "package", floor(col("start") / span_bytes))
        .sortWithinPartitions("package", "start")
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )
    typed_columns = {
        "page_id": col("page_id").try_cast("long"),
        "date": col("date").try_cast("timestamp"),
        "http_status": col("http_status").try_cast("int"),
        "payload_bytes": F.length("payload").cast("long"),
    }
    return fetched.withColumns(typed_columns)


def with_originals(warc_records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and for revisits whose original is not in the input.
    The input is materialized first, so drop the payload unless it is needed. Revisits are shuffled
    with all their columns, other records with only ``columns``. Adaptive query execution handles
    the skew from pages with many revisits.
    """
    warc_records = materialize(warc_records.drop("original"))
    is_revisit = col("record_type").eqNullSafe(records.REVISIT)
    revisits = warc_records.where(is_revisit)
    non_revisits = warc_records.where(~is_revisit)
    original = F.struct(*columns).alias("original")
    originals = materialize(
        non_revisits.select(col("record_id").alias("refers_to_id"), original)
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id", "semi")
        .dropDuplicates(["refers_to_id"])
    )
    resolved = revisits.join(originals, "refers_to_id", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], span_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, length)`` ranges so that nearby ranges share a single read."""
    group = []
    for start, length in ranges:
        if group and (
            start - group[0][0] >= span_bytes or start - sum(group[-1]) > _MAX_GAP_BYTES
        ):
            yield group
            group = []
        group.append((start, length))
    if group:
        yield group


def _repartition_reads(df: DataFrame) -> DataFrame:
    """Repartition by row count, capped at the shuffle partitions, to parallelize per-row reads."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, min(df.count(), max_partitions)), *df.columns)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (
            zips.DamagedPackage,
            BadGzipFile,
            EOFError,
            struct.error,
            zlib.error,
        ) as error:
            raise zips.DamagedPackage(f"{package}: {error}") from error


def _iter_index_lines(file: pa.NativeFile, index: zips.Member) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank and ``!meta`` lines."""
    chunks = zips.read_member(file, index)
    partial_line = b""
    if index.name.lower().endswith(".gz"):
        chunks = zips.inflate(chunks, _GZIP_WINDOW_BITS)
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )
