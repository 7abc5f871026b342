"""Maintain the staging table: the last year of all feeds in one schema, partitioned by month.

There are five load strategies, depending on what is known about the feeds:

* :func:`stage_feeds` makes no assumptions and does a full refresh.
* :func:`roll_forward` reads only the feed rows dated since the last run.
* :func:`stage_delivery` ingests a batch of new rows, regardless of their dates.
* :func:`stage_new_rows` detects the new rows in append-only feeds.
* :func:`restage_changes` detects rows that were inserted, updated or deleted at the source.

Each row is delivered only once, so future-dated rows are *held* in a separate table until they are
due. Once an output directory has that table, the five strategies can be run in any order.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterflow.functions.times import moment
from meterflow.jobs.attempts import READ_STAGE
from meterflow.jobs.staged_year import StagedYear
from meterflow.operators import feeds
from meterflow.runlog import logged_stage
from meterflow.sources.database import Database
from meterflow.sources.inputs import read_input
from meterflow.sources.schemas import enforce_schema
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.tables import Table

STAGING_TABLE = "staged_readings"
QUARANTINE_TABLE = "quarantined_samples"
HELD_TABLE = "held_readings"
REJECTS_TABLE = "rejected_feed_rows"

# A data directory, a database, or feed DataFrames from any source, keyed by table name.
FeedSource = str | Database | feeds.RawFeeds


def read_feeds(
    spark: SparkSession, source: FeedSource, above: Mapping[str, int] | None = None
) -> feeds.RawFeeds:
    """Read the four raw feeds, keyed by table name. A missing or mistyped column raises an error.

    Feeds listed in ``above`` are filtered to rows with a greater ``row_seq``. Database reads are
    materialized immediately, so later passes do not query the database again.
    """

    def read_feed(table: str) -> DataFrame:
        watermark = (above or {}).get(table)
        if isinstance(source, Database):
            return materialize(source.read_input(spark, table, above=watermark))
        if isinstance(source, str):
            df = read_input(spark, source, table)
        else:
            df = enforce_schema(source[table], table)
        return df if watermark is None else df.where(col("row_seq") > watermark)

    with logged_stage(READ_STAGE):
        return {feed.table: read_feed(feed.table) for feed in feeds.FEEDS}


def get_staged_year(spark: SparkSession, output_dir: str) -> StagedYear:
    """Return the staging table in ``output_dir``."""
    return StagedYear(Table(spark, f"{output_dir}/{STAGING_TABLE}"))


def quarantine_samples(
    samples: DataFrame,
    output_dir: str,
    as_of: datetime,
    strict: bool = False,
    ahead: bool = False,
) -> None:
    """Quarantine samples with a non-numeric meter reading or, if ``strict``, raise on the first.

    With ``ahead``, samples dated after ``as_of`` are checked too.
    """
    feed = feeds.allow_future_dates(feeds.SAMPLES) if ahead else feeds.SAMPLES
    invalid_samples = feeds.unreadable_samples(samples, as_of, feed)
    if strict and (sample := invalid_samples.orderBy("row_seq").first()):
        raise ValueError(
            f"oil sample {sample.row_seq}: {sample.meterreading!r} is no number"
        )
    Table(samples.sparkSession, f"{output_dir}/{QUARANTINE_TABLE}").replace(
        invalid_samples
    )


def stage_feeds(
    spark: SparkSession,
    source: FeedSource,
    output_dir: str,
    as_of: datetime,
    strict: bool = False,
    hold_ahead: bool = False,
) -> DataFrame:
    """Overwrite the staging table with the year of feed data up to ``as_of`` and return it.

    With ``hold_ahead``, or if the held table already exists, that table is overwritten too. This
    costs a scan of the dates after ``as_of``, and enables later :func:`stage_delivery` runs.
    """
    staged_year = get_staged_year(spark, output_dir)
    raw = read_feeds(spark, source)
    held_table = _get_held_table(spark, output_dir)
    should_hold = hold_ahead or held_table.exists()
    with logged_stage("staging") as stage:
        quarantine_samples(
            raw[feeds.SAMPLES.table], output_dir, as_of, strict, should_hold
        )
        staged_year.replace(feeds.combine(raw, as_of), as_of)
        if should_hold:
            held_table.replace(
                _filter_future_readings(
                    as_of, _readings_since_lookback_start(raw, as_of)
                )
            )
        stage.n_rows = staged_year.counts().total()
    return staged_year.table.read()


def roll_forward(
    spark: SparkSession,
    source: FeedSource,
    output_dir: str,
    as_of: datetime,
    sweep_days: int = 0,
) -> DataFrame:
    """Advance the staging window to ``as_of`` and return the change counts by feed and month.

    Only feed rows dated after the previous window end are read; the filter is pushed down to the
    scans. ``sweep_days`` starts the range that many days earlier, to pick up late-arriving rows
    dated within those days. The operation is idempotent.
    """
    staged_year = _require_staged_year(spark, output_dir)
    raw = read_feeds(spark, source)
    staged_year.require_not_past(as_of)
    since = moment(staged_year.as_of - timedelta(sweep_days))
    quarantine = Table(spark, f"{output_dir}/{QUARANTINE_TABLE}")
    with logged_stage("staging") as stage, scratch_scope(spark):
        in_read_range = col("sampleddate") > since
        samples = raw[feeds.SAMPLES.table].where(in_read_range)
        samples_to_validate = quarantine.read().where(~in_read_range).union(samples)
        quarantine_samples(
            samples_to_validate,
            output_dir,
            as_of,
            ahead=_get_held_table(spark, output_dir).exists(),
        )
        incoming = materialize(feeds.combine(raw, as_of).where(col("read_ts") > since))
        changes, _ = staged_year.advance(incoming, as_of)
        stage.n_rows = changes.after.total()
    return changes.by_month(spark).withColumnRenamed("n_removed", "n_expired")


def stage_delivery(
    spark: SparkSession, delivery: FeedSource, output_dir: str, as_of: datetime
) -> DataFrame:
    """Incrementally update the staging table to ``as_of`` from a batch of new feed rows.

    Late rows are inserted, expired rows are removed, and future-dated rows are held until they are
    due. Every write is idempotent, so a failed run can be retried with the same delivery.
    Returns this delivery's late rows: staged rows dated at or before the previous ``as_of``.

    A table that was loaded without ``hold_ahead`` is rejected, since no later delivery would
    contain the rows that the load skipped.
    """
    staged_year = get_staged_year(spark, output_dir)
    if staged_year.as_of and not _get_held_table(spark, output_dir).exists():
        raise ValueError(
            f"rows dated after {staged_year.as_of} were not held; restage with hold_ahead"
        )
    return _ingest_feeds(spark, read_feeds(spark, delivery), output_dir, as_of)


def stage_new_rows(
    spark: SparkSession,
    source: FeedSource,
    output_dir: str,
    as_of: datetime,
    overlap: int = 0,
) -> DataFrame:
    """Like :func:`stage_delivery`, but read append-only feeds with an increasing ``row_seq``.

    The table stores a high watermark per feed, and the filter on it is pushed down to the scan, so
    a late row of any date costs no more than an on-time one. The first run reads all rows.
    Watermarks are saved last, so retrying a failed run reads the same rows again.

    In a database, a row can be committed after others with a higher ``row_seq`` have been read. To
    catch it, ``overlap`` is subtracted from each watermark. Re-read rows are not duplicated, but
    they count as part of this delivery.
    """
    if overlap < 0:
        raise ValueError("a negative overlap would skip rows")
    staged_year = get_staged_year(spark, output_dir)
    row_seq = col("row_seq")
    lower_bounds = {
        table: seq - overlap for table, seq in staged_year.last_row_seqs.items()
    }
    new_rows = read_feeds(spark, source, lower_bounds)
    max_seq_dfs = (df.agg(lit(table), F.max(row_seq)) for table, df in new_rows.items())
    watermarks = dict(reduce(DataFrame.union, max_seq_dfs).collect())
    # A feed may grow while it is read. Rows appended after this point are left for the next run.
    delivery = {
        table: df.where(row_seq <= watermarks[table]) for table, df in new_rows.items()
    }
    late_rows = _ingest_feeds(spark, delivery, output_dir, as_of)
    staged_year.note_row_seqs(
        {table: seq for table, seq in watermarks.items() if seq is not None}
    )
    return late_rows


def restage_changes(
    spark: SparkSession, source: FeedSource, output_dir: str
) -> DataFrame:
    """Sync the staging table with the feeds and return the change counts by feed and month.

    Incremental runs miss rows that are updated or deleted at the source. This compares the whole
    staged year with the feeds and rewrites the month partitions that differ, so the result matches
    what :func:`stage_feeds` would write. The table's ``as_of`` is unchanged.
    """
    staged_year = _require_staged_year(spark, output_dir)
    raw = read_feeds(spark, source)
    held_table = _get_held_table(spark, output_dir)
    with logged_stage("staging") as stage, scratch_scope(spark):
        quarantine_samples(
            raw[feeds.SAMPLES.table],
            output_dir,
            staged_year.as_of,
            ahead=held_table.exists(),
        )
        if held_table.exists():
            held_table.replace(
                _filter_future_readings(
                    staged_year.as_of,
                    _readings_since_lookback_start(raw, staged_year.as_of),
                )
            )
        changes = staged_year.restage_changes(feeds.combine(raw, staged_year.as_of))
        stage.n_rows = changes.after.total()
    return changes.by_month(spark)


def reconcile_feeds(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Write the feed rows that staging rejects, and count all raw rows by feed and outcome."""
    raw = read_feeds(spark, data_dir)
    rejects_table = Table(spark, f"{output_dir}/{REJECTS_TABLE}")
    rejected_dfs = (
        feeds.rejected_rows(raw[feed.table], feed, as_of) for feed in feeds.FEEDS
    )
    rejects_table.replace(reduce(DataFrame.unionByName, rejected_dfs))
    staged_counts = (
        feeds.combine(raw, as_of)
        .groupBy("feed_no")
        .agg(lit(feeds.STAGED).alias("outcome"), count("*").alias("n_rows"))
    )
    rejected_counts = (
        rejects_table.read()
        .groupBy("feed_no", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return staged_counts.unionByName(rejected_counts)


def _ingest_feeds(
    spark: SparkSession, raw: feeds.RawFeeds, output_dir: str, as_of: datetime
) -> DataFrame:
    staged_year = get_staged_year(spark, output_dir)
    held_table = _get_held_table(spark, output_dir)
    staged_year.require_not_past(as_of)
    quarantine = Table(spark, f"{output_dir}/{QUARANTINE_TABLE}")
    with logged_stage("staging") as stage:
        samples = raw[feeds.SAMPLES.table]
        invalid_samples = feeds.unreadable_samples(
            samples, as_of, feeds.allow_future_dates(feeds.SAMPLES)
        )
        quarantine.create(invalid_samples.schema)
        quarantine.append(
            invalid_samples.join(quarantine.read(), "row_seq", "left_anti")
        )

        pending = incoming = materialize(_readings_since_lookback_start(raw, as_of))
        for table in (held_table, staged_year.table):
            table.create(incoming.schema)
        if not held_table.is_blank():
            pending = materialize(
                held_table.read().unionByName(
                    feeds.exclude_known_rows(incoming, held_table.read())
                )
            )
        changes, staged_rows = staged_year.advance(pending, as_of)
        held_table.replace(_filter_future_readings(as_of, pending))
        stage.n_rows = changes.after.total()

    previous_as_of = staged_year.previous_as_of
    is_late = col("read_ts") <= moment(previous_as_of) if previous_as_of else lit(False)
    return incoming.where(is_late).join(
        staged_rows.where(is_late), ["feed_no", "row_seq"], "semi"
    )


def _get_held_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/{HELD_TABLE}")


def _readings_since_lookback_start(raw: feeds.RawFeeds, as_of: datetime) -> DataFrame:
    """Return all feed readings since the start of the lookback year, including future dates."""
    return feeds.combine(
        raw, as_of, [feeds.allow_future_dates(feed) for feed in feeds.FEEDS]
    )


def _filter_future_readings(as_of: datetime, readings: DataFrame) -> DataFrame:
    return readings.where(col("read_ts") > moment(as_of))


def _require_staged_year(spark: SparkSession, output_dir: str) -> StagedYear:
    staged_year = get_staged_year(spark, output_dir)
    if staged_year.as_of is None:
        raise FileNotFoundError(f"nothing is staged at {staged_year.table.path}")
    return staged_year
