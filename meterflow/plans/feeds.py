"""Queries and jobs over the four raw feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import record, staging
from meterflow.operators import feeds, fleet
from meterflow.plans.common import AS_OF, output_folder
from meterflow.sources.inputs import read_input


def conform_maintenance_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Conform maintenance rows, dropping invalid serials, unread meters and excluded sources."""
    return _load_conformed_feed(spark, data_dir, feeds.MAINTENANCE, as_of)


def conform_sample_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Conform and deduplicate engine oil samples, quarantining those with unparseable meters."""
    samples = read_input(spark, data_dir, feeds.SAMPLES.table)
    staging.quarantine_samples(samples, output_folder(spark, output_dir), as_of, strict)
    return feeds.conform(samples, feeds.SAMPLES, as_of)


def conform_inspection_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Conform field inspections with an hour-meter value to the readings schema."""
    return _load_conformed_feed(spark, data_dir, feeds.INSPECTIONS, as_of)


def conform_telematics_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Conform telematics hour-meter reports to the readings schema and deduplicate them."""
    return _load_conformed_feed(spark, data_dir, feeds.TELEMATICS, as_of)


def stage_feed_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    strict: bool = False,
    hold_ahead: bool = False,
) -> DataFrame:
    """Overwrite the staging table with the last year of all four feeds.

    With ``hold_ahead``, rows dated after ``as_of`` are deferred to later loads.
    """
    output_dir = output_folder(spark, output_dir)
    return staging.stage_feeds(spark, data_dir, output_dir, as_of, strict, hold_ahead)


def roll_staging_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    since: datetime = datetime(2025, 1, 20),
    sweep_days: int = 0,
) -> DataFrame:
    """Incrementally advance the staging table's one-year window and return row change counts.

    If the staging table does not exist, it is first initialized as of ``since``. Late-arriving rows
    are added if they are dated within ``sweep_days`` before the end of the previous window.
    """
    output_dir = output_folder(spark, output_dir)
    if staging.get_staged_year(spark, output_dir).as_of is None:
        staging.stage_feeds(spark, data_dir, output_dir, since)
    return staging.roll_forward(spark, data_dir, output_dir, as_of, sweep_days)


def meter_record_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one monotonic meter series per asset from all feeds, adjusted for replacements."""
    return record.publish_record(
        spark, data_dir, output_folder(spark, output_dir), as_of
    )


def feed_reject_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Count raw feed rows by outcome (staged or reject reason) and save the rejected rows."""
    return staging.reconcile_feeds(
        spark, data_dir, output_folder(spark, output_dir), as_of
    )


def feed_coverage_gain(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each asset's coverage across all feeds with the maintenance feed alone."""
    return fleet.coverage_gain(
        feeds.combine_with_duplicates(staging.read_feeds(spark, data_dir), as_of)
    )


def _load_conformed_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed, as_of: datetime
) -> DataFrame:
    return feeds.conform(read_input(spark, data_dir, feed.table), feed, as_of)
