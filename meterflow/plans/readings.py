"""Queries that load, clean and sort raw readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import deliveries
from meterflow.jobs.staging import read_feeds
from meterflow.operators import cleaning, feeds, outliers, readings, text_lines
from meterflow.plans.common import AS_OF, load_readings, output_folder
from meterflow.sources.inputs import read_input


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw readings, dropping exact duplicates, trimming strings and nulling invalid meters."""
    return readings.extract(read_input(spark, data_dir, "meter_readings"))


def parse_text_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the text input into typed readings and quarantine the unparseable lines."""
    lines = read_input(spark, data_dir, "text_readings")
    return deliveries.load_text_delivery(
        lines, output_folder(spark, output_dir), strict
    )


def validate_text_readings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count text lines per source and verdict. If ``strict``, fail on the first malformed line."""
    lines = read_input(spark, data_dir, "text_readings")
    if strict:
        deliveries.require_well_formed(lines)
    return text_lines.verdict_counts(lines)


def pick_by_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one full row per machine and timestamp, by highest meter and then source priority."""
    return readings.best_per_instant(load_readings(spark, data_dir))


def sorted_reading_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the readings sorted by machine and time, with time, meter and fleet-wide ranks."""
    extracted = extract_readings(spark, data_dir)
    return deliveries.export_history(extracted, output_folder(spark, output_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep readings with a valid meter and daily rate, deduplicated by meter and timestamp."""
    return cleaning.clean(load_readings(spark, data_dir))


def clean_readings_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings and drop those with a daily rate outside their machine's IQR bounds."""
    return outliers.clean_without_outliers(load_readings(spark, data_dir))


def clean_in_meter_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings in meter order, dropping those with out-of-order timestamps."""
    return cleaning.clean_by_meter(load_readings(spark, data_dir))


def clean_feeds_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean the four feeds, keeping at most one reading per machine and calendar day."""
    daily_readings = feeds.readings_by_day(read_feeds(spark, data_dir), as_of)
    return cleaning.clean(daily_readings).drop("ingest_seq")


def hash_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 row hash of each cleaned reading for change detection."""
    hashed = cleaning.fingerprint(clean_readings(spark, data_dir))
    return hashed.select("alt_id", "read_ts", "row_hash")


def interpolate_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily rates where meter values are missing, up to ten readings into each gap."""
    return cleaning.interpolate_rates(load_readings(spark, data_dir))


def trim_rates_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's typical daily rate, iteratively removing outliers until none remain."""
    return outliers.trim_until_stable(load_readings(spark, data_dir))
