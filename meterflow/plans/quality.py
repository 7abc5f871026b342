"""Queries that detect and repair data quality issues in meter readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import audit, capped, conflicts, meter_events
from meterflow.plans.common import AS_OF, load_readings
from meterflow.repair import chain, longest, monotone, slips


def last_trusted_reading(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each asset's latest reading, skipping rollbacks, spikes and future-dated readings."""
    return meter_events.last_trusted(load_readings(spark, data_dir), as_of)


def estimate_current_meter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each asset's meter at ``as_of`` from its last trusted reading and blended usage."""
    readings = load_readings(spark, data_dir)
    return meter_events.estimate_meters(
        meter_events.last_trusted(readings, as_of),
        capped.usage_report(readings, as_of),
        as_of,
    )


def service_due_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    service_hours: float = 500,
) -> DataFrame:
    """Forecast the hours and days until each asset reaches its next service interval."""
    return meter_events.next_services(
        estimate_current_meter(spark, data_dir, as_of), service_hours
    )


def out_of_sequence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings below their asset's running maximum, with the reading that set it."""
    return meter_events.out_of_sequence(load_readings(spark, data_dir))


def meter_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent meter resets, as opposed to one-off rollbacks, with carry-over hours."""
    return meter_events.replacements(load_readings(spark, data_dir))


def reporting_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of more than ten days without a usable reading, including ongoing gaps."""
    return meter_events.gaps(load_readings(spark, data_dir), as_of)


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least ten days in which an asset kept reporting the same meter value."""
    return meter_events.idle_stretches(load_readings(spark, data_dir))


def frozen_meter_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a meter was stuck and then caught up, with the hours lost to capping."""
    return meter_events.frozen_spells(load_readings(spark, data_dir))


def suggest_meter_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected meter values for outliers that a single typo would explain."""
    return slips.suggest_corrections(load_readings(spark, data_dir))


def source_meter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an asset's meter values differ by more than 24 hours across sources."""
    return conflicts.meter_conflicts(load_readings(spark, data_dir))


def source_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter values that different sources report on different dates."""
    return conflicts.date_conflicts(load_readings(spark, data_dir))


def check_manual_against_telematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manual reading against the telematics readings before and after it."""
    return conflicts.check_manual_readings(load_readings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delays and out-of-order arrivals per source and month."""
    return audit.arrival_profile(load_readings(spark, data_dir))


def plausible_reading_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each reading by comparing it with the last accepted reading."""
    return chain.accept_plausible(load_readings(spark, data_dir))


def longest_consistent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest non-decreasing subsequence of each asset's meter readings."""
    return longest.keep_longest_run(load_readings(spark, data_dir))


def monotone_meter_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the closest non-decreasing meter series, preserving every reading's date."""
    return monotone.fit_monotone(load_readings(spark, data_dir))
