"""Detect conflicting meter values and reading dates across sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    unix_date,
    when,
)

from meterflow.functions.meters import interpolate_meter, meter_point
from meterflow.operators.readings import is_usable
from meterflow.rules import HOURS_PER_DAY, TELEMATICS_SOURCE
from meterflow.series import Series, scans


def daily_claims(readings: DataFrame) -> DataFrame:
    """Return the maximum valid meter per asset, calendar day and non-null source."""
    return (
        _usable_with_source(readings)
        .groupBy("asset_id", "read_date", "source_code")
        .agg(F.max("meter").alias("meter"))
    )


def meter_conflicts(readings: DataFrame, tolerance: float = HOURS_PER_DAY) -> DataFrame:
    """Find asset-days where meters differ across sources by more than ``tolerance`` hours.

    The default tolerance allows for a full day of operation between readings.
    """
    return (
        daily_claims(readings)
        .groupBy("asset_id", "read_date")
        .agg(
            count("*").alias("n_sources"),
            F.min(struct("meter", "source_code")).source_code.alias("low_source"),
            F.min("meter").alias("low_meter"),
            F.min(struct(-col("meter"), "source_code")).source_code.alias(
                "high_source"
            ),
            F.max("meter").alias("high_meter"),
        )
        .where(col("high_meter") - col("low_meter") > tolerance)
    )


def date_conflicts(readings: DataFrame) -> DataFrame:
    """Find meter values that two sources report in non-overlapping date ranges."""
    latest_start = struct(-unix_date("first_date"), "source_code")
    return (
        _usable_with_source(readings)
        .groupBy("asset_id", "meter", "source_code")
        .agg(
            F.min("read_date").alias("first_date"),
            F.max("read_date").alias("last_date"),
        )
        .groupBy("asset_id", "meter")
        .agg(
            F.min(struct("last_date", "source_code")).source_code.alias("early_source"),
            F.min("last_date").alias("early_date"),
            F.min(latest_start).source_code.alias("late_source"),
            F.max("first_date").alias("late_date"),
        )
        .withColumn("days_apart", datediff("late_date", "early_date"))
        .where(col("days_apart") > 0)
    )


def check_manual_readings(
    readings: DataFrame, tolerance: float = HOURS_PER_DAY
) -> DataFrame:
    """Validate each manual reading against the previous and next telematics readings.

    This is a bidirectional as-of join, implemented by sorting both kinds into one series.
    """
    is_manual = ~col("source_code").eqNullSafe(TELEMATICS_SOURCE)
    # Null out ingest_seq so telematics rows merge per timestamp and sort before manual rows.
    sequenced = readings.withColumn("ingest_seq", when(is_manual, col("ingest_seq")))
    telematics_point = when(~is_manual, meter_point())
    read_ts = col("read_ts")
    meter = col("meter")
    prev_point = col("before")
    next_point = when(prev_point.read_ts == read_ts, prev_point).otherwise(col("later"))
    is_conflict = (prev_point.meter - meter > tolerance) | (
        meter - next_point.meter > tolerance
    )
    order_cols = ["read_ts", "ingest_seq"]
    return (
        Series.of(
            sequenced.where(is_usable()), "asset_id", order_cols, sized_like=sequenced
        )
        .collapse("source_code", meter=F.max("meter"))
        .scan(
            before=scans.last_known(telematics_point),
            later=scans.next_known(telematics_point),
        )
        .where(is_manual)
        .rows.select(
            "ingest_seq",
            "asset_id",
            "read_ts",
            "meter",
            "source_code",
            prev_point.meter.alias("before_meter"),
            next_point.meter.alias("after_meter"),
            interpolate_meter(prev_point, next_point, read_ts).alias("expected_meter"),
            coalesce(is_conflict, lit(False)).alias("is_conflict"),
        )
    )


def _usable_with_source(readings: DataFrame) -> DataFrame:
    usable = readings.where(is_usable() & col("source_code").isNotNull())
    return usable.withColumn("read_date", col("read_ts").cast("date"))
