"""Span and ratio usage methods, which divide by the days observed rather than the window length.

Both take cleaned readings, end their windows at the latest reading across the fleet, round to
one decimal place and return null when there is insufficient data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, try_divide, when

from meterflow.functions.aggregates import last_non_null, stable_sum
from meterflow.functions.blends import average_name, summed_blend, select_window_weights
from meterflow.functions.hashing import with_row_hash
from meterflow.functions.meters import span_rate
from meterflow.functions.numbers import round_tenth
from meterflow.functions.times import days, whole_days_between
from meterflow.rules import BLEND_WEIGHTS, HOURS_PER_DAY, MEAN_YEAR_DAYS, WINDOW_DAYS
from meterflow.sources.scratch import materialize

SERIAL_PAIR = ("asset_id", "alt_id")


def materialize_for_reports(cleaned: DataFrame) -> DataFrame:
    """Materialize the columns that the reports need, since each report scans its input twice."""
    return materialize(cleaned.drop("ingest_seq", "unit", "daily_rate"))


def span_report(
    cleaned: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    weights: Mapping[int, float] = BLEND_WEIGHTS,
    algorithm: str = "sha256",
    daily_limit: float = HOURS_PER_DAY,
) -> DataFrame:
    """Compute usage per window as meter range / days observed. Rates above the limit are null."""

    def compute_average(in_window: Column) -> Column:
        meter = when(in_window, col("meter"))
        read_ts = when(in_window, col("read_ts"))
        return span_rate(
            F.max(meter) - F.min(meter), F.min(read_ts), F.max(read_ts), daily_limit
        )

    return _build_report(cleaned, compute_average, windows, weights, algorithm)


def ratio_report(
    cleaned: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    weights: Mapping[int, float] = BLEND_WEIGHTS,
    algorithm: str = "sha256",
) -> DataFrame:
    """Compute usage as total gain / total days. A step counts fully in each window it ends in."""

    def compute_average(in_window: Column) -> Column:
        gain = stable_sum(when(in_window, col("meter_delta")))
        return try_divide(gain, F.sum(when(in_window, col("whole_days"))))

    return _build_report(cleaned, compute_average, windows, weights, algorithm)


def annualize(cleaned: DataFrame) -> DataFrame:
    """Annualize usage per serial pair from its first cleaned reading, not ``first_seen_ts``."""
    return (
        cleaned.dropna(subset=SERIAL_PAIR)
        .groupBy(*SERIAL_PAIR)
        .agg(
            F.min("read_ts").alias("first_ts"),
            F.max("read_ts").alias("last_ts"),
            stable_sum(col("meter_delta")).alias("total_hours"),
        )
        .select("*", _yearly_usage(col("total_hours"), col("first_ts"), col("last_ts")))
    )


def deduplicate_by_alt_id(report: DataFrame) -> DataFrame:
    """Keep the row with the highest meter for each alternate serial."""
    best_row = min_by(struct(*report.columns), struct(-col("meter"), "asset_id"))
    return report.groupBy("alt_id").agg(best_row.alias("best")).select("best.*")


def _yearly_usage(hours: Column, first_ts: Column, last_ts: Column) -> Column:
    daily_usage = try_divide(hours, whole_days_between(first_ts, last_ts))
    return round_tenth(daily_usage * MEAN_YEAR_DAYS).alias("avg_yearly_usage")


def _build_report(
    cleaned: DataFrame,
    average_fn: Callable[[Column], Column],
    windows: Sequence[int],
    weights: Mapping[int, float],
    algorithm: str,
) -> DataFrame:
    """Compute all window averages, the latest reading and yearly usage in a single aggregation."""
    latest_ts = cleaned.agg(F.max("read_ts")).scalar()
    averages = [
        round_tenth(average_fn(col("age") <= days(length))).alias(average_name(length))
        for length in windows
    ]
    total_hours = stable_sum(col("meter_delta"))
    report = (
        cleaned.dropna(subset=SERIAL_PAIR)
        .withColumn("age", latest_ts - col("read_ts"))
        .groupBy(*SERIAL_PAIR)
        .agg(
            *averages,
            last_non_null("meter", "read_ts").alias("meter"),
            F.max("read_ts").alias("read_ts"),
            last_non_null("source_code", "read_ts").alias("source_code"),
            _yearly_usage(total_hours, F.min("first_seen_ts"), F.max("read_ts")),
            F.min("age").alias("latest_age"),
        )
        .where(col("latest_age") <= days(max(windows)))
        .drop("latest_age")
        .withColumn(
            "weighted_avg_usage", summed_blend(select_window_weights(windows, weights))
        )
    )
    return with_row_hash(report, report.drop(*SERIAL_PAIR).columns, algorithm)
