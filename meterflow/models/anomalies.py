"""Detect readings that pass the fixed bounds but deviate from their asset's usage profile.

A profile has two parts: the asset's operating hours per weekday and its typical deviation from
them. Upward and downward deviations are estimated separately, since many machines sit idle for
weeks but rarely run far more than usual.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, sqrt, try_divide, when

from meterflow.functions.meters import max_plausible_gain, meter_point
from meterflow.functions.numbers import clamp
from meterflow.functions.times import days_between, moment, start_of_day
from meterflow.operators.ranking import quantile_term, with_rank
from meterflow.operators.readings import points
from meterflow.series import Series, scans

# Standard outlier threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_SCORE = 3.5

# Quantiles that bound the typical residuals, and the z-score of the tail quantiles under a normal
# distribution.
_QUANTILES = {"low": 0.05, "middle": 0.5, "high": 0.95}
_TAIL_DEVIATIONS = 1.645

# Prior standard deviation of an asset's usage in hours per day, and the weight of that prior as a
# number of observed steps.
_PRIOR_SPREAD = 4.0
_PRIOR_STEPS = 3

# Measurement error of a gain, in hours, for whole-hour and for higher-resolution readings.
_COARSE_ERROR, _FINE_ERROR = 1.0, 0.1

_REFERENCE_MONDAY = date(2024, 1, 1)
_WEEKDAYS = range(7)


def score_readings(readings: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score each point whose meter gain since the previous point is plausible.

    ``anomaly_score`` is the distance between the actual and expected gain, in per-asset robust
    standard deviations. These are scaled by step duration and account for the typical resolution
    of the asset's meter readings.
    """
    steps = _with_usage_profile(_plausible_steps(readings))
    columns = ["asset_id", "read_ts", "meter", "meter_gain", "expected_gain"]

    def normalize_residuals(df: DataFrame) -> DataFrame:
        scale = col("scale")
        return df.select(
            *columns,
            ((col("meter_gain") - col("expected_gain")) / scale).alias("departure"),
            (col("squared_errors") / col("n_steps") / scale**2).alias(
                "reading_variance"
            ),
        )

    residual = col("departure")
    median = col("middle")
    n_steps = col("n_ranked")
    quantiles = {
        name: scans.aggregate_over_key(
            F.sum, quantile_term(residual, col("rank"), n_steps, q)
        )
        for name, q in _QUANTILES.items()
    }
    tail = when(residual > median, col("high")).otherwise(col("low"))
    asset_variance = ((tail - median) / _TAIL_DEVIATIONS) ** 2
    variance = (n_steps * asset_variance + _PRIOR_STEPS * _PRIOR_SPREAD**2) / (
        n_steps + _PRIOR_STEPS
    )
    score = F.abs(residual - median) / sqrt(variance + col("reading_variance"))
    return (
        with_rank(steps.reordered(["departure", "read_ts"], normalize_residuals))
        .scan(**quantiles)
        .rows.select(*columns, score.alias("anomaly_score"))
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )


def _plausible_steps(readings: DataFrame) -> Series:
    previous = col("before")
    gain = col("meter") - previous.meter
    return (
        points(readings)
        .scan(before=scans.previous(meter_point()))
        .where(gain.between(0, max_plausible_gain(previous.read_ts, col("read_ts"))))
        .with_columns(
            meter_gain=gain,
            start=days_between(moment(_REFERENCE_MONDAY), previous.read_ts),
            days=days_between(previous.read_ts, col("read_ts")),
            scale=_spread_scale(previous.read_ts, col("read_ts")),
        )
    )


def _spread_scale(start: Column, end: Column) -> Column:
    """Return the standard deviation of a step's gain relative to that of a one-day step.

    Busy and idle periods last for days, so it scales linearly for multi-day steps. Within a day,
    starts and stops average out, so it scales with the square root of the duration. A midnight
    timestamp may be a date-only reading, so its step is treated as at least one day long.
    """
    duration = days_between(start, end)
    maybe_date_only = (start == start_of_day(start)) | (end == start_of_day(end))
    return greatest(duration, when(maybe_date_only, 1.0).otherwise(sqrt(duration)))


def _with_usage_profile(steps: Series) -> Series:
    """Estimate each asset's meter resolution and hours per weekday, prorating gains over time."""
    start, days = col("start"), col("days")
    rate = col("meter_gain") / days
    error = when(col("meter") % 1 == 0, _COARSE_ERROR).otherwise(_FINE_ERROR)
    totals = {
        "squared_errors": scans.aggregate_over_key(F.sum, error**2),
        "n_steps": scans.aggregate_over_key(F.sum, lit(1)),
    }
    exposures, expected = {}, lit(0.0)
    for weekday in _WEEKDAYS:
        exposure, total_days, total_hours = (
            f"{name}_{weekday}" for name in ("own", "observed", "worked")
        )
        exposures[exposure] = _days_spent_on(weekday, start + days) - _days_spent_on(
            weekday, start
        )
        totals[total_days] = scans.aggregate_over_key(F.sum, col(exposure))
        totals[total_hours] = scans.aggregate_over_key(F.sum, col(exposure) * rate)
        expected += when(
            col(exposure) > 0, col(exposure) * try_divide(total_hours, total_days)
        ).otherwise(0)
    return (
        steps.with_columns(**exposures)
        .scan(**totals)
        .with_columns(expected_gain=expected)
    )


def _days_spent_on(weekday: int, days_since_monday: Column) -> Column:
    """Return the fractional days that fell on ``weekday`` since a reference Monday at 00:00."""
    weeks = floor(days_since_monday / 7)
    return weeks + clamp(days_since_monday - 7 * weeks - weekday, 0, 1)
