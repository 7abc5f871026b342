"""Capped usage method: hours between readings, excluding rollbacks and capped at 24 per day.

A step is the interval between consecutive non-rollback readings. Window averages include only
fully contained steps and divide by the full window length, so usage for assets with sparse
readings is underestimated rather than extrapolated.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from meterflow.functions.aggregates import last_non_null
from meterflow.functions.blends import (
    average_name,
    renormalized_blend,
    select_window_weights,
)
from meterflow.functions.meters import (
    capped_hours,
    in_meter_range,
    is_rollback,
    meter_point,
)
from meterflow.functions.numbers import null_to_zero
from meterflow.functions.times import days, days_between, in_trailing_window, moment
from meterflow.operators.readings import deduplicate_meters, merge_instants, timeline
from meterflow.rules import ANNUAL_DAYS, BLEND_WEIGHTS, HOURS_PER_DAY, WINDOW_DAYS
from meterflow.series import Series, scans


def flag_rollbacks(history: Series) -> Series:
    """Return one row per timestamp with ``meter_delta``, ``elapsed_days`` and ``is_rollback``."""
    prev_point = col("before")
    return (
        merge_instants(deduplicate_meters(history))
        .scan(before=scans.previous(meter_point()))
        .with_columns(
            meter_delta=col("meter") - prev_point.meter,
            elapsed_days=days_between(prev_point.read_ts, col("read_ts")),
            is_rollback=is_rollback(meter_point(), prev_point),
        )
    )


def usage_ledger(history: Series, daily_cap: float = HOURS_PER_DAY) -> Series:
    """Return one row per timestamp with the step that ends at that timestamp.

    ``start_ts``, ``step_gain`` and ``hours`` are null for rollbacks and each key's first row.
    Those rows are retained because they can still supply a report's latest reading.
    """
    rollback_flag = is_rollback(meter_point(), col("behind.previous"))
    start = when(~rollback_flag, col("behind.last_kept"))
    usage_hours = capped_hours(
        col("step_gain"), col("start_ts"), col("read_ts"), daily_cap
    )
    return (
        merge_instants(deduplicate_meters(history))
        .scan(behind=scans.previous_and_last_kept(meter_point(), is_rollback))
        .with_columns(
            is_rollback=rollback_flag,
            start_ts=start.read_ts,
            step_gain=col("meter") - start.meter,
        )
        .with_columns(hours=when(has_step(), usage_hours))
    )


def has_step() -> Column:
    """Return whether a ledger row ends a step."""
    return col("start_ts").isNotNull()


def hours_within(start: Column, end: Column) -> Column:
    """Sum the hours of steps fully contained between ``start`` and ``end``, inclusive."""
    in_window = (col("start_ts") >= start) & (col("read_ts") <= end)
    return null_to_zero(F.sum(when(in_window, col("hours"))))


def latest_reading() -> list[Column]:
    """Return aggregates for each field's latest non-null value, possibly from different rows."""
    return [
        last_non_null("alt_id", "read_ts").alias("alt_id"),
        last_non_null("meter", "read_ts").alias("meter"),
        F.max("read_ts").alias("read_ts"),
        last_non_null("source_code", "read_ts").alias("source_code"),
    ]


def window_bounds(as_of: date | Column, windows: Sequence[int] = WINDOW_DAYS) -> Column:
    """Build a struct with the start of each report window and their shared ``end``."""
    end = as_of if isinstance(as_of, Column) else moment(as_of)
    lengths = sorted({*windows, ANNUAL_DAYS})
    starts = ((end - days(length)).alias(f"start_{length}") for length in lengths)
    return struct(end.alias("end"), *starts)


def summarize(
    ledger: DataFrame,
    group_cols: Sequence[str],
    bounds: Column,
    windows: Sequence[int] = WINDOW_DAYS,
    weights: Mapping[int, float] = BLEND_WEIGHTS,
    daily_limit: float = HOURS_PER_DAY,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Build one report row per ledger group in a single aggregation, including idle groups.

    ``bounds`` holds the :func:`window_bounds` of each row's report. ``extras`` adds aggregates.
    """

    def window_hours(length: int) -> Column:
        return hours_within(bounds[f"start_{length}"], bounds["end"])

    return aggregate_report(
        ledger, group_cols, window_hours, windows, weights, daily_limit, extras
    )


def aggregate_report(
    df: DataFrame,
    group_cols: Sequence[str],
    window_hours: Callable[[int], Column],
    windows: Sequence[int] = WINDOW_DAYS,
    weights: Mapping[int, float] = BLEND_WEIGHTS,
    daily_limit: float = HOURS_PER_DAY,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate arbitrary readings into a report, as in :func:`summarize`.

    ``window_hours`` maps a window length in days to the aggregate expression for its usage hours.
    """

    def daily_average(length: int) -> Column:
        return least(window_hours(length) / length, lit(daily_limit)).alias(
            average_name(length)
        )

    annual_usage = window_hours(ANNUAL_DAYS).alias("annual_usage")
    return (
        df.groupBy(*group_cols)
        .agg(*latest_reading(), *map(daily_average, windows), annual_usage, *extras)
        .withColumn(
            "weighted_avg_usage",
            renormalized_blend(select_window_weights(windows, weights)),
        )
    )


def is_active() -> Column:
    """Return whether a report row has any usage in the last year."""
    return col("annual_usage") > 0


def usage_report(
    readings: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = WINDOW_DAYS,
    weights: Mapping[int, float] = BLEND_WEIGHTS,
    daily_limit: float = HOURS_PER_DAY,
    keep_idle: bool = False,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Report each asset's latest reading, daily window averages, annual hours and weighted average.

    The latest reading is reported as is, even if it is a rollback or dated after ``as_of``.
    ``daily_limit`` caps only the averages; steps are always capped at 24 hours per day.
    ``extras`` adds aggregates over each asset's ledger.
    """
    ledger = usage_ledger(timeline(readings)).rows
    bounds = window_bounds(as_of, windows)
    report = summarize(
        ledger, ["asset_id"], bounds, windows, weights, daily_limit, extras
    )
    return report if keep_idle else report.where(is_active())


def deltas(readings: DataFrame) -> DataFrame:
    """Return one reading per asset and timestamp, with deltas from the previous reading."""
    return flag_rollbacks(timeline(readings)).rows.select(
        "asset_id",
        "alt_id",
        "read_ts",
        "meter",
        "source_code",
        "meter_delta",
        "elapsed_days",
        "is_rollback",
    )


def steps(
    readings: DataFrame, per_asset: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Compute the usage hours between consecutive non-rollback readings.

    ``per_asset`` transforms each asset's steps, reusing their partitioning to avoid a shuffle.
    """
    ledger = usage_ledger(timeline(readings)).where(has_step())
    columns = (
        "asset_id",
        "start_ts",
        col("read_ts").alias("end_ts"),
        col("step_gain").alias("meter_delta"),
        "hours",
    )
    return ledger.per_key(lambda df: per_asset(df.select(*columns)))


def usage_per_window(
    readings: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = WINDOW_DAYS,
    daily_limit: float = HOURS_PER_DAY,
) -> DataFrame:
    """Return usage and reading counts per asset and window, including idle assets."""
    end = moment(as_of)

    def window_totals(length: int) -> Column:
        is_counted = ~col("is_rollback") & in_trailing_window(
            col("read_ts"), end, length
        )
        return struct(
            lit(length).alias("window_days"),
            count_if(is_counted).alias("n_readings"),
            hours_within(end - days(length), end).alias("hours"),
        )

    return (
        usage_ledger(timeline(readings))
        .rows.groupBy("asset_id")
        .agg(array(*map(window_totals, windows)).alias("windows"))
        .select("asset_id", inline("windows"))
        .withColumn(
            "avg_daily", least(col("hours") / col("window_days"), lit(daily_limit))
        )
    )


def meter_summary(readings: DataFrame) -> DataFrame:
    """Return each asset's first timestamp, latest reading, max valid meter and rollback count."""
    peak = F.max(when(in_meter_range(col("meter")), struct("meter", "read_ts")))
    return (
        flag_rollbacks(timeline(readings))
        .rows.groupBy("asset_id")
        .agg(
            F.min("read_ts").alias("first_seen_ts"),
            *latest_reading(),
            peak.alias("peak"),
            count("*").alias("n_instants"),
            count_if("is_rollback").alias("n_rollbacks"),
        )
        .select(
            "asset_id",
            "alt_id",
            "first_seen_ts",
            "read_ts",
            "meter",
            "source_code",
            col("peak.meter").alias("max_meter"),
            col("peak.read_ts").alias("max_meter_ts"),
            "n_instants",
            "n_rollbacks",
        )
    )
