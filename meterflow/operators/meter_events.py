"""Event detection on each asset's meter history: faults, resets, gaps and idle periods."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnull,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from meterflow.functions.meters import capped_hours, max_plausible_gain, meter_point
from meterflow.functions.numbers import null_to_zero
from meterflow.functions.times import days, days_between, moment
from meterflow.operators.readings import points
from meterflow.rules import WINDOW_DAYS
from meterflow.series import Series, scans

# A meter is considered replaced when REPLACEMENT_POINTS consecutive points are all below
# REPLACEMENT_SHARE times the minimum of the preceding REPLACEMENT_POINTS points.
REPLACEMENT_POINTS = 3
REPLACEMENT_SHARE = 0.5


def meter_faults(asset_points: Series) -> DataFrame:
    """Return points where the meter decreased (``rollback``) or rose too fast (``spike``)."""
    prev_point = col("before")
    return (
        asset_points.scan(before=scans.previous(meter_point()))
        .rows.select(
            "asset_id",
            "read_ts",
            _fault_against(prev_point).alias("kind"),
            "meter",
            prev_point.read_ts.alias("prev_ts"),
            prev_point.meter.alias("prev_meter"),
        )
        .where(col("kind").isNotNull())
    )


def last_trusted(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each asset's latest point up to ``as_of``, excluding rollbacks and spikes."""
    row_no = col("row_no")
    trusted_row_no = when(_fault_against(col("before")).isNull(), row_no)
    return (
        points(readings)
        .where(col("read_ts") <= moment(as_of))
        .scan(before=scans.previous(meter_point()), row_no=scans.row_number())
        .rows.groupBy("asset_id")
        .agg(
            max_by("read_ts", trusted_row_no).alias("trusted_ts"),
            max_by("meter", trusted_row_no).alias("trusted_meter"),
            F.max("read_ts").alias("latest_ts"),
            max_by("meter", row_no).alias("latest_meter"),
            (F.max(row_no) - F.max(trusted_row_no)).alias("n_skipped"),
        )
    )


def estimate_meters(
    trusted: DataFrame, report: DataFrame, as_of: datetime
) -> DataFrame:
    """Extrapolate each asset's last trusted meter to ``as_of`` using its blended daily usage."""
    age_days = days_between(col("trusted_ts"), moment(as_of))
    daily_usage = null_to_zero(col("weighted_avg_usage"))
    return trusted.join(
        report.select("asset_id", "weighted_avg_usage"), "asset_id", "left"
    ).select(
        "asset_id",
        "trusted_ts",
        "trusted_meter",
        age_days.alias("age_days"),
        daily_usage.alias("weighted_avg_usage"),
        (col("trusted_meter") + daily_usage * age_days).alias("estimated_meter"),
    )


def next_services(estimates: DataFrame, interval_hours: float) -> DataFrame:
    """Estimate when each asset reaches the next ``interval_hours`` multiple past its trusted meter.

    ``estimates`` comes from :func:`estimate_meters`. ``due_in_days`` is null for idle assets.
    """
    service_meter = (floor(col("trusted_meter") / interval_hours) + 1) * float(
        interval_hours
    )
    hours_left = service_meter - col("estimated_meter")
    return estimates.select(
        "asset_id",
        "estimated_meter",
        service_meter.alias("service_meter"),
        hours_left.alias("hours_left"),
        try_divide(hours_left, "weighted_avg_usage").alias("due_in_days"),
        (hours_left <= 0).alias("is_due"),
    )


def out_of_sequence(readings: DataFrame) -> DataFrame:
    """Return points below their asset's running maximum, with the first point at that peak."""
    peak_sort_key = struct((-col("meter")).alias("depth"), "read_ts")
    peak_meter = -col("peak.depth")
    return (
        points(readings)
        .scan(peak=scans.running_min(peak_sort_key))
        .where(col("meter") < peak_meter)
        .rows.select(
            "asset_id",
            "read_ts",
            "meter",
            col("peak.read_ts").alias("peak_ts"),
            peak_meter.alias("peak_meter"),
            (peak_meter - col("meter")).alias("shortfall"),
        )
    )


def flag_replacements(asset_points: Series) -> Series:
    """Add ``is_replacement`` (first point of a new meter) and ``earlier`` (preceding points)."""
    prev_points = col("earlier")
    next_meters = col("later")
    is_replacement = (
        (size(prev_points) == REPLACEMENT_POINTS)
        & (size(next_meters) == REPLACEMENT_POINTS - 1)
        & (
            greatest("meter", array_max(next_meters))
            < REPLACEMENT_SHARE * array_min(prev_points.meter)
        )
    )
    return asset_points.scan(
        earlier=scans.previous_few(meter_point(), REPLACEMENT_POINTS),
        later=scans.following_few(col("meter"), REPLACEMENT_POINTS - 1),
    ).with_columns(is_replacement=is_replacement)


def replacements(readings: DataFrame) -> DataFrame:
    """Return sustained meter resets, with the offset to add to the new meter to get total hours."""
    prev_point = get("earlier", 0)
    return (
        flag_replacements(points(readings))
        .where(col("is_replacement"))
        .scan(carried_hours=scans.running_sum(prev_point.meter - col("meter")))
        .rows.select(
            "asset_id",
            "read_ts",
            col("meter").alias("new_meter"),
            prev_point.read_ts.alias("old_ts"),
            prev_point.meter.alias("old_meter"),
            "carried_hours",
        )
    )


def gaps(
    readings: DataFrame, as_of: datetime, min_days: int = min(WINDOW_DAYS)
) -> DataFrame:
    """Return data gaps longer than ``min_days``, up to ``as_of``. Open gaps have a null end."""
    start_ts = col("read_ts")
    next_point = col("after")
    end_ts = coalesce(next_point.read_ts, moment(as_of))
    return (
        points(readings)
        .where(start_ts <= moment(as_of))
        .scan(after=scans.next_value(meter_point()))
        .where(end_ts > start_ts + days(min_days))
        .rows.select(
            "asset_id",
            start_ts.alias("gap_start"),
            next_point.read_ts.alias("gap_end"),
            days_between(start_ts, end_ts).alias("gap_days"),
            (next_point.meter - col("meter")).alias("meter_gain"),
        )
    )


def idle_stretches(readings: DataFrame, min_days: int = 10) -> DataFrame:
    """Return runs of consecutive points with a constant meter lasting at least ``min_days``."""
    start_ts = col("start_ts")
    end_ts = col("end_ts")
    return (
        _flat_runs(readings)
        .where(end_ts >= start_ts + days(min_days))
        .withColumns(
            {"idle_days": days_between(start_ts, end_ts), "is_ongoing": isnull("after")}
        )
        .drop("after")
    )


def frozen_spells(readings: DataFrame) -> DataFrame:
    """Return runs where the meter was stuck while the machine must have been operating.

    The next gain is implausible measured from the run's last point but plausible from its first.
    ``uncounted_hours`` is the part of that gain that the capped method discards.
    """
    start_ts = col("start_ts")
    end_ts = col("end_ts")
    next_point = col("after")
    gain = next_point.meter - col("meter")
    return (
        _flat_runs(readings)
        .where(gain > max_plausible_gain(end_ts, next_point.read_ts))
        .where(gain <= max_plausible_gain(start_ts, next_point.read_ts))
        .select(
            "*",
            next_point.read_ts.alias("catch_up_ts"),
            gain.alias("catch_up_gain"),
            (gain - capped_hours(gain, end_ts, next_point.read_ts)).alias(
                "uncounted_hours"
            ),
        )
        .drop("after")
    )


def _flat_runs(readings: DataFrame) -> DataFrame:
    """Return constant-meter runs of two or more points, with the next point as ``after``."""
    meter, run_start = col("meter"), col("start")
    is_run_start = ~meter.eqNullSafe(col("meter_before"))
    is_run_end = ~meter.eqNullSafe(col("after.meter"))
    return (
        points(readings)
        .scan(
            meter_before=scans.previous(meter),
            after=scans.next_value(meter_point()),
            row_no=scans.row_number(),
        )
        # Keep only run boundaries, so each run's end row directly follows its start row.
        .where(is_run_start != is_run_end)
        .scan(start=scans.previous(struct("read_ts", "row_no")))
        .where(is_run_end)
        .rows.select(
            "asset_id",
            run_start.read_ts.alias("start_ts"),
            col("read_ts").alias("end_ts"),
            "meter",
            (col("row_no") - run_start.row_no + 1).alias("n_points"),
            "after",
        )
    )


def _fault_against(prev_point: Column) -> Column:
    gain = col("meter") - prev_point.meter
    max_gain = max_plausible_gain(prev_point.read_ts, col("read_ts"))
    return when(gain < 0, "rollback").when(gain > max_gain, "spike")
