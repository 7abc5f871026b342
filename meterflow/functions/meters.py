"""Business rules for meter readings and the deltas between them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, lit, struct, try_divide, when

from meterflow.functions.numbers import clamp, null_to_zero
from meterflow.functions.times import (
    days_between,
    hours_between,
    micros_between,
    whole_days_between,
)
from meterflow.rules import HOURS_PER_DAY, METER_RANGE, SOURCE_PRIORITY


def meter_point() -> Column:
    """Build a non-null struct of ``read_ts`` and ``meter`` that sorts by timestamp."""
    return struct("read_ts", "meter")


def is_rollback(current: Column, before: Column) -> Column:
    """Check whether the meter decreased since the previous point. False if either is null."""
    return coalesce(current.meter < before.meter, lit(False))


def in_meter_range(meter: Column, bounds: tuple[float, float] = METER_RANGE) -> Column:
    """Check whether a meter value is within ``bounds``, inclusive."""
    return meter.between(*bounds)


def source_rank(source: Column, priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """Rank a source by priority, with 1 highest. Unlisted and null sources share the last rank."""
    ranks = [when(source == code, rank) for rank, code in enumerate(priority, start=1)]
    return coalesce(*ranks, lit(len(priority) + 1))


def daily_rate(meter_delta: Column, whole_days: Column) -> Column:
    """Return the meter delta per whole day, or the delta itself if less than a day has elapsed."""
    return coalesce(try_divide(meter_delta, whole_days), meter_delta)


def capped_hours(
    meter_delta: Column, start: Column, end: Column, daily_cap: float = HOURS_PER_DAY
) -> Column:
    """Clamp a delta to the hours a machine can run from ``start`` to ``end``. Null becomes 0."""
    return clamp(
        meter_delta, 0.0, hours_between(start, end) * (daily_cap / HOURS_PER_DAY)
    )


def max_plausible_gain(start: Column, end: Column) -> Column:
    """Allow 24 hours per full or partial day, since many readings have a date but no time."""
    return HOURS_PER_DAY * ceil(days_between(start, end))


def interpolate_meter(before: Column, after: Column, ts: Column) -> Column:
    """Linearly interpolate the meter value at ``ts`` between two points, which may coincide."""
    elapsed_micros = micros_between(before.read_ts, ts)
    fraction = try_divide(elapsed_micros, micros_between(before.read_ts, after.read_ts))
    return before.meter + (after.meter - before.meter) * null_to_zero(fraction)


def span_rate(
    meter_range: Column,
    first_ts: Column,
    last_ts: Column,
    max_rate: float = HOURS_PER_DAY,
) -> Column:
    """Divide a meter range by whole days elapsed. Null for zero days or a rate above ``max_rate``."""
    rate = try_divide(meter_range, whole_days_between(first_ts, last_ts))
    return when(rate <= max_rate, rate)
