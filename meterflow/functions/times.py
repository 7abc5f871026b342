"""Arithmetic on ``timestamp_ntz`` values, where every day has 24 hours.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert through the session time zone and
give incorrect results around DST transitions, so this module uses intervals and casts instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, regexp_replace, trunc

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = date(1970, 1, 1)


def moment(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return expr(f"INTERVAL '{count:d}' DAY")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL '{count:d}' HOUR")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact signed microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Return the exact microseconds since the Unix epoch."""
    return micros_between(moment(EPOCH), ts)


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return the signed fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the floor of the elapsed days, rather than the number of date boundaries crossed."""
    return floor(days_between(start, end))


def descending_time_key(ts: Column) -> Column:
    """Return a reverse-chronological sort key, for mixing sort directions within a struct."""
    return moment(EPOCH) - ts


def start_of_day(ts: Column) -> Column:
    """Truncate ``ts`` to midnight."""
    return ts.cast("date").cast("timestamp_ntz")


def start_of_month(ts: Column) -> Column:
    """Return the first day of the month containing ``ts``, as a date."""
    return trunc(ts.cast("date"), "month")


def month_label(month: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return regexp_replace(month.cast("string"), r"-\d\d$", "")


def in_trailing_window(ts: Column, end: Column, window_days: int) -> Column:
    """Check whether ``ts`` is in the ``window_days`` days up to ``end``, both bounds inclusive."""
    return ts.between(end - days(window_days), end)


def in_lookback_year(ts: Column, end: Column) -> Column:
    """Check whether ``ts`` is within one calendar year up to ``end``, both bounds inclusive."""
    return ts.between(end - expr("INTERVAL '1' YEAR"), end)
