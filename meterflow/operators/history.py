"""Point-in-time snapshots of the capped report, and the actual usage after each snapshot."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from meterflow.functions.times import days, start_of_month
from meterflow.operators import capped
from meterflow.operators.readings import timeline
from meterflow.rules import ANNUAL_DAYS, WINDOW_DAYS
from meterflow.series import scans

FORECAST_DAYS = 30

_REPORT_KEY = ("as_of", "asset_id")


def usage_history(readings: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build the capped report as of the start of each date, using only readings up to that time.

    A step depends only on earlier readings, so a single ledger is reused for all dates.
    """
    return _ledger_per_date(readings, dates, lookahead_days=0, per_asset=_build_reports)


def history_with_outcomes(
    readings: DataFrame, dates: Sequence[date], horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return :func:`usage_history` plus ``outcome``, the mean daily usage over the horizon."""
    cutoff = col("bounds.end")
    future_hours = when(col("start_ts") >= cutoff, col("hours")).otherwise(0.0)
    outcome = (F.sum(future_hours) / horizon_days).alias("outcome")
    # Rows after the cutoff only feed the outcome. Mask their values to avoid leakage in the report.
    masked_cols = {
        name: when(col("read_ts") <= cutoff, col(name))
        for name in ("alt_id", "meter", "read_ts", "source_code")
    }
    return _ledger_per_date(
        readings,
        dates,
        horizon_days,
        lambda ledger: _build_reports(ledger.withColumns(masked_cols), [outcome]),
    )


def reportable_months(readings: DataFrame, end_date: date) -> list[date]:
    """Return month starts up to ``end_date`` with a reading in the preceding year, oldest first."""
    month = col("month")
    months = readings.select(start_of_month(col("read_ts")).alias("month")).where(
        month <= end_date
    )
    next_months = explode(
        array(*(add_months(month, offset) for offset in range(1, 13)))
    )
    month_starts = (
        months.distinct()
        .select(next_months.alias("month"))
        .where(month <= end_date)
        .distinct()
    )
    return sorted(row.month for row in month_starts.collect())


def _ledger_per_date(
    readings: DataFrame,
    dates: Sequence[date],
    lookahead_days: int,
    per_asset: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """For each date, return the ledger rows from a year before it to ``lookahead_days`` after it.

    Older rows contribute no hours and are replicated only if they may hold the last non-null serial
    or source, so the cost is linear rather than quadratic in the history length. ``per_asset``
    reduces the exploded rows within the tasks that produce them.
    """
    null_flags = struct(
        isnull("alt_id").alias("serial"), isnull("source_code").alias("source")
    )
    read_ts = col("read_ts")
    next_null_flags = col("next_lacks")
    may_be_last_non_null = (~null_flags.serial & next_null_flags.serial) | (
        ~null_flags.source & next_null_flags.source
    )

    def explode_by_date(df: DataFrame) -> DataFrame:
        return (
            _with_bounds(df.withColumn("as_of", explode(lit(sorted(set(dates))))))
            .where(read_ts <= col("bounds.end") + days(lookahead_days))
            .where(
                (read_ts >= col(f"bounds.start_{ANNUAL_DAYS}")) | may_be_last_non_null
            )
        )

    ledger = capped.usage_ledger(timeline(readings)).scan(
        next_lacks=scans.next_value(null_flags)
    )
    return ledger.per_key(lambda df: per_asset(explode_by_date(df)))


def _with_bounds(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bounds", capped.window_bounds(col("as_of").cast("timestamp_ntz"))
    )


def _build_reports(ledger: DataFrame, extras: Sequence[Column] = ()) -> DataFrame:
    """Build report rows for active assets from the output of :func:`_ledger_per_date`."""
    compacted = _with_bounds(_compact_ledger(ledger))
    reports = capped.summarize(compacted, _REPORT_KEY, col("bounds"), extras=extras)
    return reports.where(capped.is_active())


def _compact_ledger(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate ledger rows that are equivalent for both the report and its outcome.

    Aggregating strings forces a sort aggregate. Putting them in the grouping key lets this step
    use a hash aggregate, leaving only a few rows per report for the downstream sort.
    """
    window_lengths = sorted({*WINDOW_DAYS, ANNUAL_DAYS})
    in_windows = (
        col("start_ts") >= col(f"bounds.start_{length}") for length in window_lengths
    )
    is_future = col("start_ts") >= col("bounds.end")
    # Windows are nested, so counting the bounds at or before a step's start identifies its windows.
    window_bucket = sum(flag.cast("int") for flag in (*in_windows, is_future))
    group_cols = (
        "alt_id",
        "source_code",
        isnull("meter"),
        isnull("read_ts"),
        window_bucket,
    )
    return ledger.groupBy(*_REPORT_KEY, *group_cols).agg(
        F.min("start_ts").alias("start_ts"),
        max_by("meter", "read_ts").alias("meter"),
        F.max("read_ts").alias("read_ts"),
        F.sum("hours").alias("hours"),
    )
