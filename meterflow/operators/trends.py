"""Usage over time: a daily calendar, prorated windows, rolling averages and trend lines."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from meterflow.functions.blends import average_name
from meterflow.functions.numbers import clamp
from meterflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    days,
    days_between,
    in_trailing_window,
    micros_between,
    moment,
)
from meterflow.operators import capped
from meterflow.operators.readings import points, timeline
from meterflow.rules import ANNUAL_DAYS, HOURS_PER_DAY, WINDOW_DAYS
from meterflow.series import scans


def daily_calendar(steps: DataFrame, end: date, n_days: int = ANNUAL_DAYS) -> DataFrame:
    """Prorate each step's hours by calendar day for the ``n_days`` days before ``end``."""
    window_start = moment(end) - days(n_days)
    start = col("start")
    stop = col("stop")
    day = col("day")
    first_day = greatest(floor(start / MICROS_PER_DAY), lit(0))
    last_day = least(ceil(stop / MICROS_PER_DAY), lit(n_days)) - 1
    overlap = least(stop, (day + 1) * MICROS_PER_DAY) - greatest(
        start, day * MICROS_PER_DAY
    )
    return (
        steps.where((col("end_ts") > window_start) & (col("start_ts") < moment(end)))
        .select(
            "asset_id",
            "hours",
            micros_between(window_start, col("start_ts")).alias("start"),
            micros_between(window_start, col("end_ts")).alias("stop"),
        )
        .withColumn("day", explode(sequence(first_day, last_day)))
        .groupBy(
            "asset_id", date_add(lit(end), day.cast("int") - n_days).alias("usage_date")
        )
        .agg(
            F.sum(col("hours") * overlap / (stop - start)).alias("hours"),
            (F.sum(overlap) / MICROS_PER_HOUR).alias("covered_hours"),
        )
    )


def prorated_usage(
    steps: DataFrame, as_of: datetime, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute usage per asset and window, prorated to avoid bias from sparse readings.

    A step that crosses a window boundary contributes in proportion to its overlap, and the average
    divides by the days that steps cover. Windows with no overlapping steps are omitted.
    """
    start, stop = col("start"), col("stop")

    def aggregate_window(window_days: int) -> Column:
        overlap = clamp(stop, -window_days, 0) - clamp(start, -window_days, 0)
        return struct(
            lit(window_days).alias("window_days"),
            F.sum(col("hours") * try_divide(overlap, stop - start)).alias("hours"),
            F.sum(overlap).alias("covered_days"),
        )

    return (
        steps.withColumn("start", days_between(moment(as_of), col("start_ts")))
        .withColumn("stop", days_between(moment(as_of), col("end_ts")))
        .groupBy("asset_id")
        .agg(array(*map(aggregate_window, windows)).alias("windows"))
        .select("asset_id", inline("windows"))
        .where(col("covered_days") > 0)
        .withColumn("avg_daily", col("hours") / col("covered_days"))
    )


def rolling_averages(
    readings: DataFrame, windows: Sequence[int] = (10, 30)
) -> DataFrame:
    """Compute the capped window averages as of the end of each step.

    A sliding frame would re-sum the whole window for each row. Instead, a marker row for each
    window start is sorted in with the steps, so a window sum is the difference of two running sums.
    """
    ledger = capped.usage_ledger(timeline(readings)).where(capped.has_step())
    end = col("read_ts")
    total = col("total")
    days_back = col("days_back")

    def build_event(ts: Column, n_days: int, hours: Column) -> Column:
        # A marker's negative days_back sorts it before a step that starts at the same time.
        return struct(
            ts.alias("at"), lit(-n_days).alias("days_back"), hours.alias("hours")
        )

    def compute_average(n_days: int) -> Column:
        hours = F.sum(when(days_back == 0, total).when(days_back == -n_days, -total))
        return clamp(hours / n_days, 0.0, HOURS_PER_DAY).alias(average_name(n_days))

    step_event = build_event(col("start_ts"), 0, col("hours"))
    markers = (build_event(end - days(n_days), n_days, lit(0.0)) for n_days in windows)
    event_columns = "asset_id", "read_ts", inline(array(step_event, *markers))
    return (
        ledger.reordered(["at", "days_back"], lambda df: df.select(*event_columns))
        .scan(total=scans.running_sum(col("hours")))
        .per_key(
            lambda df: df.groupBy("asset_id", "read_ts").agg(
                *map(compute_average, windows)
            )
        )
    )


def meter_trend(
    readings: DataFrame, as_of: datetime, n_days: int = ANNUAL_DAYS
) -> DataFrame:
    """Fit a least-squares line to each asset's meter values in the ``n_days`` up to ``as_of``."""
    end = moment(as_of)
    # Integer microseconds are exact as doubles, so nearby timestamps remain distinct.
    offset_micros = micros_between(end, col("read_ts")).cast("double")
    return (
        points(readings)
        .where(in_trailing_window(col("read_ts"), end, n_days))
        .rows.groupBy("asset_id")
        .agg(
            count("*").alias("n_points"),
            (regr_slope("meter", offset_micros) * MICROS_PER_DAY).alias(
                "hours_per_day"
            ),
            regr_intercept("meter", offset_micros).alias("meter_at_as_of"),
        )
        .where(col("n_points") >= 2)
    )
