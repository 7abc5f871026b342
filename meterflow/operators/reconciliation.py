"""Reconciliation of each asset's reported annual usage with the net change in its meter.

Over the year, ``last_meter - first_meter = annual_usage + cut + unread - fallen``:

* *cut* hours are gains exceeding the elapsed time, which the daily cap removes;
* *unread* hours are changes across readings with a null meter, which no step accounts for;
* *fallen* hours are decreases that remain after rollbacks are skipped, which count as zero usage.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, when

from meterflow.functions.numbers import null_to_zero
from meterflow.functions.times import in_trailing_window, moment
from meterflow.operators.capped import usage_ledger
from meterflow.operators.readings import timeline
from meterflow.rules import ANNUAL_DAYS
from meterflow.series import scans

CUT, FALLEN, UNREAD = "cut", "fallen", "unread"

# Adjustments below this threshold are rounding error and are not itemized.
_NEGLIGIBLE_HOURS = 1e-6


def hours_account(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return first and last meter, usage and adjustments per asset with a meter in the year."""
    adjustments = (
        null_to_zero(F.sum(when(col("kind") == kind, col("adjusted")))).alias(
            f"{kind}_hours"
        )
        for kind in (CUT, FALLEN, UNREAD)
    )
    return (
        _meter_movements(readings, as_of)
        .groupBy("asset_id")
        .agg(
            min_by("meter", "read_ts").alias("first_meter"),
            max_by("meter", "read_ts").alias("last_meter"),
            null_to_zero(F.sum("counted")).alias("annual_usage"),
            *adjustments,
        )
    )


def hour_adjustments(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Itemize the cut, fallen and unread hours of :func:`hours_account` by pair of readings."""
    return (
        _meter_movements(readings, as_of)
        .where(F.abs("adjusted") >= _NEGLIGIBLE_HOURS)
        .select(
            "asset_id",
            "kind",
            col("start.read_ts").alias("start_ts"),
            col("read_ts").alias("end_ts"),
            col("start.meter").alias("start_meter"),
            col("meter").alias("end_meter"),
            col("adjusted").alias("hours"),
            "source_code",
        )
    )


def _meter_movements(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the year's non-rollback readings with a meter, each with the previous as ``start``.

    The meter delta between the two is split into ``counted`` and ``adjusted`` hours.
    """
    window_end = moment(as_of)
    prev_reading = col("behind.last_kept")
    is_valid_start = (
        in_trailing_window(prev_reading.read_ts, window_end, ANNUAL_DAYS)
        & prev_reading.meter.isNotNull()
    )
    delta = col("meter") - col("start.meter")
    hours = col("hours")
    is_unread = prev_reading.meter.isNull()
    is_decrease = delta < 0
    return (
        usage_ledger(timeline(readings))
        .where(
            ~col("is_rollback")
            & in_trailing_window(col("read_ts"), window_end, ANNUAL_DAYS)
        )
        .scan(start=scans.last_known(when(is_valid_start, prev_reading)))
        .where(isnotnull("meter"))
        .with_columns(
            counted=when(delta.isNotNull(), hours),
            kind=when(is_unread, UNREAD).when(is_decrease, FALLEN).otherwise(CUT),
            adjusted=when(is_unread, delta)
            .when(is_decrease, -delta)
            .otherwise(delta - hours),
        )
        .rows
    )
