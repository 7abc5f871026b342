"""Clean readings per alternate serial: deduplicate by meter and timestamp, and validate rates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from meterflow.functions.hashing import with_row_hash
from meterflow.functions.meters import daily_rate, in_meter_range, meter_point
from meterflow.functions.times import descending_time_key, whole_days_between
from meterflow.operators.readings import (
    READING_COLUMNS,
    has_key_and_timestamp,
    timeline,
)
from meterflow.rules import HOURS_PER_DAY, METER_RANGE
from meterflow.series import Series, scans

CLEAN_COLUMNS = (
    *READING_COLUMNS,
    "meter_delta",
    "whole_days",
    "daily_rate",
    "first_seen_ts",
)

# Maximum number of consecutive null rates to fill.
INTERPOLATION_LIMIT = 10


class Bounds(NamedTuple):
    """Inclusive valid ranges for meter values and daily rates."""

    meter: tuple[float, float] = METER_RANGE
    daily_rate: tuple[float, float] = (0, HOURS_PER_DAY)


DEFAULT_BOUNDS = Bounds()


def clean(readings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Drop out-of-range meters, deduplicate by meter and timestamp, and drop out-of-range rates.

    Duplicate meter values keep their latest timestamp. Rates are computed once, before filtering,
    so a dropped row is still the baseline for the next. Each machine's first row has no rate and
    is always dropped.
    """
    return select_clean_columns(clean_series(readings, bounds))


def clean_series(readings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> Series:
    """Return the rows of :func:`clean` as a series, still partitioned for per-machine processing."""
    deduplicated = (
        _filter_meter_bounds(readings, "read_ts", bounds)
        .regroup("meter", **_latest_row())
        .collapse(**_highest_row())
    )
    return _filter_rate_bounds(deduplicated, bounds)


def clean_by_meter(readings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Like :func:`clean`, but ordered by meter, so a backdated reading has negative elapsed days.

    Each timestamp is sorted by its minimum meter but retains its maximum meter.
    """
    deduplicated = (
        _filter_meter_bounds(
            readings.withColumn("place", col("meter")), "place", bounds
        )
        .collapse(meter=F.max("meter"), **_latest_row())
        .regroup("read_ts", place=F.min("place"), **_highest_row())
    )
    return select_clean_columns(_filter_rate_bounds(deduplicated, bounds))


def select_clean_columns(cleaned: Series) -> DataFrame:
    """Select the output columns of a cleaned series."""
    return cleaned.rows.select("*", "row.*").select("ingest_seq", *CLEAN_COLUMNS)


def fingerprint(cleaned: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Add a row hash to each cleaned reading."""
    return with_row_hash(cleaned, CLEAN_COLUMNS, algorithm)


def with_rates(series: Series, **extra_scans: scans.Scan) -> Series:
    """Add ``meter_delta``, ``whole_days`` and ``daily_rate`` relative to the previous row."""
    prev_point = col("before")
    return (
        series.scan(before=scans.previous(meter_point()), **extra_scans)
        .with_columns(
            meter_delta=col("meter") - prev_point.meter,
            whole_days=whole_days_between(prev_point.read_ts, col("read_ts")),
        )
        .with_columns(daily_rate=daily_rate(col("meter_delta"), col("whole_days")))
    )


def interpolate_rates(
    readings: DataFrame, limit: int = INTERPOLATION_LIMIT
) -> DataFrame:
    """Compute daily rates per timestamp and interpolate nulls caused by missing meters.

    The first ``limit`` rows of a gap are linearly interpolated by row position, using the slope
    across the whole gap. Trailing nulls are forward-filled up to the same limit; leading nulls
    are not filled.
    """
    rate = col("daily_rate")
    row_no = col("row_no")
    known_point = when(rate.isNotNull(), struct(row_no, rate))
    left, right = col("left"), col("right")
    gap_offset = row_no - left.row_no
    slope = try_divide(right.daily_rate - left.daily_rate, right.row_no - left.row_no)
    filled_rate = coalesce(left.daily_rate + slope * gap_offset, left.daily_rate)
    deduplicated = timeline(readings, "alt_id").collapse(meter=F.max("meter"))
    return (
        with_rates(deduplicated, row_no=scans.row_number())
        .scan(left=scans.last_known(known_point), right=scans.next_known(known_point))
        .rows.select(
            "alt_id",
            "read_ts",
            rate.alias("raw_rate"),
            when(gap_offset <= limit, filled_rate).alias("daily_rate"),
        )
    )


def _filter_meter_bounds(readings: DataFrame, order_col: str, bounds: Bounds) -> Series:
    usable = readings.where(
        has_key_and_timestamp("alt_id") & in_meter_range(col("meter"), bounds.meter)
    )
    return Series.of(usable, "alt_id", [order_col], sized_like=readings)


def _latest_row() -> dict[str, Column]:
    """Return aggregates for the latest row and the earliest timestamp.

    Ties are broken by the lowest ``ingest_seq``.
    """
    row_values = struct("ingest_seq", "asset_id", "unit", "source_code")
    return {
        "row": min_by(
            row_values, struct(descending_time_key(col("read_ts")), "ingest_seq")
        ),
        "earliest_ts": F.min("read_ts"),
        "read_ts": F.max("read_ts"),
    }


def _highest_row() -> dict[str, Column]:
    """Return aggregates for the row with the highest meter and the earliest timestamp.

    Meters are already deduplicated, so there are no ties.
    """
    return {
        "row": max_by("row", "meter"),
        "earliest_ts": F.min("earliest_ts"),
        "meter": F.max("meter"),
    }


def _filter_rate_bounds(series: Series, bounds: Bounds) -> Series:
    rates = with_rates(
        series, first_seen_ts=scans.aggregate_over_key(F.min, col("earliest_ts"))
    )
    return rates.where(col("daily_rate").between(*bounds.daily_rate))
