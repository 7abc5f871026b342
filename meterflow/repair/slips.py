"""Suggest corrections for typos in meter readings."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat,
    flatten,
    floor,
    lit,
    size,
    struct,
    transform,
)

from meterflow.functions.feed_checks import PLACEHOLDER_METER
from meterflow.functions.meters import (
    max_plausible_gain,
    interpolate_meter,
    meter_point,
)
from meterflow.operators.readings import points
from meterflow.rules import HOURS_PER_DAY
from meterflow.series import scans

# The place values of the digits in a valid meter reading.
_PLACE_VALUES = (1, 10, 100, 1_000, 10_000, 100_000)


def suggest_corrections(readings: DataFrame) -> DataFrame:
    """Return outliers that a single typo would explain, each with a suggested meter value.

    A point is an outlier if its two neighbours are consistent with each other and it lies more
    than 24 operating hours outside their range. Of the candidates within that range, the one
    closest to the linearly interpolated value is suggested. ``n_candidates`` counts the distinct
    values in range; if there are several, ``is_ambiguous`` is set and the suggestion is only a
    guess. Placeholder values for unread meters are neither corrected nor used as neighbours.
    """
    meter = col("meter")
    prev_point = col("before")
    next_point = col("after")
    has_consistent_neighbours = (next_point.meter - prev_point.meter).between(
        0, max_plausible_gain(prev_point.read_ts, next_point.read_ts)
    )
    is_within_tolerance = meter.between(
        prev_point.meter - HOURS_PER_DAY, next_point.meter + HOURS_PER_DAY
    )
    expected_meter = col("expected_meter")
    valid_candidates = F.filter(
        concat(*_generate_candidate_corrections(meter)),
        lambda candidate: candidate.meter.between(prev_point.meter, next_point.meter),
    )
    scored_candidates = transform(
        "fitting",
        lambda candidate: struct(
            F.abs(candidate.meter - expected_meter), candidate.alias("offer")
        ),
    )
    n_candidates = size(array_distinct("fitting.meter"))
    return (
        points(readings)
        .where(meter != PLACEHOLDER_METER)
        .scan(
            before=scans.previous(meter_point()), after=scans.next_value(meter_point())
        )
        .where(has_consistent_neighbours & ~is_within_tolerance)
        .with_columns(
            expected_meter=interpolate_meter(prev_point, next_point, col("read_ts"))
        )
        .with_columns(fitting=valid_candidates)
        .with_columns(best=array_min(scored_candidates).offer)
        .where(col("best").isNotNull())
        .rows.select(
            "asset_id",
            "read_ts",
            "meter",
            prev_point.meter.alias("before_meter"),
            next_point.meter.alias("after_meter"),
            col("best.meter").alias("suggested_meter"),
            "best.slip",
            n_candidates.alias("n_candidates"),
            (n_candidates > 1).alias("is_ambiguous"),
        )
    )


def _generate_candidate_corrections(meter: Column) -> Iterator[Column]:
    """Yield one array of ``(meter, slip)`` candidate corrections for each type of typo."""

    def get_digit(place_value: Column) -> Column:
        return floor(meter / place_value) % 10

    def make_candidate(value: Column, typo_type: str) -> Column:
        return struct(value.alias("meter"), lit(typo_type).alias("slip"))

    def swap_adjacent_digits(place_value: Column) -> Column:
        return make_candidate(
            meter
            + 9 * place_value * (get_digit(place_value) - get_digit(place_value * 10)),
            "swapped_digits",
        )

    def substitute_digit(place_value: Column) -> Column:
        return transform(
            lit(list(range(10))),
            lambda new_digit: make_candidate(
                meter + place_value * (new_digit - get_digit(place_value)),
                "wrong_digit",
            ),
        )

    yield array(
        make_candidate(meter * 10, "shifted_point"),
        make_candidate(meter / 10, "shifted_point"),
    )
    yield transform(lit(list(_PLACE_VALUES[:-1])), swap_adjacent_digits)
    yield flatten(transform(lit(list(_PLACE_VALUES[1:])), substitute_digit))
