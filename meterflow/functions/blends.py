"""Weighted blends that combine a report's window averages into one daily average."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from meterflow.functions.numbers import null_to_zero, round_tenth
from meterflow.rules import BLEND_WEIGHTS


def average_name(window_days: int) -> str:
    """Return the report column name for a window's daily average."""
    return f"avg_daily_{window_days}d"


def select_window_weights(
    windows: Collection[int], weights: Mapping[int, float]
) -> dict[int, float]:
    """Filter ``weights`` to the given windows, preserving the order of ``weights``."""
    return {
        window_days: weight
        for window_days, weight in weights.items()
        if window_days in windows
    }


def renormalized_blend(weights: Mapping[int, float] = BLEND_WEIGHTS) -> Column:
    """Return the weighted mean of the positive averages, or null if there are none."""
    weighted_total = total_weight = lit(0.0)
    for window_days, weight in weights.items():
        average = col(average_name(window_days))
        weighted_total += when(average > 0, average * weight).otherwise(0.0)
        total_weight += when(average > 0, weight).otherwise(0.0)
    return try_divide(weighted_total, total_weight)


def weighted_sum(weights: Mapping[int, float]) -> Column:
    """Return the weighted sum of the averages, treating nulls as 0."""
    terms = (
        null_to_zero(col(average_name(window_days)) * weight)
        for window_days, weight in weights.items()
    )
    return sum(terms, lit(0.0))


def summed_blend(weights: Mapping[int, float] = BLEND_WEIGHTS) -> Column:
    """Return :func:`weighted_sum` rounded to one decimal place."""
    return round_tenth(weighted_sum(weights))


def summed_blend_or_null(weights: Mapping[int, float] = BLEND_WEIGHTS) -> Column:
    """Return :func:`summed_blend`, or null if all of its input averages are null."""
    first_non_null_avg = coalesce(*map(average_name, weights))
    return when(first_non_null_avg.isNotNull(), summed_blend(weights))
