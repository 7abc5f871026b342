"""Outlier removal for daily rates, using per-machine interquartile range (IQR) fences."""

from bisect import bisect_left, bisect_right
from functools import partial
from math import ceil, floor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from meterflow.functions.numbers import clamp
from meterflow.operators.cleaning import clean_series, select_clean_columns
from meterflow.operators.ranking import quantile_term, with_rank
from meterflow.rules import FENCE_FACTOR
from meterflow.series import Series, scans
from meterflow.series.walks import walk
from meterflow.sources.literals import dataframe_from_rows
from meterflow.sources.scratch import materialize

# Rates within this tolerance of a fence are inliers, so rounding error cannot change the result.
FENCE_TOLERANCE = 1e-9

_BY_RATE = ("daily_rate", "read_ts")
_QUARTILES = {"q1": 0.25, "q3": 0.75}


def clean_without_outliers(
    readings: DataFrame, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Clean readings and drop daily rates outside their machine's IQR fences, in a single pass."""
    rate = col("daily_rate")
    quartiles = {
        name: scans.aggregate_over_key(
            F.sum, quantile_term(rate, col("rank"), col("n_ranked"), probability)
        )
        for name, probability in _QUARTILES.items()
    }
    with_quartiles = with_rank(clean_series(readings).reordered(_BY_RATE)).scan(
        **quartiles
    )
    return select_clean_columns(
        with_quartiles.where(rate.between(*_iqr_fences(col("q1"), col("q3"), factor)))
    )


def trim_until_stable(readings: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Remove IQR outliers until convergence and summarize each machine's remaining rates.

    Equal rates are kept or dropped together, so they are first aggregated into a histogram. The
    inliers always form a contiguous range of the sorted rates, so iterations only move its bounds.
    """

    def build_histogram(rates: DataFrame) -> DataFrame:
        return rates.groupBy("alt_id", "daily_rate").agg(count("*").alias("n_rates"))

    regular, oversized = (
        clean_series(readings).reordered(["daily_rate"], build_histogram).split()
    )
    flagged = walk(
        regular.rows,
        group=["alt_id"],
        order=["daily_rate"],
        kernel=partial(_trim_histogram, factor=factor),
        reads=["daily_rate", "n_rates"],
        adds="is_kept boolean, n_rounds int",
    )
    if oversized:
        flagged = flagged.unionByName(
            _trim_iteratively(oversized, factor).select(*flagged.columns)
        )
    inlier_rate = when(col("is_kept"), col("daily_rate"))
    n_inliers = F.sum(when(col("is_kept"), col("n_rates")))
    return flagged.groupBy("alt_id").agg(
        F.sum("n_rates").alias("n_start"),
        n_inliers.alias("n_kept"),
        F.max("n_rounds").alias("n_rounds"),
        F.min(inlier_rate).alias("min_rate"),
        F.max(inlier_rate).alias("max_rate"),
        (F.sum(inlier_rate * col("n_rates")) / n_inliers).alias("mean_rate"),
    )


def _iqr_fences(q1: Column | float, q3: Column | float, factor: float) -> tuple:
    margin = factor * (q3 - q1) + FENCE_TOLERANCE
    return q1 - margin, q3 + margin


def _trim_histogram(
    sorted_rates: np.ndarray, counts: np.ndarray, factor: float
) -> tuple[np.ndarray, np.ndarray]:
    rates = sorted_rates.tolist()
    cum_counts = [0, *counts.cumsum().tolist()]
    start, stop, n_iterations = 0, len(rates), 0

    def compute_quantile(probability: float) -> float:
        position = cum_counts[start] + probability * (
            cum_counts[stop] - cum_counts[start] - 1
        )
        low, high = (
            rates[bisect_right(cum_counts, index) - 1]
            for index in (floor(position), ceil(position))
        )
        return low + (high - low) * (position % 1)

    while True:
        low, high = _iqr_fences(*map(compute_quantile, _QUARTILES.values()), factor)
        inlier_range = bisect_left(rates, low, start, stop), bisect_right(
            rates, high, start, stop
        )
        if inlier_range == (start, stop):
            break
        (start, stop), n_iterations = inlier_range, n_iterations + 1
    is_inlier = np.zeros(len(rates), bool)
    is_inlier[start:stop] = True
    return is_inlier, np.full(len(rates), n_iterations, np.int32)


def _trim_iteratively(histogram: Series, factor: float) -> DataFrame:
    """Trim machines with too many distinct rates for one task, using two aggregations per pass.

    The driver holds one rank range per oversized machine, of which there are few by construction.
    """
    rate = col("daily_rate")
    top_rank = col("top_rank")
    bottom_rank = top_rank - col("n_rates") + 1
    first_rank = col("first_rank")
    last_rank = col("last_rank")

    def compute_quartile(name: str) -> Column:
        nearest_rank = clamp(
            first_rank + _QUARTILES[name] * (last_rank - first_rank),
            bottom_rank,
            top_rank,
        )
        term = quantile_term(
            rate,
            nearest_rank - first_rank + 1,
            last_rank - first_rank + 1,
            _QUARTILES[name],
        )
        return F.sum(term).alias(name)

    rates = materialize(histogram.scan(top_rank=scans.running_sum(col("n_rates"))).rows)
    quartiles = list(map(compute_quartile, _QUARTILES))
    is_inlier = rate.between(*_iqr_fences(col("q1"), col("q3"), factor))
    rank_bounds = [
        F.min(bottom_rank).alias("first_rank"),
        F.max(top_rank).alias("last_rank"),
    ]
    n_iterations = F.max("n_rounds") + (
        F.sum("n_rates") < F.max(last_rank - first_rank + 1)
    ).cast("int")
    ranges = rates.groupBy("alt_id").agg(*rank_bounds, lit(0).alias("n_rounds"))
    prev_state = None
    while (state := sorted(ranges.collect())) != prev_state:
        prev_state = state
        current_ranges = dataframe_from_rows(rates.sparkSession, state, ranges.schema)
        rates_with_ranges = rates.join(broadcast(current_ranges), "alt_id")
        remaining = rates_with_ranges.where(top_rank.between(first_rank, last_rank))
        ranges = (
            remaining.join(
                broadcast(remaining.groupBy("alt_id").agg(*quartiles)), "alt_id"
            )
            .where(is_inlier)
            .groupBy("alt_id")
            .agg(*rank_bounds, n_iterations.alias("n_rounds"))
        )
    return rates_with_ranges.withColumn(
        "is_kept", top_rank.between(first_rank, last_rank)
    )
