"""Window functions that are evaluated per slice and merged across the slices of a key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    desc,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from meterflow.functions.numbers import null_to_zero


class Ordering(NamedTuple):
    """Ascending and descending specs for the same window.

    Lookahead frames use the descending spec so that they are evaluated in linear time.
    """

    forward: WindowSpec
    backward: WindowSpec

    @classmethod
    def of(cls, partition_cols: Sequence[str], order_cols: Sequence[str]) -> "Ordering":
        """Build both specs, partitioned by ``partition_cols`` and ordered by ``order_cols``."""
        window = Window.partitionBy(*partition_cols)
        return cls(window.orderBy(*order_cols), window.orderBy(*map(desc, order_cols)))


class Scan(NamedTuple):
    """A window function decomposed into four steps. Unsliced keys only need ``within``.

    Attributes:
        within: Computes the local result within one slice.
        digest: Aggregates a slice into a summary, given its rows' local results and positions.
        across: Computes the value carried into a slice, as a window over its key's summaries.
        combine: Merges the local result and the carried value into the final result.
    """

    within: Callable[[Ordering], Column]
    digest: Callable[[Column, Column], Column]
    across: Callable[[Column, Ordering], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous(value: Column) -> Scan:
    """Return ``value`` from the previous row. Wrap nullable values in a struct."""
    return _shift_scan(value, lag, max_by)


def next_value(value: Column) -> Scan:
    """Return ``value`` from the next row. Wrap nullable values in a struct."""
    return _shift_scan(value, lead, min_by)


def previous_few(value: Column, count: int) -> Scan:
    """Return an array of non-null ``value`` from up to ``count`` preceding rows, nearest first."""
    return _shift_n_scan(value, count, lag, max_by)


def following_few(value: Column, count: int) -> Scan:
    """Return an array of non-null ``value`` from up to ``count`` following rows, nearest first."""
    return _shift_n_scan(value, count, lead, min_by)


def previous_and_last_kept(
    value: Column, is_dropped: Callable[[Column, Column], Column]
) -> Scan:
    """Return a struct of ``value`` from the ``previous`` row and the ``last_kept`` preceding row.

    A row is kept unless ``is_dropped`` is true for its value and the previous one. Values must be
    unique and non-null. Equivalent to two chained scans, but saves one pass over the data.
    """

    def value_if_kept(current_value: Column, prev_value: Column) -> Column:
        return when(
            ~is_dropped(current_value, prev_value).eqNullSafe(True), current_value
        )

    def within(row_order: Ordering) -> Column:
        prev_value = lag(value).over(row_order.forward)
        last_kept = last(value_if_kept(value, prev_value), True).over(
            _preceding_frame(row_order.forward)
        )
        return struct(prev_value.alias("previous"), last_kept.alias("last_kept"))

    def digest(local: Column, position: Column) -> Column:
        kept_value = value_if_kept(value, local.previous)
        return struct(
            min_by(value, position).alias("first"),
            max_by(value, position).alias("last"),
            max_by(kept_value, when(kept_value.isNotNull(), position)).alias(
                "last_kept"
            ),
        )

    # A slice's first row is always kept locally, but may be dropped once it is compared with the
    # last row of the previous slice.
    def null_if_dropped(dropped_value: Column, candidate: Column) -> Column:
        return when(~candidate.eqNullSafe(dropped_value), candidate)

    def across(summary: Column, slice_order: Ordering) -> Column:
        prev_value = lag(summary["last"]).over(slice_order.forward)
        dropped_value = when(is_dropped(summary["first"], prev_value), summary["first"])
        last_kept = last(null_if_dropped(dropped_value, summary.last_kept), True).over(
            _preceding_frame(slice_order.forward)
        )
        return struct(
            prev_value.alias("previous"),
            last_kept.alias("kept"),
            dropped_value.alias("overruled"),
        )

    def combine(local: Column, carry: Column) -> Column:
        return struct(
            coalesce(local.previous, carry.previous).alias("previous"),
            coalesce(
                null_if_dropped(carry.overruled, local.last_kept), carry.kept
            ).alias("last_kept"),
        )

    return Scan(within, digest, across, combine)


def last_known(value: Column) -> Scan:
    """Forward-fill with the nearest non-null ``value`` at or before the current row."""
    return Scan(
        within=lambda row_order: last(value, ignorenulls=True).over(
            _cumulative_frame(row_order.forward)
        ),
        digest=lambda _, position: max_by(value, when(value.isNotNull(), position)),
        across=lambda summary, slice_order: last(summary, True).over(
            _preceding_frame(slice_order.forward)
        ),
    )


def next_known(value: Column) -> Scan:
    """Backward-fill with the nearest non-null ``value`` at or after the current row."""
    return Scan(
        within=lambda row_order: last(value, ignorenulls=True).over(
            _cumulative_frame(row_order.backward)
        ),
        digest=lambda _, position: min_by(value, when(value.isNotNull(), position)),
        across=lambda summary, slice_order: last(summary, True).over(
            _preceding_frame(slice_order.backward)
        ),
    )


def running_sum(value: Column) -> Scan:
    """Return the sum of ``value`` up to and including the current row, ignoring nulls."""
    return _cumulative_scan(
        value, F.sum, lambda local, carry: local + null_to_zero(carry)
    )


def running_max(value: Column) -> Scan:
    """Return the maximum ``value`` up to and including the current row."""
    return _cumulative_scan(value, F.max, greatest)


def running_min(value: Column) -> Scan:
    """Return the minimum ``value`` up to and including the current row."""
    return _cumulative_scan(value, F.min, least)


def row_number() -> Scan:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def aggregate_over_key(agg_fn: Callable[[Column], Column], value: Column) -> Scan:
    """Return the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over the whole key, on every row."""
    return Scan(
        within=lambda row_order: agg_fn(value).over(
            _unbounded_frame(row_order.forward)
        ),
        digest=lambda _, __: agg_fn(value),
        across=lambda summary, slice_order: agg_fn(summary).over(
            _unbounded_frame(slice_order.forward)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def _shift_scan(value: Column, shift_fn: Callable, boundary_agg_fn: Callable) -> Scan:
    return Scan(
        within=lambda row_order: shift_fn(value).over(row_order.forward),
        digest=lambda _, position: boundary_agg_fn(value, position),
        across=lambda summary, slice_order: shift_fn(summary).over(slice_order.forward),
    )


def _shift_n_scan(
    value: Column, count: int, shift_fn: Callable, boundary_agg_fn: Callable
) -> Scan:
    def collect_neighbours(column: Column, ordering: Ordering) -> Column:
        shifted = (
            shift_fn(column, offset).over(ordering.forward)
            for offset in range(1, count + 1)
        )
        return array_compact(array(*shifted))

    return Scan(
        within=lambda row_order: collect_neighbours(value, row_order),
        digest=lambda local, position: boundary_agg_fn(
            concat(array(value), local), position
        ),
        across=lambda summary, slice_order: flatten(
            collect_neighbours(summary, slice_order)
        ),
        combine=lambda local, carry: coalesce(
            F.slice(concat(local, carry), 1, count), local
        ),
    )


def _cumulative_scan(value: Column, agg_fn: Callable, combine_fn: Callable) -> Scan:
    return Scan(
        within=lambda row_order: agg_fn(value).over(
            _cumulative_frame(row_order.forward)
        ),
        digest=lambda _, __: agg_fn(value),
        across=lambda summary, slice_order: agg_fn(summary).over(
            _preceding_frame(slice_order.forward)
        ),
        combine=combine_fn,
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
