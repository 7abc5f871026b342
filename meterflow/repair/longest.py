"""Select each asset's longest non-decreasing subsequence (LNDS) of meter readings.

A point's *level* is the length of the longest such subsequence ending at that point. The *tails*
are the minimum meter value seen so far at each level. Backtracking from the highest level and
taking the latest point at each level breaks ties in favour of the latest points.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from meterflow.operators.readings import points
from meterflow.series import Series
from meterflow.series.cuts import (
    SLICE_COLUMN,
    Cuts,
    find_cuts,
    small_group_rows,
    with_slice_number,
)
from meterflow.series.walks import walk, with_entry_states
from meterflow.sources.scratch import materialize, create_scratch_folder

_POINT = ("asset_id", "read_ts", "meter")

# Grid slice size as a multiple of the small-group size, capped by the per-task row limit. Slices
# are coarse because the grid bounds memory but saves no time, and each diagonal is a separate job.
GRID_COARSENESS = 5


def keep_longest_run(readings: DataFrame) -> DataFrame:
    """Return all points with ``is_kept`` marking the LNDS. Ties favour the latest points."""
    unsliced, oversized = points(readings).split()
    flagged_df = _flag_longest_subsequence(unsliced).select(*_POINT, "is_kept")
    if oversized:
        per_slice_df, unresolved_ids = _solve_by_slice(oversized)
        is_unresolved = col("asset_id").isin(unresolved_ids)
        flagged_df = flagged_df.unionByName(
            per_slice_df.where(~is_unresolved).select(*flagged_df.columns)
        )
        if unresolved_ids:
            unresolved_df = oversized.rows.where(is_unresolved).select(*_POINT)
            flagged_df = flagged_df.unionByName(_solve_on_grid(unresolved_df))
    return flagged_df


def _flag_longest_subsequence(series: Series) -> DataFrame:
    return walk(
        series.rows,
        series.group,
        series.order,
        _longest_subsequence_kernel,
        ["meter"],
        "is_kept boolean",
    )


def _solve_by_slice(oversized: Series) -> tuple[DataFrame, list[str]]:
    """Solve slices independently and return the flagged rows and the unresolved asset IDs.

    The global LNDS cannot be longer than the per-slice subsequences combined, so they are optimal
    if the meter never decreases across a slice boundary. To make that likely, the boundaries are
    first moved into runs with no dropped points.
    """
    split_points_df = walk(
        oversized.rows,
        oversized.group,
        oversized.order,
        _mark_split_point,
        ["meter"],
        "is_cut boolean",
    )
    boundaries = split_points_df.where("is_cut").select("asset_id", "read_ts").toArrow()
    cuts = Cuts.at(split_points_df.sparkSession, boundaries) or oversized.cuts
    resliced = replace(oversized, cuts=cuts).with_rows(oversized.rows)
    flagged_df = materialize(_flag_longest_subsequence(resliced))
    prev_slice_max = lag(F.max("meter")).over(
        Window.partitionBy("asset_id").orderBy(SLICE_COLUMN)
    )
    kept_by_slice = flagged_df.where("is_kept").groupBy(*resliced.group)
    violations_df = kept_by_slice.agg(
        (F.min("meter") < prev_slice_max).alias("falls")
    ).where("falls")
    return flagged_df, sorted({row.asset_id for row in violations_df.collect()})


def _solve_on_grid(points_df: DataFrame) -> DataFrame:
    """Compute the exact LNDS of any history, including meter resets and interleaved machines."""
    cuts = _find_grid_cuts(points_df, ["read_ts"])
    unsliced, oversized = (
        Series(points_df, "asset_id", ("read_ts",), cuts).with_rows(points_df).split()
    )
    flagged_df = _flag_longest_subsequence(unsliced).select(*_POINT, "is_kept")
    if not oversized:
        return flagged_df
    levelled = replace(oversized, sliced=_compute_grid_levels(oversized))
    running_max_level = F.max(F.max("level")).over(
        Window.partitionBy("asset_id").orderBy(SLICE_COLUMN)
    )
    initial_states_df = levelled.rows.groupBy(*levelled.group).agg(
        running_max_level.alias("wanted")
    )
    with_states = with_entry_states(
        levelled, initial_states_df, _compute_exit_levels, backward=True
    )
    return flagged_df.unionByName(
        _backtrack_groups(with_states.rows, with_states.group).select(
            *flagged_df.columns
        )
    )


def _compute_grid_levels(oversized: Series) -> DataFrame:
    """Compute levels on a grid of time slices and meter bands, one diagonal at a time.

    Each cell propagates its band's tails to the next slice. A point placed after all of them
    replaces a tail in a higher band, so it propagates to the next band as a ``-inf`` sentinel.
    No task holds more than one slice and one band.
    """
    spark = oversized.rows.sparkSession
    band_cuts = _find_grid_cuts(oversized.rows, ["meter", "read_ts"])
    last_slice = oversized.cuts.most_cuts
    last_band = band_cuts.most_cuts if band_cuts else 0
    slice_no = col(SLICE_COLUMN)
    band_no = col("band")
    unset_level = lit(0).cast("long")
    cells_df = with_slice_number(oversized.rows, band_cuts, "band").withColumn(
        "tail_level", unset_level
    )
    scratch_dir = create_scratch_folder(spark)
    carryover_df = cells_df.where(lit(False))
    for diagonal in range(last_slice + last_band + 1):
        diagonal_df = walk(
            cells_df.where(slice_no + band_no == diagonal).unionByName(carryover_df),
            group=[*oversized.group, "band"],
            order=["read_ts"],
            kernel=_compute_cell_levels,
            reads=["meter", "tail_level"],
            adds="level long, is_tail boolean, is_on_top boolean",
        )
        diagonal_df.write.parquet(f"{scratch_dir}/{diagonal}")
        diagonal_df = spark.read.schema(diagonal_df.schema).parquet(
            f"{scratch_dir}/{diagonal}"
        )
        next_slice_df = diagonal_df.where(
            col("is_tail") & (slice_no < last_slice)
        ).withColumns({SLICE_COLUMN: slice_no + 1, "tail_level": col("level")})
        next_band_df = diagonal_df.where(
            col("is_on_top") & (band_no < last_band)
        ).withColumns({"band": band_no + 1, "meter": lit(-math.inf)})
        carryover_df = next_slice_df.unionByName(next_band_df).select(*cells_df.columns)
    all_diagonals_df = spark.read.schema(diagonal_df.schema).parquet(f"{scratch_dir}/*")
    is_original_point = (col("tail_level") == 0) & (col("meter") > -math.inf)
    return all_diagonals_df.where(is_original_point).select(
        *_POINT, SLICE_COLUMN, "level"
    )


def _find_grid_cuts(df: DataFrame, order: Sequence[str]) -> Cuts | None:
    return find_cuts(
        df, "asset_id", order, GRID_COARSENESS * small_group_rows(df.sparkSession)
    )


def _backtrack_groups(levelled: DataFrame, group: Sequence[str]) -> DataFrame:
    def backtrack_kernel(
        levels: np.ndarray, target_levels: np.ndarray
    ) -> tuple[np.ndarray]:
        return (_backtrack_levels(levels.tolist(), int(target_levels[0])),)

    return walk(
        levelled,
        group,
        ["read_ts"],
        backtrack_kernel,
        ["level", "wanted"],
        "is_kept boolean",
    )


def _compute_exit_levels(levelled: DataFrame, group: Sequence[str]) -> DataFrame:
    return (
        _backtrack_groups(levelled, group)
        .groupBy(*group)
        .agg(F.max("wanted") - count_if("is_kept"))
    )


def _update_tails(tails: list[float], meters: np.ndarray) -> list[int]:
    """Update ``tails`` in place and return the 1-based position assigned to each meter value."""
    positions = []
    for meter in meters.tolist():
        index = bisect_right(tails, meter)
        tails[index : index + 1] = [meter]
        positions.append(index + 1)
    return positions


def _backtrack_levels(levels: list[int], target_level: int) -> np.ndarray:
    is_kept = np.zeros(len(levels), bool)
    for index in reversed(range(len(levels))):
        if levels[index] == target_level:
            is_kept[index] = True
            target_level -= 1
    return is_kept


def _longest_subsequence_kernel(meters: np.ndarray) -> tuple[np.ndarray]:
    levels = _update_tails([], meters)
    return (_backtrack_levels(levels, max(levels)),)


def _mark_split_point(meters: np.ndarray) -> tuple[np.ndarray]:
    """Mark the midpoint of the longest contiguous run with no dropped points."""
    (is_kept,) = _longest_subsequence_kernel(meters)
    run_bounds = np.concatenate([[-1], np.flatnonzero(~is_kept), [len(meters)]])
    longest_run = np.diff(run_bounds).argmax()
    return (
        np.arange(len(meters))
        == (run_bounds[longest_run] + run_bounds[longest_run + 1] + 1) // 2,
    )


def _compute_cell_levels(
    meters: np.ndarray, tail_levels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute levels for a cell's new rows. Inherited tails come first and keep their levels."""
    n_inherited = np.count_nonzero(tail_levels)
    base_level = tail_levels[:n_inherited].min() - 1 if n_inherited else 0
    positions = _update_tails(
        sorted(meters[:n_inherited].tolist()), meters[n_inherited:]
    )
    levels = np.concatenate(
        [tail_levels[:n_inherited], base_level + np.array(positions, np.int64)]
    )

    prev_max_levels = np.maximum.accumulate(
        np.concatenate([[base_level + n_inherited], levels[:-1]])
    )
    _, offsets_from_end = np.unique(levels[::-1], return_index=True)
    is_tail = np.zeros(len(levels), bool)
    is_tail[len(levels) - 1 - offsets_from_end] = True
    # Only the highest-level sentinel is needed: its level is the number of tails in lower bands.
    is_tail &= levels >= levels[np.isneginf(meters)].max(initial=0)
    return levels, is_tail, levels > prev_max_levels
