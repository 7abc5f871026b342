"""Detect oversized (skewed) keys and choose the boundaries, or cuts, that split them into slices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    row_number,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from meterflow.sources.literals import dataframe_from_arrow
from meterflow.sources.scratch import materialize

SLICE_COLUMN = "_slice"

SMALL_GROUP_ROWS_SETTING = "spark.meterflow.smallGroupRows"
MAX_GROUP_ROWS_SETTING = "spark.meterflow.maxGroupRows"
PARALLELISM_SETTING = "spark.meterflow.parallelism"
TASK_ROWS_SETTING = "spark.meterflow.taskRows"

# Groups up to this size are cheaper to process in one task than to slice and merge.
DEFAULT_SMALL_GROUP_ROWS = 50_000

# Keys with more rows than this are always split, regardless of table size or task count.
DEFAULT_MAX_GROUP_ROWS = 2_000_000

# A chain of sorts over this many readings uses about 150 MB.
DEFAULT_TASK_ROWS = 250_000

# Soft limit on the slice count. Slice size grows with the data, up to its cap, to stay within it.
SOFT_MAX_SLICES = 100_000

# Bounds the size of tables with one row per slice, making them safe to collect or broadcast.
MAX_CUTS = 2_000_000

# Samples larger than this are processed on the cluster instead of being collected to the driver.
MAX_PROBE_ROWS = 1_600_000

# Using many slices per task evens out the skew caused by hash partitioning collisions.
SLICES_PER_TASK = 12

_MIN_SLICE_ROWS = 8
_SAMPLES_PER_SLICE = 16
_SAMPLE_SEED = 17


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries along the ``order`` columns for the oversized values of column ``key``.

    Attributes:
        keys: The oversized key values.
        table: One row per oversized key with ``_cuts``, the ascending start positions of every
            slice after the first.
        n_cuts: The total number of cuts.
        most_cuts: The maximum number of cuts for a single key.
        is_crowded: Whether rows tied on the sort order, which cannot be split, are numerous enough
            to fill several slices.
    """

    key: str
    order: tuple[str, ...]
    keys: tuple[str, ...]
    table: DataFrame
    n_cuts: int
    most_cuts: int
    is_crowded: bool

    @classmethod
    def at(cls, spark: SparkSession, boundaries: pa.Table) -> "Cuts | None":
        """Build cuts from ``boundaries`` (key column, then order columns). Return None if empty."""
        if not boundaries.num_rows:
            return None
        key, *order = boundaries.column_names
        boundaries = _sort_nulls_first(boundaries)
        keys, offsets = _find_run_offsets(boundaries[key])
        positions = boundaries.select(order).to_struct_array().combine_chunks()
        table = pa.table(
            {key: keys, "_cuts": pa.ListArray.from_arrays(offsets, positions)}
        )
        boundary_counts = boundaries.group_by(boundaries.column_names).aggregate(
            [([], "count_all")]
        )["count_all"]
        return cls(
            key=key,
            order=tuple(order),
            keys=tuple(keys.to_pylist()),
            table=dataframe_from_arrow(spark, table),
            n_cuts=boundaries.num_rows,
            most_cuts=int(np.diff(offsets).max()),
            is_crowded=pc.max(boundary_counts).as_py() >= SLICES_PER_TASK // 3,
        )

    def is_oversized(self) -> Column:
        """Return a predicate matching rows that belong to an oversized key."""
        return col(self.key).isin(*self.keys)

    def label(self, df: DataFrame, output_col: str = SLICE_COLUMN) -> DataFrame:
        """Add each row's 0-based slice number, using a binary search unrolled into projections."""
        labelled_df = df.join(broadcast(self.table), self.key, "left").withColumn(
            output_col, lit(0)
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_slice = col(output_col) + (1 << bit)
            is_at_or_after_cut = try_element_at("_cuts", candidate_slice) <= struct(
                *self.order
            )
            labelled_df = labelled_df.withColumn(
                output_col,
                when(is_at_or_after_cut, candidate_slice).otherwise(col(output_col)),
            )
        # The explode acts as an optimizer barrier. Without it, a join on the slice column would
        # make Catalyst inline each search step into the next, at exponential cost.
        return labelled_df.select(
            *df.drop(output_col).columns, explode(array(output_col)).alias(output_col)
        )

    def copy_to_slices(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with an oversized key, replicated once per slice of that key."""
        return df.join(broadcast(self.table), self.key).select(
            *df.columns, explode(sequence(lit(0), size("_cuts"))).alias(SLICE_COLUMN)
        )


def find_cuts(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    min_slice_rows: int = _MIN_SLICE_ROWS,
    n_rows: int | None = None,
) -> Cuts | None:
    """Choose cuts for keys spanning several slices, or return None if they all fit in one task.

    As in range partitioning, boundaries come from a random sample. The sample only affects load
    balancing: every row is still processed. The average slice size is capped at one eighth of
    :func:`max_group_rows`, leaving headroom for sampling error and for processing a few slices
    together. Pass ``n_rows`` to avoid counting ``df``.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    group_row_limit = max_group_rows(spark)
    task_rows = min(_max_rows_per_task(spark, n_rows), group_row_limit / 2)
    if n_rows <= task_rows:
        return None
    target_slice_rows = max(
        task_rows / SLICES_PER_TASK, n_rows / SOFT_MAX_SLICES, min_slice_rows
    )
    slice_rows = math.ceil(min(target_slice_rows, group_row_limit / 8))
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = stride / slice_rows
    sample = (
        df.select(key, *order)
        .sample(fraction, _SAMPLE_SEED)
        .where(col(key).isNotNull())
    )
    if n_rows * fraction > MAX_PROBE_ROWS:
        return Cuts.at(spark, _downsample_boundaries(materialize(sample), stride))
    sample = _sort_nulls_first(sample.toArrow())
    _, offsets = _find_run_offsets(sample[key])
    oversized_runs = [
        range(*run)
        for run in pairwise(offsets.tolist())
        if run[1] - run[0] > 2 * stride
    ]
    if sum(map(len, oversized_runs)) <= task_rows * fraction:
        return None
    return Cuts.at(
        spark,
        sample.take([index for run in oversized_runs for index in run[stride::stride]]),
    )


def compute_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for sorting ``n_rows`` in bounded partitions, or None if one suffices.

    Spark's partition count does not scale with rows: ``spark.sql.shuffle.partitions`` caps it, and
    adaptive execution coalesces by compressed size, while a sort needs many times that much memory.
    """
    task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if n_rows <= task_rows:
        return None
    return max(math.ceil(n_rows / task_rows), spark.sparkContext.defaultParallelism)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should hold for a single key."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(SMALL_GROUP_ROWS_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def with_slice_number(df: DataFrame, cuts: Cuts | None, output_col: str) -> DataFrame:
    """Add each row's slice number as ``output_col``, using 0 for all rows if there are no cuts."""
    return cuts.label(df, output_col) if cuts else df.withColumn(output_col, lit(0))


def _downsample_boundaries(sample_df: DataFrame, stride: int) -> pa.Table:
    """Collect every ``stride``-th row of a materialized sample, numbering rows per key and slice."""
    key, *order = sample_df.columns
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
    boundaries_df = materialize(
        with_slice_number(sample_df, find_cuts(sample_df, key, order), SLICE_COLUMN)
        .withColumn("_is_start", row_number().over(slice_window) % stride == 0)
        .where("_is_start")
        .select(*sample_df.columns)
    )
    if boundaries_df.count() > MAX_CUTS:
        raise RuntimeError(
            f"{key} needs over {MAX_CUTS} slices; raise {MAX_GROUP_ROWS_SETTING}"
        )
    return boundaries_df.toArrow()


def _max_rows_per_task(spark: SparkSession, n_rows: int) -> float:
    """Return the per-task row limit for a table of ``n_rows`` rows.

    This is the larger of an even split across tasks and the small-group threshold. The threshold
    is capped at one fifth of the rows, except for very small tables.
    """
    small_group_threshold = small_group_rows(spark)
    return max(
        n_rows / _get_parallelism(spark),
        min(small_group_threshold, n_rows / 5),
        small_group_threshold / 10,
    )


def _get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle tasks."""
    return int(
        spark.conf.get(PARALLELISM_SETTING, None)
        or spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _sort_nulls_first(table: pa.Table) -> pa.Table:
    """Sort ascending by all columns with nulls first, matching Spark's ordering."""
    sort_keys = [(name, "ascending") for name in table.column_names]
    return table.sort_by(sort_keys, null_placement="at_start")


def _find_run_offsets(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values of a sorted column and the offsets that delimit their runs."""
    encoded = pc.run_end_encode(values.combine_chunks())
    return encoded.values, np.concatenate([[0], encoded.run_ends]).astype(np.int32)
