"""Ordered per-key operations that handle data skew by splitting large keys into slices."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from meterflow.series.cuts import (
    SLICE_COLUMN,
    SOFT_MAX_SLICES,
    Cuts,
    find_cuts,
    compute_task_count,
)
from meterflow.series.scans import Ordering, Scan
from meterflow.sources.scratch import materialize


@dataclass(frozen=True)
class Series:
    """Rows grouped by the non-null string column ``key`` and sorted by the columns ``order``.

    ``whole`` holds the keys that fit in one task. For these, :meth:`collapse`, :meth:`scan` and
    :meth:`join` share the same partitioning, so chaining them reads and shuffles the rows once.
    Skewed keys are processed separately in ``sliced``, which has an extra slice column.

    Large tables are repartitioned into ``n_tasks`` partitions. This count scales with the number
    of rows to keep per-task memory bounded.
    """

    whole: DataFrame | None
    key: str
    order: tuple[str, ...]
    cuts: Cuts | None
    sliced: DataFrame | None = None
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str] = ("read_ts",),
        sized_like: DataFrame | None = None,
    ) -> "Series":
        """Build a series, detecting skewed keys and splitting them into slices.

        Skew detection counts and scans its input. If ``df`` is expensive to compute, pass the
        table that it was filtered or aggregated from as ``sized_like``.
        """
        sizing_df = df if sized_like is None else sized_like
        n_rows = sizing_df.count()
        cuts = find_cuts(sizing_df, key, order, n_rows=n_rows)
        n_tasks = compute_task_count(df.sparkSession, n_rows)
        return cls(df, key, tuple(order), cuts, n_tasks=n_tasks).with_rows(df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the slice column if any key is sliced."""
        if not self.cuts:
            return self.whole
        if self.whole is None:
            return self.sliced
        return self.whole.withColumn(SLICE_COLUMN, lit(0)).unionByName(self.sliced)

    @property
    def group(self) -> list[str]:
        """The columns of :attr:`rows` that identify a slice. Each such group fits in one task."""
        return [self.key, SLICE_COLUMN] if self.cuts else [self.key]

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each key independently, to :attr:`rows`.

        It runs before skewed and non-skewed keys are unioned, so non-skewed keys are aggregated
        in their existing partitions. After the union, Spark would shuffle all their groups again.
        """
        results = (
            transform(df.drop(SLICE_COLUMN))
            for df in (self.whole, self.sliced)
            if df is not None
        )
        return reduce(DataFrame.unionByName, results)

    def with_rows(self, df: DataFrame) -> "Series":
        """Return a series over ``df`` with the same slice boundaries."""
        if not self.cuts:
            return replace(self, whole=df)
        if self.whole is None:
            return replace(self, sliced=self.cuts.label(df))
        is_skewed = self.cuts.is_oversized()
        sliced_df = self.cuts.label(df.where(is_skewed))
        return replace(self, whole=df.where(~is_skewed), sliced=sliced_df)

    def where(self, condition: Column) -> "Series":
        """Filter rows by ``condition``."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        """Add or replace columns other than the key and sort columns."""
        return self._each(lambda df: df.withColumns(columns))

    def collapse(self, *extra_group_cols: str, **aggregates: Column) -> "Series":
        """Aggregate rows by the key, the sort columns and ``extra_group_cols``.

        If skew detection found heavy duplication, rows are partially aggregated before the
        shuffle. Otherwise they are repartitioned by slice first, saving the next step a shuffle.
        """

        def aggregate(
            df: DataFrame, group_cols: list[str], has_many_duplicates: bool
        ) -> DataFrame:
            input_df = df if has_many_duplicates else self._placed(df, group_cols)
            return input_df.groupBy(*group_cols, *self.order, *extra_group_cols).agg(
                *_alias_columns(aggregates)
            )

        return self._each(
            lambda df: aggregate(df, [self.key], has_many_duplicates=False),
            lambda df: aggregate(df, self.group, self.cuts.is_crowded),
        )

    def regroup(self, *group_cols: str, **aggregates: Column) -> "Series":
        """Aggregate across slices by the key and ``group_cols``.

        ``aggregates`` must recreate the sort columns.
        """

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(self.key, *group_cols).agg(*_alias_columns(aggregates))

        return self._each(
            lambda df: aggregate(self._placed(df, [self.key])),
            lambda df: self.cuts.label(aggregate(df)),
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> "Series":
        """Join a table of any size with one row per key, keeping skewed keys sliced."""
        return self._in_bounded_tasks()._each(
            lambda df: df.join(lookup_df, self.key, how),
            lambda df: df.join(self.cuts.copy_to_slices(lookup_df), self.group, how),
        )

    def scan(self, **scans: Scan) -> "Series":
        """Add one new column per window function. The sort order must be unique within a key."""

        def apply_windows(df: DataFrame, group_cols: list[str]) -> DataFrame:
            ordering = Ordering.of(group_cols, self.order)
            return df.withColumns(
                {name: scan.within(ordering) for name, scan in scans.items()}
            )

        # Combining slice results reads them twice. Materialize them, or each scan doubles the plan.
        return self._in_bounded_tasks()._each(
            lambda df: apply_windows(df, [self.key]),
            lambda df: self._stitched(
                materialize(apply_windows(df, self.group)), scans
            ),
        )

    def reordered(
        self,
        order: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Series":
        """Change the sort columns, optionally expanding each row into a few with ``transform``."""
        non_skewed = Series(
            transform(self.whole), self.key, tuple(order), None, n_tasks=self.n_tasks
        )
        if not self.cuts:
            return non_skewed
        skewed = Series.of(
            materialize(transform(self.sliced).drop(SLICE_COLUMN)), self.key, order
        )
        # Even a union with an empty DataFrame would force another shuffle of the non-skewed keys.
        has_same_skewed_keys = skewed.cuts and skewed.cuts.keys == self.cuts.keys
        unsliced_df = (
            non_skewed.whole
            if has_same_skewed_keys
            else non_skewed.whole.unionByName(skewed.whole)
        )
        return replace(
            non_skewed, whole=unsliced_df, cuts=skewed.cuts, sliced=skewed.sliced
        )

    def split(self) -> "tuple[Series, Series | None]":
        """Split into non-skewed and skewed keys, materializing the latter for repeated passes."""
        if not self.cuts:
            return self, None
        skewed = replace(self, whole=None, sliced=materialize(self.sliced))
        return replace(self, cuts=None, sliced=None), skewed

    def spread(self) -> "Series":
        """Repartition the slices with an explicit partition count to prevent AQE coalescing.

        One key's rows compress so well that, when unioned with other keys, they could otherwise
        be coalesced back into a single partition.
        """
        n_partitions = int(
            self.sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return replace(self, sliced=self.sliced.repartition(n_partitions, *self.group))

    def _placed(self, df: DataFrame, group_cols: list[str]) -> DataFrame:
        """Repartition by ``group_cols``. Spark skips the shuffle if the partitioning matches."""
        if not self.n_tasks:
            return df.repartition(*group_cols)
        if SLICE_COLUMN not in group_cols:
            return df.repartition(self.n_tasks, *group_cols)
        n_slices = self.cuts.n_cuts + len(self.cuts.keys)
        return df.repartition(min(self.n_tasks, n_slices), *group_cols)

    def _in_bounded_tasks(self) -> "Series":
        """Repartition a large table before a step where Spark would choose the partition count."""
        if not self.n_tasks:
            return self
        return self._each(
            lambda df: self._placed(df, [self.key]),
            lambda df: self._placed(df, self.group),
        )

    def _each(
        self, unsliced_fn: Callable, sliced_fn: Callable | None = None
    ) -> "Series":
        return replace(
            self,
            whole=None if self.whole is None else unsliced_fn(self.whole),
            sliced=(sliced_fn or unsliced_fn)(self.sliced) if self.cuts else None,
        )

    def _stitched(self, partial_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Combine per-slice window results with values carried over from the key's other slices."""
        sort_key = struct(*self.order)
        slice_summaries = {
            name: scan.digest(col(name), sort_key) for name, scan in scans.items()
        }
        slice_ordering = Ordering.of([self.key], [SLICE_COLUMN])
        carry_cols = {
            name: scan.across(col(name), slice_ordering) for name, scan in scans.items()
        }
        carry_df = (
            partial_df.groupBy(*self.group)
            .agg(*_alias_columns(slice_summaries))
            .select(
                *self.group, struct(*_alias_columns(carry_cols)).alias("_inherited")
            )
        )
        if self.cuts.n_cuts <= SOFT_MAX_SLICES:
            carry_df = broadcast(carry_df)
        result_cols = {
            name: scan.combine(col(name), col("_inherited")[name])
            for name, scan in scans.items()
        }
        return (
            partial_df.join(carry_df, self.group)
            .withColumns(result_cols)
            .drop("_inherited")
        )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
