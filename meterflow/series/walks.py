"""Sequential row processing, for the few rules where each result depends on earlier ones."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, lit, row_number
from pyspark.sql.types import StructType

import meterflow
from meterflow.series.series import Series
from meterflow.sources.literals import dataframe_from_rows

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(meterflow)

Kernel = Callable[..., Sequence[np.ndarray]]


def walk(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    reads: Sequence[str],
    adds: str,
) -> DataFrame:
    """Run ``kernel`` on each sorted group and add its results as columns.

    The kernel receives one array per column in ``reads`` and returns one array of the same length
    per column in the DDL string ``adds``. NaN and NaT represent null. Every group must fit in one
    task, as slices do. Unlike ``applyInPandas``, this passes many small groups in one batch.
    """
    added_schema = StructType.fromDDL(adds)
    output_cols = df.columns + added_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches):
            inputs = [table[name].to_numpy() for name in reads]
            group_offsets = [*np.flatnonzero(table["_is_first"]), table.num_rows]
            results = [
                kernel(*(values[start:end] for values in inputs))
                for start, end in pairwise(group_offsets)
            ]
            outputs = [
                pa.array(np.concatenate(chunks), from_pandas=True)
                for chunks in zip(*results)
            ]
            yield from pa.table(
                table.columns[:-1] + outputs, names=output_cols
            ).to_batches()

    is_first = row_number().over(Window.partitionBy(*group).orderBy(*order)) == 1
    return (
        df.withColumn("_is_first", is_first)
        .sortWithinPartitions(*group, *order)
        .mapInArrow(
            process_partition, StructType(df.schema.fields + added_schema.fields)
        )
    )


def _align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that none ends in the middle of a group."""
    pending = []
    for batch in batches:
        group_starts = np.flatnonzero(batch["_is_first"])
        if pending and len(group_starts):
            yield pa.Table.from_batches([*pending, batch.slice(0, group_starts[0])])
            pending = [batch.slice(group_starts[0])]
        elif batch.num_rows:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def with_entry_states(
    series: Series,
    initial_states_df: DataFrame,
    compute_exit_states: Callable[[DataFrame, list[str]], DataFrame],
    backward: bool = False,
) -> Series:
    """Add each slice's entry state to its rows, matching a sequential traversal of the whole key.

    All slices are evaluated in parallel from estimated entry states. Slices with a wrong estimate
    are re-evaluated from both the previous slice's exit state and the last confirmed state. The
    effect of the entry state fades quickly, so this usually converges in two passes; every pass
    resolves at least one more slice. Only a few states per slice are collected to the driver.

    Args:
        series: Skewed keys.
        initial_states_df: The key, slice and estimated state columns for every non-empty slice.
            The state for the first slice traversed must be correct.
        compute_exit_states: Takes rows with state columns and a list of grouping columns, and
            returns the grouping columns followed by each group's exit state. It may omit groups
            that do not change the state.
        backward: Whether the traversal starts from the last slice.
    """
    spark = series.rows.sparkSession
    schema = initial_states_df.withColumn("_trial", lit(0)).schema

    def join_entry_states(entries: Sequence[tuple]) -> DataFrame:
        states = [
            (key, slice_id, *state, trial_id)
            for trial_id, (key, slice_id, state) in enumerate(entries)
        ]
        return series.rows.join(
            broadcast(dataframe_from_rows(spark, states, schema)), series.group
        )

    traversals = defaultdict(_KeyTraversalState)
    for key, slice_id, *state in sorted(
        initial_states_df.collect(), key=lambda row: row[1], reverse=backward
    ):
        traversals[key].guesses[slice_id] = tuple(state)
    while trials := [
        (key, *trial)
        for key, traversal in traversals.items()
        for trial in traversal.next_trials()
    ]:
        exit_states_df = compute_exit_states(
            join_entry_states(trials), [*series.group, "_trial"]
        )
        exit_states = {
            trial_id: tuple(state)
            for _, _, trial_id, *state in exit_states_df.collect()
        }
        for trial_id, (key, slice_id, entry_state) in enumerate(trials):
            traversals[key].exits[slice_id, entry_state] = exit_states.get(
                trial_id, entry_state
            )
    resolved_entries = [
        (key, *entry)
        for key, traversal in traversals.items()
        for entry in traversal.guesses.items()
    ]
    return replace(
        series, sliced=join_entry_states(resolved_entries).drop("_trial")
    ).spread()


class _KeyTraversalState:
    """Estimated entry states and computed exit states for the slices of one key."""

    def __init__(self) -> None:
        self.guesses: dict[int, tuple] = {}
        self.exits: dict[tuple[int, tuple], tuple] = {}

    def next_trials(self) -> set[tuple[int, tuple]]:
        """Update the estimates and return the (slice, entry state) pairs to evaluate next."""
        trials = set()
        last_confirmed_state = None
        for slice_id, next_slice_id in pairwise(list(self.guesses)):
            entry = (slice_id, self.guesses[slice_id])
            if last_confirmed_state is not None and self.exits:
                trials.add((slice_id, last_confirmed_state))
            if entry in self.exits:
                self.guesses[next_slice_id] = self.exits[entry]
            else:
                trials.add(entry)
                last_confirmed_state = last_confirmed_state or self.guesses[slice_id]
        return trials - self.exits.keys()
