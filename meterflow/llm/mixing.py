"""Deficit round-robin over any number of token queues (Shreedhar and Varghese, 1996).

In every round, each queue is credited with its quantum (its share of one token) and emits a token
once it has enough credit. The remaining fraction is its deficit, which carries over to the next
round. Tokens fill windows sequentially, so every window holds each queue's share to within about a
token, and the share of an exhausted queue is redistributed to the others. Within a window, the
tokens of a document are grouped into one contiguous piece.

Credit grows linearly, so the round of any token can be computed from its position in its queue.
Rounds are therefore partitioned into *stretches*: contiguous ranges with a bounded token count.
Each task resumes the schedule with exactly the deficits left by the previous stretch. The full
list of queues is never collected.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, shiftright, when

from meterflow.llm.arrays import lengths_to_offsets, find_runs
from meterflow.llm.frames import broadcast_if_small, materialize
from meterflow.series import Series, scans

# Credit uses fixed-point integers so that rounding is identical across tasks.
TOKEN_COST = 1 << 40
TOKENS_PER_TASK = 1 << 20

_LANE_BITS = 12
# These limits prevent 64-bit overflow in the arithmetic within a stretch.
_MAX_TASK_TOKENS = 1 << 22
_MAX_TASK_ROUNDS = 1 << 38
_PARTS_PER_BATCH = 1 << 16


class _DocumentSlice(NamedTuple):
    """The tokens of a document that fall in one stretch, and when the first is emitted.

    The first token is emitted in round ``wait`` of the stretch. Going into that round, its queue
    needs ``lag + 1`` more credit. ``place`` is the token's offset in its queue, and ``start`` is
    its offset in its document.
    """

    stretch: int
    queue: int
    place: int
    row: int
    start: int
    length: int
    wait: int
    lag: int
    quantum: int


class _SchedulePhase(NamedTuple):
    """A range of rounds with a fixed set of active weighted queues, and its stretch boundaries."""

    first_round: int
    first_stretch: int
    rounds_per_stretch: int


class _Schedule:
    """Maps tokens to rounds. Its size depends only on the number of weighted queues."""

    def __init__(
        self,
        weights: Mapping[int, float],
        sizes: Mapping[int | None, int],
        tokens_per_task: int,
    ):
        """``sizes`` maps each weighted queue to its token count, and None to the total of the rest."""
        shares = {
            queue: Fraction(weights[queue]) for queue in sizes if queue is not None
        }
        total_weight = sum(shares.values())
        self._quanta = {
            queue: max(1, share * TOKEN_COST // total_weight)
            for queue, share in shares.items()
        }
        self._other_tokens = sizes.get(None)
        self._paces = []

        def build_phase(credit_per_round: int) -> _SchedulePhase:
            rounds = (
                min(tokens_per_task, _MAX_TASK_TOKENS) * TOKEN_COST // credit_per_round
            )
            return _SchedulePhase(
                first_round, stretch, min(max(1, rounds), _MAX_TASK_ROUNDS)
            )

        first_round, stretch, credit_per_round = 0, 0, sum(self._quanta.values())
        for end_round, quantum in sorted(
            (_token_wait_and_lag(queue, sizes[queue] - 1, quantum)[0] + 1, quantum)
            for queue, quantum in self._quanta.items()
        ):
            self._paces.append(build_phase(credit_per_round))
            stretch -= (first_round - end_round) // self._paces[-1].rounds_per_stretch
            first_round, credit_per_round = end_round, credit_per_round - quantum
        self._paces.append(build_phase(TOKEN_COST))

    def parts(
        self, queue: int, queue_size: int, begin: int, end: int, row: int
    ) -> Iterator[_DocumentSlice]:
        """Split the document at queue offsets ``[begin, end)`` into one slice per stretch."""
        quantum, start_round = self._quanta.get(queue), 0
        if quantum is None:
            quantum = max(1, queue_size * TOKEN_COST // self._other_tokens)
            start_round = self._paces[-1].first_round
        position = begin
        while position < end:
            rounds, lag = _token_wait_and_lag(queue, position, quantum)
            stretch, stretch_start, stretch_end = self._stretch_around(
                start_round + rounds
            )
            length = (
                min(
                    end,
                    (queue % TOKEN_COST + (stretch_end - start_round) * quantum)
                    // TOKEN_COST,
                )
                - position
            )
            wait = start_round + rounds - stretch_start
            yield _DocumentSlice(
                stretch,
                queue,
                position,
                row,
                position - begin,
                length,
                wait,
                lag,
                quantum,
            )
            position += length

    def _stretch_around(self, round_no: int) -> tuple[int, int, int]:
        """Return the stretch containing a round, with its start round and exclusive end round."""
        next_index = bisect_right(
            self._paces, round_no, key=lambda phase: phase.first_round
        )
        first_round, first_stretch, rounds_per_stretch = self._paces[next_index - 1]
        index_in_phase = (round_no - first_round) // rounds_per_stretch
        start = first_round + index_in_phase * rounds_per_stretch
        limits = [
            start + rounds_per_stretch,
            *(phase.first_round for phase in self._paces[next_index : next_index + 1]),
        ]
        return first_stretch + index_in_phase, start, min(limits)


def assign_windows(
    documents: DataFrame,
    weights: Mapping[int, float],
    window_size: int,
    tokens_per_task: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Assign the tokens of all documents to windows. Only the last window may be partial.

    Returns one row per piece, with its document's ``row``, its ``start`` in that document, its
    ``length``, and its ``sequence_id`` and ``offset``. Within a window, pieces are ordered by
    queue, then by position in the queue.

    Args:
        documents: A materialized DataFrame with a unique ``row``, its ``doc_tokens``, its ``queue``
            id and ``lot``, its sort key within the queue. Queues are served in id order. Each
            starts with a deficit of its id modulo ``TOKEN_COST``, so random ids prevent many small
            queues from emitting in the same round.
        weights: Positive weights by queue id. All other queues start once these are exhausted, and
            are weighted by token count.
        window_size: Tokens per window.
        tokens_per_task: Approximate number of tokens processed at once. Does not affect the result.
    """
    queued_docs, buckets = _build_queues(documents)
    weighted_queue = when(col("queue").isin(*weights), col("queue"))
    sizes = dict(buckets.groupBy(weighted_queue).sum("lane_tokens").collect())
    schedule = _Schedule(weights, sizes, tokens_per_task)

    def slice_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            batch_slices = (
                doc_slice for row in rows for doc_slice in schedule.parts(*row)
            )
            for chunk in batched(batch_slices, _PARTS_PER_BATCH):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), _DocumentSlice._fields
                )

    slices = materialize(
        queued_docs.mapInArrow(
            slice_documents,
            ", ".join(f"{name} long" for name in _DocumentSlice._fields),
        )
    )
    schema = "row long, start long, length long, sequence_id long, offset long"
    pieces = materialize(
        slices.join(broadcast_if_small(_compute_token_offsets(slices)), "stretch")
        .repartition(
            int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stretch"
        )
        .groupBy("stretch")
        .applyInArrow(
            lambda group: _run_rounds(group, window_size),
            f"{schema}, queue long, place long",
        )
    )
    # Merge pieces and compute offsets for the few windows that span multiple stretches.
    boundary_pieces = (
        pieces.where(isnull("offset"))
        .repartition("sequence_id")
        .groupBy("sequence_id", "queue", "row")
        .agg(
            F.sum("length").alias("length"),
            *(F.min(name).alias(name) for name in ("place", "start")),
        )
        .withColumn(
            "offset", _exclusive_cumsum("length", ["sequence_id"], ["queue", "place"])
        )
    )
    return (
        pieces.where(isnotnull("offset"))
        .unionByName(boundary_pieces)
        .drop("queue", "place")
    )


def _token_wait_and_lag(queue: int, position: int, quantum: int) -> tuple[int, int]:
    """Return how many rounds a queue waits before emitting a token, and that token's ``lag``."""
    return divmod((position + 1) * TOKEN_COST - queue % TOKEN_COST - 1, quantum)


def _build_queues(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the :meth:`_Schedule.parts` arguments for each document, and the bucket sizes.

    Each queue is split into buckets (``lane``) by the high bits of ``lot``. This avoids skew, as
    no task sums more than a small part of a large queue.
    """
    bucketed_docs = documents.withColumn("lane", shiftright("lot", 64 - _LANE_BITS))
    buckets = materialize(
        bucketed_docs.groupBy("queue", "lane")
        .agg(F.sum("doc_tokens").alias("lane_tokens"))
        .withColumn("lane_begin", _exclusive_cumsum("lane_tokens", ["queue"], ["lane"]))
        .withColumn("size", F.sum("lane_tokens").over(Window.partitionBy("queue")))
    )
    begin = col("lane_begin") + _exclusive_cumsum(
        "doc_tokens", ["queue", "lane"], ["lot", "row"]
    )
    queued_docs = (
        bucketed_docs.join(broadcast_if_small(buckets), ["queue", "lane"])
        .withColumn("begin", begin)
        .select("queue", "size", "begin", col("begin") + col("doc_tokens"), "row")
    )
    return queued_docs.toDF("queue", "size", "begin", "end", "row"), buckets


def _compute_token_offsets(slices: DataFrame) -> DataFrame:
    """Return each ``stretch`` with ``filled``, the total token count of all earlier stretches."""
    sizes = materialize(slices.groupBy("stretch").agg(F.sum("length").alias("size")))
    series = Series.of(sizes.withColumn("corpus", lit("")), "corpus", ["stretch"])
    running_totals = series.scan(end=scans.running_sum(col("size"))).rows
    return materialize(
        running_totals.select("stretch", (col("end") - col("size")).alias("filled"))
    )


def _run_rounds(table: pa.Table, window_size: int) -> pa.Table:
    """Run the rounds of one stretch. Pieces in windows it only partly fills get a null offset."""
    table = table.sort_by([("queue", "ascending"), ("place", "ascending")])
    slices = _DocumentSlice(
        *(table[name].to_numpy() for name in _DocumentSlice._fields)
    )
    base_offset = table["filled"][0].as_py()
    n_slices = len(table)

    slice_ids = np.repeat(np.arange(n_slices), slices.length)
    positions = np.arange(len(slice_ids)) - lengths_to_offsets(slices.length)[slice_ids]
    rounds = (
        slices.wait[slice_ids]
        + (slices.lag[slice_ids] + positions * TOKEN_COST) // slices.quantum[slice_ids]
    )
    sort_keys = rounds * n_slices + slice_ids
    window_start_keys = np.sort(sort_keys)[-base_offset % window_size :: window_size]
    local_window_ids = window_start_keys.searchsorted(sort_keys, "right")

    run_starts, lengths = find_runs(local_window_ids * n_slices + slice_ids)
    order = np.argsort(local_window_ids[run_starts], kind="stable")
    slice_ids = slice_ids[run_starts[order]]
    positions = positions[run_starts[order]]
    lengths = lengths[order]
    window_ids, offsets = np.divmod(
        base_offset + lengths_to_offsets(lengths)[:-1], window_size
    )
    is_partial = (window_ids * window_size < base_offset) | (
        (window_ids + 1) * window_size > base_offset + len(sort_keys)
    )
    return pa.table(
        {
            "row": slices.row[slice_ids],
            "start": slices.start[slice_ids] + positions,
            "length": lengths,
            "sequence_id": window_ids,
            "offset": pa.array(offsets, mask=is_partial),
            "queue": slices.queue[slice_ids],
            "place": slices.place[slice_ids] + positions,
        }
    )


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window_spec = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window_spec) - col(value_col)
