"""Partition vectors into shards of bounded size so that adjacent shards are spatially close.

The space is split recursively at medians, as in the top levels of a KD-tree. Ties are broken by a
random salt, so even heavily duplicated vectors are split evenly. Medians are estimated from a
sample, which affects only the boundaries: each cell is then counted exactly and divided into as
many shards as it needs.
"""

import math
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, size, xxhash64

from meterflow.llm.vectors import to_matrix

# Maximum number of vector components per shard, including padding.
SHARD_COMPONENTS = 1 << 22

_MAX_DEPTH = 10
_SAMPLE_PER_CELL = 64
_CELL_FILL = 0.8
# Number of leading dimensions used for splits. Shorter vectors are treated as having this width.
_SPLIT_WIDTH = 64
_WIDTH_CLASSES = 32


class _Split(NamedTuple):
    dimension: int
    value: float
    lot: int


def plan_shards(
    points: DataFrame, n_points: int, shard_rows: int
) -> tuple[Column, int]:
    """Return a shard ID expression and the total number of shards.

    The expression applies to any row with a ``vector`` and a random salt (``lot``). Vectors share a
    shard only if their lengths are within a factor of two, so a very long vector does not force
    padding on typical ones. ``points`` must be materialized and non-empty.
    """
    prefix = F.slice("vector", 1, _SPLIT_WIDTH).cast("array<double>")
    inputs = prefix, size("vector"), col("lot")
    splits = []
    if n_points > shard_rows:
        depth = min(
            _MAX_DEPTH, math.ceil(math.log2(n_points / shard_rows / _CELL_FILL))
        )
        is_sampled = pmod("lot", lit(n_points)) < _SAMPLE_PER_CELL << depth
        prefixes, salts = (
            points.where(is_sampled).select(prefix, "lot").toArrow().columns
        )
        splits = _median_splits(
            to_matrix(prefixes.combine_chunks(), _SPLIT_WIDTH), salts, depth
        )

    def assign_groups(
        prefixes: pa.Array, widths: pa.Array, salts: pa.Array
    ) -> np.ndarray:
        _, width_bits = np.frexp(np.maximum(widths.to_numpy(), _SPLIT_WIDTH) - 1)
        cells = _assign_cells(
            splits, to_matrix(prefixes, _SPLIT_WIDTH), salts.to_numpy()
        )
        return cells * _WIDTH_CLASSES + width_bits

    @arrow_udf("long")
    def group_id_udf(prefixes: pa.Array, widths: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(assign_groups(prefixes, widths, salts))

    groups, n_rows = np.array(
        sorted(points.groupBy(group_id_udf(*inputs)).count().collect())
    ).T
    n_shards = -(
        -n_rows // np.clip(SHARD_COMPONENTS >> groups % _WIDTH_CLASSES, 1, shard_rows)
    )
    shard_offsets = n_shards.cumsum() - n_shards

    @arrow_udf("long")
    def shard_id_udf(
        prefixes: pa.Array, widths: pa.Array, salts: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        group_idx = groups[:-1].searchsorted(assign_groups(prefixes, widths, salts))
        return pa.array(
            shard_offsets[group_idx] + hashes.to_numpy() % n_shards[group_idx]
        )

    return shard_id_udf(*inputs, xxhash64("lot")), int(n_shards.sum())


def _median_splits(
    sample: np.ndarray, salts: pa.ChunkedArray, depth: int
) -> list[_Split]:
    """Compute median splits in level order: node ``n`` has children ``2n + 1`` and ``2n + 2``."""
    splits = []
    cells = deque([np.arange(len(sample))])
    salts = salts.to_numpy()
    for _ in range(2**depth - 1):
        rows = cells.popleft()
        dimension = np.ptp(sample[rows], axis=0).argmax()
        sorted_rows = rows[np.lexsort((salts[rows], sample[rows, dimension]))]
        median = sorted_rows[len(sorted_rows) // 2]
        splits.append(_Split(dimension, sample[median, dimension], salts[median]))
        cells += (
            sorted_rows[: (len(sorted_rows) + 1) // 2],
            sorted_rows[len(sorted_rows) // 2 :],
        )
    return splits


def _assign_cells(
    splits: list[_Split], points: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    split_table = np.array(
        splits, list(zip(_Split._fields, (np.int64, np.float64, np.int64)))
    )
    nodes = np.zeros(len(points), np.int64)
    for _ in range(len(splits).bit_length()):
        split = split_table[nodes]
        values = points[np.arange(len(points)), split["dimension"]]
        is_upper = np.where(
            values == split["value"], salts >= split["lot"], values > split["value"]
        )
        nodes = 2 * nodes + 1 + is_upper
    return nodes - len(splits)
