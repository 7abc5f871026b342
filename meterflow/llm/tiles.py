"""Count adjacent pairs of frequency-ranked IDs using direct addressing.

The pair matrix is divided into tiles of 1,024 by 1,024 IDs. A pair's *address* is its tile index
followed by its cell index. Low IDs are the most frequent, so pairs concentrate in tiles near the
origin. Dense tiles are counted in an array indexed by cell; sparse tiles are counted by sorting
their addresses. Tiles are hashed into roughly balanced partitions. Each chunk's partial counts are
shuffled as one row per partition and merged using the same dense and sparse strategies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from meterflow.llm.arrays import (
    pack_blobs,
    to_list_array,
    iter_chunks,
    find_runs,
    unpack_blobs,
)

# Sentinel that separates non-adjacent IDs in a sequence. Every sequence ends with one.
GAP = -1
ID_TYPE = np.dtype("<i4")
MAX_IDS = 1 << 31
# Tiles with at least this many pairs in the current batch are counted in a dense array.
DENSE_THRESHOLD = 1 << 16

_MIN_LOTS, _PAIRS_PER_LOT = 1024, 1 << 21
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIDE_BITS, _BLOCK_BITS = 10, 21
_CELL_BITS = 2 * _SIDE_BITS
_SIDE_MASK = (1 << _SIDE_BITS) - 1
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
_CELL_MASK = (1 << _CELL_BITS) - 1


def frequent_pairs(sequences: DataFrame, min_count: int) -> DataFrame:
    """Find adjacent pairs that occur at least ``min_count`` times in materialized, packed ``ids``.

    Returns each pair's address as ``key``, its ``count``, and its ``left`` and ``right`` IDs.
    The partition count scales with the input size to bound the counts a task holds in memory.
    """
    (n_bytes,) = sequences.agg(F.sum(length("ids"))).first()
    n_partitions = max(_MIN_LOTS, (n_bytes or 0) // ID_TYPE.itemsize // _PAIRS_PER_LOT)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                addresses, counts = sum_weights_by_address(
                    adjacent_pairs(chunk).flatten().drop_null().to_numpy()
                )
                partition_ids = _assign_partitions(addresses, n_partitions)
                order = np.argsort(partition_ids, kind="stable")
                starts, lengths = find_runs(partition_ids[order])
                packed = (
                    pack_blobs(column[order], lengths) for column in (addresses, counts)
                )
                unique_partitions = partition_ids[order[starts]].astype(np.int64)
                yield pa.record_batch(
                    [unique_partitions, *packed], ["lot", "addresses", "counts"]
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            partials.append(
                [
                    unpack_blobs(batch[name], np.int64)[0]
                    for name in ("addresses", "counts")
                ]
            )
            # Merge only once new entries outnumber merged ones to keep the total work linear.
            if sum(len(addresses) for addresses, _ in partials) > 2 * len(
                partials[0][0]
            ):
                partials = [
                    sum_weights_by_address(*map(np.concatenate, zip(*partials)))
                ]
        addresses, counts = sum_weights_by_address(*map(np.concatenate, zip(*partials)))
        addresses, counts = addresses[counts >= min_count], counts[counts >= min_count]
        yield pa.record_batch(
            [addresses, counts, *decode_pair_addresses(addresses)],
            ["key", "count", "left", "right"],
        )

    partial_counts = sequences.mapInArrow(
        count_pairs, "lot long, addresses binary, counts binary"
    )
    schema = "key long, count long, left long, right long"
    return partial_counts.groupBy("lot").applyInArrow(merge_counts, schema)


def adjacent_pairs(sequences: pa.Array) -> pa.ListArray:
    """Return the address of the pair starting at each packed sequence position, or null if none."""
    ids, lengths = unpack_blobs(sequences, ID_TYPE)
    left = ids.astype(np.int64)
    right = np.roll(left, -1)
    return to_list_array(
        pa.array(
            encode_pair_addresses(left, right), mask=(left == GAP) | (right == GAP)
        ),
        lengths,
    )


def encode_pair_addresses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode ID pairs as addresses. Sorting the addresses groups them by tile."""
    tile = left >> _SIDE_BITS << _BLOCK_BITS | right >> _SIDE_BITS
    return tile << _CELL_BITS | (left & _SIDE_MASK) << _SIDE_BITS | right & _SIDE_MASK


def decode_pair_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode addresses into left and right IDs. Inverse of :func:`encode_pair_addresses`."""
    rows, columns = _decode_block_ids(addresses)
    left = rows << _SIDE_BITS | addresses >> _SIDE_BITS & _SIDE_MASK
    return left, columns << _SIDE_BITS | addresses & _SIDE_MASK


def sum_weights_by_address(
    addresses: np.ndarray,
    weights: np.ndarray | None = None,
    dense_threshold: int = DENSE_THRESHOLD,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct addresses and their summed weights, grouped by tile and sorted within it."""
    tiles = addresses >> _CELL_BITS
    unique_tiles, n_pairs = (
        column.to_numpy() for column in pc.value_counts(tiles).flatten()
    )
    is_sparse = np.ones(len(addresses), bool)
    partials = []
    for tile in unique_tiles[n_pairs >= dense_threshold]:
        in_tile = tiles == tile
        tile_weights = None if weights is None else weights[in_tile]
        cell_counts = np.bincount(addresses[in_tile] & _CELL_MASK, tile_weights)
        cells = np.flatnonzero(cell_counts)
        partials.append(
            (tile << _CELL_BITS | cells, cell_counts[cells].astype(np.int64))
        )
        is_sparse &= ~in_tile

    sparse = addresses[is_sparse]
    if weights is None:
        partials.append(np.unique(sparse, return_counts=True))
    else:
        order = np.argsort(sparse)
        starts, _ = find_runs(sparse[order])
        partials.append(
            (sparse[order[starts]], np.add.reduceat(weights[is_sparse][order], starts))
        )
    unique_addresses, counts = map(np.concatenate, zip(*partials))
    return unique_addresses, counts


def _decode_block_ids(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        addresses >> (_CELL_BITS + _BLOCK_BITS),
        addresses >> _CELL_BITS & _BLOCK_MASK,
    )


def _assign_partitions(addresses: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign each address to a partition by hashing the tile stripe that contains it.

    The first tile would be a hot key, so it is split into several stripes per partition. Tiles
    farther from the origin hold rarer pairs and get fewer stripes, down to one per tile.
    """
    _, distance_bits = np.frexp(np.maximum(*_decode_block_ids(addresses)) + 1)
    stripe_shift = _CELL_BITS - np.clip(
        (8 * n_partitions).bit_length() - distance_bits, 0, _CELL_BITS
    )
    hashes = (addresses >> stripe_shift).view(np.uint64) * _ODD_MULTIPLIER
    return ((hashes >> 32) * n_partitions >> 32).astype(
        np.min_scalar_type(n_partitions)
    )
