"""Product quantization of integer vectors (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors (parts), and each subvector is replaced by the index of the
nearest centroid in its codebook. Codebooks are trained by k-means in exact integer arithmetic, so
they do not depend on how the table is partitioned.

A dimension has far fewer distinct values than there are rows, so each block of rows is
dictionary-encoded per dimension. Squared differences between values and centroids are precomputed
in a lookup table, and each distance is a sum of lookups. Training materializes the encoded blocks
once; each iteration reads them and shuffles only partial sums.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, isnotnull, size, when

from meterflow.llm.arrays import (
    pack_blobs,
    from_bytes,
    list_lengths,
    to_list_array,
    to_bytes,
    unpack_blobs,
)
from meterflow.llm.frames import materialize, with_struct_fields
from meterflow.llm.vectors import to_matrix, unbounded
from meterflow.sources.filesystem import HadoopFolder
from meterflow.sources.scratch import scratch_scope

# Blocks are sized so that the array of gathered differences has at most this many elements.
BLOCK_NUMBERS = 1 << 21

_MAX_ENTRIES = 256
_LONG_LIMIT = 1 << 63
_LIMB_BITS = 62


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed as ``entries[part, centroid, dimension]``."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Return a digest of all components in order, used to link stored codes to codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the codebooks as ``<digest>.json`` and return the digest. Other files are kept."""
        storage = HadoopFolder(spark, folder)
        digest = self.sha256()
        content = json.dumps(
            {"shape": self.entries.shape, "components": [*self.entries.flat]}
        )
        if (
            not storage.has(f"{digest}.json")
            or storage.read_text(f"{digest}.json") != content
        ):
            storage.publish_text(f"{digest}.json", content)
        return digest

    @classmethod
    def load(cls, spark: SparkSession, folder: str, digest: str) -> "Codebooks":
        """Load the codebooks saved under ``digest`` and verify their checksum."""
        saved = json.loads(HadoopFolder(spark, folder).read_text(f"{digest}.json"))
        codebooks = cls(np.array(saved["components"], object).reshape(saved["shape"]))
        if codebooks.sha256() != digest:
            raise ValueError(f"the codebooks {digest} in {folder} have been altered")
        return codebooks


class Dictionaries(NamedTuple):
    """Dictionary-encoded subvectors for one part of a block of vectors.

    Attributes:
        values: The sorted distinct values of each dimension, concatenated.
        dimensions: The dimension index of each value.
        codes: The index into ``values`` for each dimension and row.
    """

    values: np.ndarray
    dimensions: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Dictionaries":
        """Dictionary-encode a matrix with one row per vector."""
        order = np.argsort(matrix.T)
        sorted_values = np.take_along_axis(matrix.T, order, axis=1)
        is_new = np.ones(sorted_values.shape, bool)
        is_new[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
        codes = np.empty(sorted_values.shape, np.int32)
        np.put_along_axis(
            codes, order, is_new.cumsum().reshape(sorted_values.shape) - 1, axis=1
        )
        return cls(sorted_values[is_new], is_new.nonzero()[0].astype(np.int32), codes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid index (lowest on ties) and squared distance."""
        values, centroids = self._as_integers(centroids)
        differences = values[:, None] - centroids.T[self.dimensions]
        distances = (differences * differences).take(self.codes, axis=0).sum(axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum of the rows assigned to each centroid, with the row count appended."""
        indexes, _ = self.nearest(centroids)
        components = self._as_integers(centroids)[0][self.codes]
        sums = [
            components[:, indexes == index].sum(axis=1)
            for index in range(len(centroids))
        ]
        return np.column_stack([sums, np.bincount(indexes, minlength=len(centroids))])

    def _as_integers(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return values and centroids as int64, or as Python ints if a distance could overflow."""
        bounds = self.values.min(), self.values.max(), centroids.min(), centroids.max()
        max_diff = 2 * max(abs(int(bound)) for bound in bounds)
        if max_diff * max_diff * len(self.codes) < _LONG_LIMIT:
            return self.values.astype(np.int64), centroids.astype(np.int64)
        return unbounded(self.values), centroids


def train(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    block_numbers: int = BLOCK_NUMBERS,
) -> Codebooks:
    """Train codebooks on the integer-valued ``vector`` column. The input is scanned three times.

    Centroids are initialized from the vectors with the smallest ``vec_id``, with null ids last and
    ties broken by vector. Each iteration sets a centroid to the floored mean of its assigned
    subvectors. Centroids of empty clusters are unchanged.

    Null vectors are ignored, and duplicate rows each count. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of ``n_parts``. With fewer rows than ``n_entries`` there is one
    centroid per row, so empty input returns empty codebooks. Other columns are ignored, and
    ``block_numbers`` does not affect the results.
    """
    if n_parts < 1 or not 1 <= n_entries <= _MAX_ENTRIES:
        raise ValueError(
            f"there must be a part, and from 1 to {_MAX_ENTRIES} entries for each"
        )
    valid_vectors = vectors.select("vec_id", "vector").dropna(subset="vector")
    seed_rows = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .toArrow()
    )
    (max_length,) = valid_vectors.agg(F.max(size("vector"))).first()
    part_width = max(1, math.ceil((max_length or 0) / n_parts))
    seeds = unbounded(
        to_matrix(seed_rows["vector"].combine_chunks(), n_parts * part_width)
    )
    centroids = seeds.reshape(-1, n_parts, part_width).swapaxes(0, 1)
    if not centroids.size:
        return Codebooks(centroids)
    shape = centroids.shape

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in _encode_blocks(batch["vector"], shape, block_numbers):
                yield pa.record_batch(
                    [range(n_parts), [*map(to_bytes, parts)]], ["part", "block"]
                )

    with scratch_scope(vectors.sparkSession):
        encoded = valid_vectors.select("vector").mapInArrow(
            encode_batches, "part long, block binary"
        )
        blocks = materialize(encoded, has_large_rows=True)
        for _ in range(rounds):
            centroids = _update_centroids(centroids, blocks)
    return Codebooks(centroids)


def encode(
    vectors: DataFrame, codebooks: Codebooks, block_numbers: int = BLOCK_NUMBERS
) -> DataFrame:
    """Add each ``vector``'s ``code`` (one byte per part) and squared reconstruction ``error``.

    Ties go to the lowest centroid index. Both columns are null for a null vector or empty
    codebooks. Shorter vectors are zero-padded. Encoding fails if a vector exceeds the codebooks'
    dimensionality or its error overflows int64. No shuffle is needed. Duplicate rows get identical
    results, and empty input returns no rows. Existing ``code`` and ``error`` columns are
    overwritten; all others are preserved.
    """
    centroids = codebooks.entries
    result_type = pa.struct({"code": pa.binary(), "error": pa.int64()})

    @arrow_udf("code binary, error long")
    def encode_vectors(batch: pa.Array) -> pa.Array:
        if not centroids.size:
            return pa.nulls(len(batch), result_type)
        codes, errors = [], []
        for parts in _encode_blocks(batch, centroids.shape, block_numbers):
            indexes, distances = zip(*map(Dictionaries.nearest, parts, centroids))
            codes.append(np.column_stack(indexes).astype(np.uint8).ravel())
            errors.append(np.sum(distances, axis=0, dtype=object))
        if max(map(max, errors)) >= _LONG_LIMIT:
            raise OverflowError("a vector's error does not fit in 64 bits")
        packed_codes = pack_blobs(
            np.concatenate(codes), np.full(len(batch), len(centroids))
        )
        columns = [packed_codes, pa.array(np.concatenate(errors).astype(np.int64))]
        return pa.StructArray.from_arrays(
            columns, type=result_type, mask=batch.is_null()
        )

    return with_struct_fields(vectors, encode_vectors("vector"))


def decode(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``vector`` reconstructed from each ``code``, or null for a null code."""
    centroids = codebooks.entries.astype(np.float64)
    n_parts, _, part_width = centroids.shape

    @arrow_udf("array<double>")
    def decode_vectors(codes: pa.Array) -> pa.Array:
        indexes, lengths = unpack_blobs(codes.fill_null(b""), np.uint8)
        components = centroids[np.arange(n_parts), indexes.reshape(-1, n_parts)]
        return to_list_array(components.ravel(), lengths * part_width)

    return encoded.withColumn("vector", when(isnotnull("code"), decode_vectors("code")))


def _encode_blocks(
    vectors: pa.Array, shape: tuple[int, int, int], block_numbers: int
) -> Iterator[list[Dictionaries]]:
    """Split vectors into row blocks and dictionary-encode each part, given the codebook shape."""
    n_parts, n_entries, part_width = shape
    if list_lengths(vectors).max(initial=0) > n_parts * part_width:
        raise ValueError(
            f"a vector has more than the codebooks' {n_parts * part_width} components"
        )
    n_rows = max(1, block_numbers // (max(n_parts, n_entries) * part_width))
    for start in range(0, len(vectors), n_rows):
        matrix = to_matrix(vectors[start : start + n_rows], n_parts * part_width)
        yield [Dictionaries.of(part) for part in np.hsplit(matrix, n_parts)]


def _update_centroids(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Run one k-means iteration. Only codebook-sized aggregates are collected to the driver."""
    n_parts, n_entries, part_width = centroids.shape
    shape = n_parts, n_entries, part_width + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            for part, block in zip(batch["part"].to_pylist(), batch["block"]):
                sums[part] += Dictionaries(*from_bytes(block.as_py())).totals(
                    centroids[part]
                )
        # Sums can overflow int64, so pass them to Spark as fixed-width limbs.
        remaining = sums.ravel()
        cells = np.arange(sums.size)
        shift = 0
        while remaining.any():
            limb = np.sign(remaining) * (abs(remaining) % (1 << _LIMB_BITS))
            columns = [cells, np.full(len(cells), shift), limb.astype(np.int64)]
            yield pa.record_batch(columns, ["cell", "shift", "limb"])
            remaining = (remaining - limb) >> _LIMB_BITS
            shift = shift + _LIMB_BITS

    limbs = blocks.mapInArrow(compute_partial_sums, "cell long, shift long, limb long")
    limb_sums = limbs.groupBy("cell", "shift").agg(
        F.sum(col("limb").cast("decimal(28,0)"))
    )
    totals = np.zeros(shape, object)
    for cell, shift, limb in limb_sums.collect():
        totals.flat[cell] += int(limb) << shift
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
