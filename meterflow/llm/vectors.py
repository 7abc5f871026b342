"""Helpers for integer-valued vectors, which allow exact scores and distances."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, floor, transform, when

from meterflow.llm.arrays import list_lengths

# Doubles represent every integer up to this value exactly, and all larger doubles are integers.
MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component, as a double to avoid integer overflow.

    Returns null if the vector is null or contains a null or non-finite component.
    """

    def scale_and_floor(component: Column) -> Column:
        scaled = component * scale
        return when(F.abs(scaled) < MAX_EXACT_DOUBLE_INT, floor(scaled)).otherwise(
            scaled
        )

    doubles = vector.cast("array<double>")
    # With no match, array_contains returns null rather than false if the array contains a null.
    has_nan, has_inf, has_neg_inf = (
        array_contains(doubles, x) for x in (math.nan, math.inf, -math.inf)
    )
    return when(~(has_nan | has_inf | has_neg_inf), transform(doubles, scale_and_floor))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    components = pc.list_slice(vectors, 0, width).flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = components
    return matrix


def unbounded(values: np.ndarray) -> np.ndarray:
    """Convert values to arbitrary-precision Python integers, which are slow but cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)
