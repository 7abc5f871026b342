"""Deterministic aggregates whose results do not depend on input row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, rint, when

_COARSE_STEPS_PER_HOUR = 2.0**20


def last_non_null(value_col: str, order_col: str) -> Column:
    """Return the last non-null value of ``value_col``, ordered by ``order_col``."""
    return max_by(value_col, when(col(value_col).isNotNull(), col(order_col)))


def stable_sum(hours: Column) -> Column:
    """Sum meter deltas with a bit-identical result regardless of partitioning.

    A plain floating-point sum depends on row order, which can change a rounded average and its
    row hash. Each value is split into a multiple of 2**-20 and a small remainder. For deltas of
    valid meter values both parts sum exactly, so only the final addition rounds.
    """
    quantized = rint(hours * _COARSE_STEPS_PER_HOUR) / _COARSE_STEPS_PER_HOUR
    return F.sum(quantized) + F.sum(hours - quantized)
