"""Floating-point helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, when


def finite_or_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(number) < math.inf, number)


def null_to_zero(number: Column) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(number, lit(0))


def clamp(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a number to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(number, lit(low)), lit(high))


def round_tenth(number: Column) -> Column:
    """Round to one decimal place by scaling first, then rounding half to even.

    ``round`` and ``bround`` use the decimal representation and treat values such as
    1.6500000000000001 differently, which would change published row hashes.
    """
    return rint(number * 10) / 10
