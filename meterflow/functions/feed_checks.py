"""Validation predicates for raw feed rows.

The source systems pad their codes, so trailing spaces are ignored. Comparisons are case-sensitive,
and null input evaluates to null, which fails the check.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from meterflow.functions.text import strip_padding

# Sentinel value that clerks enter when the meter was not read.
PLACEHOLDER_METER = 1

# Lab codes for engine tests and for samples from a machine's second engine.
ENGINE_TEST_PREFIX = "ENG"
REAR_ENGINE_SUFFIX = "REAR"


def has_code(col_name: str, *codes: str) -> Column:
    """Check whether a column equals one of ``codes``."""
    return strip_padding(col_name).isin(*codes)


def is_blank(col_name: str) -> Column:
    """Check whether a column is empty or contains only spaces."""
    return has_code(col_name, "")


def has_prefix(col_name: str, prefixes: Sequence[str]) -> Column:
    """Check whether a column starts with any of ``prefixes``."""
    matches = lit(False)
    for prefix in prefixes:
        matches |= col(col_name).startswith(prefix)
    return matches


def has_meter_reading(meter_col: str) -> Column:
    """Check that a meter value is not the placeholder."""
    return col(meter_col) != PLACEHOLDER_METER


def is_main_engine_sample(tests_col: str, description_col: str) -> Column:
    """Check whether a sample comes from the engine that drives the hour meter."""
    is_rear = strip_padding(description_col).endswith(REAR_ENGINE_SUFFIX)
    return col(tests_col).startswith(ENGINE_TEST_PREFIX) & ~is_rear
