"""Strict parsing of manually entered text.

Spark's casts are too permissive (``349d``, ``2024-03``, time zone suffixes), so input is validated
with a regex and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from meterflow.functions.numbers import finite_or_null
from meterflow.functions.text import null_to_empty

_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)\d*+(\.\d*+)?([eE][+-]?\d++)?\z"
_MISSING_NUMBER_PATTERN = r"(?i)\A([+-]?(nan|inf|infinity))?\z"
_PLAIN_DECIMAL_BELOW_1E16 = r"\A[+-]?(?=\.?\d)0*+\d{0,16}(\.\d*+)?\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp without a time zone. Returns null for any other input."""
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_meter(text: Column) -> Column:
    """Parse a decimal with an optional exponent. Returns null on invalid input or overflow."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_parseable_meter(text: Column) -> Column:
    """Check whether text is numeric or a missing value (null, empty, NaN, infinity). Never null."""
    return null_to_empty(text).rlike(f"{_NUMBER_PATTERN}|{_MISSING_NUMBER_PATTERN}")


def parse_sample_meter(text: Column) -> Column:
    """Parse a plain decimal to two places, rounding half away from zero. Null on invalid input."""
    trimmed = trim(text)
    rounded = trimmed.try_cast("decimal(19,2)").cast("double")
    return when(trimmed.rlike(_PLAIN_DECIMAL_BELOW_1E16), rounded)
