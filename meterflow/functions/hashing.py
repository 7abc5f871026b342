"""Row hashing.

Values are serialized the way Python prints them, so consumers can verify a hash without Spark.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    md5,
    regexp_extract,
    rpad,
    sha2,
    split,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

_HASH_FUNCTIONS = {"sha256": lambda text: sha2(text, 256), "md5": md5}

# Java before version 19 formats some small powers of two with an extra trailing digit. This lookup
# covers every power that a delta of two valid meter values, or its daily rate, can reach.
_SMALL_POWERS_OF_TWO = ",".join(
    f"{Decimal(repr(2.0**-power)):f}" for power in range(24, 81)
)


def with_row_hash(
    df: DataFrame,
    columns: Sequence[str],
    algorithm: str = "sha256",
    separator: str = "",
) -> DataFrame:
    """Add ``row_hash``, the ``sha256`` or ``md5`` hex digest of ``columns`` joined as strings."""
    if algorithm not in _HASH_FUNCTIONS:
        raise ValueError(
            f"unknown hash algorithm {algorithm!r}; choose from {sorted(_HASH_FUNCTIONS)}"
        )
    string_cols = [
        _to_hash_string(col(name), df.schema[name].dataType) for name in columns
    ]
    return df.withColumn(
        "row_hash", _HASH_FUNCTIONS[algorithm](concat_ws(separator, *string_cols))
    )


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal: ``295.0``, ``0.0004``, ``nan``."""
    magnitude = F.abs(number.cast("double"))
    powers = split(lit(_SMALL_POWERS_OF_TWO), ",")
    fixed_point = coalesce(
        try_element_at(
            map_from_arrays(powers.cast("array<double>"), powers), magnitude
        ),
        regexp_extract(format_string("%.340f", magnitude), r"^\d+\.(\d*[1-9]|0)", 0),
    )
    casts_without_exponent = (magnitude == 0) | (
        (magnitude >= 1e-3) & (magnitude < 1e7)
    )
    digits = when(casts_without_exponent, magnitude.cast("string")).otherwise(
        fixed_point
    )
    signed = concat_ws("", when(number < 0, "-"), digits)
    return when(number.isNull(), "nan").otherwise(signed)


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp like ``2024-01-19 12:00:00``, adding six fractional digits if nonzero."""
    text = ts.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def _to_hash_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return format_double(value)
    if isinstance(data_type, TimestampNTZType):
        return coalesce(format_timestamp(value), lit("NaT"))
    return coalesce(value.cast("string"), lit("None"))
