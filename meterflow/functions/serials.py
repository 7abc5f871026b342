"""Conversions between a manufacturer's serial and the workshop's alternate serial."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, lit, right, when

from meterflow.functions.text import strip_padding

# The workshop writes the main make's eight-character serials with a leading zero.
MAIN_MAKE_PREFIX = "0"
MAIN_MAKE_SERIAL_LENGTH = 8


def manufacturer_serial(alt_serial: Column, is_main_make: Column) -> Column:
    """Strip the prefix from a well-formed main-make serial. Other serials are unchanged."""
    trimmed = strip_padding(alt_serial)
    is_prefixed = trimmed.startswith(MAIN_MAKE_PREFIX) & (
        length(trimmed) == len(MAIN_MAKE_PREFIX) + MAIN_MAKE_SERIAL_LENGTH
    )
    serial = right(trimmed, lit(MAIN_MAKE_SERIAL_LENGTH))
    return when(is_main_make & is_prefixed, serial).otherwise(alt_serial)


def alternate_serial(serial: Column, is_main_make: Column) -> Column:
    """Add the prefix to a main-make serial, returning only the prefix if that serial is null."""
    return when(is_main_make, concat_ws("", lit(MAIN_MAKE_PREFIX), serial)).otherwise(
        serial
    )
