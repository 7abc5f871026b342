"""Whitespace and null handling for serials and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, expr, lit, rtrim, when

# The code points with the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip(col_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column.

    Trimming a character set is slow, so a fast path skips values that start and end with a visible
    ASCII character, which covers nearly all input.
    """
    has_visible_ascii_ends = expr(
        f"`{col_name}` BETWEEN '!' AND '~' AND substr(binary(`{col_name}`), -1) BETWEEN X'21' AND X'7E'"
    )
    return when(has_visible_ascii_ends, col(col_name)).otherwise(
        btrim(col_name, lit(WHITE_SPACE))
    )


def strip_padding(text: Column | str) -> Column:
    """Remove the trailing spaces that fixed-width database columns add."""
    return rtrim(text)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string, for use as a report key."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""
