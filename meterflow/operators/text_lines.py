"""Parse and validate input lines whose timestamps and meter values are raw strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from meterflow.functions.parsing import is_parseable_meter, parse_meter, parse_time
from meterflow.functions.text import is_non_empty, null_to_empty, strip
from meterflow.operators.readings import READING_COLUMNS, strip_text

LOADABLE_VERDICTS = ("ok", "no_meter")
MALFORMED_VERDICTS = ("bad_time", "bad_meter")


def verdict() -> Column:
    """Return a line's first validation failure, or ``ok`` if it passes every check."""
    time_text = strip("read_text")
    meter_text = strip("meter_text")
    return (
        when(~is_non_empty(time_text), "missing_time")
        .when(parse_time(time_text).isNull(), "bad_time")
        .when(~is_parseable_meter(meter_text), "bad_meter")
        .when(parse_meter(meter_text).isNull(), "no_meter")
        .otherwise("ok")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the loadable lines into typed readings."""
    parsed = {
        "read_ts": parse_time(col("read_text")),
        "meter": parse_meter(col("meter_text")),
    }
    valid_lines = lines.where(verdict().isin(*LOADABLE_VERDICTS))
    return (
        strip_text(valid_lines).withColumns(parsed).select("line_no", *READING_COLUMNS)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cannot be loaded, with a ``reason`` column added."""
    return lines.withColumn("reason", verdict()).where(
        ~col("reason").isin(*LOADABLE_VERDICTS)
    )


def verdict_counts(lines: DataFrame) -> DataFrame:
    """Count lines per source and verdict, and report each group's first line number."""
    source = null_to_empty(strip("source_code")).alias("source_code")
    return lines.groupBy(source, verdict().alias("verdict")).agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
