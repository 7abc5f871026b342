"""Normalization, deduplication and per-timestamp conflict resolution for readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from meterflow.functions.aggregates import last_non_null
from meterflow.functions.meters import in_meter_range, source_rank
from meterflow.functions.numbers import finite_or_null
from meterflow.functions.text import strip
from meterflow.rules import SOURCE_PRIORITY
from meterflow.series import Series

READING_COLUMNS = ("asset_id", "alt_id", "read_ts", "meter", "unit", "source_code")


def strip_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every string column."""
    return df.withColumns(
        {name: strip(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_cols})


def normalize(raw_readings: DataFrame) -> DataFrame:
    """Strip whitespace and replace non-finite values with null, without dropping rows."""
    return strip_text(nullify_non_finite(raw_readings))


def drop_exact_duplicates(df: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """Deduplicate on all reading columns, keeping the first row by ``order_col``."""
    deduplicated = df.groupBy(*READING_COLUMNS).agg(F.min(order_col).alias(order_col))
    return deduplicated.select(order_col, *READING_COLUMNS)


def extract(raw_readings: DataFrame) -> DataFrame:
    """Normalize readings and drop exact duplicates. Rows differing only in padding are all kept."""
    return strip_text(drop_exact_duplicates(nullify_non_finite(raw_readings)))


def has_key_and_timestamp(key: str = "asset_id") -> Column:
    """Return whether a reading has a non-null key and timestamp."""
    return col(key).isNotNull() & col("read_ts").isNotNull()


def is_usable(key: str = "asset_id") -> Column:
    """Return whether a reading has a non-null key and timestamp, and a meter in the valid range."""
    return has_key_and_timestamp(key) & in_meter_range(col("meter"))


def timeline(readings: DataFrame, key: str = "asset_id") -> Series:
    """Return each machine's readings in timestamp order, including duplicates."""
    return Series.of(
        readings.where(has_key_and_timestamp(key)), key, sized_like=readings
    )


def points(readings: DataFrame) -> Series:
    """Return the highest valid meter value per asset and timestamp."""
    return (
        timeline(readings)
        .where(in_meter_range(col("meter")))
        .collapse(meter=F.max("meter"))
    )


def deduplicate_meters(history: Series) -> Series:
    """Keep the first ingested row per asset, timestamp and meter value."""
    return history.collapse(
        "meter",
        n_delivered=count("*"),
        ingest_seq=F.min("ingest_seq"),
        alt_id=min_by("alt_id", "ingest_seq"),
        source_code=min_by("source_code", "ingest_seq"),
    )


def merge_instants(history: Series) -> Series:
    """Merge rows per timestamp, keeping the highest meter and last non-null serial and source.

    Expects the output of :func:`deduplicate_meters`. ``n_merged`` counts the deduplicated rows
    that were merged, and ``n_delivered`` counts all ingested rows.
    """
    return history.collapse(
        n_delivered=F.sum("n_delivered"),
        n_merged=count("*"),
        meter=F.max("meter"),
        alt_id=last_non_null("alt_id", "ingest_seq"),
        source_code=last_non_null("source_code", "ingest_seq"),
    )


def best_per_instant(
    readings: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY, **extra_aggs: Column
) -> DataFrame:
    """Select one reading per alternate serial and timestamp, without mixing values across rows.

    Prefer the highest meter, then the highest-priority source, then the first ingested. An empty
    ``priority`` ranks all sources equally. ``extra_aggs`` adds aggregates over each group.
    """
    meter = col("meter")
    sort_key = struct(
        meter.isNull(), -meter, source_rank(col("source_code"), priority), "ingest_seq"
    )
    payload = struct("ingest_seq", "asset_id", "meter", "unit", "source_code")
    return (
        readings.where(has_key_and_timestamp("alt_id"))
        .groupBy("alt_id", "read_ts")
        .agg(
            min_by(payload, sort_key).alias("best"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .select("*", "best.*")
        .select("ingest_seq", *READING_COLUMNS, *extra_aggs)
    )
