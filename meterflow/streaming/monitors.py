"""Streaming aggregations that keep one row of Spark state per output row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from meterflow.functions.meters import in_meter_range, source_rank, span_rate
from meterflow.functions.text import is_non_empty, null_to_empty
from meterflow.functions.times import descending_time_key
from meterflow.operators.readings import is_usable
from meterflow.streaming.live import LiveTable, Sink, upsert_all


def latest_readings(readings: DataFrame, sink: Sink) -> LiveTable:
    """Maintain each asset's latest valid reading, maximum meter value and first-seen timestamp."""
    sort_key = struct(
        descending_time_key(col("read_ts")),
        -col("meter"),
        source_rank(col("source_code")),
        "ingest_seq",
    )
    reading_struct = struct("alt_id", "read_ts", "meter", "source_code")
    latest_df = (
        readings.where(is_usable())
        .groupBy("asset_id")
        .agg(
            min_by(reading_struct, sort_key).alias("row"),
            F.max("meter").alias("max_meter"),
            F.min("read_ts").alias("first_seen_ts"),
        )
        .select("asset_id", "row.*", "max_meter", "first_seen_ts")
    )
    return upsert_all(latest_df, sink, ["asset_id"])


def daily_source_counts(readings: DataFrame, sink: Sink) -> LiveTable:
    """Count readings, missing serials and missing or out-of-range meters per source and day."""
    counts_df = (
        readings.where(col("read_ts").isNotNull())
        .groupBy(
            col("read_ts").cast("date").alias("read_date"),
            null_to_empty("source_code").alias("source_code"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_non_empty("asset_id")).alias("n_no_serial"),
            count_if(col("meter").isNull()).alias("n_no_meter"),
            count_if(~in_meter_range(col("meter"))).alias("n_out_of_range"),
        )
    )
    return upsert_all(counts_df, sink, ["read_date", "source_code"])


def sliding_usage(
    readings: DataFrame, sink: Sink, window_days: int = 30, slide_days: int = 10
) -> LiveTable:
    """Track each asset's usage over sliding windows using the span method."""
    window = F.window("read_ts", f"{window_days} days", f"{slide_days} days")
    meter_range = col("max_meter") - col("min_meter")
    usage_df = (
        readings.where(is_usable())
        .select("asset_id", window.start.alias("window_start"), "read_ts", "meter")
        .groupBy("asset_id", "window_start")
        .agg(
            F.min("read_ts").alias("first_ts"),
            F.max("read_ts").alias("last_ts"),
            F.min("meter").alias("min_meter"),
            F.max("meter").alias("max_meter"),
        )
        .withColumn(
            "avg_daily", span_rate(meter_range, col("first_ts"), col("last_ts"))
        )
    )
    return upsert_all(usage_df, sink, ["asset_id", "window_start"])
