"""Streaming as-of join of inspections to telematics readings from the preceding 24 hours."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, explode, lit, when
from pyspark.sql.types import StructType

from meterflow.functions.meters import in_meter_range, meter_point
from meterflow.functions.text import is_non_empty, null_to_empty, strip
from meterflow.functions.times import days, start_of_month
from meterflow.operators import feeds
from meterflow.series import Series, scans
from meterflow.sources.tables import CommitMetadata, Table
from meterflow.streaming.live import LiveTable, Sink, is_due, start_batch_writer

_SCHEMA = """row_seq long, asset_id string, read_ts timestamp_ntz, meter double,
    device_ts timestamp_ntz, device_meter double"""


def match_inspections(
    inspections: DataFrame, telematics: DataFrame, sink: Sink, as_of: datetime
) -> LiveTable:
    """Match each inspection to the latest valid device reading in the preceding 24 hours.

    A stream-stream join needs a watermark, which would drop late rows, and would pair every
    inspection with every reading of the day. Instead, both streams are appended to one history
    table. Each batch sorts the machine-days around its rows and rematches their inspections.
    """

    def conform_feed(raw_df: DataFrame, feed: feeds.Feed) -> DataFrame:
        accepted_df = feeds.accepted_rows(raw_df, feed, as_of)
        return accepted_df.select(
            "row_seq", strip("asset_id").alias("asset_id"), "read_ts", "meter"
        )

    device_df = conform_feed(telematics, feeds.TELEMATICS).drop("row_seq")
    device_df = device_df.where(is_non_empty("asset_id") & in_meter_range(col("meter")))
    # Device readings get a null row_seq, so they sort before an inspection at the same timestamp.
    combined_df = conform_feed(inspections, feeds.INSPECTIONS).unionByName(
        device_df, allowMissingColumns=True
    )
    keyed_df = combined_df.withColumns(
        {"machine": null_to_empty("asset_id"), "day": col("read_ts").cast("date")}
    )
    return start_batch_writer(
        keyed_df, sink, StructType.fromDDL(_SCHEMA), _upsert_matches
    )


def _upsert_matches(matches: Table, batch: DataFrame, stamp: CommitMetadata) -> None:
    history = matches.child("history")
    month = start_of_month(col("day"))
    if is_due(history, stamp):
        history.append(batch.distinct(), partition=month, notes=stamp)
    required_days = _get_affected_days(batch)
    months = required_days.select(month.cast("string")).distinct().collect()
    history_df = history.read([partition for (partition,) in months])
    candidates_df = history_df.join(required_days, ["machine", "day"])
    is_inspection = col("row_seq").isNotNull()
    device_reading = when(
        col("report.read_ts") >= col("read_ts") - days(1), col("report")
    )
    matched = (
        Series.of(
            candidates_df, "machine", ["read_ts", "row_seq"], sized_like=history_df
        )
        .collapse("asset_id", "is_affected", meter=F.max("meter"))
        .scan(report=scans.last_known(when(~is_inspection, meter_point())))
        .where(is_inspection & col("is_affected"))
        .with_columns(
            device_ts=device_reading.read_ts, device_meter=device_reading.meter
        )
    )
    matches.merge(matched.rows, ["row_seq"], notes=stamp)


def _get_affected_days(batch: DataFrame) -> DataFrame:
    """Return the machine-days to read for a batch, flagging those that need rematching.

    A new row affects inspections on the same day and the next. The previous day is only lookback.
    """
    day_offset = col("shift")
    return (
        batch.select("machine", "day", explode(lit([-1, 0, 1])).alias("shift"))
        .groupBy("machine", date_add("day", day_offset).alias("day"))
        .agg(bool_or(day_offset >= 0).alias("is_affected"))
    )
