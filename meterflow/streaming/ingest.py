"""Streaming ingestion of feeds and readings."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from meterflow.operators import feeds
from meterflow.operators.readings import READING_COLUMNS, has_key_and_timestamp
from meterflow.streaming.live import LiveTable, Sink, append_all, deduplicate_by_key

QUARANTINE = "quarantine"


def stage_feeds(raw_feeds: feeds.RawFeeds, sink: Sink, as_of: datetime) -> LiveTable:
    """Append the conformed feeds to a staging table and quarantine unparseable samples."""

    def conform_feed(feed: feeds.Feed) -> DataFrame:
        df = feeds.accepted_rows(raw_feeds[feed.table], feed, as_of).select(
            *READING_COLUMNS
        )
        if feed.drops_repeats:
            df = deduplicate_by_key(df, READING_COLUMNS)
        return feeds.with_feed_no(df, feed)

    staging = append_all(
        reduce(DataFrame.unionByName, map(conform_feed, feeds.FEEDS)), sink
    )
    unparseable_df = feeds.unreadable_samples(raw_feeds[feeds.SAMPLES.table], as_of)
    quarantine = append_all(unparseable_df, sink.child(QUARANTINE))
    return LiveTable(staging.table, staging.queries + quarantine.queries)


def deduplicate_readings(readings_df: DataFrame, sink: Sink) -> LiveTable:
    """Append readings deduplicated by asset, timestamp and meter value, with no lateness limit."""
    key_cols = ["asset_id", "read_ts", "meter"]
    first_record = F.min(struct("ingest_seq", "alt_id", "source_code")).alias("copy")
    valid_df = readings_df.where(has_key_and_timestamp() & col("meter").isNotNull())
    return append_all(
        deduplicate_by_key(valid_df, key_cols, first_record).select(
            *key_cols, "copy.*"
        ),
        sink,
    )
