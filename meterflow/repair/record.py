"""Build one consistent meter series per asset, continuous across meter replacements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct

from meterflow.functions.feed_checks import PLACEHOLDER_METER
from meterflow.functions.meters import in_meter_range
from meterflow.operators.meter_events import flag_replacements
from meterflow.operators.readings import timeline
from meterflow.repair.longest import keep_longest_run
from meterflow.series import Series, scans
from meterflow.sources.scratch import materialize

POINT_COLUMNS = ("asset_id", "read_ts", "meter", "feed_no", "life_no")


def flag_kept_points(readings: DataFrame) -> DataFrame:
    """Materialize one row per point with its lowest ``feed_no``, its ``life_no`` and ``is_kept``.

    Each replacement starts a new meter life. ``is_kept`` marks the longest non-decreasing
    subsequence within each life.
    """
    meter = col("meter")
    points = (
        timeline(readings)
        .where(in_meter_range(meter) & (meter != PLACEHOLDER_METER))
        .collapse(meter=F.max(meter), feed_no=F.min(struct(-meter, "feed_no")).feed_no)
    )
    life_points_df = materialize(
        flag_replacements(points)
        .scan(n_replaced=scans.running_sum(col("is_replacement").cast("int")))
        .with_columns(life_no=(col("n_replaced") + 1).cast("int"))
        .rows.select(*POINT_COLUMNS, _meter_life_key())
    )
    flagged_df = keep_longest_run(life_points_df.withColumn("asset_id", col("life")))
    life_flags_df = flagged_df.select(
        col("asset_id").alias("life"), "read_ts", "is_kept"
    )
    return materialize(
        life_points_df.join(life_flags_df, ["life", "read_ts"]).select(
            *POINT_COLUMNS, "is_kept"
        )
    )


def add_continuous_meter(kept_points_df: DataFrame) -> DataFrame:
    """Add ``continuous_meter``, offsetting each meter life to start where the previous one ended."""
    life_ranges_df = materialize(
        kept_points_df.groupBy("asset_id", "life_no").agg(
            F.min("meter").alias("first_meter"), F.max("meter").alias("last_meter")
        )
    )
    offset_delta = coalesce(col("meter_before") - col("first_meter"), lit(0.0))
    offsets_df = (
        Series.of(life_ranges_df, "asset_id", ["life_no"])
        .scan(meter_before=scans.previous(col("last_meter")))
        .scan(offset=scans.running_sum(offset_delta))
        .rows.select(_meter_life_key(), "offset")
    )
    joined_df = (
        Series.of(kept_points_df.select("*", _meter_life_key()), "life")
        .join(offsets_df)
        .rows
    )
    continuous_meter = col("meter") + col("offset")
    return joined_df.select(*POINT_COLUMNS, continuous_meter.alias("continuous_meter"))


def _meter_life_key() -> Column:
    return concat_ws("/", "life_no", "asset_id").alias("life")
