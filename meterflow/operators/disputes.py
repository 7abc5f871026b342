"""Resolve readings whose serial and alternate serial identify different assets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    least,
    nullif,
    struct,
    when,
)

from meterflow.functions.meters import meter_point
from meterflow.functions.numbers import clamp
from meterflow.functions.text import is_non_empty, null_to_empty
from meterflow.operators.readings import is_usable
from meterflow.series import Series, scans
from meterflow.sources.scratch import materialize

_READING = ("ingest_seq", "asset_id", "read_ts", "meter")


def resolve_by_meter(readings: DataFrame) -> DataFrame:
    """Assign each disputed reading to the asset whose meter history it matches best.

    An alternate serial's ``owner_id`` is the serial it co-occurs with most often; a reading with
    any other serial is disputed. Each candidate asset is scored by the reading's distance from the
    meter range of that asset's previous and next undisputed readings, or null if it has none.
    Ties keep the original ``asset_id``.
    """
    labelled = materialize(_with_conflicting_owner(readings))
    is_disputed = col("owner_id").isNotNull()
    read_ts = col("read_ts")

    # Bidirectional as-of join: sort each disputed reading into both candidates' histories.
    # Null out ingest_seq so undisputed rows merge per timestamp and sort before disputed rows.
    candidate_ids = explode(array_compact(array("asset_id", "owner_id")))
    candidates = labelled.withColumns(
        {"ingest_seq": when(is_disputed, col("ingest_seq")), "machine": candidate_ids}
    )
    undisputed_point = when(~is_disputed, meter_point())
    prev_point = col("before")
    next_point = when(prev_point.read_ts == read_ts, prev_point).otherwise(col("later"))
    low = least(prev_point.meter, next_point.meter)
    high = greatest(prev_point.meter, next_point.meter)
    distance = when(
        low.isNotNull(), F.abs(col("meter") - clamp(col("meter"), low, high))
    )

    def distance_to(candidate_col: str) -> Column:
        return F.max(when(col("machine") == col(candidate_col), distance))

    asset_distance = col("asset_miss")
    owner_distance = col("owner_miss")
    is_owner_closer = coalesce(
        owner_distance < asset_distance, owner_distance.isNotNull()
    )
    return (
        Series.of(candidates, "machine", ["read_ts", "ingest_seq"])
        .collapse("asset_id", "owner_id", meter=F.max("meter"))
        .scan(
            before=scans.last_known(undisputed_point),
            later=scans.next_known(undisputed_point),
        )
        .where(is_disputed)
        .rows.groupBy(*_READING, "owner_id")
        .agg(
            distance_to("asset_id").alias("asset_miss"),
            distance_to("owner_id").alias("owner_miss"),
        )
        .withColumn(
            "resolved_id",
            when(is_owner_closer, col("owner_id")).otherwise(col("asset_id")),
        )
    )


def _with_conflicting_owner(readings: DataFrame) -> DataFrame:
    """Return usable readings, with ``owner_id`` set only where it differs from ``asset_id``.

    Joining through a series bounds task size and splits keys skewed by hot or missing serials.
    """
    keyed = readings.withColumn("alt_id", null_to_empty("alt_id"))
    usable = keyed.where(is_usable() & is_non_empty("asset_id"))
    pair_counts = (
        usable.where(is_non_empty("alt_id")).groupBy("alt_id", "asset_id").count()
    )
    most_frequent = F.min(struct(-col("count"), "asset_id")).asset_id
    owners = materialize(
        pair_counts.groupBy("alt_id").agg(most_frequent.alias("owner_id"))
    )
    conflicting_owner = nullif("owner_id", "asset_id").alias("owner_id")
    by_alt_id = Series.of(usable, "alt_id", ["ingest_seq"], sized_like=keyed)
    return by_alt_id.join(owners, "left").rows.select(*_READING, conflicting_owner)
