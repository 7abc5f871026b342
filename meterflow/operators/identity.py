"""Entity resolution for serial numbers: ambiguous pairs, typos and connected components."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    translate,
    when,
)

from meterflow.functions.text import is_non_empty
from meterflow.operators.capped import usage_report
from meterflow.operators.components import connected_components
from meterflow.operators.ranking import with_global_rank
from meterflow.series import Series, scans
from meterflow.sources.scratch import materialize

# Shorter serials are too similar to distinguish a typo from a different machine.
MIN_MATCHED_LENGTH = 6

_DIGEST_LENGTH = 64


def ambiguous_pairs(readings: DataFrame) -> DataFrame:
    """Return the (serial, alternate serial) pairs that do not map one-to-one."""
    pairs = materialize(
        readings.where(is_non_empty("asset_id") & is_non_empty("alt_id"))
        .groupBy("asset_id", "alt_id")
        .agg(
            count("*").alias("n_readings"),
            F.min("read_ts").alias("first_ts"),
            F.max("read_ts").alias("last_ts"),
        )
    )
    per_asset = pairs.groupBy("asset_id").agg(count("*").alias("alts_of_asset"))
    most_frequent_id = F.min(struct(-col("n_readings"), "asset_id")).asset_id
    per_alt = pairs.groupBy("alt_id").agg(
        count("*").alias("assets_of_alt"), most_frequent_id.alias("main_id")
    )
    pairs_with_counts = Series.of(pairs, "asset_id", ["alt_id"]).join(per_asset).rows
    return (
        Series.of(pairs_with_counts, "alt_id", ["asset_id"], sized_like=pairs)
        .join(per_alt)
        .where((col("alts_of_asset") > 1) | (col("assets_of_alt") > 1))
        .rows.select(
            *pairs.columns,
            "alts_of_asset",
            "assets_of_alt",
            (col("asset_id") == col("main_id")).alias("is_main"),
        )
    )


def mistyped_serials(
    readings: DataFrame, min_length: int = MIN_MATCHED_LENGTH
) -> DataFrame:
    """For each serial, suggest a more frequent one that differs only in case or by one edit.

    Serials one edit apart share a single-wildcard pattern, which acts as a blocking key. Only the
    most frequent serial per pattern can be suggested, so no pairs are built and no match is missed.
    """
    counts = (
        readings.where(length("asset_id") >= min_length)
        .groupBy("asset_id")
        .agg(count("*").alias("n_readings"), (-count("*")).alias("scarcity"))
    )
    serials = with_global_rank(counts, ["scarcity", "asset_id"], "rank")
    # Serials sharing a pattern differ only in case and one character, so partitions stay small.
    pattern_window = Window.partitionBy("pattern")
    best_match_cols = {
        "leader_rank": F.min("rank").over(pattern_window),
        "most_readings": F.max("n_readings").over(pattern_window),
    }
    suggestions = serials.select(
        col("rank").alias("leader_rank"),
        col("asset_id").alias("suggested_id"),
        col("n_readings").alias("suggested_readings"),
    )
    return (
        _wildcard_patterns(serials)
        .withColumns(best_match_cols)
        .where(col("most_readings") > col("n_readings"))
        .groupBy("rank")
        .agg(F.min(struct("edits", "leader_rank")).alias("best"))
        .select("rank", "best.*")
        .join(serials, "rank")
        .join(suggestions, "leader_rank")
        .select("asset_id", "suggested_id", "edits", "n_readings", "suggested_readings")
    )


def identity_groups(readings: DataFrame) -> DataFrame:
    """Return each serial with the ID (smallest serial) and size of its connected component."""
    left, right = (
        when(is_non_empty(name), col(name)) for name in ("asset_id", "alt_id")
    )
    return (
        Series.of(connected_components(readings, left, right), "leader", ["node"])
        .scan(
            group_id=scans.aggregate_over_key(F.min, col("node")),
            group_size=scans.aggregate_over_key(F.sum, lit(1)),
        )
        .rows.select(col("node").alias("serial"), "group_id", "group_size")
    )


def usage_per_identity(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Build the capped report, treating each group of linked serials as one machine."""
    groups = identity_groups(readings).withColumnRenamed("serial", "asset_id")
    readings_with_id = readings.where(is_non_empty("asset_id"))
    resolved_readings = (
        Series.of(readings_with_id, "asset_id", ["ingest_seq"], sized_like=readings)
        .join(groups)
        .rows.select(
            "ingest_seq",
            col("group_id").alias("asset_id"),
            "alt_id",
            "read_ts",
            "meter",
            "source_code",
        )
    )
    report = usage_report(materialize(resolved_readings), as_of)
    return groups.join(report, "asset_id").drop("asset_id")


def _wildcard_patterns(serials: DataFrame) -> DataFrame:
    """Explode each uppercased serial into its exact and single-wildcard patterns.

    Variant 0 is the plain text. Odd variants insert the wildcard and even ones replace a
    character, so a pattern is encoded as the remaining text and the wildcard's position.
    """
    text, variant = col("text"), col("variant")
    prefix_length = floor((variant - 1) / 2)
    suffix_start = floor(variant / 2) + 1
    remaining = concat(F.left(text, prefix_length), substr(text, suffix_start))
    pattern = col("pattern")
    # Hash long patterns, or shuffle size would be quadratic in the length of free-text serials.
    pattern_key = when(length(pattern) > _DIGEST_LENGTH, sha2(pattern, 256)).otherwise(
        pattern
    )
    return (
        serials.withColumn(
            "text", translate("asset_id", ascii_lowercase, ascii_uppercase)
        )
        .withColumn("variant", explode(sequence(lit(0), 2 * length(text) + 1)))
        .withColumn("pattern", concat_ws(":", remaining, prefix_length))
        .select(
            "rank",
            "n_readings",
            least(variant, lit(1)).alias("edits"),
            pattern_key.alias("pattern"),
        )
    )
