"""Fleet usage aggregations by make, and coverage metrics across feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    grouping_id,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from meterflow.functions.text import is_non_empty, null_to_empty, strip
from meterflow.functions.times import days_between, month_label, start_of_month
from meterflow.operators.feeds import MAINTENANCE
from meterflow.operators.readings import is_usable
from meterflow.sources.scratch import materialize

ALL = "ALL"


def asset_makes(telematics: DataFrame) -> DataFrame:
    """Return each asset's most frequently reported make, breaking ties lexicographically."""
    return (
        telematics.select(
            strip("serial_number").alias("asset_id"), strip("make").alias("make")
        )
        .where(col("asset_id").isNotNull() & is_non_empty("make"))
        .groupBy("asset_id", "make")
        .count()
        .groupBy("asset_id")
        .agg(F.min(struct(-col("count"), "make")).make.alias("make"))
    )


def monthly_usage(steps: DataFrame, makes: DataFrame) -> DataFrame:
    """Aggregate hours by make and month, with subtotals per make and a fleet total.

    Each step is attributed entirely to the month in which it ends.
    """
    grain = element_at(lit(["month", "make", "fleet"]), bit_count(col("rolled_up")) + 1)
    per_asset = steps.groupBy(
        "asset_id", start_of_month(col("end_ts")).alias("month")
    ).agg(F.sum("hours").alias("hours"))
    return (
        _with_make(per_asset, makes)
        .rollup("make", "month")
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("hours").alias("hours"),
            count_distinct("asset_id").alias("n_assets"),
            count_distinct(when(col("hours") > 0, col("asset_id"))).alias("n_working"),
        )
        .select(
            grain.alias("grain"),
            coalesce("make", lit(ALL)).alias("make"),
            coalesce(month_label(col("month")), lit(ALL)).alias("usage_month"),
            "hours",
            "n_assets",
            "n_working",
        )
    )


def top_assets_by_usage(
    report: DataFrame, makes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` assets per make by annual usage in a capped report."""
    usage = report.select("asset_id", "annual_usage", "weighted_avg_usage")
    usage = materialize(_with_make(usage, makes))
    make_totals = usage.groupBy("make").agg(F.sum("annual_usage").alias("make_hours"))
    # Spark applies the rank filter in every partition before it shuffles by make.
    rank_window = Window.partitionBy("make").orderBy(
        F.round("annual_usage", 6).desc(), "asset_id"
    )
    return (
        usage.withColumn("usage_rank", row_number().over(rank_window))
        .where(col("usage_rank") <= top_n)
        .join(make_totals, "make")
        .select(
            "make",
            "usage_rank",
            "asset_id",
            "annual_usage",
            "weighted_avg_usage",
            (col("annual_usage") / col("make_hours")).alias("make_share"),
        )
    )


def coverage_gain(staged: DataFrame) -> DataFrame:
    """Compare each asset's freshness and maximum meter across all feeds with maintenance alone."""
    is_maintenance = col("feed_no") == MAINTENANCE.number
    return (
        staged.withColumn("asset_id", strip("asset_id"))
        .where(is_usable())
        .groupBy("asset_id", "feed_no")
        .agg(F.max("read_ts").alias("read_ts"), F.max("meter").alias("meter"))
        .groupBy("asset_id")
        .agg(
            count("*").alias("n_feeds"),
            F.max("read_ts").alias("latest_ts"),
            max_by("feed_no", struct("read_ts", -col("feed_no"))).alias(
                "latest_feed_no"
            ),
            F.max("meter").alias("max_meter"),
            F.max(when(is_maintenance, col("read_ts"))).alias("maintenance_ts"),
            F.max(when(is_maintenance, col("meter"))).alias("maintenance_max_meter"),
        )
        .withColumn(
            "days_fresher", days_between(col("maintenance_ts"), col("latest_ts"))
        )
    )


def _with_make(df: DataFrame, makes: DataFrame) -> DataFrame:
    return df.join(makes, "asset_id", "left").withColumn("make", null_to_empty("make"))
