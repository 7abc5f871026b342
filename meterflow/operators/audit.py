"""Ingestion audit metrics: row counts per pipeline stage and arrival latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
)

from meterflow.functions.numbers import null_to_zero
from meterflow.functions.text import null_to_empty, strip
from meterflow.functions.times import hours_between, start_of_month
from meterflow.operators.capped import is_active
from meterflow.operators.ranking import quantile_term, with_rank
from meterflow.operators.readings import (
    READING_COLUMNS,
    nullify_non_finite,
    has_key_and_timestamp,
)
from meterflow.rules import HOURS_PER_DAY, WINDOW_DAYS
from meterflow.series import Series, scans

# A reading is late if its arrival delay exceeds the shortest usage window.
LATE_AFTER_HOURS = min(WINDOW_DAYS) * HOURS_PER_DAY


def stage_counts(raw_readings: DataFrame, full_report: DataFrame) -> DataFrame:
    """Count the rows and assets remaining after each usage pipeline stage, as ``(stage, n)``.

    ``full_report`` is the capped report for ``raw_readings``, including idle assets.
    """
    row_counts = _count_by_distinct_reading(raw_readings).agg(
        null_to_zero(F.sum("n_staged")).alias("staged"),
        null_to_zero(F.sum("n_extracted")).alias("extracted"),
        count("*").alias("deduplicated"),
    )
    asset_counts = full_report.agg(
        count("*").alias("assets_analyzed"),
        count_if(is_active()).alias("assets_reported"),
        count_if(~is_active()).alias("assets_dropped"),
    )
    return row_counts.unpivot([], None, "stage", "n").unionByName(
        asset_counts.unpivot([], None, "stage", "n")
    )


def extraction_counts(raw_readings: DataFrame) -> dict[str, int]:
    """Count input rows, rows after dropping exact duplicates, and distinct readings.

    The result also includes the number of distinct assets in those readings.
    """
    n_staged, n_extracted = (
        F.sum(name).alias(name) for name in ("n_staged", "n_extracted")
    )
    totals = _count_by_distinct_reading(raw_readings).agg(
        n_staged,
        n_extracted,
        count("*").alias("n_deduplicated"),
        count_distinct(nullif("machine", lit(""))).alias("n_assets_analyzed"),
    )
    return totals.fillna(0).first().asDict()


def arrival_profile(
    readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Summarize arrival delays and out-of-order readings per source and load month."""
    group_cols = ["source_code", "load_month"]
    delay = col("delay_hours")
    arrivals = readings.withColumns(
        {
            "source_code": null_to_empty("source_code"),
            "load_month": start_of_month(col("loaded_at")),
            "delay_hours": hours_between(col("read_ts"), col("loaded_at")),
        }
    ).withColumn("month_and_source", concat_ws("/", "load_month", "source_code"))
    valid_arrivals = arrivals.where(has_key_and_timestamp())

    # Rows within a load are sorted by event time, so only earlier loads can make a row out of order.
    arrival_order = ["loaded_at", "read_ts", "ingest_seq"]
    out_of_order_counts = (
        Series.of(valid_arrivals, "asset_id", arrival_order, sized_like=arrivals)
        .scan(newest_ts=scans.running_max(col("read_ts")))
        .rows.groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("newest_ts") > col("read_ts")).alias("n_out_of_order"),
        )
    )
    delay_series = Series.of(
        valid_arrivals, "month_and_source", ["delay_hours", "ingest_seq"], arrivals
    )
    median = F.sum(quantile_term(delay, col("rank"), col("n_ranked"), 0.5))
    delay_stats = (
        with_rank(delay_series)
        .rows.groupBy(*group_cols)
        .agg(
            count_if(delay > late_after_hours).alias("n_late"),
            median.alias("median_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )
    return out_of_order_counts.join(delay_stats, group_cols)


def _count_by_distinct_reading(raw_readings: DataFrame) -> DataFrame:
    """Count total (``n_staged``) and distinct (``n_extracted``) rows per machine, time and meter.

    ``machine`` is an empty string only for null serials, so those rows are still counted.
    """
    machine_key = null_to_empty(concat(lit("="), strip("asset_id")))
    value_cols = (name for name in READING_COLUMNS if name != "read_ts")
    return (
        Series.of(
            nullify_non_finite(raw_readings).withColumn("machine", machine_key),
            "machine",
        )
        .collapse(*value_cols, n_staged=count("*"))
        .collapse("meter", n_staged=F.sum("n_staged"), n_extracted=count("*"))
        .rows
    )
