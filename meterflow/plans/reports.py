"""Usage reports for the span and ratio methods, and comparisons between methods."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.times import moment
from meterflow.jobs import incremental, refresh
from meterflow.operators import capped, cleaning, comparisons, observed
from meterflow.plans.common import AS_OF, load_readings, output_folder
from meterflow.rules import BLEND_WEIGHTS, WINDOW_DAYS
from meterflow.sources.tables import Table


def span_usage_report(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Report meter range / days observed, with annual usage, weighted average and row hash."""
    return observed.span_report(
        _clean_and_materialize(load_readings(spark, data_dir)), windows
    )


def span_refresh_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Stage and clean the four feeds and overwrite the span report."""
    return refresh.refresh_span(
        spark, data_dir, output_folder(spark, output_dir), as_of, windows
    )


def upsert_report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2025, 2, 1),
) -> DataFrame:
    """Sync the published span report by comparing row hashes and return each row's change type.

    If the table does not exist, it is first initialized from the readings loaded before ``since``.
    """
    readings = load_readings(spark, data_dir)
    report_table = Table(
        spark, f"{output_folder(spark, output_dir)}/{refresh.SPAN_REPORT}"
    )
    if not report_table.exists():
        initial_readings = readings.where(col("loaded_at") < moment(since))
        report_table.replace(
            observed.span_report(_clean_and_materialize(initial_readings))
        )
    changes = incremental.sync_report(
        report_table, observed.span_report(_clean_and_materialize(readings))
    )
    current_report = report_table.read().select(
        *observed.SERIAL_PAIR,
        col("row_hash").alias("new_hash"),
        "meter",
        "weighted_avg_usage",
    )
    return changes.join(current_report, list(observed.SERIAL_PAIR), "left")


def ratio_usage_report(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = tuple(BLEND_WEIGHTS)
) -> DataFrame:
    """Report total meter delta / total days, with annual usage, weighted average and MD5 hash."""
    return observed.ratio_report(
        _clean_and_materialize(load_readings(spark, data_dir)), windows, algorithm="md5"
    )


def ratio_refresh_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Clean the four feeds at daily grain and overwrite the ratio report, one row per ``alt_id``."""
    return refresh.refresh_ratio(
        spark, data_dir, output_folder(spark, output_dir), as_of, windows
    )


def meter_order_usage_report(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Build the ratio report from readings cleaned in meter order."""
    cleaned = cleaning.clean_by_meter(load_readings(spark, data_dir))
    return observed.ratio_report(observed.materialize_for_reports(cleaned), windows)


def annualized_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate annual usage for each serial pair from its cleaned readings."""
    return observed.annualize(cleaning.clean(load_readings(spark, data_dir)))


def compare_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three weighted-average rules on the same window averages."""
    return comparisons.compare_blend_rules(span_usage_report(spark, data_dir))


def compare_usage_methods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the capped, span and ratio results for each asset."""
    readings = load_readings(spark, data_dir)
    cleaned = _clean_and_materialize(readings)
    return comparisons.compare_methods(
        capped.usage_report(readings, as_of),
        observed.span_report(cleaned),
        observed.ratio_report(cleaned),
    )


def _clean_and_materialize(readings: DataFrame) -> DataFrame:
    return observed.materialize_for_reports(cleaning.clean(readings))
