"""Capped-method usage: the main report, intermediate results and breakdowns by time and make."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import incremental, refresh
from meterflow.operators import audit, capped, fleet, reconciliation, trends
from meterflow.operators.readings import normalize
from meterflow.plans.common import AS_OF, load_readings, month_starts, output_folder
from meterflow.rules import HOURS_PER_DAY
from meterflow.sources.inputs import read_input
from meterflow.sources.tables import Table


def capped_usage_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    daily_limit: float = HOURS_PER_DAY,
) -> DataFrame:
    """Report each active asset's latest reading, annual hours, and window and weighted averages."""
    return capped.usage_report(
        load_readings(spark, data_dir), as_of, daily_limit=daily_limit
    )


def usage_refresh_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    daily_limit: float = HOURS_PER_DAY,
) -> DataFrame:
    """Stage the four feeds and overwrite the capped report."""
    output_dir = output_folder(spark, output_dir)
    return refresh.refresh_capped(
        spark, data_dir, output_dir, as_of, daily_limit=daily_limit
    )


def usage_refresh_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    since: datetime = datetime(2025, 1, 20),
) -> DataFrame:
    """Refresh the capped report and return the row and asset counts for each stage of every run.

    If the run log does not exist, an initial refresh runs first, as of ``since``.
    """
    output_dir = output_folder(spark, output_dir)
    if not Table(spark, f"{output_dir}/{refresh.RUN_LOG}").exists():
        refresh.refresh_capped_with_log(spark, data_dir, output_dir, since)
    return refresh.refresh_capped_with_log(spark, data_dir, output_dir, as_of)


def usage_run_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows and assets remaining after each stage of the capped report."""
    raw_readings = read_input(spark, data_dir, "meter_readings")
    full_report = capped.usage_report(normalize(raw_readings), as_of, keep_idle=True)
    return audit.stage_counts(raw_readings, full_report)


def reconcile_usage_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Split each asset's annual meter change into usage, capped excess, decreases and null gaps."""
    return reconciliation.hours_account(load_readings(spark, data_dir), as_of)


def usage_hour_adjustments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the reading pairs where annual usage differs from the meter delta, for correction."""
    return reconciliation.hour_adjustments(load_readings(spark, data_dir), as_of)


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per asset and timestamp, with its meter delta and a rollback flag."""
    return capped.deltas(load_readings(spark, data_dir))


def capped_usage_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage hours between readings, skipping rollbacks and capping spikes."""
    return capped.steps(load_readings(spark, data_dir))


def asset_meter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's first-seen time, latest reading and max meter, including idle assets."""
    return capped.meter_summary(load_readings(spark, data_dir))


def usage_by_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, daily_limit: float = 12
) -> DataFrame:
    """Compute usage and reading counts per asset and window. The default daily cap is one shift."""
    return capped.usage_per_window(
        load_readings(spark, data_dir), as_of, daily_limit=daily_limit
    )


def backfill_usage_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Backfill the history table with the capped report as of the start of each past month."""
    history_table = Table(spark, f"{output_folder(spark, output_dir)}/usage_history")
    incremental.backfill_history(
        history_table, load_readings(spark, data_dir), month_starts(as_of, months)
    )
    return history_table.read()


def daily_usage_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute usage hours per asset and calendar day for the last 365 days."""
    readings = load_readings(spark, data_dir)
    return capped.steps(
        readings, lambda intervals: trends.daily_calendar(intervals, as_of.date())
    )


def prorated_usage_by_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Prorate each asset's usage at window boundaries to avoid undercounting sparse readings."""
    return trends.prorated_usage(capped_usage_steps(spark, data_dir), as_of)


def rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-day and 30-day rolling averages as of each reading."""
    return trends.rolling_averages(load_readings(spark, data_dir))


def meter_trend_per_asset(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a linear regression to each asset's last year of readings. Suitable for sparse data."""
    return trends.meter_trend(load_readings(spark, data_dir), as_of)


def monthly_usage_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet usage hours by make and month, with subtotals and a grand total."""
    return fleet.monthly_usage(
        capped_usage_steps(spark, data_dir), _read_asset_makes(spark, data_dir)
    )


def top_assets_by_make(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten assets of each make by usage over the last 365 days."""
    return fleet.top_assets_by_usage(
        capped_usage_report(spark, data_dir, as_of), _read_asset_makes(spark, data_dir)
    )


def _read_asset_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.asset_makes(read_input(spark, data_dir, "telematics_daily"))
