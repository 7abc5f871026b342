"""Streaming jobs that read from a data directory.

Each job processes the available files, or runs continuously if given an ``interval``, and returns
its output table. Rerunning with the same ``output_dir`` resumes from the checkpoint.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.feeds import FEEDS
from meterflow.operators.readings import normalize
from meterflow.plans.common import AS_OF, output_folder
from meterflow.sources.inputs import stream_input
from meterflow.streaming import devices, ingest, matching, monitors, revisions
from meterflow.streaming.live import Sink


def stream_stage_feeds(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Conform the four feeds as they arrive and append them to a staging table."""
    raw_streams = {
        feed.table: stream_input(spark, data_dir, feed.table) for feed in FEEDS
    }
    sink = _build_sink(spark, output_dir, "live_staged_readings", interval)
    return ingest.stage_feeds(raw_streams, sink, as_of).result()


def stream_dedup_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the stream of readings."""
    sink = _build_sink(spark, output_dir, "live_distinct_readings", interval)
    return ingest.deduplicate_readings(_stream_readings(spark, data_dir), sink).result()


def stream_latest_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each asset's latest valid reading and maximum meter value."""
    sink = _build_sink(spark, output_dir, "live_latest_readings", interval)
    return monitors.latest_readings(_stream_readings(spark, data_dir), sink).result()


def stream_daily_source_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count readings and invalid values per source and day."""
    sink = _build_sink(spark, output_dir, "live_source_counts", interval)
    return monitors.daily_source_counts(
        _stream_readings(spark, data_dir), sink
    ).result()


def stream_sliding_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each asset's span-method usage over sliding 30-day windows."""
    sink = _build_sink(spark, output_dir, "live_sliding_usage", interval)
    return monitors.sliding_usage(_stream_readings(spark, data_dir), sink).result()


def stream_usage_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the capped report as readings arrive, including late data.

    A one-off run reports as of ``as_of``. A continuous run reports as of the most recent midnight.
    """
    sink = _build_sink(spark, output_dir, "live_capped_usage", interval)
    get_report_time = _start_of_today if interval else lambda: as_of
    return revisions.usage_report(
        _stream_readings(spark, data_dir), sink, get_report_time
    ).result()


def stream_meter_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain alerts for meter rollbacks and spikes, revising them when late readings arrive."""
    sink = _build_sink(spark, output_dir, "live_meter_alerts", interval)
    return revisions.meter_alerts(_stream_readings(spark, data_dir), sink).result()


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group each device's reports into sessions of continuous reporting."""
    telematics = stream_input(spark, data_dir, "telematics_daily")
    sink = _build_sink(spark, output_dir, "live_reporting_sessions", interval)
    return devices.reporting_sessions(telematics, sink).result()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise an alert when a device has not reported for ten days, and clear it when it reports.

    A one-off run raises the alerts due at ``as_of``. A continuous run uses wall-clock time, even
    when no reports arrive. Any later report with a plausible date clears an alert.
    """
    telematics = stream_input(spark, data_dir, "telematics_daily")
    sink = _build_sink(spark, output_dir, "live_silence_alerts", interval)
    now = datetime.now if interval else lambda: as_of
    return devices.silence_alerts(telematics, sink, now=now).result()


def stream_inspection_match(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each inspection to the asset's latest telematics report in the preceding 24 hours."""
    inspections = stream_input(spark, data_dir, "inspections")
    telematics = stream_input(spark, data_dir, "telematics_daily")
    sink = _build_sink(spark, output_dir, "live_inspection_matches", interval)
    return matching.match_inspections(inspections, telematics, sink, as_of).result()


def _start_of_today() -> datetime:
    return datetime.combine(date.today(), time.min)


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(stream_input(spark, data_dir, "meter_readings"))


def _build_sink(
    spark: SparkSession, output_dir: str | None, table: str, interval: str | None
) -> Sink:
    return Sink(f"{output_folder(spark, output_dir)}/{table}", interval)
