"""Telematics device monitoring: reporting sessions and inactivity alerts."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lead
from pyspark.sql.types import StructType

from meterflow.functions.text import strip
from meterflow.functions.times import MICROS_PER_HOUR, days, epoch_micros, hours, moment
from meterflow.operators.readings import has_key_and_timestamp
from meterflow.rules import HOURS_PER_DAY
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import CommitMetadata, Table
from meterflow.streaming.live import (
    LiveTable,
    Sink,
    build_key_filter,
    replace_rows,
    is_due,
    start_batch_writer,
    with_heartbeat,
)

# How far a device's clock may run ahead or behind before its reports are treated as invalid.
CLOCK_TOLERANCE = timedelta(days=7)
MAX_REPORT_AGE = timedelta(days=730)

_SESSION_SCHEMA = (
    "asset_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_reports long"
)
_ALERT_SCHEMA = """asset_id string, last_report_ts timestamp_ntz, raised_ts timestamp_ntz,
    cleared_ts timestamp_ntz, is_open boolean"""


def reporting_sessions(
    telematics_df: DataFrame, sink: Sink, gap_hours: int = 72
) -> LiveTable:
    """Sessionize each device's reports, allowing at most ``gap_hours`` between consecutive ones.

    Late reports extend and merge sessions. Spark's session windows would have to drop them or
    rewrite every session in every batch, so the stored sessions serve as the state.
    """

    def write_batch(
        sessions_table: Table, batch_df: DataFrame, batch_metadata: CommitMetadata
    ) -> None:
        _merge_reports_into_sessions(
            sessions_table, batch_df, gap_hours, batch_metadata
        )

    return start_batch_writer(
        _select_device_reports(telematics_df),
        sink,
        StructType.fromDDL(_SESSION_SCHEMA),
        write_batch,
    )


def silence_alerts(
    telematics_df: DataFrame,
    sink: Sink,
    silent_days: int = 10,
    now: Callable[[], datetime] = datetime.now,
) -> LiveTable:
    """Maintain one alert for each gap of more than ``silent_days`` after a device's report.

    An alert is raised once ``now`` reaches its ``raised_ts``, even if no reports arrive. It stays
    open until the device reports again, which sets its ``cleared_ts``. A late report that falls
    within the gap updates or retracts it. A report is ignored if, on arrival, its timestamp is
    more than ``CLOCK_TOLERANCE`` after ``now`` or more than ``MAX_REPORT_AGE`` before it.

    Each batch updates only the devices that reported in it or have just timed out.
    """

    def write_batch(
        alerts_table: Table, batch_df: DataFrame, batch_metadata: CommitMetadata
    ) -> None:
        batch_time = now()
        valid_range = moment(batch_time - MAX_REPORT_AGE), moment(
            batch_time + CLOCK_TOLERANCE
        )
        reports_df = batch_df.where(
            (col("asset_id") != "") & col("read_ts").between(*valid_range)
        )
        sessions_table = alerts_table.child("spells")
        sessions_table.create(StructType.fromDDL(_SESSION_SCHEMA))
        if is_due(sessions_table, batch_metadata):
            _merge_reports_into_sessions(
                sessions_table, reports_df, silent_days * HOURS_PER_DAY, batch_metadata
            )

        prev_batch_time = datetime.fromisoformat(
            alerts_table.notes().get("clock", batch_time.isoformat())
        )
        timeout_range = (
            moment(end - timedelta(silent_days))
            for end in sorted([prev_batch_time, batch_time])
        )
        timed_out_df = sessions_table.read().where(
            col("last_ts").between(*timeout_range)
        )
        devices_df = reports_df.select("asset_id").union(
            timed_out_df.select("asset_id")
        )
        filter_affected = build_key_filter(
            materialize(devices_df.distinct()), "asset_id"
        )
        alerts_df = _find_silences(
            filter_affected(sessions_table.read()), silent_days, batch_time
        )
        key_cols = ["asset_id", "last_report_ts"]
        metadata = {**batch_metadata, "clock": batch_time.isoformat()}
        replace_rows(
            alerts_table,
            filter_affected(alerts_table.read()),
            alerts_df,
            key_cols,
            metadata,
        )

    schema = StructType.fromDDL(_ALERT_SCHEMA)
    return start_batch_writer(
        with_heartbeat(_select_device_reports(telematics_df)), sink, schema, write_batch
    )


def _select_device_reports(telematics_df: DataFrame) -> DataFrame:
    return telematics_df.select(
        strip("serial_number").alias("asset_id"),
        col("smu_reported_time").alias("read_ts"),
    ).where(has_key_and_timestamp())


def _merge_reports_into_sessions(
    sessions_table: Table,
    reports_df: DataFrame,
    gap_hours: int,
    batch_metadata: CommitMetadata,
) -> None:
    """Merge new reports into the stored sessions of their devices.

    Reports in the same ``gap_hours`` time bucket always share a session, so they are
    pre-aggregated. Each device then contributes at most one row per bucket, regardless of volume.
    """
    time_bucket = floor(epoch_micros(col("read_ts")) / (gap_hours * MICROS_PER_HOUR))
    buckets_df = reports_df.groupBy("asset_id", time_bucket.alias("period")).agg(
        F.min("read_ts").alias("first_ts"),
        F.max("read_ts").alias("last_ts"),
        count("*").alias("n_reports"),
    )
    existing_df = build_key_filter(reports_df, "asset_id")(sessions_table.read())
    asset_window = Window.partitionBy("asset_id").orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        existing_df.unionByName(buckets_df.drop("period"))
        .withColumn("opens", col("first_ts") > prev_max_ts + hours(gap_hours))
        .withColumn("session", count_if("opens").over(asset_window))
        .groupBy("asset_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_reports").alias("n_reports"),
        )
    )
    replace_rows(
        sessions_table,
        existing_df,
        merged_df.drop("session"),
        ["asset_id", "first_ts"],
        batch_metadata,
    )


def _find_silences(
    sessions_df: DataFrame, silent_days: int, now: datetime
) -> DataFrame:
    next_session_start = lead("first_ts").over(
        Window.partitionBy("asset_id").orderBy("first_ts")
    )
    return (
        sessions_df.select(
            "asset_id",
            col("last_ts").alias("last_report_ts"),
            (col("last_ts") + days(silent_days)).alias("raised_ts"),
            next_session_start.alias("cleared_ts"),
        )
        .where((col("raised_ts") <= moment(now)) | col("cleared_ts").isNotNull())
        .withColumn("is_open", col("cleared_ts").isNull())
    )
