"""Streaming results that are revised when a late reading changes the deltas between readings.

An asset's history can be too large for a row of Spark state, so it is stored in a child table of
the result, partitioned by month. A *cell* is one asset-month. Each cell also has a one-row summary
of everything that other months depend on. A batch reads only the partitions that it appends to,
recomputes the summaries of the affected cells, and combines the summaries of each affected asset.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lag,
    last,
    split,
    when,
)

from meterflow.functions.meters import capped_hours, is_rollback, meter_point
from meterflow.functions.numbers import null_to_zero
from meterflow.functions.times import start_of_month
from meterflow.operators import capped
from meterflow.operators.meter_events import meter_faults
from meterflow.operators.readings import (
    drop_exact_duplicates,
    has_key_and_timestamp,
    is_usable,
    timeline,
)
from meterflow.rules import ANNUAL_DAYS, WINDOW_DAYS
from meterflow.series import Series, scans
from meterflow.sources.literals import dataframe_from_rows
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import CommitMetadata, Table
from meterflow.streaming.live import (
    LiveTable,
    Sink,
    build_key_filter,
    is_broadcastable,
    replace_rows,
    is_due,
    start_batch_writer,
)

HISTORY_TABLE = "history"

_WINDOW_LENGTHS = sorted({*WINDOW_DAYS, ANNUAL_DAYS})


def usage_report(
    readings: DataFrame, sink: Sink, get_as_of: Callable[[], datetime]
) -> LiveTable:
    """Maintain the capped usage report, deleting assets that no longer have any usage.

    ``get_as_of`` is called for every batch. A change in its value shifts all windows, so that
    batch recomputes the whole fleet.
    """
    keyed_df = readings.where(has_key_and_timestamp())

    def write_batch(table: Table, batch: DataFrame, metadata: CommitMetadata) -> None:
        as_of = get_as_of()
        bounds = capped.window_bounds(as_of)
        report_metadata = {**metadata, "as_of": as_of.isoformat()}
        history = _append_to_history(table, drop_exact_duplicates(batch), metadata)
        summary_table = table.child("digests")
        if summary_table.notes().get("as_of") == report_metadata["as_of"]:
            summary_table.merge(
                _summarize_cell_usage(_read_affected_cells(history, batch), bounds),
                ["cell"],
            )
        else:
            summary_table.replace(
                _summarize_cell_usage(Series.of(history.read(), "cell"), bounds),
                notes=report_metadata,
            )
        summaries_df = summary_table.read()
        if table.notes().get("as_of") == report_metadata["as_of"]:
            summaries_df = build_key_filter(batch, "asset_id")(summaries_df)
        report_df = _combine_cell_summaries(summaries_df, bounds)
        table.merge(
            report_df, ["asset_id"], delete=~capped.is_active(), notes=report_metadata
        )

    ledger_df = capped.usage_ledger(_empty_history(keyed_df)).rows
    schema = capped.summarize(
        ledger_df, ["asset_id"], capped.window_bounds(get_as_of())
    ).schema
    return start_batch_writer(keyed_df, sink, schema, write_batch)


def meter_alerts(readings: DataFrame, sink: Sink) -> LiveTable:
    """Maintain rollback and spike alerts, retracting those that new readings invalidate."""
    usable_df = readings.where(is_usable()).select("asset_id", "read_ts", "meter")
    key = ["asset_id", "read_ts"]

    def write_batch(table: Table, batch: DataFrame, metadata: CommitMetadata) -> None:
        deduplicated = timeline(batch).collapse("meter", n_copies=count("*"))
        history = _append_to_history(
            table, deduplicated.rows.select(*batch.columns), metadata
        )
        points = _read_affected_cells(history, batch).collapse(
            "asset_id", meter=F.max("meter")
        )
        endpoints_df = points.per_key(
            lambda df: df.groupBy("cell", "asset_id").agg(*_endpoint_aggregates())
        )
        summary_table = table.child("digests")
        summary_table.create(endpoints_df.schema)
        summary_table.merge(endpoints_df, ["cell"])

        # Compare each month's first point with the previous month's last, using only summaries.
        filter_affected_assets = build_key_filter(batch, "asset_id")
        summaries_df = filter_affected_assets(summary_table.read())
        first_point_keys = summaries_df.select("asset_id", "first.read_ts")
        boundary_points = summaries_df.select(
            "asset_id", inline(array_distinct(array("first", "last")))
        )
        boundary_faults = meter_faults(
            Series(boundary_points, "asset_id", ("read_ts",), cuts=None)
        )
        new_alerts = meter_faults(points).unionByName(
            boundary_faults.join(first_point_keys, key, "left_semi")
        )

        existing_alerts = _with_cell_key(filter_affected_assets(table.read()))
        affected_cell_alerts = build_key_filter(_with_cell_key(batch), "cell")(
            existing_alerts
        )
        alerts_to_replace = (
            existing_alerts.join(first_point_keys, key, "left_semi")
            .unionByName(affected_cell_alerts)
            .distinct()
        )
        replace_rows(table, alerts_to_replace, new_alerts, key, metadata)

    return start_batch_writer(
        usable_df, sink, meter_faults(_empty_history(usable_df)).schema, write_batch
    )


def _append_to_history(
    result_table: Table, batch: DataFrame, metadata: CommitMetadata
) -> Table:
    """Idempotently append a batch to the history of ``result_table`` and return that history."""
    history = result_table.child(HISTORY_TABLE)
    if is_due(history, metadata):
        history.append(_with_cell_key(batch), partition=_month(), notes=metadata)
    return history


def _read_affected_cells(history: Table, batch: DataFrame) -> Series:
    """Return all readings in the cells that a batch affects, scanning only their partitions.

    A small set of cells is selected by a broadcast join before the shuffle. A large set is
    joined after it, in tasks of bounded size.
    """
    months = [
        month for (month,) in batch.select(_month().cast("string")).distinct().collect()
    ]
    history_df = history.read(months)
    cells = Series.of(history_df, "cell")
    affected_cells = materialize(_with_cell_key(batch).select("cell").distinct())
    if is_broadcastable(affected_cells, "cell"):
        return cells.with_rows(
            history_df.join(broadcast(affected_cells), "cell", "left_semi")
        )
    # A semi join would be pushed below the shuffle, into tasks of unbounded size.
    return cells.join(affected_cells)


def _summarize_cell_usage(cells: Series, bounds: Column) -> DataFrame:
    """Summarize each cell's endpoints, latest values and hours between its *settled* points.

    Settled points are those that are not rollbacks, excluding the cell's first point: whether
    that one is a rollback depends on the previous month.
    """
    ledger = capped.usage_ledger(cells).scan(
        first_ts=scans.aggregate_over_key(F.min, col("read_ts"))
    )
    settled_point = when(
        (col("read_ts") > col("first_ts")) & ~col("is_rollback"), meter_point()
    )
    settled_hours = when(col("start_ts") > col("first_ts"), col("hours"))
    window_totals = (
        capped.hours_within(bounds[f"start_{window_days}"], bounds["end"]).alias(
            f"hours_{window_days}"
        )
        for window_days in _WINDOW_LENGTHS
    )
    return (
        ledger.rows.withColumn("hours", settled_hours)
        .groupBy("cell")
        .agg(
            *_endpoint_aggregates(),
            F.min(settled_point).alias("first_settled"),
            F.max(settled_point).alias("last_settled"),
            *capped.latest_reading(),
            *window_totals,
        )
        .withColumn("asset_id", split("cell", "/", 2)[1])
    )


def _combine_cell_summaries(summaries_df: DataFrame, bounds: Column) -> DataFrame:
    """Aggregate cell summaries into a usage report per asset.

    Adds the two intervals that each summary omits: those ending at the cell's first point and at
    its first settled point.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("read_ts")
    valid_first_point = when(
        ~is_rollback(col("first"), lag("last").over(asset_window)), col("first")
    )
    last_valid_point = last(coalesce("last_settled", "opener"), ignorenulls=True)
    previous_valid_point = last_valid_point.over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_window_hours(window_days: int) -> Column:
        def get_interval_hours(start: Column, end: Column) -> Column:
            is_in_window = (start.read_ts >= bounds[f"start_{window_days}"]) & (
                end.read_ts <= bounds.end
            )
            usage_hours = capped_hours(
                end.meter - start.meter, start.read_ts, end.read_ts
            )
            return null_to_zero(when(is_in_window, usage_hours))

        return F.sum(
            get_interval_hours(col("entry"), col("opener"))
            + get_interval_hours(coalesce("opener", "entry"), col("first_settled"))
            + col(f"hours_{window_days}")
        )

    enriched_df = summaries_df.withColumn("opener", valid_first_point).withColumn(
        "entry", previous_valid_point
    )
    return capped.aggregate_report(enriched_df, ["asset_id"], sum_window_hours)


def _endpoint_aggregates() -> list[Column]:
    return [F.min(meter_point()).alias("first"), F.max(meter_point()).alias("last")]


def _month() -> Column:
    return start_of_month(col("read_ts"))


def _with_cell_key(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", concat_ws("/", _month(), "asset_id"))


def _empty_history(stream: DataFrame) -> Series:
    """Return an empty history, used to derive the output schema before the first batch."""
    empty_df = dataframe_from_rows(stream.sparkSession, [], stream.schema)
    return Series(empty_df, "asset_id", ("read_ts",), cuts=None)
