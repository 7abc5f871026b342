"""Incremental updates: syncing reports, upserting readings and backfilling report dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from meterflow.operators.changes import changed_rows, diff, is_delete
from meterflow.operators.history import usage_history
from meterflow.operators.observed import SERIAL_PAIR
from meterflow.operators.readings import best_per_instant
from meterflow.runlog import LOG
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import Table

_READING_KEY = ["alt_id", "read_ts"]


def sync_report(target_table: Table, report_df: DataFrame) -> DataFrame:
    """Merge changes into a published span or ratio report, detecting them by row hash.

    Returns each serial pair with its ``change_type`` and ``old_hash``.
    """
    target_table.create(report_df.schema)
    diff_df = materialize(
        diff(target_table.read(), report_df, SERIAL_PAIR, compare="row_hash")
    )
    target_table.merge(changed_rows(diff_df), SERIAL_PAIR, delete=is_delete())
    return diff_df.select(
        *SERIAL_PAIR, "change_type", col("old.row_hash").alias("old_hash")
    )


def merge_load(target_table: Table, load_id: str, readings_df: DataFrame) -> bool:
    """Upsert a load into the table of the best reading per machine and timestamp.

    Each row is recorded in an ingestion log with its load id. Previously applied loads and rows from
    earlier loads are skipped, so the merge is idempotent. Returns whether the load was applied.
    """
    ingest_log = target_table.child("receipts")
    n_applied = target_table.notes().get("n_loads", 0)
    is_already_applied = (col("load_id") == load_id) & (col("load_no") < n_applied)
    if n_applied and not ingest_log.read().where(is_already_applied).isEmpty():
        LOG.info("load %s was applied before", load_id)
        return False
    new_readings_df = _register_new_rows(
        ingest_log, readings_df, load_id, load_no=n_applied
    )
    upserts_df = best_per_instant(new_readings_df, n_reports=count("*"))
    target_table.create(upserts_df.schema)
    if not target_table.is_blank():
        upserts_df = materialize(upserts_df)
        existing_df = target_table.read().join(upserts_df, _READING_KEY, "left_semi")
        upserts_df = best_per_instant(
            upserts_df.unionByName(existing_df), n_reports=F.sum("n_reports")
        )
    target_table.merge(upserts_df, _READING_KEY, notes={"n_loads": n_applied + 1})
    LOG.info("load %s applied", load_id)
    return True


def backfill_history(
    history_table: Table, readings_df: DataFrame, dates: Sequence[date]
) -> None:
    """Recompute the capped reports for ``dates`` and overwrite only those history partitions."""
    history_table.append(
        usage_history(readings_df, dates),
        partition=col("as_of"),
        dropping={day.isoformat() for day in dates},
    )


def _register_new_rows(
    ingest_log: Table, readings_df: DataFrame, load_id: str, load_no: int
) -> DataFrame:
    """Log a load's ``ingest_seq`` values and return the rows not ingested by an earlier load.

    Log entries stay pending until the next load. If this load fails, the next one reuses its
    ``load_no`` and discards them.
    """
    is_committed = col("load_no") < load_no
    load_cols = {"load_id": lit(load_id), "load_no": lit(load_no)}
    new_entries_df = readings_df.select("ingest_seq").withColumns(load_cols)
    ingest_log.create(new_entries_df.schema)
    ingest_log.append(
        ingest_log.read(["pending"]).where(is_committed).unionByName(new_entries_df),
        partition=when(is_committed, "settled").otherwise("pending"),
        dropping=["pending"],
    )
    return readings_df.join(ingest_log.read(["settled"]), "ingest_seq", "left_anti")
