"""Tests for batch job outputs, idempotency and recovery from interruptions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterflow.jobs import deliveries, incremental, record
from meterflow.plans import readings_sql
from meterflow.plans.common import AS_OF, load_readings
from meterflow.sources.inputs import read_input
from meterflow.sources.literals import dataframe_from_arrow
from meterflow.sources.tables import Table
from tests.support import (
    assert_same_table,
    make_daily_readings,
    make_input_table,
    add_row_numbers,
    make_readings_df,
    records,
    run_sql,
    write_inputs,
)
from tests.test_staging import interrupt, make_report


def test_meter_record_is_monotonic_and_unaffected_by_slicing(spark, sliced, tmp_path):
    meters = [
        1000 + 9 * (i % 70) * (5 if i % 31 == 9 else 1) - 998 * (i >= 70)
        for i in range(200)
    ]
    rows = [make_report(200 - i, i, float(meter)) for i, meter in enumerate(meters)]
    data_dir = write_inputs(tmp_path / "in", telematics_daily=rows)
    unsliced_rows, sliced_rows = (
        records(
            record.publish_record(session, data_dir, str(tmp_path), AS_OF), "read_ts"
        )
        for session in (spark, sliced)
    )
    assert unsliced_rows == sliced_rows
    assert {row["life_no"] for row in unsliced_rows} == {1, 2, 3}
    continuous_meters = [row["continuous_meter"] for row in unsliced_rows]
    assert continuous_meters == sorted(continuous_meters)
    assert (
        len(unsliced_rows)
        + Table(spark, f"{tmp_path}/{record.QUARANTINE_TABLE}").read().count()
        == 200
    )


def test_merge_load_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, monkeypatch
):
    readings_df = load_readings(spark, odd_dir)
    table = Table(spark, str(tmp_path))

    def merge_batch(load_id, buckets):
        batch_df = readings_df.where((col("ingest_seq") % 3).isin(buckets))
        return incremental.merge_load(table, load_id, batch_df)

    assert [merge_batch("c", [2]), merge_batch("a", [0]), merge_batch("c", [2])] == [
        True,
        True,
        False,
    ]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interruption"
    ):
        patch.setattr(Table, "merge", interrupt)
        merge_batch("b", [1])
    assert merge_batch("b with a again", [1, 0])
    merged_df = table.read()
    expected = run_sql(readings_sql.PICK_BY_SOURCE_PRIORITY, odd_dir)
    assert_same_table(merged_df.drop("n_reports").toArrow(), expected)
    n_ingested = readings_df.dropna(subset=["alt_id", "read_ts"]).count()
    assert merged_df.agg(F.sum("n_reports")).first()[0] == n_ingested
    assert table.notes() == {"n_loads": 3}


def test_sync_report_applies_inserts_updates_and_deletes_once(spark, tmp_path):
    def make_report_df(**hashes):
        rows = ", ".join(
            f"('{asset}', '0{asset}', '{row_hash}')"
            for asset, row_hash in hashes.items()
        )
        return spark.sql(f"VALUES {rows} AS t(asset_id, alt_id, row_hash)")

    def sync(df):
        return [
            row["change_type"]
            for row in records(incremental.sync_report(table, df), "asset_id")
        ]

    table = Table(spark, str(tmp_path))
    updated_df = make_report_df(b="2", c="changed", d="4")
    assert sync(make_report_df(a="1", b="2", c="3")) == ["insert"] * 3
    assert sync(updated_df) == ["delete", "unchanged", "update", "insert"]
    assert sync(updated_df) == ["unchanged"] * 3
    assert records(table.read(), "asset_id") == records(updated_df, "asset_id")


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    history_table = Table(spark, str(tmp_path))
    dates = [date(2024, 1, day_number) for day_number in (2, 3, 4)]
    incremental.backfill_history(
        history_table,
        make_readings_df(spark, make_daily_readings("A", [1, 2, 3, 4])),
        dates,
    )
    corrected_df = make_readings_df(spark, make_daily_readings("A", [1, 1, 9, 19]))
    incremental.backfill_history(history_table, corrected_df, dates[:2])
    rows = records(history_table.read(), "as_of")
    assert [(row["as_of"].day, row["annual_usage"]) for row in rows] == [(3, 8), (4, 3)]


def test_malformed_lines_are_quarantined_unchanged_or_raise_in_strict_mode(
    spark, tmp_path
):
    # Synthetic input: every line except the first is deliberately malformed.
    raw_values = [
        ("2024-01-01", "5"),
        (None, "5"),
        (" 2024-01-02 ", "5 hrs "),
        ("soon", "x"),
    ]
    rows = add_row_numbers(
        [{"read_text": ts, "meter_text": meter} for ts, meter in raw_values], "line_no"
    )
    lines_df = dataframe_from_arrow(spark, make_input_table("text_readings", rows))
    with pytest.raises(ValueError, match="line 3: bad_meter"):
        deliveries.load_text_delivery(lines_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assert deliveries.load_text_delivery(lines_df, str(tmp_path)).count() == 1
    quarantined = records(
        Table(spark, f"{tmp_path}/{deliveries.QUARANTINE_TABLE}").read(), "line_no"
    )
    assert [(row["read_text"], row["meter_text"]) for row in quarantined] == raw_values[
        1:
    ]
    assert [row["reason"] for row in quarantined] == [
        "missing_time",
        "bad_meter",
        "bad_time",
    ]


def test_history_files_are_sorted_by_alt_id_and_timestamp(spark, odd_dir, tmp_path):
    history_df = deliveries.export_history(load_readings(spark, odd_dir), str(tmp_path))
    rows = [
        row
        for path in sorted(history_df.inputFiles())
        for row in spark.read.parquet(path).collect()
    ]
    sort_keys = [
        (row.alt_id is None, row.alt_id or "", row.read_ts or datetime.max)
        for row in rows
    ]
    assert sort_keys
    assert sort_keys == sorted(sort_keys)
