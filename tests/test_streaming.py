"""Streaming job tests covering out-of-order input, restarts and crashes before checkpoint commit."""

from datetime import datetime
from functools import partial
from random import Random

import pytest

from meterflow.plans import streams
from meterflow.plans.catalog import QUERIES
from meterflow.sources.inputs import FILES_PER_BATCH_SETTING, stream_input
from meterflow.sources.tables import FOLDERS_PER_FOLD, Table
from meterflow.streaming import ingest, live, revisions
from tests import odd_fleet
from tests.statements import STATEMENTS
from tests.support import (
    assert_same_table,
    make_daily_readings,
    day,
    add_row_numbers,
    reading,
    records,
    run_sql,
    started_together,
    write_inputs,
)


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after the sink write."""
    for commits_dir in output_dir.rglob("checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def results(request, sliced, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        data_dir = root / name / "in"
        output_dir = root / name / "out"
        for offset in (2, 0, 1):
            delete_last_commits(output_dir)
            write_inputs(
                data_dir,
                **{
                    table: rows[offset::3]
                    for table, rows in odd_fleet.generate_tables().items()
                },
            )
            result_df = QUERIES[name](sliced, str(data_dir), output_dir=str(output_dir))
        return result_df.toArrow()

    with started_together(request, run_with_restarts) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_batches_and_restarts_do_not_change_the_result(request, results, odd_dir, name):
    actual, expected = results[request.node.nodeid].result(), run_sql(
        STATEMENTS[name], odd_dir
    )
    if name == "stream_dedup_readings":
        # Arrival order determines which duplicate is kept, so compare only the key columns.
        actual, expected = (
            table.select(["asset_id", "read_ts", "meter"])
            for table in (actual, expected)
        )
    assert_same_table(actual, expected)


def test_asset_is_deleted_from_report_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    def append_and_run(*rows):
        data_dir = write_inputs(tmp_path / "in", meter_readings=list(rows))
        report_df = streams.stream_usage_refresh(
            spark, data_dir, day(9), str(tmp_path / "out")
        )
        return [row["annual_usage"] for row in records(report_df)]

    def failing_merge(*_, **__):
        raise RuntimeError("made-up interruption")

    assert append_and_run(
        *add_row_numbers([reading("A", day(1), 10), reading("A", day(2), 15)])
    ) == [5]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="interruption"):
        patch.setattr(Table, "merge", failing_merge)
        append_and_run(reading("A", day(1), 15, ingest_seq=3))
    assert append_and_run() == []


def test_new_as_of_recomputes_windows_for_unchanged_assets(spark, tmp_path):
    def append_and_run(asset_id, as_of):
        rows = add_row_numbers(make_daily_readings(asset_id, [10, 30]))
        data_dir = write_inputs(tmp_path / "in", meter_readings=rows)
        report_df = streams.stream_usage_refresh(
            spark, data_dir, as_of, str(tmp_path / "out")
        )
        return [row["avg_daily_10d"] for row in records(report_df, "asset_id")]

    assert append_and_run("A", as_of=day(5)) == [2]
    assert append_and_run("B", as_of=day(25)) == [0, 0]


def test_batch_too_large_to_broadcast_updates_only_affected_assets(
    spark, tmp_path, monkeypatch
):
    def append_and_run(rows):
        data_dir = write_inputs(tmp_path / "in", meter_readings=add_row_numbers(rows))
        alerts_df = streams.stream_meter_alerts(spark, data_dir, str(tmp_path / "out"))
        return [
            (row["asset_id"], row["kind"]) for row in records(alerts_df, "asset_id")
        ]

    monkeypatch.setattr(live, "MAX_BROADCAST_BYTES", 0)
    first_batch = make_daily_readings("A", [10, 50]) + make_daily_readings("B", [10, 5])
    assert append_and_run(first_batch) == [("A", "spike"), ("B", "rollback")]
    assert append_and_run([reading("A", day(1.5), 30)]) == [("B", "rollback")]


def silence_alerts_after(spark, folder, as_of, **times):
    rows = [
        {"row_seq": 1, "serial_number": f"{serial} ", "smu_reported_time": reported_at}
        for serial in times
        for reported_at in times[serial]
    ]
    data_dir = write_inputs(
        folder / "in", **({"telematics_daily": rows} if rows else {})
    )
    alerts_df = streams.stream_silence_alerts(
        spark, data_dir, as_of, str(folder / "out")
    )
    return [tuple(row.values()) for row in records(alerts_df, "asset_id")]


def test_silence_alerts_are_raised_cleared_and_retracted(spark, tmp_path):
    append_and_run = partial(silence_alerts_after, spark, tmp_path)
    assert (
        append_and_run(day(10), quiet=[day(1), day(1)], busy=[day(1), day(11), None])
        == []
    )
    assert append_and_run(day(11)) == [("quiet", day(1), day(11), None, True)]
    assert append_and_run(day(15), quiet=[day(15)]) == [
        ("quiet", day(1), day(11), day(15), False)
    ]
    assert append_and_run(day(16), quiet=[day(8)]) == []


def test_fleet_wide_silence_raises_alerts_cleared_only_by_valid_timestamps(
    spark, tmp_path
):
    append_and_run = partial(
        silence_alerts_after, spark, tmp_path, datetime(2025, 2, 20)
    )
    last_seen = datetime(2025, 1, 5)
    raised_at = datetime(2025, 1, 15)
    cleared_at = datetime(2025, 2, 21)
    assert append_and_run(A=[last_seen], B=[last_seen]) == [
        (serial, last_seen, raised_at, None, True) for serial in "AB"
    ]
    invalid_timestamps = [
        datetime(2000, 1, 1),
        datetime(2025, 3, 1),
        datetime(2052, 1, 1),
    ]
    assert append_and_run(A=[cleared_at], B=invalid_timestamps) == [
        ("A", last_seen, raised_at, cleared_at, False),
        ("B", last_seen, raised_at, None, True),
    ]


def test_each_batch_reads_one_month_partition_with_bounded_file_count(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    rng = Random(8)
    for i in range(20):
        row = reading("A", day(3 * i + 1), rng.randrange(100, 200), ingest_seq=i)
        data_dir = write_inputs(tmp_path / "in", meter_readings=[row])
    files_read, original_read = [], Table.read

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        if table.path.endswith(revisions.HISTORY_TABLE):
            files_read.append(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    report_df = streams.stream_usage_refresh(
        session, data_dir, day(60), str(tmp_path / "out")
    )
    assert len(files_read) == 20
    for files in files_read:
        assert len({path.split("/")[-2] for path in files}) == 1
        assert len(files) <= 2 * (FOLDERS_PER_FOLD - 1)
    expected_df = QUERIES["capped_usage_report"](spark, data_dir, day(60))
    assert_same_table(report_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("name", ["stream_usage_refresh", "stream_meter_alerts"])
def test_handles_sparse_and_decreasing_readings_across_month_partitions(
    spark, tmp_path, name
):
    rng = Random(9)
    meters = [None, *range(100, 4000, 300)]
    rows = add_row_numbers(
        [
            reading(
                f"A/{rng.randrange(40)}", day(rng.uniform(1, 430)), rng.choice(meters)
            )
            for _ in range(800)
        ]
    )
    for batch in (rows[:700], rows[700:]):
        data_dir = write_inputs(tmp_path / "in", meter_readings=batch)
        result_df = QUERIES[name](spark, data_dir, output_dir=str(tmp_path / "out"))
    assert_same_table(result_df.toArrow(), run_sql(STATEMENTS[name], data_dir))


def test_invalid_streamed_samples_are_quarantined(spark, odd_dir, tmp_path):
    streams.stream_stage_feeds(spark, odd_dir, output_dir=str(tmp_path))
    outcomes = run_sql(STATEMENTS["feed_reject_reasons"], odd_dir).to_pylist()
    quarantine = Table(spark, f"{tmp_path}/live_staged_readings/{ingest.QUARANTINE}")
    assert {
        "feed_no": 2,
        "outcome": "bad_meter",
        "n_rows": quarantine.read().count(),
    } in outcomes


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    sink = live.Sink(f"{tmp_path}/out", interval="100 milliseconds")
    job = live.append_all(stream_input(spark, data_dir, "inspections"), sink)
    try:
        for row_seq in (1, 2):
            write_inputs(tmp_path / "in", inspections=[{"row_seq": row_seq}])
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert [row["row_seq"] for row in records(job.table.read(), "row_seq")] == [1, 2]


def test_backlog_processing_respects_files_per_batch_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    for i in range(3):
        duplicate = reading("A", day(1), 5.0, ingest_seq=i)
        data_dir = write_inputs(tmp_path / "in", meter_readings=[duplicate])
    assert streams.stream_dedup_readings(session, data_dir, str(tmp_path)).count() == 1
    assert Table(spark, f"{tmp_path}/live_distinct_readings").notes() == {"batch": 2}


def test_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1), notes={"batch": 5})
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        live.is_due(table, {"batch": 0})
