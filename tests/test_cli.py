"""Tests for the command-line interface."""

import pytest

from meterflow.cli import main
from meterflow.plans.catalog import QUERIES
from meterflow.sources.tables import Table
from tests.support import make_daily_readings, add_row_numbers, write_inputs

ROWS = make_daily_readings("A", [100.0, 120.0, 140.0])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_applies_options_and_saves_result(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", meter_readings=add_row_numbers(ROWS))
    options = [
        "--as-of",
        "2024-01-05",
        "--daily-limit",
        "3",
        "--save-as",
        f"{tmp_path}/report",
    ]
    main(["capped_usage_report", data_dir, *options])
    row = Table(spark, f"{tmp_path}/report").read().first()
    assert (row.avg_daily_10d, row.annual_usage) == (3, 40)


def test_job_publishes_tables_to_output_dir(spark, odd_dir, tmp_path):
    options = [
        "--as-of",
        "2025-02-20",
        "--windows",
        "7",
        "30",
        "--output-dir",
        str(tmp_path),
    ]
    main(["ratio_refresh_job", odd_dir, *options])
    report_df = Table(spark, f"{tmp_path}/ratio_usage").read()
    assert report_df.columns[2:5] == ["avg_daily_7d", "avg_daily_30d", "meter"]


def test_ingests_delivery_and_lists_stale_directories(spark, odd_dir, tmp_path, capsys):
    report_table = Table(spark, f"{tmp_path}/capped_usage")
    report_table.replace(spark.range(1))
    stale_file = report_table.read().inputFiles()[0]
    main(["take_delivery", odd_dir, str(tmp_path), "--as-of", "2025-02-20"])
    assert "n_late" in capsys.readouterr().out
    main(["unused_folders", report_table.path])
    (listed_dir,) = capsys.readouterr().out.splitlines()
    assert listed_dir in stale_file


def test_restages_changes_and_lists_attempts(
    spark, odd_dir, empty_dir, tmp_path, capsys
):
    main(
        [
            "stage_feed_readings",
            odd_dir,
            "--as-of",
            "2025-02-20",
            "--output-dir",
            str(tmp_path),
        ]
    )
    main(["restage_changes", empty_dir, str(tmp_path)])
    assert Table(spark, f"{tmp_path}/staged_readings").read().isEmpty()
    with pytest.raises(Exception, match="nowhere"):
        main(
            ["usage_refresh_job", f"{tmp_path}/nowhere", "--output-dir", str(tmp_path)]
        )
    capsys.readouterr()
    main(["attempts", str(tmp_path)])
    assert "nowhere/maintenance_log" in capsys.readouterr().out
