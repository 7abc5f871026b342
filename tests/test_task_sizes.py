"""Check that task count, not task size, scales with the input, even with few shuffle partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from meterflow.plans.catalog import QUERIES
from meterflow.series import Series, scans
from tests.statements import STATEMENTS
from tests.support import (
    assert_same_table,
    day,
    add_row_numbers,
    reading,
    run_sql,
    write_inputs,
)

TASK_ROWS = 400
N_TASKS = 6

# Expected shuffle keys for each query.
KEYS = {
    "usage_outlook": ["asset_id"],
    "predict_idle_assets": ["asset_id"],
    "forecast_usage": ["asset_id"],
    "daily_usage_calendar": ["asset_id"],
    "resolve_serial_conflicts": ["alt_id", "machine"],
    "capped_usage_steps": ["asset_id"],
    "rolling_usage": ["asset_id"],
    "check_manual_against_telematics": ["asset_id"],
    "stream_meter_alerts": ["asset_id", "cell"],
    "monthly_usage_by_make": ["asset_id"],
    "cluster_usage_patterns": ["asset_id"],
    "estimate_current_meter": ["asset_id"],
    "usage_run_audit": ["asset_id", "machine"],
    "prorated_usage_by_window": ["asset_id"],
    "reconcile_usage_hours": ["asset_id"],
    "service_due_forecast": ["asset_id"],
    "top_assets_by_make": ["asset_id"],
    "usage_by_window": ["asset_id"],
    "interpolate_daily_rates": ["alt_id"],
}


@pytest.fixture
def narrow(spark):
    """Return a session whose shuffles default to a single partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.meterflow.parallelism", "8")
    return session


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write enough readings for ``N_TASKS`` tasks, skewed so one asset has a quarter of them."""
    skewed_rows = [reading("BUSY", day(1 + i * 0.7), 100.0 + 5 * i) for i in range(600)]
    non_skewed_rows = [
        reading(
            f"M{asset_idx}",
            day(1 + 14 * i + asset_idx / 5),
            (
                5.0
                if (asset_idx + i) % 23 == 0
                else 100.0 + (asset_idx % 7) * 11 * min(i, asset_idx)
            ),
            "Bd" if i % 3 else "So",
            alt_id=None if i == 7 else f"M{asset_idx + (i == 11)}",
        )
        for asset_idx in range(60)
        for i in range(30)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("fleet"),
        meter_readings=add_row_numbers(skewed_rows + non_skewed_rows),
    )


@pytest.fixture
def run(narrow, fleet_dir, monkeypatch, capsys):
    """Provide a runner that returns a query's result and each shuffle's keys and task count."""
    narrow.conf.set("spark.meterflow.taskRows", str(TASK_ROWS))
    narrow.conf.set("spark.meterflow.smallGroupRows", "100")
    dataframe_cls = type(narrow.range(0))
    original_write = dataframe_cls.write.fget

    def explain_before_write(df):
        df.explain()
        return original_write(df)

    def run_and_capture_shuffles(name):
        result_df = QUERIES[name](narrow, fleet_dir)
        result_df.explain()
        plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        exchanges = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plans
        )
        return result_df, [(columns, int(n_tasks)) for columns, n_tasks in exchanges]

    monkeypatch.setattr(dataframe_cls, "write", property(explain_before_write))
    return run_and_capture_shuffles


@pytest.mark.parametrize("n_rows", [600_000, 2_400_000])
def test_rows_per_task_stay_bounded_as_table_grows(narrow, n_rows):
    df = narrow.range(n_rows).withColumn("key", floor(col("id") / 50).cast("string"))
    numbered_df = Series.of(df, "key", ["id"]).scan(place=scans.row_number()).rows
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("place"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 300_000
    assert (
        sum(row_number_sum for _, _, row_number_sum in partition_stats)
        == n_rows * 51 // 2
    )


@pytest.mark.parametrize("name", KEYS)
def test_task_count_scales_with_row_count(run, fleet_dir, name):
    result_df, shuffles = run(name)
    assert {columns for columns, n_tasks in shuffles if n_tasks >= N_TASKS} >= set(
        KEYS[name]
    )
    if name in STATEMENTS:
        assert_same_table(result_df.toArrow(), run_sql(STATEMENTS[name], fleet_dir))


def test_daily_calendar_preserves_partitioning_of_non_skewed_assets(run):
    calendar_df, _ = run("daily_usage_calendar")
    partition_sizes = [
        size for _, size in calendar_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_rolling_averages_shuffle_non_skewed_assets_once_despite_skew(run):
    averages_df, shuffles = run("rolling_usage")
    partition_sizes = [
        size for _, size in averages_df.groupBy(spark_partition_id()).count().collect()
    ]
    *summary_task_counts, row_task_count = sorted(
        n_tasks for columns, n_tasks in shuffles if columns == "asset_id"
    )
    assert summary_task_counts == [1, 1]
    assert row_task_count >= N_TASKS
    assert max(partition_sizes) < sum(partition_sizes) / 2
