"""Physical plan checks: shuffle counts, scan pruning and no single-partition stages."""

import re

import pytest

from meterflow.plans.catalog import QUERIES
from meterflow.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(session, data_dir, query_name):
        QUERIES[query_name](session, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "capped_usage_report",
        "clean_readings_iqr",
        "clean_in_meter_order",
        "rolling_usage",
        "idle_periods",
        "daily_usage_calendar",
        "check_manual_against_telematics",
    ],
)
def test_readings_are_shuffled_once_without_skewed_keys(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(spark, sample_dir, name)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas|Join", plan)


@pytest.mark.parametrize(
    "name",
    [
        "capped_usage_report",
        "clean_readings",
        "reporting_gaps",
        "interpolate_daily_rates",
        "meter_replacements",
        "idle_periods",
        "frozen_meter_spells",
    ],
)
def test_skewed_keys_add_one_scan_and_shuffle_only_summaries_by_key(
    sliced, odd_dir, plan_of, monkeypatch, name
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr("meterflow.series.series.materialize", explain_and_materialize)
    plans = plan_of(sliced, odd_dir, name)
    key_only_shuffles = re.findall(
        r"hashpartitioning\((?:asset|alt)_id#\d+, \d+\), (\w+)", plans
    )
    assert len(re.findall("^Location: .*meter_readings", plans, re.MULTILINE)) == 2
    # Non-skewed keys are repartitioned once. Any other shuffle by key alone carries only
    # slice summaries or partial sums.
    assert key_only_shuffles.count("REPARTITION_BY_COL") == 1
    assert key_only_shuffles.count("ENSURE_REQUIREMENTS") <= 2
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plans)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(spark, sample_dir, "out_of_sequence_readings")
    assert (
        "ReadSchema: struct<asset_id:string,read_ts:timestamp_ntz,meter:double>" in plan
    )
    assert "IsNotNull(read_ts)" in plan
    plan = plan_of(spark, sample_dir, "conform_inspection_feed")
    assert "GreaterThanOrEqual(dateopened,2024-02-20" in plan
    assert count_operators(plan, "Exchange") == 0


def test_top_assets_by_make_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(spark, sample_dir, "top_assets_by_make")
    )
