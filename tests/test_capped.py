"""Hand-calculated and property-based tests for the capped usage method."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions.blends import average_name
from meterflow.operators import capped, trends
from meterflow.operators.history import history_with_outcomes
from meterflow.rules import BLEND_WEIGHTS, WINDOW_DAYS
from tests.support import reading, make_readings_df, records

AS_OF = datetime(2024, 12, 31)


def december(day_number):
    return datetime(2024, 11, 30) + timedelta(days=day_number)


# Each case lists readings as (day of December, meter), followed by the expected 10-day hours,
# annual hours, weighted average and latest reading.
CASES = {
    "steady": ([(21, 100), (26, 140), (31, 180)], 80, 80, 4.866362, (31, 180)),
    "crosses the window start": ([(20, 100), (25, 150)], 0, 50, 1.082953, (25, 150)),
    "spike": ([(29, 100), (30, 1000)], 24, 24, 1.459909, (30, 1000)),
    "within a day": ([(30, 100), (30.25, 110)], 6, 6, 0.364977, (30.25, 110)),
    "rollback": ([(22, 100), (24, 50), (26, 60), (28, 80)], 20, 20, 1.216591, (28, 80)),
    "ends on a rollback": (
        [(22, 100), (24, 120), (26, 10)],
        20,
        20,
        1.216591,
        (26, 10),
    ),
    "nulls": (
        [(22, 10), (23, None), (24, 30), (25, 40), (26, None)],
        10,
        10,
        0.608295,
        (26, 40),
    ),
    "future": ([(29, 100), (30, 110), (33, 150)], 10, 10, 0.608295, (33, 150)),
}
IDLE = {"idle": [(22, 100), (30, 100)], "single": [(30, 100)]}


def make_history(asset, entries):
    return [
        reading(asset, december(day_number), *rest) for day_number, *rest in entries
    ]


@pytest.fixture(scope="module")
def readings(spark):
    histories = {asset: case[0] for asset, case in CASES.items()} | IDLE
    histories["tie"] = [
        (22, 100, "Pm"),
        (24, 130, "So"),
        (24, 120, "Ci"),
        (24, 130, "Bd"),
    ]
    return make_readings_df(
        spark, [row for item in histories.items() for row in make_history(*item)]
    )


@pytest.fixture(scope="module")
def report(readings):
    return {
        row["asset_id"]: row for row in records(capped.usage_report(readings, AS_OF))
    }


@pytest.mark.parametrize("asset", CASES)
def test_usage_report_matches_expected_values(report, asset):
    _, recent_hours, annual_hours, weighted_avg, (latest_day, latest_meter) = CASES[
        asset
    ]
    row = report[asset]
    assert row["avg_daily_10d"] == pytest.approx(recent_hours / 10)
    assert row["avg_daily_90d"] == pytest.approx(annual_hours / 90)
    assert row["annual_usage"] == annual_hours
    assert row["weighted_avg_usage"] == pytest.approx(weighted_avg, abs=1e-6)
    assert (row["read_ts"], row["meter"]) == (december(latest_day), latest_meter)


def test_duplicate_meter_value_does_not_change_source(report):
    assert (report["tie"]["meter"], report["tie"]["source_code"]) == (130, "Ci")


def test_idle_assets_are_included_only_with_keep_idle(readings, report):
    all_rows = records(capped.usage_report(readings, AS_OF, keep_idle=True))
    assert not IDLE.keys() & report.keys()
    assert {
        row["asset_id"] for row in all_rows if row["weighted_avg_usage"] is None
    } == set(IDLE)


def test_windows_weights_and_daily_limit_are_configurable(readings):
    report_df = capped.usage_report(
        readings, AS_OF, (5, 20), {5: 1, 20: 3, 365: 9}, daily_limit=6
    )
    row = report_df.where("asset_id = 'steady'").first()
    assert (row.avg_daily_5d, row.avg_daily_20d, row.annual_usage) == (6, 4, 80)
    assert row.weighted_avg_usage == 4.5


def test_last_rolling_average_matches_report(readings, report):
    rolling = records(
        trends.rolling_averages(readings).where("asset_id = 'steady'"), "read_ts"
    )
    assert [row["avg_daily_10d"] for row in rolling] == [
        4,
        report["steady"]["avg_daily_10d"],
    ]


def test_daily_calendar_prorates_usage_across_days(spark):
    steps_df = capped.steps(
        make_readings_df(spark, make_history("A", [(28.5, 100), (31.5, 130)]))
    )
    calendar = records(trends.daily_calendar(steps_df, AS_OF.date()), "usage_date")
    daily_usage = [
        (row["usage_date"].day, row["hours"], row["covered_hours"]) for row in calendar
    ]
    assert daily_usage == [(28, 5, 12), (29, 10, 24), (30, 10, 24)]


def test_future_outcomes_do_not_leak_into_features(spark):
    rows = make_history(
        "A", [(-9, 100), (1, 130, "Pm"), (16, 190, "So"), (31, 220), (32, 230)]
    )
    (example,) = records(
        history_with_outcomes(make_readings_df(spark, rows), [december(1).date()])
    )
    assert example["read_ts"] == december(1)
    assert (example["meter"], example["source_code"]) == (130, "Pm")
    assert (example["annual_usage"], example["outcome"]) == (30, 3)


PAIRS = st.tuples(
    st.integers(-1600, 140).map(lambda n: n / 4), st.none() | st.integers(0, 3000)
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(PAIRS, min_size=1, max_size=12), min_size=20, max_size=30))
def test_usage_report_invariants(spark, histories):
    rows = []
    for i, pairs in enumerate(histories):
        shifted = [
            (day_number, None if meter is None else meter + 777)
            for day_number, meter in pairs
        ]
        rows += make_history(f"{i}", pairs) + make_history(
            f"{i} twin", shifted[::-1] + shifted
        )
    report_df = capped.usage_report(
        make_readings_df(spark, rows), AS_OF, keep_idle=True
    )
    by_asset = {row["asset_id"]: row for row in records(report_df)}
    for i in range(len(histories)):
        row, shifted_row = by_asset[f"{i}"], by_asset[f"{i} twin"]
        averages = {days: row[average_name(days)] for days in WINDOW_DAYS}
        hours = [round(average * days, 6) for days, average in averages.items()]
        blend_inputs = [averages[days] for days in BLEND_WEIGHTS if averages[days] > 0]
        assert all(0 <= average <= 24 for average in averages.values())
        assert hours == sorted(hours)
        assert averages == {
            days: shifted_row[average_name(days)] for days in WINDOW_DAYS
        }
        if blend_inputs:
            assert (
                min(blend_inputs) - 1e-9
                <= row["weighted_avg_usage"]
                <= max(blend_inputs) + 1e-9
            )
