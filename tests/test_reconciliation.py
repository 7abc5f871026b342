"""Usage hours reconciliation: a hand-computed example and invariants on random histories."""

from collections import Counter
from random import Random

import pytest

from meterflow.operators import capped
from meterflow.operators.reconciliation import hour_adjustments, hours_account
from tests.support import make_daily_readings, day, reading, make_readings_df, records


def test_reports_each_adjustment_kind(spark):
    # 140 is a rollback but 150 is not, so the decrease is measured from the spike (900) to 150.
    meters = [5.0, 100.0, 110.0, 900.0, 140.0, 150.0, None, None, 190.0, 195.0, None]
    rows = make_daily_readings("A", meters) + make_daily_readings("lone", [7.0, 9.0])
    rows += make_daily_readings("unread", [3.0, None]) + [reading("A", day(368), 999.0)]
    readings_df = make_readings_df(spark, rows)
    as_of = day(367)
    assert [
        tuple(row.values())
        for row in records(hours_account(readings_df, as_of), "asset_id")
    ] == [
        ("A", 100, 195, 39, 766, 750, 40),
        ("lone", 9, 9, 0, 0, 0, 0),
    ]
    adjustments = records(hour_adjustments(readings_df, as_of), "end_ts")
    assert [tuple(adjustment.values()) for adjustment in adjustments] == [
        ("A", "cut", day(3), day(4), 110, 900, 766, "Bd"),
        ("A", "fallen", day(4), day(6), 900, 150, 750, "Bd"),
        ("A", "unread", day(6), day(9), 150, 190, 40, "Bd"),
    ]


def test_hours_balance_and_match_usage_report_and_adjustments(either):
    rng = Random(4)
    rows = [
        reading(
            asset,
            day(day_no),
            rng.choice([None, *[9.0 * day_no] * 4, 40.0 * day_no, 3.0]),
        )
        for asset, n_rows in {"busy": 600, "quiet": 12, "rare": 3}.items()
        for day_no in (rng.randrange(1, 500) for _ in range(n_rows))
    ]
    readings_df = make_readings_df(either, rows + rows[::5])
    as_of = day(450)
    usage = dict(
        capped.usage_report(readings_df, as_of)
        .select("asset_id", "annual_usage")
        .collect()
    )
    adjustment_hours = Counter()
    for adjustment in records(hour_adjustments(readings_df, as_of)):
        adjustment_hours[adjustment["asset_id"], adjustment["kind"]] += adjustment[
            "hours"
        ]
    accounts = hours_account(readings_df, as_of).collect()
    assert len(accounts) == 3
    for asset, first_meter, last_meter, used, cut, fallen, unread in accounts:
        assert last_meter - first_meter == pytest.approx(used + cut + unread - fallen)
        assert used == pytest.approx(usage.get(asset, 0))
        adjustment_totals = [
            adjustment_hours[asset, kind] for kind in ("cut", "fallen", "unread")
        ]
        assert adjustment_totals == pytest.approx([cut, fallen, unread])
