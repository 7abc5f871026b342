"""Tests for point-in-time reports over a multi-year history."""

from datetime import date

from meterflow.operators import history
from tests.support import day, reading, make_readings_df, records


def test_history_limits_row_fanout_and_forward_fills_source(either):
    rows = [
        reading("A", day(10 * i + 1), 100.0 + i, None if i else "So")
        for i in range(180)
    ]
    readings_df = make_readings_df(either, rows)
    dates = [date(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 59)]
    reports = records(history.usage_history(readings_df, dates), "as_of")
    assert [(row["as_of"], row["source_code"]) for row in reports] == [
        (as_of, "So") for as_of in dates
    ]
    assert history._ledger_per_date(readings_df, dates, 0).count() <= 13 * len(rows)
