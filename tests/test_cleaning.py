"""Hand-calculated tests for cleaning, outlier removal, and the span and ratio reports."""

import hashlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from meterflow.operators import cleaning, observed, outliers
from meterflow.operators.readings import best_per_instant
from tests.support import make_daily_readings, day, reading, make_readings_df, records


@pytest.fixture(scope="module")
def cleaned(spark):
    pairs = [
        (1, 100),
        (3, 100),
        (5, 120),
        (5, 115),
        (5.5, 125),
        (8.5, 155),
        (9.5, 255),
        (19.5, 295),
    ]
    pairs += [(20, 0), (21, 250_000)]
    return cleaning.clean(
        make_readings_df(
            spark, [reading("A", day(day_number), meter) for day_number, meter in pairs]
        )
    )


def make_readings_from_rates(asset, rates):
    return make_daily_readings(asset, list(accumulate(rates, initial=100.0)))


def test_clean_keeps_rows_with_valid_rates(cleaned):
    rows = records(cleaned, "read_ts")
    assert [
        (row["meter"], row["meter_delta"], row["whole_days"], row["daily_rate"])
        for row in rows
    ] == [
        (120, 20, 2, 10),
        (125, 5, 0, 5),
        (155, 30, 3, 10),
        (295, 40, 10, 4),
    ]
    assert {row["first_seen_ts"] for row in rows} == {day(1)}


def test_bounds_are_configurable(spark):
    readings_df = make_readings_df(
        spark, make_daily_readings("A", [0.5, 3, 15, 20, 22])
    )
    cleaned_df = cleaning.clean(
        readings_df, cleaning.Bounds(meter=(0, 20), daily_rate=(0, 10))
    )
    assert [row["meter"] for row in records(cleaned_df, "read_ts")] == [3, 20]


def test_span_report(cleaned):
    (row,) = records(observed.span_report(cleaned))
    hash_input = "nan12.512.512.512.5295.02024-01-19 12:00:00Bd1927.76.2"
    assert (row["avg_daily_10d"], row["avg_daily_30d"]) == (None, 12.5)
    assert (row["avg_yearly_usage"], row["weighted_avg_usage"]) == (1927.7, 6.2)
    assert row["row_hash"] == hashlib.sha256(hash_input.encode()).hexdigest()


def test_ratio_report(cleaned):
    (row,) = records(observed.ratio_report(cleaned))
    assert (row["avg_daily_10d"], row["avg_daily_365d"]) == (4.0, 6.3)
    assert (row["avg_yearly_usage"], row["weighted_avg_usage"]) == (1927.7, 5.1)


def test_weighted_average_uses_only_requested_windows(cleaned):
    (row,) = records(observed.span_report(cleaned, windows=[14, 30]))
    assert (row["avg_daily_14d"], row["weighted_avg_usage"]) == (12.1, 3.8)


def test_deduplicate_by_alt_id_keeps_highest_meter(spark):
    entries = [("X", day(1), 70), ("0X", day(2), 80), ("X", day(3), 90)]
    rows = [reading(*entry, alt_id="0X") for entry in entries]
    report_df = observed.ratio_report(cleaning.clean(make_readings_df(spark, rows)))
    assert [
        row["asset_id"] for row in records(observed.deduplicate_by_alt_id(report_df))
    ] == ["X"]


def test_source_priority_only_breaks_ties_on_highest_meter(spark):
    candidates = [(None, "Bd"), (50, "So"), (50, "W"), (49, "Bd")]
    readings_df = make_readings_df(
        spark, [reading("A", day(1), *candidate) for candidate in candidates]
    )
    assert best_per_instant(readings_df).first().source_code == "W"
    assert best_per_instant(readings_df, priority=()).first().source_code == "So"


def test_clean_by_meter_drops_out_of_order_reading(spark):
    rows = [
        reading("A", day(day_number), meter)
        for day_number, meter in [(1, 100), (3, 130), (5, 120)]
    ]
    (row,) = records(cleaning.clean_by_meter(make_readings_df(spark, rows)))
    assert (row["meter"], row["meter_delta"], row["whole_days"]) == (120, 20, 4)


def test_interpolation_fills_at_most_ten_rows_per_gap(spark):
    rows = make_daily_readings("A", [10, 12, None, 20, 28, None])
    rows += make_daily_readings("B", [10, 10, *[None] * 11, 20, 33])
    interpolated = records(
        cleaning.interpolate_rates(make_readings_df(spark, rows)), "alt_id", "read_ts"
    )
    rates = [row["daily_rate"] for row in interpolated]
    assert rates[:6] == [None, 2, 4, 6, 8, 8]
    assert rates[6:] == [None, *range(11), None, None, 13]


def test_removes_rates_outside_iqr_bounds(spark):
    rows = make_readings_from_rates(
        "A", [4, 5, 6, 7, 9.5, 30]
    ) + make_readings_from_rates("B", [0.1] * 5)
    inliers = records(
        outliers.clean_without_outliers(make_readings_df(spark, rows)),
        "alt_id",
        "read_ts",
    )
    assert [row["daily_rate"] for row in inliers] == pytest.approx(
        [4, 5, 6, 7, *[0.1] * 5]
    )


def test_iterative_iqr_trimming_matches_numpy_reference(either):
    rng = Random(4)
    rates = {
        "skewed": [min(1 + int(rng.expovariate(0.01)), 1536) / 64 for _ in range(200)],
        "lumpy": [rng.choice([5, 6, 7, rng.randrange(1, 96) / 4]) for _ in range(300)],
        "flat": [8.0] * 80,
        "mostly flat": [8.0] * 60 + [1.0, 20.0],
        "few": [4, 5, 6, 7, 9.5],
        "": [3.0],
    }
    rows = [
        row for asset in rates for row in make_readings_from_rates(asset, rates[asset])
    ]
    rows += [reading(None, day(1), 5.0), reading("few", day(2), None), *rows[::7]]
    result = records(
        outliers.trim_until_stable(make_readings_df(either, rows)), "alt_id"
    )
    assert [row["alt_id"] for row in result] == sorted(rates)
    for row in result:
        remaining = np.array(rates[row["alt_id"]])
        n_passes = 0
        while True:
            q1, q3 = np.quantile(remaining, [0.25, 0.75])
            margin = 0.95 * (q3 - q1) + 1e-9
            inliers = remaining[(remaining >= q1 - margin) & (remaining <= q3 + margin)]
            if len(inliers) == len(remaining):
                break
            remaining, n_passes = inliers, n_passes + 1
        expected = [
            len(rates[row["alt_id"]]),
            len(remaining),
            n_passes,
            remaining.min(),
            remaining.max(),
            remaining.mean(),
        ]
        assert list(row.values())[1:] == pytest.approx(expected)
