"""Test catalog queries on small edge-case inputs against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pytest

from meterflow.plans.catalog import QUERIES
from meterflow.plans.common import AS_OF
from tests.support import (
    assert_same_table,
    make_daily_readings,
    day,
    add_row_numbers,
    reading,
    started_together,
    write_inputs,
)
from tests.test_feeds import INSPECTION, REPORT, SAMPLE, WORKSHOP

SERIAL, ALT = "ABC12345", "0ABC12345"
WINDOWS = (10, 30, 90, 180, 365)


def ago(days):
    return AS_OF - timedelta(days)


def make_history(asset_id, meters_by_age):
    return [
        reading(asset_id, ago(days), meter) for days, meter in meters_by_age.items()
    ]


def expected_blended_usage(recent_hours):
    """Return the weighted average daily usage for an asset active only in the last ten days."""
    return recent_hours * (0.5 / 10 + 0.3 / 30 + 0.1 / 180 + 0.1 / 365)


def make_reading_inputs(*rows):
    return {"meter_readings": add_row_numbers(list(rows))}


def make_feed_inputs(**tables):
    return {name: add_row_numbers(rows, "row_seq") for name, rows in tables.items()}


def make_reports(age_meter_pairs, **overrides):
    reading_fields = (
        {"smu_reported_time": ago(days), "smu_value": meter}
        for days, meter in age_meter_pairs
    )
    return [REPORT | overrides | fields for fields in reading_fields]


DUPLICATE_TIMESTAMP_INPUTS = make_reading_inputs(
    reading("A", ago(3), 10),
    reading("A", ago(3), 12, None, alt_id="B"),
    reading("A", ago(3), 10, "W"),
    *make_history("A", {2.5: 11, 1: nan, 0: 5}),
)

# Maps each query name to (input tables, expected rows).
CASES = {
    "reading_deltas": (
        DUPLICATE_TIMESTAMP_INPUTS,
        [
            ("A", "B", ago(3), 12, "Bd", None, None, False),
            ("A", "A", ago(2.5), 11, "Bd", -1, 0.5, True),
            ("A", "A", ago(1), None, "Bd", None, 1.5, False),
            ("A", "A", ago(0), 5, "Bd", None, 1, False),
        ],
    ),
    "asset_meter_summary": (
        DUPLICATE_TIMESTAMP_INPUTS,
        [("A", "A", ago(3), ago(0), 5, "Bd", 12, ago(3), 4, 1)],
    ),
    "extract_readings": (
        make_reading_inputs(
            reading("A", ago(1), nan),
            reading("A", ago(1), None),
            reading("\tA\xa0", ago(1), inf),
            reading(" ", None, -1, None),
        ),
        [
            (1, "A", "A", ago(1), None, "H", "Bd"),
            (3, "A", "A", ago(1), None, "H", "Bd"),
            (4, "", "", None, -1, "H", None),
        ],
    ),
    "usage_run_audit": (
        make_reading_inputs(
            *make_history("A", {2: 10, 1: 20}),
            *(reading(serial, ago(2), 10) for serial in ("A", " A", "idle", None)),
            reading("undated", None, 5),
        ),
        [
            ("staged", 7),
            ("extracted", 6),
            ("deduplicated", 5),
            ("assets_analyzed", 2),
            ("assets_reported", 1),
            ("assets_dropped", 1),
        ],
    ),
    "usage_by_window": (
        make_reading_inputs(*make_history("A", {11: 100, 10: 110, 0: 310})),
        [
            ("A", 10, 2, 200, 12),
            *(("A", days, 3, 210, 210 / days) for days in WINDOWS[1:]),
        ],
    ),
    "prorated_usage_by_window": (
        make_reading_inputs(*make_history("A", {20: 100, 5: 130})),
        [("A", 10, 10, 5, 2), *(("A", days, 30, 15, 2) for days in WINDOWS[1:])],
    ),
    "meter_trend_per_asset": (
        make_reading_inputs(
            *make_history("A", {366: 5, 365: 100, 5: 820}), reading("single", ago(1), 5)
        ),
        [("A", 2, 2, 830)],
    ),
    "monthly_usage_by_make": (
        make_reading_inputs(
            *make_history("A", {30: 10, 25: 20, 1: 20}),
            *make_history("B", {2: 5, 1: 8}),
        )
        | make_feed_inputs(
            telematics_daily=[{"serial_number": "A", "make": make} for make in "XW  "]
        ),
        [
            ("month", "W", "2025-01", 10, 1, 1),
            ("month", "W", "2025-02", 0, 1, 0),
            ("month", "", "2025-02", 3, 1, 1),
            ("make", "W", "ALL", 10, 1, 1),
            ("make", "", "ALL", 3, 1, 1),
            ("fleet", "ALL", "ALL", 13, 2, 2),
        ],
    ),
    "top_assets_by_make": (
        make_reading_inputs(
            *(row for i in range(10) for row in make_history(f"A{i}", {2: 1, 1: 5})),
            *make_history("Z", {2: 1, 1: 11}),
        ),
        [
            ("", 1, "Z", 10, expected_blended_usage(10), 0.2),
            *(
                ("", i + 2, f"A{i}", 4, expected_blended_usage(4), 0.08)
                for i in range(9)
            ),
        ],
    ),
    "feed_coverage_gain": (
        make_feed_inputs(
            maintenance_log=[WORKSHOP | {"usgda8": ago(4)}],
            inspections=[INSPECTION | {"dateopened": ago(1.5), "smu": 520}],
            telematics_daily=make_reports([(1.5, 510), (1, 0)]),
        ),
        [(SERIAL, 3, ago(1.5), 3, 520, ago(4), 500, 2.5)],
    ),
    "validate_text_readings": (
        {
            "text_readings": add_row_numbers(
                [{"read_text": " "}, {"read_text": "2025-02-30", "meter_text": "x"}]
                + [
                    {"read_text": "2025-02-01", "meter_text": text}
                    for text in ("5 h", "", "5", "5")
                ],
                "line_no",
            )
        },
        [
            ("", "missing_time", 1, 1),
            ("", "bad_time", 1, 2),
            ("", "bad_meter", 1, 3),
            ("", "no_meter", 1, 4),
            ("", "ok", 2, 5),
        ],
    ),
    "sorted_reading_history": (
        make_reading_inputs(
            *make_history("A", {1: 5, 2: 9}),
            reading("A", None, 5),
            reading(None, ago(2), None),
        ),
        [
            (1, "A", ago(1), 5, 2, 1, 3),
            (2, "A", ago(2), 9, 1, 3, 1),
            (3, "A", None, 5, 3, 2, 4),
            (4, None, ago(2), None, 1, 1, 2),
        ],
    ),
    "clean_feeds_by_day": (
        make_feed_inputs(
            telematics_daily=make_reports([(2.1, 10)]),
            oil_samples=[SAMPLE | {"sampleddate": ago(1.5)}],
            maintenance_log=[WORKSHOP | {"cursmu": 20.345, "insccd": "D"}],
        ),
        [
            (SERIAL, ALT, ago(2), 12.345, "H", "So", 2.345, 1, 2.345, ago(3)),
            (SERIAL, ALT, ago(0), 20.345, "H", "D", 8, 2, 4, ago(3)),
        ],
    ),
    "annualized_usage": (
        make_reading_inputs(
            *make_history("A", {10: 100, 9: 110, 4.5: 130}),
            *make_history("B", {2: 5, 1: 6}),
        ),
        [("A", "A", ago(9), ago(4.5), 30, 2739.4), ("B", "B", ago(1), ago(1), 1, None)],
    ),
    "compare_usage_methods": (
        make_reading_inputs(
            *make_history("A", {2: 100, 1: 110, 0: 130}),
            *make_history("spike", {2: 5, 1: 900}),
        ),
        [
            ("A", expected_blended_usage(30), 20, 15, 30, 5478.8, 5478.8, 3),
            ("spike", expected_blended_usage(24), None, None, 24, None, None, 1),
        ],
    ),
    "last_trusted_reading": (
        make_reading_inputs(
            *make_history("A", {4: 100, 3.5: 124, 2: 173, 1: 170, -1: 171})
        ),
        [("A", ago(3.5), 124, ago(1), 170, 2)],
    ),
    "estimate_current_meter": (
        make_reading_inputs(
            *make_history("A", {3: 100, 2: 110}), reading("B", ago(1.5), 7)
        ),
        [
            (
                "A",
                ago(2),
                110,
                2,
                expected_blended_usage(10),
                110 + 2 * expected_blended_usage(10),
            ),
            ("B", ago(1.5), 7, 1.5, 0, 7),
        ],
    ),
    "service_due_forecast": (
        make_reading_inputs(
            *make_history("A", {1: 490, 0: 500}), reading("idle", ago(9), 499)
        ),
        [
            ("A", 500, 1000, 500, 500 / expected_blended_usage(10), False),
            ("idle", 499, 500, 1, None, False),
        ],
    ),
    "out_of_sequence_readings": (
        make_reading_inputs(*make_daily_readings("A", [10, 30, 30, 29, 31])),
        [("A", day(4), 29, day(2), 30, 1)],
    ),
    "meter_replacements": (
        make_reading_inputs(
            *make_daily_readings("A", [100, 110, 120, 10, 20, 49]),
            *make_daily_readings("reaches half", [100, 110, 120, 10, 20, 50]),
            *make_daily_readings("too early", [110, 120, 10, 20, 30]),
        ),
        [("A", day(4), 10, day(3), 120, 110)],
    ),
    "reporting_gaps": (
        make_reading_inputs(*make_history("A", {31: 50, 21: 60, 10.5: 55, -1: 70})),
        [("A", ago(21), ago(10.5), 10.5, -5), ("A", ago(10.5), None, 10.5, None)],
    ),
    "idle_periods": (
        make_reading_inputs(
            *make_history("A", {40: 5, 30: 5, 29: 6, 20: 6, 19: 5, 9: 5, 1: 5})
        ),
        [
            ("A", ago(40), ago(30), 5, 2, 10, False),
            ("A", ago(19), ago(1), 5, 3, 18, True),
        ],
    ),
    "frozen_meter_spells": (
        make_reading_inputs(
            *make_daily_readings("A", [100, 100, 100, 172]),
            *make_daily_readings("possible in a day", [100, 100, 100, 124]),
            *make_daily_readings("impossible anyway", [100, 100, 100, 173]),
        ),
        [("A", day(1), day(3), 100, 3, day(4), 72, 48)],
    ),
    "source_meter_conflicts": (
        make_reading_inputs(
            *(
                reading("A", day(1), *args)
                for args in [(100, "W"), (100,), (125, "So")]
            ),
            reading("A", day(1), 900, None),
            *(reading("B", day(1), *args) for args in [(100,), (124, "So")]),
        ),
        [("A", date(2024, 1, 1), 3, "Bd", 100, "So", 125)],
    ),
    "source_date_conflicts": (
        make_reading_inputs(
            *make_daily_readings("A", [50, 50, None, None, None, 60, 60]),
            reading("A", day(5), 50, "So"),
            reading("A", day(7.9), 60, "So"),
        ),
        [("A", 50, "Bd", date(2024, 1, 2), "So", date(2024, 1, 5), 3)],
    ),
    "check_manual_against_telematics": (
        make_reading_inputs(
            *make_history("A", {9: 100, 5: 140}),
            reading("A", ago(8), 76, "W"),
            reading("A", ago(5), 165, None),
            reading("A", ago(4), 115, "W"),
        ),
        [
            (3, "A", ago(8), 76, "W", 100, 140, 110, False),
            (4, "A", ago(5), 165, None, 140, 140, 140, True),
            (5, "A", ago(4), 115, "W", 140, None, None, True),
        ],
    ),
    "late_arrival_profile": (
        make_reading_inputs(
            *(
                reading("A", day(read_day), None, loaded_at=day(load_day))
                for read_day, load_day in [(5, 4), (5, 6), (1, 11), (2, 13)]
            )
        ),
        [("Bd", date(2024, 1, 1), 4, 2, 1, 132, 264)],
    ),
    "ambiguous_serial_pairs": (
        make_reading_inputs(
            reading("A", day(1), 5, alt_id="X"),
            reading("B", None, 5, alt_id="X"),
            *(reading("C", day(1), 5, alt_id=alt_id) for alt_id in ("Y", "")),
        ),
        [
            ("A", "X", 1, day(1), day(1), 1, 2, True),
            ("B", "X", 1, None, None, 1, 2, False),
        ],
    ),
    "usage_by_machine_identity": (
        make_reading_inputs(
            reading("A", ago(2), 100, alt_id="X"), reading("B", ago(1), 110, alt_id="X")
        ),
        [
            (
                "A",
                3,
                "X",
                110,
                ago(1),
                "Bd",
                *(10 / days for days in WINDOWS),
                10,
                expected_blended_usage(10),
            )
        ],
    ),
    "backtest_blend": (
        make_reading_inputs(
            reading("A", datetime(2024, 12, 30), 100),
            reading("A", datetime(2025, 1, 1), 130),
            reading("A", datetime(2025, 1, 31), 190),
        ),
        [
            (date(2025, 1, 1), name, 1, abs(forecast - 2), abs(forecast - 2))
            for name, forecast in [
                *((f"avg_daily_{days}d", 30 / days) for days in WINDOWS),
                ("weighted_avg_usage", expected_blended_usage(30)),
            ]
        ],
    ),
    "resolve_serial_conflicts": (
        make_reading_inputs(
            *make_history("A", {9: 100, 5: 140}),
            *make_history("B", {9: 900, 8: 910, 7: 920, 6: 930}),
            reading("A", ago(7.5), 915, alt_id="B"),
            reading("A", ago(1), 535, alt_id="B"),
            reading("C", ago(9), 5, alt_id="B"),
        ),
        [
            (7, "A", ago(7.5), 915, "B", 775, 0, "B"),
            (8, "A", ago(1), 535, "B", 395, 395, "A"),
            (9, "C", ago(9), 5, "B", None, 895, "B"),
        ],
    ),
    "usage_refresh_log": (
        make_feed_inputs(
            telematics_daily=make_reports([(40, 10), (2, 20)])
            + make_reports([(1, 5)], serial_number="idle"),
            inspections=[INSPECTION | {"dateopened": ago(2), "smu": 20}] * 2,
        ),
        [(date(2025, 1, 20), 1, 1, 1, 1, 1, 0), (date(2025, 2, 20), 5, 4, 3, 2, 1, 1)],
    ),
    "meter_record_job": (
        make_feed_inputs(
            telematics_daily=make_reports(
                zip(range(9, 0, -1), [100, 999, 110, 120, 130, 12, 1, 10, 25])
            ),
            inspections=[
                INSPECTION | {"dateopened": ago(days), "smu": 100} for days in (9, 7)
            ],
        ),
        [
            (SERIAL, ago(9), 100, 3, 1, 100),
            (SERIAL, ago(7), 110, 4, 1, 110),
            (SERIAL, ago(6), 120, 4, 1, 120),
            (SERIAL, ago(5), 130, 4, 1, 130),
            (SERIAL, ago(2), 10, 4, 2, 130),
            (SERIAL, ago(1), 25, 4, 2, 145),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_query(name):
        return QUERIES[name](
            spark, write_inputs(root / name, **CASES[name][0])
        ).toArrow()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(request, results, name):
    actual = results[request.node.nodeid].result()
    expected_rows = [
        dict(zip(actual.schema.names, row, strict=True)) for row in CASES[name][1]
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
