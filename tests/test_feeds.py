"""Tests for feed mapping and validation rules. Each case overrides fields of a valid row."""

import json
from datetime import datetime, timedelta

from meterflow.operators import feeds
from meterflow.sources.literals import dataframe_from_arrow
from tests.support import make_input_table, add_row_numbers, records

AS_OF = datetime(2025, 2, 20)
YEAR_AGO = datetime(2024, 2, 20)
SECOND = timedelta(seconds=1)

WORKSHOP = {
    "eqmfcd": "AA",
    "eqmfsn": "0ABC12345  ",
    "usgda8": AS_OF,
    "cursmu": 500.0,
    "ltdsmu": 500.0,
    "usgcde": "H ",
    "insccd": " ",
}
SAMPLE = {
    "serialnumber": "ABC12345",
    "dbsserialnumber": "0ABC12345",
    "sampleddate": AS_OF,
    "meterreading": "12.345",
    "sample_meter_units": "H",
    "testlist": "ENG2",
    "description": "ENGINE",
}
INSPECTION = {
    "serialnumber": "ABC12345",
    "manufacturer": feeds.MAIN_MAKE_NAME,
    "dateopened": AS_OF,
    "smu": 9.0,
    "smutype": "Hours",
}
REPORT = {
    "serial_number": "ABC12345",
    "make": feeds.MAIN_MAKE_SHORT_NAME,
    "smu_reported_time": AS_OF,
    "smu_value": 9.0,
    "smu_unit": "Hours",
}


def make_feed_variants(spark, feed, base_row, overrides):
    rows = add_row_numbers([base_row | override for override in overrides], "row_seq")
    return dataframe_from_arrow(spark, make_input_table(feed.table, rows))


def collect_conformed(spark, feed, base_row, overrides, *columns):
    conformed_df = feeds.conform(
        make_feed_variants(spark, feed, base_row, overrides), feed, AS_OF
    )
    return [
        tuple(row[name] for name in columns) for row in records(conformed_df, "row_seq")
    ]


def assert_rejected(spark, feed, base_row, overrides_by_outcome):
    cases = [
        (outcome, override)
        for outcome, overrides in overrides_by_outcome.items()
        for override in overrides
    ]
    raw_df = make_feed_variants(
        spark, feed, base_row, [override for _, override in cases]
    )
    rejected = records(feeds.rejected_rows(raw_df, feed, AS_OF), "row_seq")
    assert [row["outcome"] for row in rejected] == [outcome for outcome, _ in cases]
    assert feeds.conform(raw_df, feed, AS_OF).isEmpty()


def test_maintenance_rows_map_to_readings_schema(spark):
    overrides = [
        {},
        {"eqmfcd": "ZZ", "insccd": "W ", "usgda8": YEAR_AGO},
        {"eqmfsn": "0ABC1234", "cursmu": 1.0},
    ]
    columns = "asset_id", "alt_id", "meter", "unit", "source_code"
    assert collect_conformed(
        spark, feeds.MAINTENANCE, WORKSHOP, overrides, *columns
    ) == [
        ("ABC12345", "0ABC12345  ", 500.0, "H", "Pm"),
        ("0ABC12345  ", "0ABC12345  ", 500.0, "H", "W "),
        ("0ABC1234", "0ABC1234", 1.0, "H", "Pm"),
    ]


def test_maintenance_rows_are_rejected_by_first_failed_rule(spark):
    invalid_cases = {
        "unit": [{"usgcde": "M", "eqmfsn": ""}, {"usgcde": "h"}],
        "serial": [{"eqmfsn": serial} for serial in ("  ", ".X", "/X", "00X", None)],
        "source": [{"insccd": code} for code in ("D", "V ", None)],
        "no_meter": [{"ltdsmu": 1.0}, {"ltdsmu": None}],
        "date": [{"usgda8": ts} for ts in (YEAR_AGO - SECOND, AS_OF + SECOND, None)],
    }
    assert_rejected(spark, feeds.MAINTENANCE, WORKSHOP, invalid_cases)


def test_samples_from_same_visit_are_deduplicated(spark):
    overrides = [{}, {"meterreading": "12.35", "description": "FRONT"}]
    result = collect_conformed(
        spark, feeds.SAMPLES, SAMPLE, overrides, "row_seq", "meter", "source_code"
    )
    assert result == [(1, 12.35, "So")]


def test_samples_are_rejected_by_first_failed_rule(spark):
    invalid_cases = {
        "serial": [{"serialnumber": "LOS1"}, {"serialnumber": None}],
        "not_engine": [
            {"testlist": "HYD"},
            {"description": "ENGINE REAR "},
            {"description": None},
        ],
        "no_meter": [{"meterreading": " "}, {"meterreading": None}],
        "date": [{"sampleddate": None, "meterreading": "n/a"}],
        "bad_meter": [{"meterreading": "12 hrs"}],
    }
    assert_rejected(spark, feeds.SAMPLES, SAMPLE, invalid_cases)


def test_inspections_keep_duplicates_and_drop_invalid_meters(spark):
    overrides = [
        {},
        {},
        {"manufacturer": None},
        {"smu": 1.0},
        {"smu": None},
        {"smutype": "Miles"},
    ]
    assert collect_conformed(
        spark, feeds.INSPECTIONS, INSPECTION, overrides, "alt_id", "source_code"
    ) == [
        ("0ABC12345", "Ci"),
        ("0ABC12345", "Ci"),
        ("ABC12345", "Ci"),
    ]


def test_telematics_keeps_null_serials_and_meters(spark):
    overrides = [
        {"serial_number": None},
        {"smu_value": None},
        {"smu_value": None},
        {"smu_value": 1.0},
    ]
    assert collect_conformed(
        spark, feeds.TELEMATICS, REPORT, overrides, "asset_id", "alt_id", "meter"
    ) == [
        (None, "0", 9.0),
        ("ABC12345", "0ABC12345", None),
        ("ABC12345", "0ABC12345", 1.0),
    ]


def test_rejected_duplicates_include_raw_row_and_count(spark):
    raw_df = make_feed_variants(
        spark, feeds.TELEMATICS, REPORT, [{}, {"smu_unit": "Hours "}]
    )
    rejected = records(
        feeds.rejected_rows(raw_df.union(raw_df), feeds.TELEMATICS, AS_OF), "row_seq"
    )
    assert [(row["outcome"], row["n_rows"]) for row in rejected] == [
        ("repeat", 1),
        ("repeat", 2),
    ]
    assert json.loads(rejected[1]["raw_row"])["smu_unit"] == "Hours "
