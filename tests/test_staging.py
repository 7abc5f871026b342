"""Tests for staging table update modes: stored rows, partition pruning and failure recovery."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest

from meterflow.jobs import staged_year, staging
from meterflow.plans import feeds_sql
from meterflow.plans.common import AS_OF
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import Table
from tests.support import assert_same_table, records, run_sql, write_inputs
from tests.test_feeds import REPORT, SAMPLE

MONTH_AGO = datetime(2025, 1, 20)
EXPIRING_MONTH = "2024-02-01"


def interrupt(*_, **__):
    raise RuntimeError("made-up interruption")


def make_report(days_ago, row_seq, meter):
    reported_ts = AS_OF - timedelta(days_ago)
    return REPORT | {
        "row_seq": row_seq,
        "smu_reported_time": reported_ts,
        "smu_value": meter,
    }


def make_daily_reports(max_days_ago, min_days_ago):
    return [
        make_report(days_ago, 1000 - days_ago, 5000.0 - 8 * days_ago)
        for days_ago in range(min_days_ago, max_days_ago + 1)
    ]


def read_staged_rows(spark, output_dir):
    """Return the staged rows after asserting that they match the table's recorded row counts."""
    year = staging.get_staged_year(spark, str(output_dir))
    rows = year.table.read().toArrow()
    months = (
        ts.date().replace(day=1).isoformat() for ts in rows["read_ts"].to_pylist()
    )
    assert year.counts() == Counter(zip(rows["feed_no"].to_pylist(), months))
    return rows


def parse_partition_months(paths):
    return {re.search("part=([^/]+)", path)[1] for path in paths}


@pytest.fixture
def opened(monkeypatch):
    """Record the staging table files used as input to any query plan."""
    files = set()
    original_read_folders = Table._read_folders

    def spy_read_folders(table, folders, schema):
        df = original_read_folders(table, folders, schema)
        if table.path.endswith(staging.STAGING_TABLE):
            files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_read_folders", spy_read_folders)
    return files


@pytest.fixture
def plans(monkeypatch, capsys):
    """Capture the query plan of each DataFrame materialized during staging."""
    captured_plans = []

    def spy_materialize(df):
        df.explain("formatted")
        captured_plans.append(capsys.readouterr().out)
        return materialize(df)

    for module in (staging, staged_year):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    return captured_plans


def test_unparseable_samples_are_quarantined_or_raise_in_strict_mode(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match=r"oil sample \d+"):
        staging.stage_feeds(spark, odd_dir, str(tmp_path), AS_OF, strict=True)
    assert not list(tmp_path.iterdir())
    staging.stage_feeds(spark, odd_dir, str(tmp_path), AS_OF)
    assert_quarantine_is_current(spark, odd_dir, tmp_path)


def assert_quarantine_is_current(spark, data_dir, output_dir):
    bad_samples_sql = f"""
        SELECT * FROM oil_samples WHERE row_seq IN (
            SELECT row_seq FROM ({feeds_sql.validated_feed_rows()}) WHERE fault = 'bad_meter')"""
    quarantine = Table(spark, f"{output_dir}/{staging.QUARANTINE_TABLE}")
    assert_same_table(quarantine.read().toArrow(), run_sql(bad_samples_sql, data_dir))


@pytest.mark.parametrize(
    "since, sweep_days", [(MONTH_AGO, 0), (datetime(2024, 1, 15), 400)]
)
def test_roll_forward_matches_full_reload(spark, odd_dir, tmp_path, since, sweep_days):
    with pytest.raises(FileNotFoundError, match="nothing is staged"):
        staging.roll_forward(spark, odd_dir, str(tmp_path), AS_OF)
    staging.stage_feeds(spark, odd_dir, str(tmp_path), since)
    staging.roll_forward(spark, odd_dir, str(tmp_path), AS_OF, sweep_days)
    rerun_stats = staging.roll_forward(spark, odd_dir, str(tmp_path), AS_OF, sweep_days)
    assert rerun_stats.where("n_added > 0 OR n_expired > 0").isEmpty()
    assert_same_table(
        read_staged_rows(spark, tmp_path),
        run_sql(feeds_sql.STAGE_FEED_READINGS, odd_dir),
    )
    assert_quarantine_is_current(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="already at"):
        staging.roll_forward(spark, odd_dir, str(tmp_path), since)


def test_roll_forward_scans_only_new_dates_and_expiring_partition(
    spark, tmp_path, opened, plans
):
    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(420, 0)
    )
    files_before = set(
        staging.stage_feeds(spark, data_dir, str(tmp_path), MONTH_AGO).inputFiles()
    )
    opened.clear()
    load_stats = records(
        staging.roll_forward(spark, data_dir, str(tmp_path), AS_OF), "read_month"
    )
    assert parse_partition_months(opened) == {EXPIRING_MONTH}

    (new_rows_plan,) = plans
    pushed_filter_cols = re.findall(
        r"PushedFilters: .*GreaterThan\((\w+),2025-01-20", new_rows_plan
    )
    assert pushed_filter_cols == [
        "usgda8",
        "sampleddate",
        "dateopened",
        "smu_reported_time",
    ]
    assert "Join" not in new_rows_plan

    changed_months = [
        tuple(row.values())[1:]
        for row in load_stats
        if row["n_before"] != row["n_after"]
    ]
    assert changed_months == [
        (date(2024, 1, 1), 12, 12, 0, 0),
        (date(2024, 2, 1), 29, 19, 0, 10),
        (date(2025, 1, 1), 20, 0, 11, 31),
        (date(2025, 2, 1), 0, 0, 20, 20),
    ]
    files_after = (
        staging.get_staged_year(spark, str(tmp_path)).table.read().inputFiles()
    )
    assert parse_partition_months(files_before - set(files_after)) == {
        "2024-01-01",
        EXPIRING_MONTH,
    }


def test_roll_forward_adds_late_rows_within_lookback_window(spark, tmp_path, opened):
    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(300, 31)
    )
    staging.stage_feeds(spark, data_dir, str(tmp_path), MONTH_AGO)
    duplicate_row = make_report(50, 2001, 4600.0)
    late_row = make_report(60.5, 2002, 9.0)
    write_inputs(
        tmp_path / "in",
        telematics_daily=[duplicate_row, late_row, make_report(200.5, 2003, 9.0)],
    )

    def roll_and_count_added(sweep_days):
        load_stats = staging.roll_forward(
            spark, data_dir, str(tmp_path), MONTH_AGO, sweep_days
        )
        return sum(row["n_added"] for row in records(load_stats))

    opened.clear()
    assert [roll_and_count_added(0), roll_and_count_added(40)] == [0, 1]
    assert parse_partition_months(opened) == {"2024-12-01", "2025-01-01"}
    assert roll_and_count_added(365) == 1
    assert sorted(read_staged_rows(spark, tmp_path)["row_seq"].to_pylist())[-3:] == [
        969,
        2002,
        2003,
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_delivery_scans_only_expiring_and_late_row_partitions(
    spark, tmp_path, monkeypatch, opened, broadcast_limit
):
    def stage_batch(name, rows, as_of):
        opened.clear()
        delivery_dir = write_inputs(tmp_path / name, telematics_daily=rows)
        late_df = staging.stage_delivery(spark, delivery_dir, str(tmp_path), as_of)
        return [row["row_seq"] for row in records(late_df)], parse_partition_months(
            opened
        )

    monkeypatch.setattr(staged_year, "MAX_BROADCAST_ARRIVALS", broadcast_limit)
    assert stage_batch("year", make_daily_reports(420, 31), MONTH_AGO) == ([], set())
    assert stage_batch("month", make_daily_reports(30, 1), AS_OF - timedelta(1)) == (
        [],
        {EXPIRING_MONTH},
    )
    late_rows = [make_report(100, 2001, 4200.0), make_report(200.5, 2002, 9.0)]
    result = stage_batch("day", make_daily_reports(0, 0) + late_rows, AS_OF)
    assert result == ([2002], {EXPIRING_MONTH, "2024-08-01", "2024-11-01"})
    assert read_staged_rows(spark, tmp_path).num_rows == 368


def test_small_late_batch_is_broadcast_without_shuffling_staged_rows(
    sliced, tmp_path, plans
):
    session = sliced.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(90, 40)
    )
    staging.stage_feeds(session, data_dir, str(tmp_path), MONTH_AGO, hold_ahead=True)
    staging.stage_delivery(session, data_dir, str(tmp_path), AS_OF)
    (lookup_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert "BroadcastHashJoin" in lookup_plan
    assert "hashpartitioning" not in lookup_plan


def test_random_deliveries_across_leap_day_match_full_reload(spark, tmp_path):
    rng, row_seq = Random(3), iter(range(10_000))
    for batch_no, as_of in enumerate(
        [datetime(2024, 2, 29, 12), datetime(2025, 2, 28, 18)]
    ):
        rows = [
            make_report(
                rng.randrange(-30, 1500) / 2, next(row_seq), rng.choice([None, 7.0])
            )
            for _ in range(2000)
        ]
        delivery_dir = write_inputs(tmp_path / str(batch_no), telematics_daily=rows)
        full_dir = write_inputs(tmp_path / "all", telematics_daily=rows)
        staging.stage_delivery(spark, delivery_dir, str(tmp_path), as_of)
        expected = run_sql(feeds_sql.staged(f"TIMESTAMP '{as_of}'"), full_dir)
        assert_same_table(read_staged_rows(spark, tmp_path), expected)


def test_append_only_feeds_resume_from_high_water_mark(
    spark, tmp_path, monkeypatch, plans
):
    def run_incremental_load(as_of):
        late_df = staging.stage_new_rows(spark, data_dir, str(tmp_path), as_of)
        return [row["row_seq"] for row in records(late_df)]

    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(300, 20)
    )
    assert run_incremental_load(MONTH_AGO) == []
    new_rows = [*make_daily_reports(19, 0), make_report(250.5, 2000, 9.0)]
    write_inputs(
        tmp_path / "in",
        telematics_daily=new_rows,
        oil_samples=[SAMPLE | {"row_seq": -4}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interruption"
    ):
        patch.setattr(Table, "annotate", interrupt)
        run_incremental_load(AS_OF)
    plans.clear()
    assert 2000 in run_incremental_load(AS_OF)
    assert re.search(r"PushedFilters: .*GreaterThan\(row_seq,980\)", plans[0])
    assert run_incremental_load(AS_OF) == []
    expected = run_sql(feeds_sql.STAGE_FEED_READINGS, data_dir)
    assert_same_table(read_staged_rows(spark, tmp_path), expected)

    staging.stage_feeds(spark, data_dir, str(tmp_path), MONTH_AGO)
    run_incremental_load(AS_OF)
    assert_same_table(read_staged_rows(spark, tmp_path), expected)


def test_restages_only_months_with_inserts_updates_or_deletes(spark, tmp_path):
    rows = make_daily_reports(300, -5)
    before_dir = write_inputs(tmp_path / "before", telematics_daily=rows)
    staging.stage_delivery(spark, before_dir, str(tmp_path), AS_OF)
    table = staging.get_staged_year(spark, str(tmp_path)).table
    files_before = set(table.read().inputFiles())

    deleted_seqs = {1000 - 10, 1000 + 2}
    updated_seq = 1000 - 100
    rows_after = [
        row | {"smu_value": None} if row["row_seq"] == updated_seq else row
        for row in [*rows, make_report(200.5, 2000, 9.0)]
        if row["row_seq"] not in deleted_seqs
    ]
    after_dir = write_inputs(tmp_path / "after", telematics_daily=rows_after)

    def restage():
        load_stats = records(
            staging.restage_changes(spark, after_dir, str(tmp_path)), "read_month"
        )
        changes = (
            (row["read_month"].month, row["n_removed"], row["n_added"])
            for row in load_stats
        )
        return [change for change in changes if any(change[1:])]

    assert restage() == [(8, 0, 1), (11, 1, 1), (2, 1, 0)]
    rewritten_months = parse_partition_months(
        files_before - set(table.read().inputFiles())
    )
    assert rewritten_months == {"2024-08-01", "2024-11-01", "2025-02-01"}
    assert_same_table(
        read_staged_rows(spark, tmp_path),
        run_sql(feeds_sql.STAGE_FEED_READINGS, after_dir),
    )
    assert Table(spark, f"{tmp_path}/{staging.HELD_TABLE}").read().count() == 4
    assert restage() == []


def test_delivery_requires_full_load_to_retain_future_dated_rows(
    spark, empty_dir, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(40, 21)
    )
    staging.stage_feeds(spark, data_dir, str(tmp_path), MONTH_AGO)
    with pytest.raises(ValueError, match="were not held"):
        staging.stage_delivery(spark, empty_dir, str(tmp_path), AS_OF)
    assert read_staged_rows(spark, tmp_path).num_rows == 10

    staging.stage_feeds(spark, data_dir, str(tmp_path), MONTH_AGO, hold_ahead=True)
    staging.stage_delivery(spark, empty_dir, str(tmp_path), AS_OF)
    assert read_staged_rows(spark, tmp_path).num_rows == 20


def test_full_reload_drops_held_rows_deleted_from_source(spark, empty_dir, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", telematics_daily=make_daily_reports(40, 21)
    )
    staging.stage_delivery(spark, data_dir, str(tmp_path), MONTH_AGO)
    staging.stage_feeds(spark, empty_dir, str(tmp_path), MONTH_AGO)
    staging.stage_delivery(spark, empty_dir, str(tmp_path), AS_OF)
    assert read_staged_rows(spark, tmp_path).num_rows == 0


@pytest.mark.parametrize(
    "ways",
    [
        "load deliver roll deliver restage new_rows",
        "new_rows roll new_rows load deliver",
    ],
)
def test_update_modes_can_be_mixed(spark, tmp_path, ways):
    rng = Random(ways)
    row_seq = iter(range(10_000))
    output_dir = str(tmp_path)

    def random_days_ago():
        return rng.randrange(-20, 360)

    for batch_no, mode in enumerate(ways.split(), 1):
        as_of = AS_OF - timedelta(25 * (len(ways.split()) - batch_no))
        samples = [
            {
                "row_seq": next(row_seq),
                "sampleddate": AS_OF - timedelta(random_days_ago()),
            }
            | {"meterreading": rng.choice(["70", "smudged"])}
            for _ in range(60)
        ]
        rows_by_feed = {
            "telematics_daily": [
                make_report(random_days_ago(), next(row_seq), 7.0) for _ in range(150)
            ],
            "oil_samples": [SAMPLE | sample for sample in samples],
        }
        delivery_dir, full_dir = (
            write_inputs(tmp_path / name, **rows_by_feed)
            for name in (str(batch_no), "all")
        )
        # The upstream producer is unaware of a roll-forward, so its next delivery includes
        # these rows too.
        if mode == "roll":
            write_inputs(tmp_path / str(batch_no + 1), **rows_by_feed)
        {
            "load": lambda: staging.stage_feeds(
                spark, full_dir, output_dir, as_of, hold_ahead=True
            ),
            "roll": lambda: staging.roll_forward(
                spark, full_dir, output_dir, as_of, sweep_days=366
            ),
            "deliver": lambda: staging.stage_delivery(
                spark, delivery_dir, output_dir, as_of
            ),
            "new_rows": lambda: staging.stage_new_rows(
                spark, full_dir, output_dir, as_of
            ),
            "restage": lambda: staging.restage_changes(spark, full_dir, output_dir),
        }[mode]()
        staged_as_of = staging.get_staged_year(spark, output_dir).as_of
        expected = run_sql(feeds_sql.staged(f"TIMESTAMP '{staged_as_of}'"), full_dir)
        assert_same_table(read_staged_rows(spark, tmp_path), expected)
        bad_samples = run_sql(
            "SELECT * FROM oil_samples WHERE meterreading = 'smudged'", full_dir
        )
        quarantine = Table(spark, f"{output_dir}/{staging.QUARANTINE_TABLE}")
        assert_same_table(quarantine.read().toArrow(), bad_samples)


def test_late_row_lookup_across_months_uses_single_range_filter(
    spark, tmp_path, opened, plans
):
    first_dir = write_inputs(
        tmp_path / "first", telematics_daily=make_daily_reports(300, 0)
    )
    staging.stage_delivery(spark, first_dir, str(tmp_path), AS_OF)
    late_rows = [
        make_report(days_ago + 0.5, 2000 + days_ago, 4996.0 - 8 * days_ago)
        for days_ago in (30, 120, 210)
    ]
    second_dir = write_inputs(
        tmp_path / "second", telematics_daily=late_rows + make_daily_reports(120, 120)
    )
    opened.clear()
    staging.stage_delivery(spark, second_dir, str(tmp_path), AS_OF)
    assert parse_partition_months(opened) == {"2024-07-01", "2024-10-01", "2025-01-01"}
    (lookup_plan,) = (plan for plan in plans if "xxhash64" in plan)
    assert lookup_plan.count("GreaterThanOrEqual(read_ts,2024-07") == 1
    assert "read_ts,2024-10" not in lookup_plan
    assert read_staged_rows(spark, tmp_path).num_rows == 304
