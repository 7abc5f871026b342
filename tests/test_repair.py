"""Compare the three repair algorithms with brute-force references, with and without slicing."""

import math
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from meterflow.repair import chain, longest, monotone
from meterflow.repair.chain import accept_plausible
from meterflow.repair.longest import keep_longest_run
from meterflow.repair.monotone import fit_monotone
from meterflow.repair.slips import suggest_corrections
from meterflow.series.cuts import MAX_GROUP_ROWS_SETTING
from meterflow.series.walks import walk
from tests.support import (
    assert_same_table,
    make_daily_readings,
    day,
    group_by_key,
    reading,
    make_readings_df,
    records,
)


def generate_histories():
    rng = Random(3)

    def maybe_corrupt(meter):
        bad_values = [meter * 10, meter / 10, meter + 30]
        return rng.choice(bad_values) if rng.random() < 0.04 else meter

    meters_by_asset = {
        "steady": [maybe_corrupt(100 + 2.5 * n) for n in range(400)],
        "reset": [maybe_corrupt(5000 + n if n < 170 else n) for n in range(400)],
        "mixed": [float(rng.randrange(1, 400)) for _ in range(500)],
        "plateaus": [float(rng.choice([5, 5, 5, 6, 7])) for _ in range(300)],
        "sawtooth": [100.0 + n % 23 * 7 + n / 4 for n in range(120)],
        "falling": [1000.0 - n for n in range(60)],
        "constant": [42.1] * 60,
        "starts-high": [190_000.0, *(10.0 + n for n in range(80))],
        "single": [7.0],
        "": [3.0, 2.0],
    }
    return {
        asset: list(
            zip(accumulate(rng.choice([0.25, 1, 1, 3]) for _ in meters), meters)
        )
        for asset, meters in meters_by_asset.items()
    }


HISTORIES = generate_histories()


def run_repair(spark, repair_fn):
    rows = [
        reading(asset, day(day_no), meter)
        for asset in HISTORIES
        for day_no, meter in HISTORIES[asset]
    ]
    rows += [row | {"meter": max(row["meter"] - 1, 1)} for row in rows[::9]] + rows[
        ::13
    ]
    rows += [
        reading("steady", day(9.1), meter) for meter in (None, math.nan, 0.0, 999_999.0)
    ]
    rows += [reading(None, day(1), 5.0), reading("steady", None, 5.0)]
    result = group_by_key(
        records(repair_fn(make_readings_df(spark, rows)), "read_ts"), "asset_id"
    )
    assert result.keys() == HISTORIES.keys()
    return [(result[asset], HISTORIES[asset]) for asset in HISTORIES]


def test_chain_matches_sequential_reference(either):
    for rows, history in run_repair(either, accept_plausible):
        base, expected = None, []
        for day_no, meter in history:
            is_accepted = base is None or 0 <= meter - base[1] <= 24 * math.ceil(
                day_no - base[0]
            )
            expected.append((is_accepted, base and day(base[0]), base and base[1]))
            base = (day_no, meter) if is_accepted else base
        assert [
            (row["is_accepted"], row["base_ts"], row["base_meter"]) for row in rows
        ] == expected


def test_longest_non_decreasing_subsequence_matches_brute_force(either, monkeypatch):
    monkeypatch.setattr("meterflow.repair.longest.GRID_COARSENESS", 3)
    for rows, history in run_repair(either, keep_longest_run):
        subsequences = []
        for index, (_, meter) in enumerate(history):
            extendable = [seq for seq in subsequences if history[seq[0]][1] <= meter]
            subsequences.append(
                [index, *max(extendable, key=lambda seq: (len(seq), seq), default=[])]
            )
        best = max(subsequences, key=lambda seq: (len(seq), seq))
        assert [index for index, row in enumerate(rows) if row["is_kept"]] == best[::-1]


def test_monotone_fit_matches_lower_convex_hull(either):
    for rows, history in run_repair(either, fit_monotone):
        remaining, expected = [meter for _, meter in history], []
        while remaining:
            mean, count = min(
                (total / n, n) for n, total in enumerate(accumulate(remaining), start=1)
            )
            expected += [mean] * count
            remaining = remaining[count:]
        assert [row["fitted_meter"] for row in rows] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("module", [chain, longest, monotone])
def test_kernel_groups_stay_within_row_limit_after_meter_reset(
    spark, monkeypatch, module
):
    def spy_apply_kernel(df, group_cols, *args, **kwargs):
        group_sizes.extend(row[-1] for row in df.groupBy(*group_cols).count().collect())
        return walk(df, group_cols, *args, **kwargs)

    repair_fn = {
        chain: accept_plausible,
        longest: keep_longest_run,
        monotone: fit_monotone,
    }[module]
    rows = make_daily_readings("A", [5000 + i if i < 300 else i for i in range(820)])
    expected = records(repair_fn(make_readings_df(spark, rows)), "read_ts")
    group_sizes = []
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "800")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(module, "walk", spy_apply_kernel)
    assert_same_table(
        repair_fn(make_readings_df(session, rows)).toArrow(),
        pa.Table.from_pylist(expected),
    )
    assert max(group_sizes) <= 800


def test_longest_subsequence_tie_break_prefers_later_readings(spark):
    result = keep_longest_run(
        make_readings_df(spark, make_daily_readings("A", [100, 900, 120, 110, 130]))
    )
    assert [row["meter"] for row in records(result, "read_ts") if row["is_kept"]] == [
        100,
        110,
        130,
    ]


def test_monotone_fit_averages_adjacent_out_of_order_readings(spark):
    result = fit_monotone(
        make_readings_df(spark, make_daily_readings("A", [100, 130, 120, 140]))
    )
    assert [row["fitted_meter"] for row in records(result, "read_ts")] == [
        100,
        125,
        125,
        140,
    ]


def test_suggests_corrections_for_injected_typos(either):
    true_meters = [4100.5 + 7 * i for i in range(90)]
    # Synthetic typos, keyed by the index of the reading they replace.
    typos = {
        10: (41_705.0, "shifted_point"),
        20: (424.05, "shifted_point"),
        30: (3410.5, "swapped_digits"),
        40: (4830.5, "swapped_digits"),
        50: (9450.5, "wrong_digit"),
    }
    entered_meters = [
        typos.get(index, [meter])[0] for index, meter in enumerate(true_meters)
    ]
    entered_meters[60], entered_meters[70], entered_meters[89] = (
        77_777.0,
        None,
        47_235.0,
    )
    rows = (
        make_daily_readings("A", entered_meters)
        + make_daily_readings("reset", [900, 90, 95])
        + make_daily_readings("", [5])
    )
    result = records(
        suggest_corrections(make_readings_df(either, rows + rows[::4])), "read_ts"
    )
    assert [
        (row["read_ts"], row["suggested_meter"], row["slip"]) for row in result
    ] == [
        (day(index + 1), true_meters[index], kind) for index, (_, kind) in typos.items()
    ]
    assert not any(row["is_ambiguous"] for row in result)


def test_suggestions_ignore_placeholders_and_are_ambiguous_for_wide_gaps(spark):
    rows = [
        reading("A", day(day_no), meter)
        for day_no, meter in [(1, 44), (20, 1), (25, 905), (60, 442)]
    ]
    (row,) = records(suggest_corrections(make_readings_df(spark, rows)))
    # Candidates 90.5, 95, 105, 205, 305 and 405 all lie between the neighbouring readings.
    assert (row["meter"], row["before_meter"], row["suggested_meter"]) == (905, 44, 205)
    assert (row["n_candidates"], row["is_ambiguous"]) == (6, True)
