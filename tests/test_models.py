"""Tests that evaluate models against baselines, holdout data and synthetic ground truth."""

from datetime import date, datetime, timedelta
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterflow.functions.blends import average_name
from meterflow.models import anomalies, blend_weights, clusters, forecasts, source_trust
from meterflow.plans import learning, learning_sql, usage_sql
from meterflow.rules import WINDOW_DAYS
from meterflow.sources.literals import dataframe_from_arrow
from meterflow.sources.tables import Table
from tests.support import (
    make_daily_readings,
    day,
    add_row_numbers,
    reading,
    make_readings_df,
    records,
    run_sql,
    write_inputs,
)

AVERAGES = [average_name(days) for days in WINDOW_DAYS]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_forecast_examples(data_dir):
    return run_sql(learning_sql.FORECAST_EXAMPLES, data_dir).to_pandas()


def split(examples):
    is_holdout = examples.as_of == date(2025, 1, 1)
    return (
        examples[~is_holdout],
        examples[is_holdout].set_index("asset_id").sort_index(),
    )


def collect_by_asset(df):
    return df.toArrow().to_pandas().set_index("asset_id").sort_index()


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors), axis=0))


def make_profiles_df(spark, profiles, **extra_columns):
    columns = dict(zip(AVERAGES, np.array(profiles, float).T, strict=True))
    asset_ids = [f"A{i:03}" for i in range(len(profiles))]
    return dataframe_from_arrow(
        spark, pa.table({"asset_id": asset_ids} | columns | extra_columns)
    )


def test_fitted_weights_are_no_worse_than_grid_search(spark, data_dir, tmp_path):
    examples = load_forecast_examples(data_dir)
    errors = examples[AVERAGES].to_numpy() - examples[["outcome"]].to_numpy()
    grid = (
        np.array([steps for steps in product(range(11), repeat=5) if sum(steps) == 10])
        / 10
    )
    rows = records(
        learning.fit_blend_weights(spark, data_dir, output_dir=str(tmp_path)),
        "window_days",
    )
    weights = np.array([row["weight"] for row in rows])
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1)
    assert rows[0]["n_examples"] == len(examples)
    assert rows[0]["rmse"] == pytest.approx(rmse(errors @ weights))
    assert rows[0]["default_rmse"] == pytest.approx(
        rmse(errors @ [0.5, 0.3, 0, 0.1, 0.1])
    )
    assert rows[0]["rmse"] <= rmse(errors @ grid.T).min() + 1e-9
    saved_weights = blend_weights.load_weights(
        Table(spark, f"{tmp_path}/blend_weights")
    )
    assert saved_weights == dict(zip(WINDOW_DAYS, weights, strict=True))


def test_report_uses_published_weights(spark, tmp_path):
    rows = add_row_numbers(
        make_daily_readings("A", [100.0, None, 110.0, 128.0])
        + make_daily_readings("idle", [5.0, 5.0])
    )
    weights_df = dataframe_from_arrow(
        spark, pa.table({"window_days": [10, 90], "weight": [0.25, 0.75]})
    )
    Table(spark, f"{tmp_path}/{learning.WEIGHTS_TABLE}").replace(weights_df)
    data_dir = write_inputs(tmp_path / "in", meter_readings=rows)
    (row,) = records(
        learning.fitted_blend_report(spark, data_dir, day(5), str(tmp_path))
    )
    assert row["weighted_avg_usage"] == pytest.approx(0.25 * 18 / 10 + 0.75 * 18 / 90)


def test_fitted_blend_treats_idle_windows_as_zero(spark, tmp_path):
    rows = add_row_numbers([reading("A", day(1), 100.0), reading("A", day(9), 190.0)])
    rows += [
        row | {"asset_id": "B", "read_ts": row["read_ts"] + timedelta(60)}
        for row in rows
    ]
    weights = pa.table({"window_days": [10, 90, 365], "weight": [0.25, 0.75, 0.0]})
    Table(spark, f"{tmp_path}/{learning.WEIGHTS_TABLE}").replace(
        dataframe_from_arrow(spark, weights)
    )
    data_dir = write_inputs(tmp_path / "in", meter_readings=add_row_numbers(rows))
    report = collect_by_asset(
        learning.fitted_blend_report(spark, data_dir, day(120), str(tmp_path))
    )
    assert list(report.weighted_avg_usage) == [0, 0.75]


def test_fitted_blend_error_matches_reported_rmse(spark, sample_dir, tmp_path):
    fit_result = learning.fit_blend_weights(
        spark, sample_dir, output_dir=str(tmp_path), months=1
    ).first()
    _, examples = split(load_forecast_examples(sample_dir))
    report_df = learning.fitted_blend_report(
        spark, sample_dir, datetime(2025, 1, 1), str(tmp_path)
    )
    assert rmse(
        collect_by_asset(report_df).weighted_avg_usage - examples.outcome
    ) == pytest.approx(fit_result.rmse)


def test_fit_weights_handles_collinear_windows(spark):
    profiles = [[2, 6, 6, 6, 6], [8, 4, 4, 4, 4]]
    fitted = records(
        blend_weights.fit_weights(make_profiles_df(spark, profiles, outcome=[5.0, 5.0]))
    )
    assert fitted[0]["weight"] == pytest.approx(0.25)
    assert fitted[0]["rmse"] == pytest.approx(0, abs=1e-6)


def test_usage_forecast_is_comparable_to_least_squares_on_holdout(spark, data_dir):
    train, holdout = split(load_forecast_examples(data_dir))
    coefficients = np.linalg.lstsq(
        train[AVERAGES].assign(one=1), train.outcome, rcond=None
    )[0]
    baseline_rmse = rmse(
        holdout[AVERAGES].assign(one=1) @ coefficients - holdout.outcome
    )
    result = collect_by_asset(learning.forecast_usage(spark, data_dir))
    assert list(result.index) == list(holdout.index)
    assert np.allclose(result.actual_daily, holdout.outcome)
    assert np.allclose(result.baseline_daily, holdout.weighted_avg_usage)
    assert result.predicted_daily.between(0, 24).all()
    assert rmse(result.predicted_daily - result.actual_daily) <= baseline_rmse * 1.01


def test_idle_model_outperforms_base_rate_on_holdout(spark, sample_dir):
    train, holdout = split(load_forecast_examples(sample_dir))
    base_rates = (train.outcome == 0).groupby(train.avg_daily_30d == 0).mean()
    result = collect_by_asset(learning.predict_idle_assets(spark, sample_dir))
    assert result.was_idle.equals(holdout.outcome == 0)
    assert np.allclose(result.base_rate, (holdout.avg_daily_30d == 0).map(base_rates))
    assert result.idle_probability.between(0, 1).all()
    assert rmse(result.idle_probability - result.was_idle) < rmse(
        result.base_rate - result.was_idle
    )


def test_outlook_backtest_outperforms_fixed_blend(spark, sample_dir):
    _, holdout = split(load_forecast_examples(sample_dir))
    predictions = collect_by_asset(
        learning.usage_outlook(spark, sample_dir, as_of=datetime(2025, 1, 1, 9))
    )
    was_idle = holdout.outcome == 0
    assert list(predictions.index) == list(holdout.index)
    assert rmse(predictions.predicted_daily - holdout.outcome) < rmse(
        holdout.weighted_avg_usage - holdout.outcome
    )
    assert rmse(predictions.idle_probability - was_idle) < was_idle.std()


def test_outlook_trains_on_all_labeled_months(spark, tmp_path, monkeypatch):
    def capture_training_months(examples_df, _):
        months.extend(row.as_of for row in examples_df.collect())

    months = []
    rows = add_row_numbers(
        [
            reading("A", day(day_number), 900.0 + day_number)
            for day_number in range(-390, 420, 5)
        ]
    )
    monkeypatch.setattr(forecasts, "train_usage_model", capture_training_months)
    learning.usage_outlook(spark, write_inputs(tmp_path, meter_readings=rows))
    assert (min(months), max(months), len(months)) == (
        date(2023, 1, 1),
        date(2025, 1, 1),
        25,
    )


@pytest.mark.parametrize("outcome", [0.0, 3.0])
def test_models_handle_constant_labels(spark, tmp_path, outcome):
    constants = {
        "outcome": [outcome] * 2,
        "read_ts": [day(1)] * 2,
        "as_of": [day(9).date()] * 2,
    }
    examples_df = make_profiles_df(spark, [[0, 0, 1, 1, 1]] * 2, **constants)
    assert forecasts.train_usage_model(examples_df, f"{tmp_path}/usage")
    assert forecasts.train_idle_model(examples_df, f"{tmp_path}/idle")
    usage = (
        forecasts.predict_usage(examples_df, f"{tmp_path}/usage")
        .first()
        .predicted_daily
    )
    idle_probability = (
        forecasts.predict_idle(examples_df, f"{tmp_path}/idle").first().idle_probability
    )
    assert (usage, idle_probability) == pytest.approx((outcome, float(outcome == 0)))


def test_clusters_are_consistent_and_no_worse_than_quartile_baseline(spark, data_dir):
    report = run_sql(usage_sql.CAPPED_USAGE_REPORT, data_dir).to_pandas()
    profiles = report.sort_values(["avg_daily_90d", "asset_id"]).set_index("asset_id")[
        AVERAGES
    ]
    quartiles = np.array_split(profiles.to_numpy(), 4)
    result = collect_by_asset(learning.cluster_usage_patterns(spark, data_dir)).loc[
        profiles.index
    ]
    centroids = profiles.groupby(result.cluster_no).transform("mean")
    assert sorted(set(result.cluster_no)) == [1, 2, 3, 4]
    assert result.sort_values("cluster_no").centre_365d.is_monotonic_increasing
    assert np.allclose(result.centre_365d, centroids.avg_daily_365d)
    assert np.allclose(result.distance, np.linalg.norm(profiles - centroids, axis=1))
    centroid_offsets = (
        profiles.to_numpy()[:, None] - centroids.drop_duplicates().to_numpy()
    )
    assert np.allclose(
        result.distance, np.linalg.norm(centroid_offsets, axis=2).min(axis=1)
    )
    assert sum(result.distance**2) <= sum(
        len(group) * group.var(axis=0).sum() for group in quartiles
    )


@pytest.mark.parametrize(
    "levels",
    [
        [0.1],
        [0.1] * 7,
        [0.1] * 30 + [0.7] * 3,
        [0.1, 0.7, 1.1] * 30,
        [0.1] * 40 + [3, 4, 20],
    ],
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_profile(spark, levels):
    result = records(
        clusters.cluster_by_usage(make_profiles_df(spark, [[x] * 5 for x in levels])),
        "asset_id",
    )
    assert [row["cluster_no"] for row in result] == [
        sorted(set(levels)).index(x) + 1 for x in levels
    ]


def test_source_trust_recovers_true_reliabilities(spark):
    rng = Random(6)
    true_reliability = {"Pm": 0.98, "Ci": 0.85, "Bd": 0.55}
    rows = [reading("A0", day(1), 77.0, None), reading(None, day(1), 5.0)]
    rows.append(reading("B", day(1), 9.0, "R"))
    for asset, day_number, source in product(range(10), range(1, 61), true_reliability):
        error = (
            0
            if rng.random() < true_reliability[source]
            else rng.randrange(200, 100_000)
        )
        if rng.random() < 0.9:
            rows.append(
                reading(
                    f"A{asset}",
                    day(day_number),
                    10.0 * day_number + rng.random() + error,
                    source,
                )
            )
    *reconciled, single_source_row = records(
        source_trust.reconcile(make_readings_df(spark, rows)), "asset_id"
    )
    estimated_reliability = {
        row["source_code"]: row["source_reliability"] for row in reconciled
    }
    is_correct = [
        abs(row["agreed_meter"] - 10 * row["read_date"].timetuple().tm_yday) < 2
        for row in reconciled
    ]
    assert estimated_reliability == pytest.approx(true_reliability, abs=0.06)
    assert np.mean(is_correct) > 0.96
    assert (single_source_row["agreed_meter"], single_source_row["n_sources"]) == (
        9.0,
        1,
    )
    assert single_source_row["confidence"] == pytest.approx(
        source_trust.PRIOR_RELIABILITY
    )


def test_reconcile_selects_consensus_value_with_valid_confidence(spark):
    entries = [(100, "Bd"), (101, "W"), (120, "So"), (140, "Ci"), (141, "Pm")]
    readings_df = make_readings_df(
        spark, [reading("A", day(1), *entry) for entry in entries]
    )
    (row,) = records(source_trust.reconcile(readings_df))
    assert (row["agreed_meter"], row["n_agreeing"]) == (120, 5)
    assert 0.99 < row["confidence"] <= 1


def test_reconcile_counts_null_sources_and_ignores_placeholder_meters(spark):
    entries = [(1, 50, None), (2, 1, "Pm"), (2, 1, "Ci"), (2, 60, "Bd"), (3, 1, "Pm")]
    readings_df = make_readings_df(
        spark, [reading("A", day(day_number), *rest) for day_number, *rest in entries]
    )
    rows = records(source_trust.reconcile(readings_df), "read_date")
    assert [(row["agreed_meter"], row["n_sources"]) for row in rows] == [
        (50, 1),
        (60, 1),
        (None, 0),
    ]
    assert rows[2]["confidence"] == 0


def test_source_trust_raises_if_not_converged(spark):
    readings_df = make_readings_df(
        spark, [reading("A", day(1), 50, "Bd"), reading("A", day(1), 900, "W")]
    )
    with pytest.raises(RuntimeError, match="still moving"):
        source_trust.reconcile(readings_df, max_passes=1)


def test_anomaly_scoring_adjusts_for_short_intervals(spark):
    deltas = [3.0 if i == 150 else 0.05 for i in range(300)]
    meters = enumerate(accumulate(deltas, initial=100.01))
    rows = [
        reading("A", day(1) + timedelta(minutes=15 * i), meter) for i, meter in meters
    ]
    scored = records(anomalies.score_readings(make_readings_df(spark, rows)))
    assert [row["meter_gain"] for row in scored if row["is_anomaly"]] == [
        pytest.approx(3)
    ]


def test_anomaly_scoring_uses_per_asset_baseline(either):
    rng = Random(7)
    light_usage = [2 + rng.random() for _ in range(80)]
    heavy_usage = [21 + rng.random() for _ in range(80)]
    light_usage[40], heavy_usage[20], heavy_usage[60] = 21.5, 2.5, 900
    weekday_usage = [(14 + rng.random()) * (i % 7 < 5) for i in range(140)]
    weekday_usage[50:71], weekday_usage[90] = [0] * 21, 14
    rows = make_daily_readings("office", list(accumulate(weekday_usage, initial=100)))
    rows += make_daily_readings("light", list(accumulate(light_usage, initial=100)))
    rows += make_daily_readings("heavy", list(accumulate(heavy_usage, initial=100)))
    rows += (
        make_daily_readings("idle", [5.0] * 9)
        + make_daily_readings("short", [5.0, None, 45.0])
        + rows[::5]
    )
    scored = records(
        anomalies.score_readings(make_readings_df(either, rows)), "asset_id"
    )
    flagged = [(row["asset_id"], row["read_ts"]) for row in scored if row["is_anomaly"]]
    assert flagged == [("heavy", day(22)), ("light", day(42)), ("office", day(92))]
    assert len(scored) == 140 + 80 + 79 + 8 + 1
