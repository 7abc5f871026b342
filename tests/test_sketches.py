"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from meterflow.operators import sketches
from meterflow.plans import common_sql, estimates, feeds_sql, readings_sql
from tests.support import group_by_key, records, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_assets(spark, data_dir):
    assets = defaultdict(list)
    for row in run_sql(common_sql.USABLE_READINGS, data_dir).to_pylist():
        month = f"{row['read_ts']:%Y-%m}"
        source = row["source_code"] or ""
        for key in [
            ("source", month, source),
            ("month", month, "ALL"),
            ("fleet", "ALL", "ALL"),
        ]:
            assets[key].append(row["asset_id"])
    result = estimates.approx_active_assets(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(assets)
    for row in result:
        assert row.n_rows == len(assets[row[:3]])
        assert row.approx_assets == pytest.approx(len(set(assets[row[:3]])), rel=0.02)


def test_rate_quantiles(spark, data_dir):
    cleaned = run_sql(readings_sql.CLEAN_READINGS, data_dir).to_pylist()
    by_source = group_by_key(
        records(estimates.approx_rate_quantiles(spark, data_dir), "pct"), "source_code"
    )
    assert by_source.keys() == {row["source_code"] or "" for row in cleaned}
    for source, rows in by_source.items():
        rates = [
            row["daily_rate"] for row in cleaned if (row["source_code"] or "") == source
        ]
        assert [row["pct"] for row in rows] == [5, 25, 50, 75, 95]
        for row in rows:
            target_rank = row["pct"] / 100 * len(rates)
            tolerance = 0.01 * len(rates) + 1
            assert row["n_rates"] == len(rates)
            assert row["daily_rate"] in rates
            assert (
                sum(rate < row["daily_rate"] for rate in rates)
                <= target_rank + tolerance
            )
            assert (
                sum(rate <= row["daily_rate"] for rate in rates)
                >= target_rank - tolerance
            )


def test_heavy_hitter_serials(spark, data_dir):
    counts = Counter(
        run_sql(common_sql.READINGS, data_dir)["alt_id"].drop_null().to_pylist()
    )
    expected = {
        (serial, n, counts.total())
        for serial, n in counts.items()
        if n * 200 >= counts.total()
    }
    assert (
        set(map(tuple, estimates.approx_heavy_serials(spark, data_dir).collect()))
        == expected
    )


def test_detects_heavy_hitter_at_threshold_among_rare_serials(spark):
    serial = when(col("id") % 200 == 0, "").otherwise(col("id").cast("string"))
    readings_df = spark.range(0, 40_000, numPartitions=7).select(serial.alias("alt_id"))
    assert list(map(tuple, sketches.heavy_hitter_serials(readings_df).collect())) == [
        ("", 200, 40_000)
    ]


def test_feed_overlap(spark, data_dir):
    staged = run_sql(
        common_sql.normalize_sql(f"({feeds_sql.STAGE_FEED_READINGS})"), data_dir
    )
    assets_by_feed = {
        feed_no: {row["asset_id"] for row in rows if row["asset_id"]}
        for feed_no, rows in group_by_key(staged.to_pylist(), "feed_no").items()
    }
    result = estimates.approx_feed_overlap(spark, data_dir).collect()
    assert [row[:2] for row in result] == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
        (3, 4),
    ]
    for feed_a, feed_b, union_size, intersection_size in result:
        assert union_size == len(assets_by_feed[feed_a] | assets_by_feed[feed_b])
        assert intersection_size == len(assets_by_feed[feed_a] & assets_by_feed[feed_b])


def test_feed_overlap_when_cardinality_exceeds_sketch_size(spark):
    def make_feed_df(feed_no, start, stop):
        serials_df = spark.range(start, stop).select(
            col("id").cast("string").alias("asset_id")
        )
        return serials_df.withColumn("feed_no", lit(feed_no))

    row = sketches.feed_overlap(
        make_feed_df(1, 0, 150_000).union(make_feed_df(2, 100_000, 200_000))
    ).first()
    assert (row.approx_either, row.approx_both) == pytest.approx(
        (200_000, 50_000), abs=6_000
    )
