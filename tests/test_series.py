"""Check that sliced series match a sequential per-key reference and keep slice sizes bounded."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, struct, when

from meterflow.series import Series, scans
from meterflow.series.cuts import MAX_GROUP_ROWS_SETTING, SLICE_COLUMN, Cuts, find_cuts
from meterflow.series.walks import walk
from tests.support import group_by_key, records


def make_series_df(spark, row_counts):
    rng = Random(5)
    rows = [
        {
            "key": key,
            "at": i,
            "value": rng.randrange(100),
            "rare": i if i % 47 == 20 else None,
        }
        for key, n_rows in row_counts.items()
        for i in range(n_rows)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def forward_fill(values):
    return list(accumulate(values, lambda acc, value: acc if value is None else value))


@pytest.mark.parametrize("keep_one_in", [1, 10], ids=["dense", "with-empty-slices"])
def test_scans_match_sequential_reference(sliced, keep_one_in):
    value_col = col("value")
    sparse_col = col("rare")
    series = Series.of(
        make_series_df(sliced, {"big": 300, "other": 70, "small": 5, "": 1}),
        "key",
        ["at"],
    )
    assert set(series.cuts.keys) == {"big", "other"}
    filtered = series.where(
        (col("at") % keep_one_in == 0) & ~col("at").between(100, 150)
    )
    scanned = filtered.scan(
        previous=scans.previous(value_col),
        following=scans.next_value(value_col),
        previous_few=scans.previous_few(value_col, 3),
        following_few=scans.following_few(value_col, 2),
        last_known=scans.last_known(sparse_col),
        behind=scans.previous_and_last_kept(
            struct("at", value_col), lambda a, b: a.value < b.value + 20
        ),
        next_known=scans.next_known(sparse_col),
        running_sum=scans.running_sum(value_col),
        running_max=scans.running_max(value_col),
        running_min=scans.running_min(value_col),
        position=scans.row_number(),
        total=scans.aggregate_over_key(F.sum, value_col),
    )
    for rows in group_by_key(records(scanned.rows, "at"), "key").values():
        values, sparse_values = [row["value"] for row in rows], [
            row["rare"] for row in rows
        ]
        indices = range(len(rows))
        items = [{"at": row["at"], "value": row["value"]} for row in rows]
        retained_items = [
            items[0],
            *(b if b["value"] >= a["value"] + 20 else None for a, b in pairwise(items)),
        ]
        expected = {
            "previous": [None, *values[:-1]],
            "following": [*values[1:], None],
            "previous_few": [values[:i][::-1][:3] for i in indices],
            "following_few": [values[i + 1 :][:2] for i in indices],
            "last_known": forward_fill(sparse_values),
            "behind": [
                {"previous": previous, "last_kept": last_kept}
                for previous, last_kept in zip(
                    [None, *items[:-1]], forward_fill([None, *retained_items])
                )
            ],
            "next_known": forward_fill(sparse_values[::-1])[::-1],
            "running_sum": list(accumulate(values)),
            "running_max": list(accumulate(values, max)),
            "running_min": list(accumulate(values, min)),
            "position": [i + 1 for i in indices],
            "total": [sum(values)] * len(rows),
        }
        assert {name: [row[name] for row in rows] for name in expected} == expected


def test_skewed_key_with_bursty_rows_is_split_into_bounded_slices(spark):
    row_id = col("id")
    df = spark.range(900_000).select(
        when(row_id % 3 == 0, "busy")
        .otherwise((row_id % 5000).cast("string"))
        .alias("key"),
        when(row_id < 1000, -row_id * 10**9).otherwise(row_id).alias("at"),
    )
    series = Series.of(df, "key", ["at"])
    size_stats = (
        series.rows.groupBy(*series.group)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert series.cuts.keys == ("busy",)
    assert not series.cuts.is_crowded
    assert size_stats[0] < 60_000
    assert size_stats[1] == 900_000


def test_skewed_key_is_split_in_small_table(spark):
    key = when(col("id") % 3 == 0, "busy").otherwise(col("id").cast("string"))
    assert find_cuts(
        spark.range(30_000).withColumn("key", key), "key", ["id"]
    ).keys == ("busy",)


def test_key_with_ten_percent_of_large_table_is_split_at_low_parallelism(spark):
    key = when(col("id") % 10 == 0, "busy").otherwise(
        (col("id") % 50_000).cast("string")
    )
    cuts = find_cuts(spark.range(30_000_000).withColumn("key", key), "key", ["id"])
    assert cuts.keys == ("busy",)
    assert cuts.n_cuts > 12


def test_sample_too_large_to_collect_is_downsampled_on_executors(spark, monkeypatch):
    monkeypatch.setattr("meterflow.series.cuts.MAX_PROBE_ROWS", 1000)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "4000")
    key = when(col("id") % 3 == 0, "busy").otherwise((col("id") % 9000).cast("string"))
    series = Series.of(session.range(300_000).withColumn("key", key), "key", ["id"])
    max_group_rows, total_rows = (
        series.rows.groupBy(*series.group)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert series.cuts.keys == ("busy",)
    assert max_group_rows <= 4000
    assert total_rows == 300_000


def test_non_skewed_keys_are_not_split(spark):
    df = spark.range(300_000).select(
        (col("id") % 100).cast("string").alias("key"), "id"
    )
    assert find_cuts(df, "key", ["id"]) is None


def test_heavily_duplicated_rows_are_detected_and_collapsed(sliced):
    df = sliced.range(200).select(
        lit("one").alias("key"), least("id", lit(50)).alias("at")
    )
    series = Series.of(df, "key", ["at"])
    counted = series.collapse(n=count("*")).scan(so_far=scans.running_sum(col("n")))
    assert series.cuts.is_crowded
    assert [row["so_far"] for row in records(counted.rows, "at")] == [
        *range(1, 51),
        200,
    ]


@pytest.mark.parametrize("n_cuts", [1, 4, 7])
def test_rows_at_split_point_belong_to_next_slice(spark, n_cuts):
    split_points = pa.table(
        {"key": ["big"] * n_cuts, "at": [3 * (i + 1) for i in range(n_cuts)]}
    )
    labelled = records(
        Cuts.at(spark, split_points).label(
            make_series_df(spark, {"big": 30, "uncut": 9})
        )
    )
    for row in labelled:
        assert row[SLICE_COLUMN] == (
            min(row["at"] // 3, n_cuts) if row["key"] == "big" else 0
        )


def test_scans_handle_tens_of_thousands_of_split_points(spark):
    df = spark.range(200_000).select((col("id") % 2).cast("string").alias("key"), "id")
    cuts = Cuts.at(spark, pa.table({"key": ["0"] * 50_000, "id": range(1, 200_000, 4)}))
    series = Series(df, "key", ("id",), cuts).with_rows(df)
    numbered = series.scan(place=scans.row_number()).scan(
        before=scans.previous(col("place"))
    )
    is_correct = coalesce("before", lit(0)) == floor(col("id") / 2)
    assert numbered.rows.where(is_correct).count() == 200_000


def test_left_join_adds_lookup_values_without_duplicating_rows(sliced):
    lookup_df = sliced.createDataFrame(
        pa.table({"key": ["big", "small", "unused"], "fact": [1, 2, 3]})
    )
    series = Series.of(
        make_series_df(sliced, {"big": 100, "small": 3, "bare": 2}), "key", ["at"]
    )
    counts = (
        series.join(lookup_df, "left").rows.groupBy("key", "fact").count().collect()
    )
    assert set(map(tuple, counts)) == {
        ("big", 1, 100),
        ("small", 2, 3),
        ("bare", None, 2),
    }


def test_kernel_receives_complete_groups_across_arrow_batches(sliced):
    df = make_series_df(
        sliced,
        {"long": 175, "exact": 50, "single": 1} | {f"k{n}": 7 for n in range(30)},
    )
    result = walk(
        df, ["key"], ["at"], lambda values: [np.cumsum(values)], ["value"], "sum long"
    )
    for group in group_by_key(records(result, "at"), "key").values():
        assert [row["sum"] for row in group] == list(
            accumulate(row["value"] for row in group)
        )
