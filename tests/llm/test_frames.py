"""Tests of the helpers shared by the corpus operators."""

from pathlib import Path

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col, desc

from meterflow.llm.arrays import character_ngrams
from meterflow.llm.files import resolve_filesystem
from meterflow.llm.frames import (
    SHUFFLE_CLEANUP_SETTING,
    top_rows_within_budget,
    add_row_numbers,
    materialize,
    workspace,
)


def exists(df):
    return [Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles()]


def test_workspace_deletes_intermediates_and_retains_results(spark):
    with workspace(spark) as retain:
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        retained_df = retain(intermediate_df)
    assert (exists(intermediate_df), exists(retained_df), retained_df.count()) == (
        [False],
        [True],
        3,
    )


def test_materialize_preserves_explicit_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    materialize(session.range(1))
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, n_rows = add_row_numbers(session.range(500), "place", desc("id"))
    assert len(numbered_df.inputFiles()) > 1
    assert (n_rows, {row.id + row.place for row in numbered_df.collect()}) == (
        500,
        {499},
    )


def test_selects_top_rows_within_budget(spark):
    df, weight = spark.range(1, 9), col("id")
    assert sorted(
        row.id for row in top_rows_within_budget(df, weight, 21, size=weight).collect()
    ) == [6, 7, 8]
    assert top_rows_within_budget(df, weight, 8) is df


def test_character_ngrams_split_on_code_points():
    texts = pa.array(["skipped", "aé😀b", "", "x", "yz"])[1:]
    assert character_ngrams(texts, 2).to_pylist() == [
        ["aé", "é😀", "😀b"],
        [],
        [],
        ["yz"],
    ]


def test_resolves_spark_local_paths_without_url_decoding():
    for path in ("/a b/%20c", "file:/a b/%20c", "file:///a b/%20c"):
        assert resolve_filesystem(path) == (LocalFileSystem(), "/a b/%20c")
