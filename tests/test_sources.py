"""Tests for input readers, published tables, scratch storage and databases."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from meterflow.sources import scratch, tables
from meterflow.sources.filesystem import HadoopFolder
from meterflow.sources.inputs import read_input, stream_input
from meterflow.sources.literals import dataframe_from_arrow
from meterflow.sources.schemas import SchemaMismatchError
from meterflow.sources.tables import Table
from tests.support import make_input_table, reading


def make_key_value_df(spark, **values):
    return dataframe_from_arrow(
        spark, pa.table({"key": list(values), "value": list(values.values())})
    )


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    value = when(col("id") == 7, raise_error("made-up failure")).otherwise(col("id"))
    return spark.range(0, 8, numPartitions=4).select(
        lit("x").alias("key"), value.alias("value")
    )


def content(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("read", [read_input, stream_input])
def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path, read):
    input_table = make_input_table("inspections", [{"row_seq": 1}]).drop_columns(
        ["smu", "smutype"]
    )
    pq.write_table(
        input_table.append_column("smu", [["7"]]), tmp_path / "inspections.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="smu should be double but is string; smutype .* missing",
    ):
        read(spark, str(tmp_path), "inspections")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(make_key_value_df(spark, a=1))
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert content(materialized_df) == [("a", 1)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(make_key_value_df(spark, a=1))
    with scratch.scratch_scope(spark):
        folder, _, filename = (
            scratch.materialize(outer_df).inputFiles()[0].rpartition("/")
        )
        assert HadoopFolder(spark, folder).has(filename)
    assert not HadoopFolder(spark, folder).has(filename)
    assert content(outer_df) == [("a", 1)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_text("1.json", "first ü")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first ü"


def test_unpublished_table_cannot_be_read(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(spark, table):
    table.replace(make_key_value_df(spark, a=1).withColumn("extra", lit(0)))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, b=2))
    assert content(table.read()) == [("b", 2)]
    assert content(snapshot_df) == [("a", 1, 0)]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, a=1), notes={"run": 1})
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(spark), notes={"run": 2})
    assert content(table.read()) == [("a", 1)]
    assert table.notes() == {"run": 1}


def test_partitions_can_be_dropped_and_read_individually(spark, table):
    table.replace(make_key_value_df(spark, a=1, b=2, c=3), partition=col("key"))
    table.append(
        make_key_value_df(spark, b=20, c=30), partition=col("key"), dropping={"a", "b"}
    )
    assert table.partitions() == {"b", "c"}
    assert content(table.read()) == [("b", 20), ("c", 3), ("c", 30)]
    assert content(table.read(["b"])) == [("b", 20)]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_repeated_appends_compact_small_files(spark, table, is_partitioned):
    for i in range(22):
        table.append(
            make_key_value_df(spark, a=i).coalesce(1),
            col("key") if is_partitioned else None,
        )
    df = Table(spark, table.path).read(["a"] if is_partitioned else None)
    assert content(df) == [("a", i) for i in range(22)]
    assert len(df.inputFiles()) == 4


def test_rejects_writes_that_would_corrupt_table(spark, table):
    table.replace(make_key_value_df(spark, a=1), partition=col("key"))
    with pytest.raises(ValueError, match="other columns"):
        table.append(make_key_value_df(spark, b="text"), partition=col("key"))
    with pytest.raises(ValueError, match="partitioned"):
        table.compact()
    assert content(table.read()) == [("a", 1)]


def test_merges_apply_in_order_and_survive_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 2)
    table.create(make_key_value_df(spark, a=1).schema)
    expected = {}
    for changes in [
        {"a": 1, "b": 2, "z": -1},
        {"a": -1, "c": 3},
        {"a": 5, "c": 4},
        {"b": -1},
    ]:
        table.merge(
            make_key_value_df(spark, **changes), ["key"], delete=col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert content(table.read()) == sorted(expected.items())
