"""Exact top-k inner product search using one KD-tree per vector shard.

Vectors are shuffled once into shards defined by median splits, and each shard's tree is built once
and materialized. A query first searches its home shard (the one it would be assigned to), then
expanding ranges of surrounding shards. The kth best score so far is a lower bound on the final
scores, so the next round uses it to prune every bounding box that cannot reach that score.

Queries are not replicated across shards. They are written to shared storage, sorted by home shard,
and each task streams the relevant queries through its trees in batches of bounded size.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality. For uniformly
distributed high-dimensional vectors, any exact search degrades to a nearly full scan.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.llm.arrays import from_bytes, list_lengths, to_bytes
from meterflow.llm.files import resolve_filesystem
from meterflow.llm.frames import materialize, workspace
from meterflow.llm.kdtree import KdTree
from meterflow.llm.shards import SHARD_COMPONENTS, plan_shards
from meterflow.llm.vectors import to_matrix
from meterflow.sources.literals import dataframe_from_rows
from meterflow.sources.scratch import create_scratch_folder

SHARD_ROWS = 16_384
BLOCK_QUERIES = 2048
LEAF_SIZE = 128

_RING_GROWTH = 8
# Scores are stored as longs, so out-of-range values are clamped to these bounds.
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_MATCH_FIELDS = "row", "query_id", "vec_id", "score"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer-valued ``vector`` of longs or doubles;
    other columns are ignored. A query never matches a row with its own ID. Ranks start at 1, and
    ties go to the smaller ID. Rows with a null ID or vector are dropped. Shorter vectors, including
    empty ones, are zero-padded. Results are exact for components of any magnitude; the search fails
    only if a returned score would reach the limits of a long. Duplicate vector rows can each match,
    but duplicate queries are deduplicated. If there are fewer than ``k`` candidates, all are
    returned. Empty input returns no rows.

    The last three arguments tune task and tree sizes and do not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    with workspace(spark) as persist_result:
        points = _with_row_ids(vectors.select("vec_id", "vector"))
        if not (n_points := points.count()):
            return dataframe_from_rows(spark, [], StructType.fromDDL(_RESULT_SCHEMA))
        shard, n_shards = plan_shards(points, n_points, shard_rows)
        trees = _trees(
            points.select(shard.alias("shard"), "vec_id", "vector"), n_shards, leaf_size
        )
        query_df = _with_row_ids(queries.select("vec_id", "vector").distinct())
        query_df = materialize(
            query_df.select("row", "vec_id", "vector", shard.alias("home"))
        )

        home_matches = _search_shards(
            trees, query_df.withColumn("floor", lit(_LOWEST)), 0, 1, k, block_queries
        )
        top_matches, range_size = _keep_top_k(home_matches, k), 1
        while range_size < n_shards:
            lower_bounds = top_matches.where(col("rank") == k).select(
                "row", col("score").alias("floor")
            )
            bounded_queries = query_df.join(lower_bounds, "row", "left").fillna(
                {"floor": _LOWEST}
            )
            matches = _search_shards(
                trees,
                bounded_queries,
                range_size,
                range_size * _RING_GROWTH,
                k,
                block_queries,
            )
            top_matches, range_size = (
                _keep_top_k(top_matches.drop("rank").union(matches), k),
                range_size * _RING_GROWTH,
            )

        overflow = raise_error(
            format_string("a score of query %d overflows", "query_id")
        )
        score = when(col("score").isin(_LOWEST, _HIGHEST), overflow).otherwise(
            col("score")
        )
        return persist_result(
            top_matches.select("query_id", "rank", "vec_id", score.alias("score"))
        )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize non-null rows with an ID (``row``) and salt (``lot``) to separate duplicates."""
    valid_df = df.withColumn("vec_id", col("vec_id").cast("long")).dropna()
    indexed_df = materialize(valid_df.withColumn("row", monotonically_increasing_id()))
    return indexed_df.withColumn("lot", xxhash64("row"))


def _trees(points: DataFrame, n_shards: int, leaf_size: int) -> DataFrame:
    """Build and materialize one row per ``shard`` containing its serialized ``tree``."""

    def build_tree(shard: pa.Table) -> pa.Table:
        vectors = shard["vector"].combine_chunks()
        matrix = to_matrix(vectors, max(1, list_lengths(vectors).max()))
        tree = KdTree.build(shard["vec_id"].to_numpy(), matrix, leaf_size)
        return pa.table({"shard": shard["shard"][:1], "tree": [to_bytes(tree)]})

    shards = points.repartition(n_shards, "shard").groupBy("shard")
    return materialize(
        shards.applyInArrow(build_tree, "shard long, tree binary"), has_large_rows=True
    )


def _search_shards(
    trees: DataFrame,
    asked: DataFrame,
    inner_size: int,
    outer_size: int,
    k: int,
    block_queries: int,
) -> DataFrame:
    """Search the ``outer_size`` shards around each query's home shard, skipping the inner range."""
    path = f"{create_scratch_folder(asked.sparkSession)}/queries"
    materialize(asked.orderBy("home"), path)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = resolve_filesystem(path)
        queries = ds.dataset(folder, filesystem=filesystem)
        for batch in batches:
            for shard, blob in zip(batch["shard"].to_pylist(), batch["tree"]):
                tree = KdTree(*from_bytes(blob.as_py()))
                query_batches = queries.to_batches(
                    filter=_in_shard_range(shard, outer_size)
                    & ~_in_shard_range(shard, inner_size),
                    batch_size=max(
                        1, min(block_queries, SHARD_COMPONENTS // tree.points.shape[1])
                    ),
                    use_threads=False,
                )
                yield from (
                    _query_tree(tree, query_batch, k) for query_batch in query_batches
                )

    return trees.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in _MATCH_FIELDS)
    )


def _in_shard_range(shard: int, n_shards: int) -> ds.Expression:
    """Build a filter for queries whose home shard is in the same aligned range as ``shard``."""
    start = shard - shard % max(n_shards, 1)
    return (ds.field("home") >= start) & (ds.field("home") < start + n_shards)


def _query_tree(tree: KdTree, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    vectors = to_matrix(query_batch["vector"], tree.points.shape[1])
    row_ids, query_ids, raw_bounds = (
        query_batch[name].to_pylist() for name in ("row", "vec_id", "floor")
    )
    lower_bounds = [-math.inf if bound == _LOWEST else bound for bound in raw_bounds]
    matches = [
        (row_ids[idx], query_ids[idx], vec_id, min(max(score, _LOWEST), _HIGHEST))
        for idx in np.flatnonzero(
            tree.may_reach(vectors, np.array(lower_bounds, float))
        )
        for vec_id, score in tree.search(
            vectors[idx], k, query_ids[idx], lower_bounds[idx]
        )
    ]
    columns = np.array(matches, np.int64).reshape(-1, len(_MATCH_FIELDS)).T
    return pa.record_batch(list(columns), _MATCH_FIELDS)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return materialize(matches.withColumn("rank", rank).where(col("rank") <= k))
