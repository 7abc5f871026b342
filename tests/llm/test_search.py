"""Check k-d tree search against a brute-force reference."""

import math
from itertools import starmap
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterflow.llm import kdtree, search
from meterflow.llm.arrays import from_bytes
from meterflow.llm.search import top_k
from meterflow.llm.vectors import quantize
from tests.llm.support import table, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, queries, k):
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(starmap(mul, zip(query, vector))), row_id)
                for row_id, vector in vectors
                if row_id != query_id
            )[:k],
            start=1,
        )
    )


@pytest.mark.parametrize(
    "width, spread, shard_rows", [(2, 3, 200), (3, 1000, 20), (70, 1000, 200)]
)
def test_top_k_matches_brute_force(spark, width, spread, shard_rows):
    points = np.random.default_rng(width).integers(-spread, spread, (900, width))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), start=-100))
    queries = vectors[::20]
    input_dfs = (table(spark, SCHEMA, rows) for rows in (vectors, queries))
    result_df = top_k(*input_dfs, 7, shard_rows, block_queries=10, leaf_size=8)
    assert sorted(map(tuple, result_df.collect())) == brute_force(vectors, queries, 7)


def test_bounding_boxes_and_score_floor_prune_most_nodes(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    tree = kdtree.KdTree.build(np.arange(len(points)), points, leaf_size=16)
    node_visits = []
    original_pop = kdtree.heapq.heappop
    monkeypatch.setattr(
        kdtree.heapq,
        "heappop",
        lambda heap: node_visits.append(1) or original_pop(heap),
    )
    assert tree.search(points[0], 5, 0, floor=10**9) == []
    assert len(node_visits) == 1
    assert len(tree.search(points[0], 5, 0)) == 5
    assert len(node_visits) < 100


@pytest.fixture
def built_trees(monkeypatch):
    """Capture every k-d tree built during a search."""
    captured_trees, build_trees = [], search._trees

    def build_and_capture(*args):
        trees_df = build_trees(*args)
        captured_trees.extend(
            kdtree.KdTree(*from_bytes(row.tree)) for row in trees_df.collect()
        )
        return trees_df

    monkeypatch.setattr(search, "_trees", build_and_capture)
    return captured_trees


def test_each_vector_is_indexed_in_one_tree_of_bounded_size_and_dimension(
    spark, built_trees
):
    points = np.random.default_rng(1).integers(0, 1000, (1500, 2))
    points[::3] = points[0]
    vectors_df = table(spark, SCHEMA, enumerate([*points.tolist(), [1] * 100_000]))
    assert (
        top_k(vectors_df, vectors_df, 1, shard_rows=250, block_queries=16).count()
        == 1501
    )
    assert sorted(np.concatenate([tree.ids for tree in built_trees])) == list(
        range(1501)
    )
    low_dim_trees = [tree for tree in built_trees if tree.points.shape != (1, 100_000)]
    assert all(
        len(tree.ids) <= 1.2 * 250 and tree.points.shape[1] == 2
        for tree in low_dim_trees
    )
    # Median splits give nearly disjoint bounding boxes; random shards would each span the whole space.
    assert (
        sum(np.ptp(tree.points, axis=0).prod() for tree in low_dim_trees)
        < 1.5 * 1000**2
    )


def test_search_includes_large_magnitude_vectors(spark):
    rows = [(0, [1, 0]), (1, [300_000, 0]), (2, [0.5, 0]), (100, [0, 300_000])]
    embeddings_df = table(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = embeddings_df.withColumn("vector", quantize(col("embedding"), 1024))
    scaled = [(vec_id, [int(1024 * x) for x in vector]) for vec_id, vector in rows]
    result_df = top_k(vectors_df, vectors_df.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        scaled, scaled[::3], 10
    )


def test_large_dot_products_are_exact_and_fail_only_if_returned_score_overflows(spark):
    rows = [(1, [2**61 + 1, -(2**61)]), (2, [2**61, 3 - 2**61]), (3, [-(2**62), 0])]
    query_rows = [(0, [2**40, 2**40])]
    vectors_df = table(spark, SCHEMA, rows)
    queries_df = table(spark, SCHEMA, query_rows)
    assert sorted(
        map(tuple, top_k(vectors_df, queries_df, 2).collect())
    ) == brute_force(rows, query_rows, 2)
    with pytest.raises(Exception, match="a score of query 0 overflows"):
        top_k(vectors_df, queries_df, 3)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, [1] * 5000),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, [*valid_rows, (None, [9]), (5, None)]), "row", "score"
    )
    result_df = top_k(vectors_df, vectors_df, shard_rows=2)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        valid_rows, dict(valid_rows).items(), 10
    )


def test_quantization(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        [2.0**127],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    embeddings_df = table(
        spark, "at long, embedding array<float>", enumerate(embeddings)
    )
    results = dict(
        embeddings_df.select("at", quantize(col("embedding"), 1024)).collect()
    )
    assert [results[i] for i in range(len(embeddings))] == [
        [512, -1],
        [],
        [2**137],
        *[None] * 4,
    ]


def test_empty_tables(spark):
    empty_df = table(spark, SCHEMA, [])
    one_row_df = table(spark, SCHEMA, [(1, [1])])
    assert [
        top_k(*pair).count()
        for pair in (
            (empty_df, one_row_df),
            (one_row_df, empty_df),
            (one_row_df, one_row_df),
        )
    ] == [0, 0, 0]
