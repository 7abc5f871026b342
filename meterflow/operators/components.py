"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
relabels the edges. On average this shrinks the graph by a constant factor, regardless of diameter.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from meterflow.series.cuts import small_group_rows
from meterflow.series.walks import walk
from meterflow.sources.scratch import materialize


def connected_components(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """Return a materialized mapping from each string ``node`` to its component's ``leader``.

    Each row is an edge between ``left`` and ``right``. If one is null, the other is still a node.
    """
    edges = materialize(_links(df, left, right).dropna())
    leader_maps = []
    while not leader_maps or edges.count() > small_group_rows(df.sparkSession):
        leader_map = materialize(_elect_leaders(edges, seed=len(leader_maps)))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "low", leader_map), "high", leader_map
        )
        low, high = col("low"), col("high")
        edges = materialize(_links(relabelled.where(low != high), low, high))
        leader_maps.append(leader_map)
    components = materialize(_finish_with_union_find(edges))
    for leader_map in reversed(leader_maps):
        components = materialize(_relabel_nodes(leader_map, "leader", components))
    return components


def _links(df: DataFrame, left: Column, right: Column) -> DataFrame:
    endpoints = least(left, right).alias("low"), greatest(left, right).alias("high")
    return df.select(*endpoints).distinct()


def _explode_endpoints() -> Column:
    return explode(array("low", "high")).alias("node")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node"))
        for endpoint in ("low", "high")
    )
    candidates = edges.select(
        _explode_endpoints(), least(*hashed_endpoints).alias("bid")
    )
    return candidates.groupBy("node").agg(F.min("bid").node.alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, leader_map: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmapped nodes unchanged.

    Both join inputs come directly from a shuffle, so adaptive query execution can split
    partitions skewed by high-degree nodes.
    """
    leaders = leader_map.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    joined = df.join(leaders, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _finish_with_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on the remaining edges, which must be few enough to fit in one group."""
    single_group = edges.withColumn("is_link", col("low").isNotNull())
    labelled = walk(
        single_group,
        ["is_link"],
        ["low"],
        _union_find,
        ["low", "high"],
        "leader string",
    )
    return labelled.select(_explode_endpoints(), "leader").distinct()


def _union_find(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray]:
    parents = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for low, high in zip(lows, highs, strict=True):
        parents[find_root(high)] = find_root(low)
    return (np.array([find_root(low) for low in lows], object),)
