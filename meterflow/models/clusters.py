"""Cluster assets by usage with k-means over their window averages.

Clusters are initialized from a natural baseline, equal-sized buckets of 90-day usage, and each
iteration reduces the error. The result is therefore deterministic and never worse than that
baseline, which a randomly seeded ``KMeans`` cannot guarantee. Each iteration is one aggregation
that returns a row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from meterflow.functions.blends import average_name
from meterflow.functions.numbers import clamp
from meterflow.operators.ranking import with_global_rank
from meterflow.rules import ANNUAL_DAYS, WINDOW_DAYS

_PROFILE = tuple(map(average_name, WINDOW_DAYS))
_ORIGIN = (0.0,) * len(_PROFILE)
_ANNUAL = WINDOW_DAYS.index(ANNUAL_DAYS)

Centroid = tuple[float, ...]


def cluster_by_usage(report: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each asset's cluster, numbered by ascending annual usage, and its centroid distance.

    Iterates until no assignment changes, so every asset belongs to its nearest centroid. Returns
    fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    sort_columns = [average_name(90), "asset_id"]
    profiles = with_global_rank(
        report.select("asset_id", *_PROFILE), sort_columns, "rank"
    )
    means, checksums = _compute_centroids(
        _split_into_equal_groups(profiles, n_clusters)
    )
    seen = set()
    while checksums not in seen:
        seen.add(checksums)
        centroids = _reseed_empty_clusters(
            profiles, sorted(set(means.values())) or [_ORIGIN], n_clusters
        )
        assigned = _assign_clusters(profiles, centroids)
        means, checksums = _compute_centroids(assigned)
    groups_by_usage = sorted(means, key=lambda group: means[group][_ANNUAL])
    cluster_structs = (
        when(col("group") == group, _cluster_struct(cluster_no, means[group]))
        for cluster_no, group in enumerate(groups_by_usage, start=1)
    )
    labelled = assigned.withColumn(
        "class", coalesce(*cluster_structs, _cluster_struct(0, _ORIGIN))
    )
    return labelled.select("asset_id", "class.*")


def _split_into_equal_groups(profiles: DataFrame, n_groups: int) -> DataFrame:
    """Bucket ranked assets into near-equal groups, larger groups first, like ``ntile``."""
    size, remainder = divmod(profiles.count(), n_groups)
    boundaries = [group * size + min(group, remainder) for group in range(1, n_groups)]
    group = sum(
        ((col("rank") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return profiles.withColumn("group", group)


def _compute_centroids(
    assigned: DataFrame,
) -> tuple[dict[int, Centroid], frozenset[int]]:
    """Return the centroids and membership checksums of the non-empty clusters."""
    # Clamp so that floating-point error cannot shift the mean of identical profiles.
    means = (clamp(avg(name), F.min(name), F.max(name)) for name in _PROFILE)
    groups = (
        assigned.groupBy("group").agg(bit_xor(xxhash64("asset_id")), *means).collect()
    )
    return {row[0]: tuple(row[2:]) for row in groups}, frozenset(
        row[1] for row in groups
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Reseed empty clusters with the profiles farthest from the remaining centroids."""
    while len(centroids) < n_clusters:
        candidates = _assign_clusters(profiles, centroids).where(col("error") > 0)
        (farthest,) = candidates.agg(F.max(struct("error", *_PROFILE))).first()
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest[1:])]
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    distances = (
        struct(_squared_distance(centroid).alias("error"), lit(group).alias("group"))
        for group, centroid in enumerate(centroids)
    )
    return profiles.withColumn("nearest", array_min(array(*distances))).select(
        "*", "nearest.*"
    )


def _cluster_struct(cluster_no: int, centroid: Centroid) -> Column:
    return struct(
        lit(cluster_no).alias("cluster_no"),
        lit(centroid[_ANNUAL]).alias("centre_365d"),
        sqrt(_squared_distance(centroid)).alias("distance"),
    )


def _squared_distance(centroid: Centroid) -> Column:
    terms = (
        f"pow({name} - {value!r}D, 2)"
        for name, value in zip(_PROFILE, centroid, strict=True)
    )
    return expr(" + ".join(terms))
