"""Cluster provinces by the shape of their epidemic curves using k-means.

MLlib's k-means samples its initial centroids per partition and may return empty clusters. This
implementation is deterministic regardless of partitioning: initial centroids are sampled by hashing
province ids, and means are summed as exact decimals. Only the centroids are collected to the
driver, one value per cluster and calendar week.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    log,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    unix_date,
    xxhash64,
    zeroifnull,
    zip_with,
)

from epitally.functions.dates import week_start
from epitally.storage import checkpoint

Centroids = list[list[float]]


def cluster_curves(
    series: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.0005,
    max_misassigned_share: float = 0.01,
) -> DataFrame:
    """Assign each province with cases to a cluster and compute its `distance` to the cluster mean.

    A cluster is identified by its smallest province id. The algorithm converges when at most
    `max_misassigned_share` of the provinces are closer to another cluster's mean by more than
    `tolerance`. There are fewer than `num_clusters` clusters only if there are fewer distinct curves.
    """
    curves = build_weekly_curves(series)
    seeds = _seed_centroids(curves, [], num_clusters)
    centroids, means = (
        settle(curves, seeds, tolerance, max_misassigned_share) if seeds else ([], [])
    )
    assignments = curves.select(
        "locationId",
        "total_cases",
        _nearest_centroid(centroids).alias("group"),
        _distance_to_cluster_mean(centroids, means).alias("distance"),
    )
    cluster_ids = assignments.groupBy("group").agg(
        F.min("locationId").alias("cluster_id")
    )
    # One row per cluster, so the broadcast size is bounded by `num_clusters`.
    return assignments.join(broadcast(cluster_ids), "group").select(
        "locationId", "total_cases", "cluster_id", "distance"
    )


def build_weekly_curves(series: DataFrame) -> DataFrame:
    """Return `total_cases` and a `curve` of weekly case shares for each province with cases.

    Weeks in which no province had cases are omitted because they do not affect any distance.
    """
    provinces = checkpoint(
        series.filter(col("confirmedIncr") > 0)
        .groupBy("locationId", unix_date(week_start("stat_date")).alias("week"))
        .agg(F.sum("confirmedIncr").alias("cases"))
        .groupBy("locationId")
        .agg(
            F.sum("cases").alias("total_cases"),
            map_from_entries(collect_list(struct("week", "cases"))).alias("by_week"),
        )
    )
    all_weeks = provinces.select(explode(map_keys("by_week")).alias("week"))
    weeks = sorted(all_weeks.agg(collect_set("week")).first()[0])
    curve = transform(
        lit(weeks).cast("array<int>"),
        lambda week: zeroifnull(try_element_at("by_week", week)) / col("total_cases"),
    )
    return provinces.select("locationId", "total_cases", curve.alias("curve"))


def settle(
    curves: DataFrame,
    centroids: Centroids,
    tolerance: float,
    max_misassigned_share: float,
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm and return the final assignment's centroids and cluster means."""
    means, _ = _update_centroids(curves, centroids, lit(False))
    while len(means) == len(centroids):
        excess_distance = _distance_to_cluster_mean(centroids, means) - array_min(
            _centroid_distances(means)
        )
        next_means, misassigned_share = _update_centroids(
            curves, means, excess_distance > tolerance
        )
        if misassigned_share <= max_misassigned_share:
            return centroids, means
        centroids, means = means, next_means
    # A cluster became empty, so reseed its centroid and continue.
    return settle(
        curves,
        _seed_centroids(curves, means, len(centroids)),
        tolerance,
        max_misassigned_share,
    )


def _seed_centroids(
    curves: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Add centroids using k-means++, weighting curves by squared distance to the nearest centroid.

    Weighted sampling draws an exponential variate per row, divides it by the row's weight and
    selects the minimum.
    """
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        weight = (
            array_min(_centroid_distances(centroids)) ** 2 if centroids else lit(1.0)
        )
        uniform = (
            pmod(xxhash64("locationId", lit(len(centroids))), 2**52) + 0.5
        ) / 2**52
        sampling_key = struct((-log(uniform) / weight).alias("time"), "locationId")
        seed = curves.filter(weight > 0).agg(min_by("curve", sampling_key)).first()[0]
        if seed is None:
            break
        centroids.append(seed)
    return centroids


def _update_centroids(
    curves: DataFrame, centroids: Centroids, is_misassigned: Column
) -> tuple[Centroids, float]:
    """Compute the means of the non-empty clusters and the share of misassigned rows in one pass."""
    cluster_stats = (
        curves.select(
            _nearest_centroid(centroids).alias("group"),
            is_misassigned.alias("misplaced"),
            "curve",
        )
        .select("group", "misplaced", posexplode("curve").alias("week_no", "share"))
        .groupBy("group", "week_no")
        .agg(
            F.sum(col("share").cast("decimal(25, 24)")).alias("total"),
            count("*").alias("members"),
            count_if("misplaced").alias("misplaced"),
        )
        .collect()
    )
    means: dict[int, list[float]] = {}
    for row in sorted(cluster_stats):
        means.setdefault(row.group, []).append(float(row.total / row.members))
    misassigned_share = sum(row.misplaced for row in cluster_stats) / sum(
        row.members for row in cluster_stats
    )
    return list(means.values()), misassigned_share


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from the row's curve to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("curve", centroid, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed_distances = transform(
        _centroid_distances(centroids),
        lambda distance, n: struct(distance.alias("distance"), n.alias("n")),
    )
    return array_min(indexed_distances)["n"]


def _distance_to_cluster_mean(centroids: Centroids, means: Centroids) -> Column:
    """Return the distance to the mean of the cluster that `centroids` assigns the row to."""
    return get(_centroid_distances(means), _nearest_centroid(centroids))
