"""K-means clustering of sensors by the mean and standard deviation of their values."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    lit,
    stddev_pop,
    struct,
    width_bucket,
)

from emberline.model import SENSOR, Fields
from emberline.storage import materialize

Point = tuple[float, float]

# Buckets per axis and maximum iterations for the grid used to estimate the initial centroids.
_GRID_BANDS = 128
_MAX_GRID_STEPS = 300


def cluster_keys(
    readings: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.05,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Cluster keys by mean and standard deviation with k-means, numbering clusters from 1 by ascending mean.

    Initialization uses equal-sized groups by mean, so the result is reproducible and never worse than that grouping.
    Most iterations run on a fixed-size grid. The final ones aggregate over all keys, until no cluster is empty and
    each centroid is within ``tolerance`` of its members' mean.
    """
    points = materialize(
        readings.groupBy(*fields.keys).agg(
            avg(fields.value).alias("_x"), stddev_pop(fields.value).alias("_y")
        )
    )
    centroids = _refine_centroids(
        points, _fit_grid_centroids(points, num_clusters), num_clusters, tolerance
    ) or [(0.0, 0.0)]
    xs, ys = (lit(list(axis)) for axis in zip(*centroids))
    return _with_nearest_centroid(points, centroids).select(
        *fields.keys,
        col("_x").alias(f"avg_{fields.value}"),
        col("_y").alias(f"sd_{fields.value}"),
        "cluster_no",
        element_at(xs, col("cluster_no")).alias("centre_avg"),
        element_at(ys, col("cluster_no")).alias("centre_sd"),
    )


def _fit_grid_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    """Run k-means over grid cells weighted by point count. Each cell belongs to exactly one initial group."""
    probabilities = [0.01, 0.99, *(i / num_clusters for i in range(1, num_clusters))]
    x_quantiles, y_quantiles = points.approxQuantile(["_x", "_y"], probabilities, 1e-4)
    if not x_quantiles:
        return []
    group = sum(
        ((col("_x") > boundary).cast("int") for boundary in x_quantiles[2:]), lit(0)
    )
    cell_keys = {
        "_group": group,
        "_column": _grid_bucket("_x", *x_quantiles[:2]),
        "_row": _grid_bucket("_y", *y_quantiles[:2]),
    }
    cell_stats = (
        points.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(count("*"), avg("_x"), avg("_y"))
    )
    labels, _, _, weights, *axes = (
        column.to_numpy() for column in cell_stats.toArrow().columns
    )
    coords = np.column_stack(axes)
    for _ in range(_MAX_GRID_STEPS):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(coords[mask], axis=0, weights=weights[mask]) for mask in masks]
        )
        prev_labels, labels = labels, np.linalg.norm(
            coords[:, np.newaxis] - centroids, axis=2
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return sorted(map(tuple, centroids.tolist()))


def _grid_bucket(column: str, low: float, high: float) -> Column:
    return coalesce(width_bucket(column, lit(low), lit(high), _GRID_BANDS), lit(0))


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_clusters: int, tolerance: float
) -> list[Point]:
    """Run exact k-means with one aggregation per iteration.

    A missing cluster is reseeded at the point farthest from its assigned centroid.
    """
    visited = set()
    while centroids and tuple(centroids) not in visited:
        visited.add(tuple(centroids))
        farthest = F.max(struct("_distance", "_x", "_y")).alias("farthest")
        grouped = _with_nearest_centroid(points, centroids).groupBy("cluster_no")
        clusters = grouped.agg(
            avg("_x").alias("x"), avg("_y").alias("y"), farthest
        ).collect()
        means = [(cluster.x, cluster.y) for cluster in clusters]
        distance, *outlier = max(cluster.farthest for cluster in clusters)
        has_moved = any(
            math.dist(centroids[cluster.cluster_no - 1], mean) > tolerance
            for cluster, mean in zip(clusters, means)
        )
        if len(clusters) < num_clusters and distance > 0:
            means.append(tuple(outlier))
        elif len(clusters) == len(centroids) and not has_moved:
            break
        centroids = sorted(means)
    return centroids


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    with_distances = points.withColumn(
        "_distances", array(*map(_squared_distance, centroids))
    )
    min_distance = array_min("_distances")
    cluster_no = array_position("_distances", min_distance).cast("int")
    return with_distances.withColumns(
        {"_distance": min_distance, "cluster_no": cluster_no}
    )


def _squared_distance(centroid: Point) -> Column:
    dx = col("_x") - centroid[0]
    dy = col("_y") - centroid[1]
    return dx * dx + dy * dy
