"""Cluster locations by climate with k-means.

MLlib's k-means samples initial centroids per partition, so its results depend on the file layout, and it may
return empty clusters. This implementation uses a few aggregates and produces deterministic, non-empty clusters.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.predicates import TOLERANCE, present
from skyledger.schemas import LOCATION
from skyledger.sources.scratch import materialize

Centroids = list[tuple[float, float]]

_MEASURES = {"x": "avg_temp", "y": "avg_humidity"}

_MAX_ITERATIONS = 100

# Bins per axis of the histogram used to initialize centroids, covering -4 to +4 standard deviations.
_GRID_CELLS = 40
_NUM_RESTARTS = 8


def cluster_by_climate(
    silver_df: DataFrame, groups: int = 5, seed: int = 0, convergence_tol: float = 0.01
) -> DataFrame:
    """Cluster locations by mean temperature and humidity, adding each one's ``group_id`` and cluster centroid.

    Returns fewer than ``groups`` clusters only if there are fewer distinct pairs of means. Clustering converges
    when another iteration would reassign at most a ``convergence_tol`` fraction of the locations.
    """
    means_df = materialize(
        silver_df.filter(present(*LOCATION, "hourly_temp", "hourly_humidity"))
        .groupBy(*LOCATION)
        .agg(
            F.avg("hourly_temp").alias("avg_temp"),
            F.avg("hourly_humidity").alias("avg_humidity"),
        ),
        "climates",
    )
    points_df = _standardize(means_df)
    centroids, clusters = _run_lloyd_iterations(
        points_df, _init_centroids(points_df, groups, seed), groups, convergence_tol
    )

    def get_cluster_mean(measure: str) -> Column:
        return F.get(
            F.lit([cluster[measure] for cluster in clusters]).cast("array<double>"),
            "group_id",
        )

    clustered_df = points_df.select(
        *means_df.columns, _nearest_centroid(centroids)["group_id"].alias("group_id")
    )
    return clustered_df.withColumns(
        {
            "centre_temp": get_cluster_mean("avg_temp"),
            "centre_humidity": get_cluster_mean("avg_humidity"),
        }
    )


def _standardize(means_df: DataFrame) -> DataFrame:
    """Add the z-scores of the measures as ``x`` and ``y``. A constant measure gets a z-score of 0."""
    aggregates = [
        F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
        for name in _MEASURES.values()
    ]
    moments = means_df.select(aggregates).first()

    def z_score(name: str) -> Column:
        mean, stddev = moments[name]
        return (
            (F.col(name) - mean) / stddev if (stddev or 0) > TOLERANCE else F.lit(0.0)
        )

    return means_df.withColumns(
        {axis: z_score(name) for axis, name in _MEASURES.items()}
    )


def _init_centroids(points_df: DataFrame, groups: int, seed: int) -> Centroids:
    """Return the best centroids from several k-means runs on a fixed-size histogram, to reduce Spark iterations."""
    bin_cols = [
        F.expr(f"width_bucket({axis}, -4, 4, {_GRID_CELLS})").alias(f"cell_{axis}")
        for axis in _MEASURES
    ]
    histogram = sorted(
        points_df.groupBy(*bin_cols).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    )
    if not histogram:
        return [(0.0, 0.0)]
    bin_stats = np.array(histogram).round(9)
    run_k_means = partial(
        _weighted_k_means,
        bin_stats[:, 2:4],
        bin_stats[:, 4],
        groups,
        np.random.default_rng(seed),
    )
    return min(run_k_means() for _ in range(_NUM_RESTARTS))[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, groups: int, random: np.random.Generator
) -> tuple[float, Centroids]:
    centroids = cells[random.choice(len(cells), min(groups, len(cells)), replace=False)]
    for _ in range(_MAX_ITERATIONS):
        distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        new_centroids = np.array(
            [
                np.average(cells[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return round(weights @ distances.min(axis=1), 6), sorted(
        map(tuple, centroids.tolist())
    )


def _run_lloyd_iterations(
    points_df: DataFrame, centroids: Centroids, groups: int, convergence_tol: float
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm on all locations. Return the centroids used for assignment and one row per cluster."""
    clusters = _assign_clusters(points_df, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        if not clusters:
            return centroids, clusters
        new_centroids = [(cluster.x, cluster.y) for cluster in clusters]
        outliers = [cluster.farthest for cluster in clusters if cluster.can_split]
        if len(clusters) < groups and outliers:
            new_centroids.append(max(outliers)[1:])
        is_count_stable = len(clusters) == len(centroids) == len(new_centroids)
        new_clusters = _assign_clusters(points_df, new_centroids, centroids)
        if is_count_stable and sum(
            c.moved for c in new_clusters
        ) <= convergence_tol * sum(c.size for c in new_clusters):
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(
        f"the climate groups did not settle within {_MAX_ITERATIONS} passes"
    )


def _assign_clusters(
    points_df: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Assign points to ``centroids`` and summarize each non-empty cluster, counting moves from ``prev_centroids``."""
    point = F.struct("x", "y")
    return sorted(
        points_df.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.group_id")
        .agg(
            F.count("*").alias("size"),
            F.count_if(
                F.col("nearest.group_id")
                != _nearest_centroid(prev_centroids)["group_id"]
            ).alias("moved"),
            *(F.avg(name).alias(name) for name in (*_MEASURES, *_MEASURES.values())),
            (F.min(point) < F.max(point)).alias("can_split"),
            F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
        )
        .collect()
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        f"named_struct('distance', pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2), 'group_id', {group_id})"
        for group_id, (x, y) in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
