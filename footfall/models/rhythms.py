"""Cluster projects by their hour-of-day traffic profiles."""

from __future__ import annotations

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.runtime import materialize

log = logging.getLogger(__name__)

Centroids = dict[int, list[float]]

_HOURS = range(24)
_TOLERANCE = 1e-9


def build_hourly_profiles(sessions: DataFrame) -> DataFrame:
    """Return each project's 24 hourly event shares as ``rhythm``, and its earliest ``peak_hour``."""
    shares = [
        F.expr(f"sum(if(hour = {hour}, events, 0)) / sum(events)") for hour in _HOURS
    ]
    peak_hour = F.array_position("rhythm", F.array_max("rhythm")) - 1
    return (
        sessions.filter(F.col("events") > 0)
        .withColumn("hour", times.hour_of_day("session_start"))
        .groupBy("project")
        .agg(F.array(*shares).alias("rhythm"))
        .withColumn("peak_hour", peak_hour.cast("int"))
    )


def cluster_hourly_profiles(
    sessions: DataFrame, k: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Return each project's k-means ``cluster_id`` and its ``distance`` from the centroid.

    Clusters are initialized by splitting peak hours into ``k`` buckets, which Spark's own k-means
    does not support. This makes the result deterministic and never worse than that initial grouping.
    Each iteration is one aggregation that returns ``k`` rows. Logs a warning if the clusters do not
    converge within ``max_iterations``.
    """
    profiles = materialize(build_hourly_profiles(sessions))
    cluster = (F.col("peak_hour") * k / 24).cast("int")
    centroids = _compute_centroids(profiles, cluster)
    converged = not centroids
    for _ in range(0 if converged else max_iterations):
        previous_centroids = _reseed_empty_clusters(profiles, centroids, k)
        cluster = _nearest_centroid(previous_centroids)["cluster_id"]
        centroids = _compute_centroids(profiles, cluster)
        if converged := _has_converged(previous_centroids, centroids):
            break
    if not converged:
        log.warning(
            "The rhythm clusters are still moving after %d iterations", max_iterations
        )
    assigned_centroid = F.try_element_at(_centroids_literal(centroids), "cluster_id")
    return profiles.withColumn("cluster_id", cluster).select(
        "project",
        "peak_hour",
        "cluster_id",
        _euclidean_distance(assigned_centroid).alias("distance"),
    )


def _compute_centroids(profiles: DataFrame, cluster: Column) -> Centroids:
    mean = F.expr(f"array({', '.join(f'avg(rhythm[{hour}])' for hour in _HOURS)})")
    return dict(profiles.groupBy(cluster).agg(mean).collect())


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the profile furthest from its nearest centroid."""
    centroids = dict(centroids)
    for empty_cluster in sorted(set(range(k)) - set(centroids)):
        furthest = F.max(F.struct(_nearest_centroid(centroids)["distance"], "rhythm"))
        distance, profile = profiles.agg(furthest).first()[0]
        if distance > _TOLERANCE:
            centroids[empty_cluster] = profile
    return centroids


def _has_converged(previous: Centroids, current: Centroids) -> bool:
    return previous.keys() == current.keys() and all(
        math.dist(previous[cluster], current[cluster]) < _TOLERANCE
        for cluster in current
    )


def _centroids_literal(centroids: Centroids) -> Column:
    entries = json.dumps(
        [{"key": cluster, "value": mean} for cluster, mean in centroids.items()]
    )
    schema = "array<struct<key: int, value: array<double>>>"
    return F.map_from_entries(F.from_json(F.lit(entries), schema))


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "rhythm", centroid, lambda share, mean: F.pow(share - mean, 2)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Centroids) -> Column:
    def to_distance_struct(entry: Column) -> Column:
        distance = _euclidean_distance(entry["value"])
        return F.struct(distance.alias("distance"), entry["key"].alias("cluster_id"))

    return F.array_min(
        F.transform(F.map_entries(_centroids_literal(centroids)), to_distance_struct)
    )
