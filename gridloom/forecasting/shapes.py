"""Annual load profiles and their k-means clustering."""

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.forecasting.features import dot
from gridloom.functions.values import bind_once

log = logging.getLogger(__name__)

Centroids = list[list[float]]

MONTHS = 12

# Round so that equivalent profiles compare equal regardless of series scale and floating-point summation order.
_DECIMALS = 12
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


def compute_annual_profiles(loads_df: DataFrame) -> DataFrame:
    """Compute each series' profile (`shape`): mean load per calendar month, divided by the mean of all twelve."""
    monthly_df = loads_df.groupBy(*SERIES_KEY, F.month("period").alias("month")).agg(
        F.avg("gwh").alias("gwh")
    )
    monthly_means = F.sort_array(F.collect_list(F.struct("month", "gwh"))).gwh
    return (
        monthly_df.groupBy(*SERIES_KEY)
        .agg(monthly_means.alias("means"), F.avg("gwh").alias("size"))
        .filter((F.size("means") == MONTHS) & (F.col("size") > 0))
        .select(
            *SERIES_KEY,
            F.transform(
                "means", lambda mean: F.round(mean / F.col("size"), _DECIMALS)
            ).alias("shape"),
        )
    )


def cluster(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and add each profile's 1-based `cluster` id and its `distance` to the cluster mean.

    Each iteration aggregates `profiles_df`, so it should be materialised first. Initial centroids are sampled by key
    hash, making the result independent of partitioning. Fewer than `num_clusters` clusters are returned only if
    there are too few distinct profiles.
    """
    means = _seed_centroids(profiles_df, [], num_clusters)
    if (k := len(means)) < 2:
        return profiles_df.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})

    for _ in range(_MAX_ITERATIONS):
        centroids = _seed_centroids(profiles_df, means, k)
        means_by_cluster = _cluster_means(profiles_df, centroids)
        means = list(means_by_cluster.values())
        if len(means) == k and max(map(math.dist, centroids, means)) <= _TOLERANCE:
            break
    else:
        log.warning("k-means had not converged after %d iterations", _MAX_ITERATIONS)

    squared_distances = _squared_distances(
        [
            means_by_cluster.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, 1)
        ]
    )
    assigned_df = profiles_df.withColumn("cluster", _nearest_centroid(centroids))
    return assigned_df.withColumn(
        "distance", F.sqrt(F.element_at(squared_distances, F.col("cluster")))
    )


def _seed_centroids(profiles_df: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Extend `centroids` up to `k` using k-means++, weighting profiles by squared distance to the nearest centroid."""
    while len(centroids) < k:
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(len(centroids)), *SERIES_KEY), 12)
            + 0.5
        ) / 2**52
        sampled_row = (
            profiles_df.filter(weight > 0)
            .orderBy(-F.log(uniform) / weight, *SERIES_KEY)
            .first()
        )
        if sampled_row is None:
            break
        centroids = [*centroids, sampled_row.shape]
    return centroids


def _cluster_means(
    profiles_df: DataFrame, centroids: Centroids
) -> dict[int, list[float]]:
    """Return the mean profile of each non-empty cluster, keyed and ordered by cluster id."""
    mean = F.array(
        *(F.round(F.avg(F.col("shape")[month]), _DECIMALS) for month in range(MONTHS))
    )
    return dict(
        sorted(
            profiles_df.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(mean)
            .collect()
        )
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    return bind_once(
        _squared_distances(centroids),
        lambda distances: F.array_position(distances, F.array_min(distances)),
    ).cast("int")


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        difference = F.zip_with("shape", centroid, lambda a, b: a - b)
        return bind_once(difference, lambda vector: dot(vector, vector))

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        squared_distance,
    )
