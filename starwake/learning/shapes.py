"""Cluster growing repositories by the shape of their star growth curve.

A repository's profile is its cumulative share of total star gains at each week. Steady growth is
linear, an early spike gives a high plateau, and a late spike gives a hockey-stick curve.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.instants import week_start
from starwake.operators.momentum import get_star_changes, filter_known_stars
from starwake.operators.reduce import collect_scalar
from starwake.sources.datasets import create_small_df
from starwake.sources.scratch import materialize

Profile = list[float]

# Convergence threshold: the maximum fraction of repositories closer to another cluster's centroid.
MAX_MISPLACED_SHARE = 0.005


class ProfileClusters(NamedTuple):
    """Cluster assignments per repository and the mean profile of each cluster."""

    members: DataFrame
    means: DataFrame


def growth_profiles(history_df: DataFrame, min_rise: int) -> DataFrame:
    """Return profile and total_rise for repositories whose star increases total >= `min_rise`."""
    week = week_start("start_date")
    week_range = F.struct(F.min(week).alias("first"), F.max(week).alias("last"))
    week_starts = F.sequence(
        F.unix_date("calendar.first"), F.unix_date("calendar.last"), F.lit(7)
    )

    def get_cumulative_share(as_of_week: Column) -> Column:
        cumulative_rise = F.aggregate(
            F.filter("rises", lambda x: x["week"] <= as_of_week),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x["rise"],
        )
        return cumulative_rise / F.col("total_rise")

    return (
        get_star_changes(history_df)
        .filter(F.col("star_change") > 0)
        .groupBy("repo_id", F.unix_date(week).alias("week"))
        .agg(F.sum("star_change").alias("rise"))
        .groupBy("repo_id")
        .agg(
            F.sum("rise").alias("total_rise"),
            F.collect_list(F.struct("week", "rise")).alias("rises"),
        )
        .filter(F.col("total_rise") >= min_rise)
        .withColumn(
            "calendar", filter_known_stars(history_df).select(week_range).scalar()
        )
        .select(
            "repo_id",
            "total_rise",
            F.transform(week_starts, get_cumulative_share).alias("profile"),
        )
    )


def cluster_profiles(profiles_df: DataFrame, k: int) -> ProfileClusters:
    """Group profiles into `k` non-empty clusters, or one per distinct profile if there are fewer.

    Clusters are numbered from 1, with the earliest growth first.
    """
    profiles_df = materialize(profiles_df)
    centroids = [
        row.profile for row in profiles_df.select("profile").distinct().take(k + 1)
    ]
    if len(centroids) > k:
        centroids = _k_means(profiles_df, k) if k > 1 else centroids[:1]
        assigned_df, means = _refine_clusters(profiles_df, centroids, k)
    else:
        assigned_df, means = _assign_clusters(profiles_df, centroids), centroids

    cluster_order = sorted(range(len(means)), key=lambda cluster: -sum(means[cluster]))
    cluster_numbers = [
        cluster_order.index(cluster) + 1 for cluster in range(len(means))
    ]
    members_df = assigned_df.select(
        "repo_id",
        "total_rise",
        F.get(F.lit(cluster_numbers).cast("array<int>"), "cluster").alias("cluster_no"),
        F.sqrt(F.get(_squared_distances(means), "cluster")).alias("distance"),
    )
    schema = "cluster_no INT, mean_profile ARRAY<DOUBLE>"
    return ProfileClusters(
        members_df,
        create_small_df(
            profiles_df.sparkSession, list(zip(cluster_numbers, means)), schema
        ),
    )


def _k_means(profiles_df: DataFrame, k: int) -> list[Profile]:
    features_df = profiles_df.select(
        array_to_vector(F.col("profile")).alias("features")
    )
    model = KMeans(k=k, seed=1, maxIter=100, tol=0.002).fit(features_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_clusters(
    profiles_df: DataFrame, centroids: list[Profile], k: int
) -> tuple[DataFrame, list[Profile]]:
    """Iterate k-means until no cluster is empty and assignments converge, usually in one iteration.

    Requires more than `k` distinct profiles. Each iteration reduces the sum of squared distances,
    which guarantees termination.
    """
    while True:
        assigned_df = _assign_clusters(profiles_df, centroids)
        means_df = assigned_df.groupBy("cluster").agg(
            Summarizer.mean(array_to_vector(F.col("profile")))
        )
        centroids = [mean.toArray().tolist() for _, mean in sorted(means_df.collect())]
        distances_df = assigned_df.withColumn(
            "distances", _squared_distances(centroids)
        )
        min_distance = F.array_min("distances")
        if len(centroids) < k:
            farthest_profile = F.max_by("profile", F.struct(min_distance, "repo_id"))
            centroids.append(collect_scalar(distances_df, farthest_profile))
            continue
        is_misplaced = min_distance < F.get("distances", "cluster")
        if (
            collect_scalar(distances_df, F.avg(is_misplaced.cast("int")))
            <= MAX_MISPLACED_SHARE
        ):
            return assigned_df, centroids


def _assign_clusters(profiles_df: DataFrame, centroids: list[Profile]) -> DataFrame:
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    distances_df = profiles_df.withColumn("distances", _squared_distances(centroids))
    return distances_df.select(
        *profiles_df.columns, nearest_cluster.cast("int").alias("cluster")
    )


def _squared_distances(centroids: list[Profile]) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>"),
        squared_distance_to,
    )
