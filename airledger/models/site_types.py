"""Cluster stations into site types by their normalised daily profile for a pollutant."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    expr,
    from_json,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from airledger.distributed.frames import materialize, drop_null_rows
from airledger.functions.numeric import TOLERANCE, weighted_mean
from airledger.schema import POLLUTANTS

_HOURS_PER_DAY = 24

Centroids = Sequence[Sequence[float]]


def build_daily_profiles(valid_df: DataFrame, pollutant: str) -> DataFrame:
    """Return hourly means divided by their average, for stations with data for all 24 hours."""
    pollutant_column = POLLUTANTS[pollutant]
    return (
        drop_null_rows(valid_df, pollutant_column)
        .groupBy("station_code", F.hour("ts").alias("hour"))
        .agg(
            weighted_mean(pollutant_column, f"{pollutant_column}_weight").alias("mean")
        )
        .groupBy("station_code")
        .agg(
            expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            avg("mean").alias("level"),
        )
        .where(f"size(means) = {_HOURS_PER_DAY} AND level > {TOLERANCE}")
        .selectExpr("station_code", "transform(means, mean -> mean / level) AS profile")
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from ``profile`` to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )


def _nearest(centroids: Centroids) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _centroid_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int = 4, max_passes: int = 20
) -> DataFrame:
    """Run k-means, initialised deterministically from the profiles of the lowest station codes.

    MLlib's k-means does not accept initial centroids from Python. Each iteration here is a single
    aggregation that collects only the ``n_clusters`` centroids to the driver.
    """
    profiles_df = materialize(profiles_df)
    centroids = [
        row.profile for row in profiles_df.orderBy("station_code").take(n_clusters)
    ]
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    assignment = lit(0)
    for _ in range(max_passes if centroids else 0):
        previous_assignment = assignment
        assignment = _nearest(centroids)
        clusters = (
            profiles_df.withColumns(
                {"cluster": assignment, "previous": previous_assignment}
            )
            .groupBy("cluster")
            .agg(
                mean_profile.alias("centre"),
                expr("bool_or(cluster != previous) AS gained"),
            )
            .collect()
        )
        updated_centroids = {row.cluster: row.centre for row in clusters}
        centroids = [
            updated_centroids.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]
        if not any(row.gained for row in clusters):
            break
    distance = get(_centroid_distances(centroids), col("cluster") - 1).alias("distance")
    return profiles_df.withColumn("cluster", assignment).select(
        "station_code", "cluster", distance
    )
