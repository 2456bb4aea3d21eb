"""Background level estimation by iterative sigma clipping.

Each iteration removes values that lie too many standard deviations from the mean of the remaining
values. Iterations run on a histogram of distinct values, which is far smaller than the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    materialize,
    split_by_group_size,
    union_all,
)
from airledger.functions.numeric import TOLERANCE, weighted_mean, weighted_stddev
from airledger.operators.validity import unpivot_readings
from airledger.schema import SERIES_KEY

# Maximum number of distinct values for a series to be clipped in a single task.
VALUES_PER_TASK = 100_000


def _compute_clipping_stats(histogram: DataFrame, max_deviations: float) -> DataFrame:
    clip_threshold = max_deviations * weighted_stddev(sample=False) + TOLERANCE
    return histogram.groupBy(*SERIES_KEY, "n_readings", "n_rounds").agg(
        F.sum("weight").alias("n_kept"),
        weighted_mean().alias("baseline"),
        clip_threshold.alias("reach"),
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
    )


def _clip_within_partitions(
    histogram: DataFrame, max_deviations: float, max_iterations: int
) -> DataFrame:
    """Run all iterations as window functions with the same partitioning, sharing one shuffle."""
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    total_weight = f"sum(weight) {over_clause}"
    distance = (
        f"abs(value - sum(value * weight) {over_clause} / {total_weight}) AS distance"
    )
    stddev = f"sqrt(sum(weight * distance * distance) {over_clause} / {total_weight})"
    exceeds_threshold = f"> {max_deviations} * spread + {TOLERANCE}"
    inliers = histogram.selectExpr("*", f"{total_weight} AS n_readings")
    columns = inliers.columns
    inliers = inliers.selectExpr("*", "0 AS n_rounds")
    for _ in range(max_iterations):
        inliers = (
            inliers.selectExpr("*", distance)
            .selectExpr(
                "*", f"{stddev} AS spread", f"max(distance) {over_clause} AS furthest"
            )
            .where(f"NOT distance {exceeds_threshold}")
            .selectExpr(
                *columns, f"n_rounds + int(furthest {exceeds_threshold}) AS n_rounds"
            )
        )
    return _compute_clipping_stats(inliers, max_deviations)


def _clip_across_partitions(
    histogram: DataFrame, max_deviations: float, max_iterations: int
) -> DataFrame:
    """Run one job per iteration on series that still have outliers, tracking inliers by min/max."""
    stats = _compute_clipping_stats(
        histogram.selectExpr("*", "0 AS n_readings", "0 AS n_rounds"), max_deviations
    )
    stats = stats.withColumn("n_readings", col("n_kept"))
    has_outliers = expr("greatest(max_kept - baseline, baseline - min_kept) > reach")
    converged = []
    for _ in range(max_iterations):
        stats = materialize(stats)
        if not (n_unconverged := stats.where(has_outliers).count()):
            break
        converged.append(stats.where(~has_outliers))
        unconverged = stats.where(has_outliers).withColumn(
            "n_rounds", col("n_rounds") + 1
        )
        inliers = join_summary(
            histogram, broadcast_if_small(unconverged, n_unconverged), SERIES_KEY
        ).where(
            "value >= min_kept AND value <= max_kept AND abs(value - baseline) <= reach"
        )
        stats = _compute_clipping_stats(inliers, max_deviations)
    return union_all([*converged, stats])


def compute_clipped_baselines(
    valid_readings: DataFrame,
    max_deviations: float = 3,
    max_iterations: int = 10,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the sigma-clipped mean and maximum per station and pollutant.

    A series with more than ``values_per_task`` distinct values is never shuffled into a single
    partition.
    """
    readings = unpivot_readings(valid_readings, "station_code")
    histogram = materialize(
        readings.groupBy(*SERIES_KEY, "value").agg(F.sum("weight").alias("weight"))
    )
    low_cardinality, high_cardinality = split_by_group_size(
        histogram, SERIES_KEY, values_per_task
    )
    results = [_clip_within_partitions(low_cardinality, max_deviations, max_iterations)]
    if high_cardinality is not None:
        results.append(
            _clip_across_partitions(high_cardinality, max_deviations, max_iterations)
        )
    return union_all(results).select(
        *SERIES_KEY, "n_readings", "n_kept", "n_rounds", "baseline", "max_kept"
    )
