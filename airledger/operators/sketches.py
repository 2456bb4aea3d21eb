"""Approximate network-wide statistics computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from airledger.distributed.frames import drop_null_rows
from airledger.functions.clock import to_hour_index, month_key, month_start
from airledger.operators.cleaning import filter_usable_rows
from airledger.operators.validity import unpivot_readings
from airledger.schema import INSTRUMENT_KEY, NORMAL_STATUS

PERCENTILES = (50, 90, 98)

# Each month is summarised by this many evenly spaced quantiles, each with a relative rank error
# of at most 1 / _RANK_ACCURACY. The combined rank error is at most 0.3%.
_QUANTILE_POINTS = 250
_RANK_ACCURACY = 1_000

# Theta sketches of 2**15 hashes are exact up to that count and have 0.6% standard error beyond.
_THETA_BITS = 15

# With this many counters, the error in a frequent item's count is below 0.05% of all rows.
_TRACKED_ITEMS = 6_000
_MERGE_GROUPS = 256


def estimate_concentration_percentiles(valid_readings: DataFrame) -> DataFrame:
    """Estimate percentiles per pollutant, for each month and overall (period ``all``).

    Spark's quantile sketch does not support weights, so each weight is sketched separately.
    The sketches are exploded into weighted points, which also lets months be merged without a
    second scan.
    """
    quantiles_sql = ", ".join(
        f"{(i + 0.5) / _QUANTILE_POINTS}D" for i in range(_QUANTILE_POINTS)
    )
    sketches = (
        unpivot_readings(valid_readings.withColumn("month", month_start("ts")), "month")
        .groupBy("item_name", "month", "weight")
        .agg(
            expr(
                f"percentile_approx(value, array({quantiles_sql}), {_RANK_ACCURACY}) AS points"
            ),
            F.sum("weight").alias("n_readings"),
        )
    )
    points = sketches.withColumn(
        "period", explode(array(month_key("month"), lit("all")))
    )
    points = points.select(
        "item_name", "period", "n_readings", explode("points").alias("value")
    )

    window = Window.partitionBy("item_name", "period")
    cdf = F.sum("n_readings").over(window.orderBy("value")) / F.sum("n_readings").over(
        window
    )
    return (
        points.withColumn("reached", cdf)
        .groupBy("item_name", "period")
        .agg(
            expr(f"sum(n_readings) DIV {_QUANTILE_POINTS} AS n_readings"),
            *(
                expr(f"min(if(reached >= {p / 100}, value, NULL)) AS p{p}")
                for p in PERCENTILES
            ),
        )
    )


def estimate_distinct_fault_counts(log: DataFrame) -> DataFrame:
    """Estimate distinct station-hours and instruments per fault status and period.

    Monthly sketches are built from the rows, then unioned for each year and for period ``all``.
    Duplicates do not affect a sketch, so the log needs no deduplication.
    """
    hashes = {
        "station_hours": xxhash64("station_code", to_hour_index("ts")),
        "instruments": when(col("item_code").isNotNull(), xxhash64(*INSTRUMENT_KEY)),
    }
    monthly = (
        filter_usable_rows(log)
        .where(col("status") != NORMAL_STATUS)
        .groupBy("status", month_start("ts").alias("month"))
        .agg(
            *(
                theta_sketch_agg(key, _THETA_BITS).alias(name)
                for name, key in hashes.items()
            )
        )
    )
    periods = array(month_key("month"), year("month").cast("string"), lit("all"))
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_BITS)).alias(name)
        for name in hashes
    ]
    by_period = monthly.withColumn("period", explode(periods)).groupBy(
        "status", "period"
    )
    return by_period.agg(*estimates)


def estimate_frequent_faults(log: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find (instrument, status) pairs estimated to make up at least ``min_share`` of fault rows.

    Each task keeps a fixed number of counters. The sketches are merged in two stages to bound
    the number of inputs to the final merge.
    """
    key = [*INSTRUMENT_KEY, "status"]
    faults = drop_null_rows(log, *key).where(col("status") != NORMAL_STATUS)
    sketches = (
        faults.select(
            concat_ws(",", *key).alias("fault"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(fault, {_TRACKED_ITEMS}) AS sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
        F.sum("n_rows").alias("n_faults"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_ITEMS}))", "n_faults"
        )
        .where(col("count") >= min_share * col("n_faults"))
        .selectExpr(
            *(
                f"bigint(split(item, ',')[{index}]) AS {name}"
                for index, name in enumerate(key)
            ),
            "count AS estimated_rows",
            "n_faults",
        )
    )
