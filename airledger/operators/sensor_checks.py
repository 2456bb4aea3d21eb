"""Detect stuck values and outliers from instruments that report a normal status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    materialize,
    split_by_group_size,
    materialize_as_parquet,
    union_all,
)
from airledger.distributed.ordering import compute_exact_medians
from airledger.distributed.timeline import find_runs
from airledger.functions.clock import HOUR
from airledger.functions.numeric import TOLERANCE
from airledger.operators.cleaning import filter_usable_rows
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.operators.validity import (
    unpivot_readings,
    build_normal_status_masks,
    validate_readings,
)
from airledger.schema import MOMENT_KEY, SERIES_KEY

# Maximum number of stations in an hour for its medians to be computed in a single task.
STATIONS_PER_TASK = 100_000


def find_stuck_runs(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame, min_hours: int = 5
) -> DataFrame:
    """Find runs in which an instrument's valid readings stay constant for at least ``min_hours``.

    For revised readings, the first ingested value is used.
    """
    first_value_aggs = for_each_pollutant(
        "min_by({p}, nvl2({p}, ingest_seq, NULL)) AS {p}"
    )
    first_values = (
        filter_usable_rows(measurements).groupBy(*MOMENT_KEY).agg(*first_value_aggs)
    )
    readings = unpivot_readings(
        validate_readings(first_values, build_normal_status_masks(log, lookup)),
        *MOMENT_KEY,
    )
    runs = find_runs(
        readings, SERIES_KEY, "ts", HOUR, same=["value"], min_span=min_hours * HOUR
    )
    return runs.selectExpr(
        *SERIES_KEY, "start_ts", "end_ts", "value", "n_rows AS n_times"
    )


def _with_mad_within_partitions(hourly: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY hour_ts)"
    stats_exprs = for_each_pollutant(
        f"count({{p}}) {over_clause} AS {{p}}_stations",
        f"median({{p}}) {over_clause} AS {{p}}_median",
    )
    mad_exprs = for_each_pollutant(
        f"median(abs({{p}} - {{p}}_median)) {over_clause} AS {{p}}_mad"
    )
    return unpivot_pollutants(
        hourly.select("*", *stats_exprs).select("*", *mad_exprs),
        ["station_code", "hour_ts"],
        value="{p}",
        n_stations="{p}_stations",
        network_median="{p}_median",
        network_mad="{p}_mad",
    )


def _with_mad_across_partitions(hourly: DataFrame) -> DataFrame:
    keys = ["item_name", "hour_ts"]
    readings = unpivot_readings(hourly, "station_code", "hour_ts").withColumn(
        "weight", lit(1)
    )
    station_counts = readings.groupBy(*keys).agg(count("*").alias("n_stations"))
    medians = materialize(
        station_counts.join(
            compute_exact_medians(readings, keys, "network_median"), keys
        )
    )
    readings = join_summary(readings, broadcast_if_small(medians), keys)
    deviations = readings.withColumn("value", expr("abs(value - network_median)"))
    return join_summary(
        readings, compute_exact_medians(deviations, keys, "network_mad"), keys
    )


def find_network_outliers(
    hourly: DataFrame,
    max_deviations: float = 6,
    min_stations: int = 5,
    stations_per_task: int = STATIONS_PER_TASK,
) -> DataFrame:
    """Find station-hours more than ``max_deviations`` MADs from the hour's network median.

    Medians and median absolute deviations (MADs) are exact. Each hour is normally processed in one
    task; hours with more than ``stations_per_task`` stations use distributed counting instead.
    """
    small_groups, large_groups = split_by_group_size(
        materialize_as_parquet(hourly), ["hour_ts"], stations_per_task
    )
    parts = [_with_mad_within_partitions(small_groups)]
    if large_groups is not None:
        parts.append(_with_mad_across_partitions(large_groups))
    return (
        union_all(parts)
        .where(f"n_stations >= {min_stations} AND network_mad > {TOLERANCE}")
        .where(
            f"abs(value - network_median) > {max_deviations} * network_mad + {TOLERANCE}"
        )
        .selectExpr(
            *SERIES_KEY,
            "hour_ts",
            "value AS mean_value",
            "network_median",
            "network_mad",
        )
    )
