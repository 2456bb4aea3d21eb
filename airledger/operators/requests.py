"""Compute the time spans of prediction requests and expand them into hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from airledger.distributed.frames import drop_null_rows
from airledger.functions.clock import (
    add_hours,
    calendar_features,
    ceil_hour,
    floor_hour,
    hours_between,
)
from airledger.session import get_shuffle_partitions

# Long requests are split into chunks of this many hours, which tasks expand independently.
_CHUNK_HOURS = 1_024


def compute_forecast_spans(requests: DataFrame) -> DataFrame:
    """Add ``n_hours``, the inclusive count of hourly steps from the exact start; 0 if invalid."""
    is_valid = expr("station_code IS NOT NULL AND start_ts <= end_ts")
    n_hours = when(is_valid, hours_between("start_ts", "end_ts") + 1).otherwise(0)
    return requests.withColumn("n_hours", n_hours)


def compute_fault_spans(requests: DataFrame) -> DataFrame:
    """Widen each request to hour boundaries, then apply `compute_forecast_spans`."""
    aligned_bounds = {"start_ts": floor_hour("start_ts"), "end_ts": ceil_hour("end_ts")}
    return compute_forecast_spans(requests.withColumns(aligned_bounds))


def get_latest_request_per_station(requests: DataFrame) -> DataFrame:
    """Return each station's latest request with non-null bounds, for use in output documents."""
    request = struct("request_id", *requests.drop("request_id", "station_code").columns)
    return (
        drop_null_rows(requests, "station_code", "start_ts", "end_ts")
        .groupBy("station_code")
        .agg(F.max(request).alias("request"))
        .select("station_code", "request.*")
    )


def expand_hours(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per hour, with ``ts`` and its calendar features.

    Join any request-level data before expanding. Chunks are explicitly repartitioned to balance
    the load, since the chunk count is a poor estimate of the exploded row count.
    """
    chunks = (
        spans.where("n_hours > 0")
        .withColumn("piece", expr(f"explode(sequence(0, n_hours - 1, {_CHUNK_HOURS}))"))
        .repartition(get_shuffle_partitions(spans.sparkSession), "request_id", "piece")
    )
    hour_offsets = expr(
        f"explode(sequence(piece, least(piece + {_CHUNK_HOURS}, n_hours) - 1))"
    )
    return (
        chunks.withColumn("step", hour_offsets)
        .withColumn("ts", add_hours("start_ts", "step"))
        .withColumns(calendar_features())
        .drop("start_ts", "end_ts", "n_hours", "piece", "step")
    )
