"""Find similar stations by the correlation of their daily means.

Any pair may be the best match, so all pairs are compared, but never materialized as rows. Stations
are hashed into blocks of bounded size. A task compares a pair of blocks (a tile) by matrix
multiplication and emits only each station's local top-k matches, whose union has the global top-k.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    unix_date,
)

from airledger.distributed.components import connected_components
from airledger.distributed.frames import join_summary, materialize
from airledger.functions.numeric import (
    COMPARISON_DECIMALS,
    TOLERANCE,
    round_for_comparison,
)
from airledger.kernels.correlation import BlockMatcher
from airledger.session import get_task_slots

# Stations are replicated once per block, so use the largest size at which two easily fit in a task.
BLOCK_STATIONS = 8_192
_BLOCK_POINTS = 6_000_000
_CHUNKS_PER_BLOCK = 8
_TILES_PER_TASK = 4

_MATCH_SCHEMA = "station_code long, other_station long, n_days long, correlation double, score double"


def build_daily_series(daily: DataFrame) -> DataFrame:
    """Materialize one pollutant's daily means as arrays per station, bounded by the day count."""
    points = sort_array(
        collect_list(struct(unix_date("day").alias("day"), "mean_value"))
    )
    series = daily.groupBy("station_code").agg(points.alias("points"))
    return materialize(
        series.selectExpr(
            "station_code", "points.day AS days", "points.mean_value AS means"
        )
    )


def _select_eligible_series(
    series: DataFrame, min_days: int, block_stations: int
) -> tuple[DataFrame, int]:
    """Return the series that can be correlated and the minimum number of blocks they need."""
    eligible = series.where(
        f"size(days) >= {min_days} AND array_max(means) - array_min(means) > {TOLERANCE}"
    )
    n_stations, n_points = eligible.selectExpr(
        "count(*)", "coalesce(sum(size(days)), 0)"
    ).first()
    min_blocks = math.ceil(max(n_stations / block_stations, n_points / _BLOCK_POINTS))
    return eligible, min_blocks


def _find_top_matches_in_tiles(
    replicated: DataFrame, n_tiles: int, top_k: int, min_days: int, block_stations: int
) -> DataFrame:
    """Find each station's top matches, given one row per station and ``facing`` block."""
    chunk_size = math.ceil(block_stations / _CHUNKS_PER_BLOCK)
    matcher = BlockMatcher(top_k, min_days, TOLERANCE, COMPARISON_DECIMALS, chunk_size)

    def match_tile(tile: pd.DataFrame) -> pd.DataFrame:
        # Skip tiles with an empty block, or the other block would be matched with itself again.
        has_both_blocks = set(tile["block"]) == set(tile["facing"])
        return matcher.match(tile) if has_both_blocks else pd.DataFrame()

    tile_id = expr("shiftleft(least(block, facing), 32) + greatest(block, facing)")
    matches = (
        replicated.withColumn("tile", tile_id)
        .repartition(
            max(get_task_slots(replicated.sparkSession), n_tiles // _TILES_PER_TASK),
            "tile",
        )
        .groupBy("tile")
        .applyInPandas(match_tile, _MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("station_code").orderBy(
        desc("score"), "other_station"
    )
    return matches.select(
        "station_code",
        row_number().over(rank_window).alias("place"),
        "other_station",
        "n_days",
        "correlation",
    ).where(col("place") <= top_k)


def find_most_correlated_stations(
    series: DataFrame,
    top_k: int = 3,
    min_days: int = 5,
    block_stations: int = BLOCK_STATIONS,
) -> DataFrame:
    """Find each station's ``top_k`` most correlated stations sharing at least ``min_days`` days."""
    eligible, min_blocks = _select_eligible_series(series, min_days, block_stations)
    n_blocks = max(min_blocks, math.isqrt(2 * get_task_slots(series.sparkSession)))
    replicated = eligible.withColumn(
        "block", expr(f"pmod(xxhash64(station_code), {n_blocks})")
    )
    replicated = replicated.withColumn(
        "facing", expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    return _find_top_matches_in_tiles(
        replicated, math.comb(n_blocks + 1, 2), top_k, min_days, block_stations
    )


def find_airsheds(series: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Group stations into connected components, each identified by its lowest station code.

    Edges link each station to its top matches with a correlation of at least ``min_correlation``.
    """
    edges = find_most_correlated_stations(series).where(
        round_for_comparison("correlation") >= min_correlation
    )
    components = connected_components(edges, "station_code", "other_station")
    members = series.join(components, expr("station_code = node"), "left").selectExpr(
        "station_code", "coalesce(component, station_code) AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_summary(members, group_sizes, ["group_id"]).select(
        *members.columns, "group_size"
    )
