"""Time-series windows and run detection, partitioned by period to mitigate station skew.

Input has at most one row per series per second, so a window partition's size is bounded by the
period length in seconds, regardless of how many rows a station has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last, lead, lit, row_number

from airledger.functions.clock import DAY, from_second_index, to_second_index

PERIOD_SECONDS = 2 * DAY

# Longer lookbacks use longer periods to limit the rows duplicated across period boundaries.
_LOOKBACKS_PER_PERIOD = 12


def with_lookback_columns(
    df: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that need at most ``lookback`` seconds of a series' history.

    ``build_columns`` receives a window ordered by the added column ``second``. Rows near the end
    of a period are duplicated into the next one as context and dropped afterwards. Rows older
    than ``lookback`` may or may not be visible in the window.
    """
    period_length = max(PERIOD_SECONDS, _LOOKBACKS_PER_PERIOD * lookback)
    periods = expr(
        f"explode(sequence(second DIV {period_length}, (second + {lookback}) DIV {period_length}))"
    )
    window = Window.partitionBy(*series_keys, "period").orderBy("second")
    return (
        df.withColumn("second", to_second_index(time_col))
        .withColumn("period", periods)
        .withColumns(dict(build_columns(window)))
        .where(f"period = second DIV {period_length}")
        .drop("period")
    )


def with_last_known(
    df: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    lookback: int,
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's previous non-null value as ``*_before`` and its age as ``*_age``.

    The age is in seconds. Both are null if there is no value within ``lookback`` seconds.
    """

    def build_last_known_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        exprs = {}
        for name in columns:
            exprs[f"{name}_before"] = last(name, ignorenulls=True).over(
                preceding_window
            )
            exprs[f"{name}_at"] = expr(f"max(nvl2({name}, second, NULL))").over(
                preceding_window
            )
        return exprs

    output_exprs = [
        f"if(second - {name}_at <= {lookback}, {value}, NULL) AS {name}_{suffix}"
        for name in columns
        for suffix, value in (
            ("before", f"{name}_before"),
            ("age", f"second - {name}_at"),
        )
    ]
    return with_lookback_columns(
        df, series_keys, time_col, lookback, build_last_known_columns
    ).selectExpr(*df.columns, *output_exprs)


def _matches_neighbour(
    offset_fn: Callable[[str], Column], window: WindowSpec, same: Sequence[str]
) -> Column:
    """Check whether the previous (``lag``) or next (``lead``) row matches this one on ``same``."""
    conditions = (offset_fn(column).over(window) == col(column) for column in same)
    return reduce(and_, conditions, lit(True))


def _with_run_id(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a ``run`` ID that increments at every row where ``continues`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(
        "run", expr("count_if(continues IS NOT TRUE)").over(cumulative_window)
    )


def find_runs(
    df: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    max_gap: int,
    *,
    same: Sequence[str] = (),
    totals: Mapping[str, Callable[[str], Column]] | None = None,
    min_span: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows in each series (gaps and islands).

    Adjacent rows in a run match on the ``same`` columns and are at most ``max_gap`` seconds apart.
    Returns the series keys, ``same``, ``start_ts``, ``end_ts``, ``n_rows`` and ``totals`` for each
    run spanning at least ``min_span`` seconds. ``totals`` maps columns to aggregate functions that
    can be reapplied to their partial results, such as ``sum`` and ``max``.

    Runs are first detected within each period, using only the rows needed to describe them.
    Only a period's first and last runs can cross its boundaries, so only those two are assigned
    to ``lane`` -1, the window partition where a series' runs are merged across periods.
    """
    agg_exprs = [
        agg_fn(column).alias(column) for column, agg_fn in (totals or {}).items()
    ]

    period_window = Window.partitionBy(*series_keys, "period").orderBy("second")
    gap_before = col("second") - lag("second").over(period_window)
    gap_after = lead("second").over(period_window) - col("second")
    window_columns = {
        "place": row_number().over(period_window),
        "continues": (gap_before <= max_gap)
        & _matches_neighbour(lag, period_window, same),
        "goes_on": (gap_after <= max_gap)
        & _matches_neighbour(lead, period_window, same),
        "at_edge": gap_before.isNull() | gap_after.isNull(),
    }
    points = df.withColumn("second", to_second_index(time_col))
    points = points.withColumn(
        "period", expr(f"second DIV {PERIOD_SECONDS}")
    ).withColumns(window_columns)
    if min_span:
        points = points.where("at_edge OR continues OR goes_on")
    if not totals:
        points = points.where("at_edge OR NOT (continues AND goes_on)")
    partial_runs = (
        _with_run_id(points, period_window)
        .groupBy(*series_keys, "period", "run", *same)
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            expr("max(place) - min(place) + 1 AS n_rows"),
            expr("if(max(at_edge), -1, period) AS lane"),
            *agg_exprs,
        )
        .where(f"lane = -1 OR last - first >= {min_span}")
    )

    merge_window = Window.partitionBy(*series_keys, "lane").orderBy("first")
    crosses_period = lag("period").over(merge_window) != col("period")
    within_max_gap = col("first") - lag("last").over(merge_window) <= max_gap
    partial_runs = partial_runs.withColumn(
        "continues",
        crosses_period & within_max_gap & _matches_neighbour(lag, merge_window, same),
    )
    return (
        _with_run_id(partial_runs, merge_window)
        .groupBy(*series_keys, "lane", "run", *same)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *agg_exprs,
            from_second_index(F.min("first")).alias("start_ts"),
            from_second_index(F.max("last")).alias("end_ts"),
        )
        .where(f"end_ts - start_ts >= INTERVAL {min_span} SECOND")
        .drop("lane", "run")
    )
