"""Exposure and compliance metrics computed from wide-format hourly means and from daily means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    dayofyear,
    expr,
    lit,
    row_number,
)

from airledger.distributed.frames import drop_null_rows
from airledger.distributed.timeline import with_lookback_columns, find_runs
from airledger.functions.clock import HOUR, month_start
from airledger.functions.numeric import TOLERANCE, round_for_comparison
from airledger.operators.lookup import with_limits
from airledger.operators.reshape import unpivot_pollutants
from airledger.operators.validity import unpivot_readings
from airledger.schema import POLLUTANTS, SERIES_KEY

# Exposure averaging period for each pollutant, in hours.
AVERAGING_HOURS = {"SO2": 24, "NO2": 24, "O3": 8, "CO": 8, "PM10": 24, "PM2.5": 24}


def compute_rolling_means(hourly: DataFrame, min_coverage: float = 0.75) -> DataFrame:
    """Compute each hour's trailing mean over the averaging period; null below ``min_coverage``."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for name, p in POLLUTANTS.items():
            rolling_window = window.rangeBetween(
                -(AVERAGING_HOURS[name] - 1) * HOUR, Window.currentRow
            )
            columns[f"{p}_hours"] = count(p).over(rolling_window)
            columns[f"{p}_sum"] = F.sum(p).over(rolling_window)
        return columns

    lookback = (max(AVERAGING_HOURS.values()) - 1) * HOUR
    wide_df = with_lookback_columns(
        hourly, ["station_code"], "hour_ts", lookback, build_rolling_columns
    ).withColumns(
        {
            f"{p}_needs": lit(AVERAGING_HOURS[name] * min_coverage)
            for name, p in POLLUTANTS.items()
        }
    )
    long_df = unpivot_pollutants(
        wide_df,
        ["station_code", "hour_ts"],
        value="{p}",
        n_hours="int({p}_hours)",
        rolling_mean="if({p}_hours >= {p}_needs, {p}_sum / {p}_hours, NULL)",
    )
    return drop_null_rows(long_df, "value").select(
        *SERIES_KEY, "hour_ts", "n_hours", "rolling_mean"
    )


def find_pollution_episodes(
    hourly: DataFrame, lookup: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours whose mean exceeds the pollutant's Normal band."""
    exceedances = (
        with_limits(unpivot_readings(hourly, "station_code", "hour_ts"), lookup)
        .where(f"value - normal > {TOLERANCE}")
        .selectExpr(*SERIES_KEY, "hour_ts", "value AS peak_value", "value AS total")
    )
    runs = find_runs(
        exceedances,
        SERIES_KEY,
        "hour_ts",
        HOUR,
        totals={"peak_value": F.max, "total": F.sum},
        min_span=(min_hours - 1) * HOUR,
    )
    return runs.selectExpr(
        *SERIES_KEY,
        "start_ts",
        "end_ts",
        "n_rows AS n_hours",
        "peak_value",
        "total / n_rows AS mean_value",
    )


def find_network_events(
    hourly: DataFrame, lookup: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which most reporting stations exceed the Normal band.

    ``n_stations`` is the minimum number of stations reporting in any hour of the run.
    """
    event_hours = (
        with_limits(unpivot_readings(hourly, "hour_ts"), lookup)
        .groupBy("item_name", "hour_ts")
        .agg(
            count("*").alias("n_stations"),
            expr(f"count_if(value - normal > {TOLERANCE}) / count(*) AS peak_share"),
            avg("value").alias("peak_mean"),
        )
        .where("peak_share > 0.5")
    )
    aggregations = {"n_stations": F.min, "peak_share": F.max, "peak_mean": F.max}
    min_span = (min_hours - 1) * HOUR
    runs = find_runs(
        event_hours,
        ["item_name"],
        "hour_ts",
        HOUR,
        totals=aggregations,
        min_span=min_span,
    )
    return runs.selectExpr(
        "item_name", "start_ts", "end_ts", "n_rows AS n_hours", *aggregations
    )


def compute_exceedances(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute exceedance days, longest streak and 98th percentile per station, pollutant and year.

    Each group has at most 366 rows, so ordinary window functions are sufficient.
    """
    keys = [*SERIES_KEY, "year"]
    year_window = Window.partitionBy(*keys)
    flagged_days = with_limits(daily, lookup).selectExpr(
        *SERIES_KEY,
        "year(day) AS year",
        "day",
        "mean_value",
        f"coalesce(mean_value - normal > {TOLERANCE}, false) AS over_normal",
        f"coalesce(mean_value - bad > {TOLERANCE}, false) AS over_bad",
    )
    # Gaps and islands: day of year minus the running exceedance count is constant within a streak.
    streak_id = dayofyear("day") - count_if("over_normal").over(
        year_window.orderBy("day")
    )
    p98_rank = ceil(98 * count("*").over(year_window) / 100)
    flagged_days = flagged_days.withColumns(
        {
            "streak": streak_id,
            "is_p98": row_number().over(year_window.orderBy("mean_value")) == p98_rank,
        }
    )
    streak_days = count_if("over_normal").over(Window.partitionBy(*keys, "streak"))
    return (
        flagged_days.withColumn("streak_days", streak_days)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_days"),
            count_if("over_normal").alias("n_over_normal"),
            count_if("over_bad").alias("n_over_bad"),
            F.max("streak_days").alias("longest_streak"),
            expr("max(if(is_p98, mean_value, NULL)) AS p98_daily_mean"),
        )
    )


def find_worst_days(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` most polluted station-days per pollutant and month.

    Spark applies the rank limit within each task before the shuffle, so it never sorts a full month.
    """
    rank_window = Window.partitionBy("item_name", "month_start").orderBy(
        round_for_comparison("mean_value").desc(), "station_code", "day"
    )
    return (
        daily.withColumn("month_start", month_start("day"))
        .select(
            "item_name",
            "month_start",
            row_number().over(rank_window).alias("place"),
            "station_code",
            "day",
            "n_readings",
            "mean_value",
        )
        .where(col("place") <= top_n)
    )
