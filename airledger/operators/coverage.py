"""Data completeness per station, gap detection and interpolation of short gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lag, lead, lit

from airledger.distributed.frames import drop_null_rows, union_all
from airledger.distributed.timeline import find_runs, with_last_known
from airledger.functions.clock import (
    HOUR,
    add_hours,
    from_hour_index,
    day_of,
    to_hour_index,
    hours_between,
    month_start,
)
from airledger.operators.cleaning import filter_usable_rows
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.schema import POLLUTANTS, SERIES_KEY


def compute_data_capture(presence: DataFrame) -> DataFrame:
    """Count reported and valid hours per station, pollutant and month.

    Each day's hours are encoded as a bitmask, which counts distinct hours without a shuffle per
    pollutant. Months with no data between active months are included.
    """
    daily_masks = (
        presence.where("measured")
        .withColumn("hour_bit", expr("shiftleft(1, hour(ts))"))
        .groupBy("station_code", day_of("ts").alias("day"))
        .agg(
            *for_each_pollutant(
                "bit_or(hour_bit * bit_get(valued, {i})) AS {p}_reported",
                "bit_or(hour_bit * bit_get(valued & normal, {i})) AS {p}_valid",
            )
        )
    )
    monthly_counts = daily_masks.groupBy(
        "station_code", month_start("day").alias("active_month")
    ).agg(
        *for_each_pollutant(
            "sum(bit_count({p}_reported)) AS {p}_reported",
            "sum(bit_count({p}_valid)) AS {p}_valid",
        )
    )
    station_window = Window.partitionBy("station_code").orderBy("active_month")
    end_month = coalesce(
        add_months(lead("active_month").over(station_window), -1), "active_month"
    )
    exploded_months = expr("explode(sequence(active_month, until, INTERVAL 1 MONTH))")
    calendar = (
        monthly_counts.withColumn("until", end_month)
        .withColumn("month_start", exploded_months)
        .withColumn("expected_hours", expr("24L * day(last_day(month_start))"))
    )
    return unpivot_pollutants(
        calendar,
        ["station_code", "month_start", "expected_hours"],
        reported_hours="if(month_start = active_month, {p}_reported, 0)",
        valid_hours="if(month_start = active_month, {p}_valid, 0)",
    ).selectExpr(
        *SERIES_KEY,
        "month_start",
        "expected_hours",
        "reported_hours",
        "valid_hours",
        "valid_hours / expected_hours AS capture",
    )


def fill_short_gaps(hourly: DataFrame, max_hours: int = 3) -> DataFrame:
    """Return long-format hourly means, linearly interpolating gaps of up to ``max_hours``."""
    lookback = (max_hours + 1) * HOUR
    value_columns = list(POLLUTANTS.values())
    long_df = unpivot_pollutants(
        with_last_known(hourly, ["station_code"], "hour_ts", lookback, value_columns),
        ["station_code", "hour_ts"],
        value="{p}",
        before="{p}_before",
        distance=f"coalesce({{p}}_age DIV {HOUR}, 1)",
    )
    return (
        drop_null_rows(long_df, "value")
        .withColumn("back", expr("explode(sequence(0, distance - 1))"))
        .select(
            *SERIES_KEY,
            add_hours("hour_ts", -col("back")).alias("hour_ts"),
            expr(
                "if(back = 0, value, value + (before - value) * back / distance) AS value"
            ),
            expr("back > 0 AS filled"),
        )
    )


def reporting_gaps(measurements: DataFrame, log: DataFrame) -> DataFrame:
    """Find measurement gaps between reported hours and count each gap's hours with log entries.

    The feeds are reduced to distinct hours, then to runs of reported or log-only hours, before
    sorting per station. The number of runs is bounded by the time span covered.
    """
    hours = union_all(
        filter_usable_rows(feed).select(
            "station_code",
            to_hour_index("ts").alias("hour"),
            lit(is_reported).alias("reported"),
        )
        for feed, is_reported in ((measurements, True), (log, False))
    )
    hours = hours.groupBy("station_code", "hour").agg(
        F.max("reported").alias("reported")
    )
    hours = hours.withColumn("hour_ts", from_hour_index("hour"))
    runs = find_runs(hours, ["station_code"], "hour_ts", HOUR, same=["reported"])

    station_window = Window.partitionBy("station_code").orderBy("start_ts")
    gaps = (
        runs.withColumn(
            "logged", expr("sum(if(reported, 0, n_rows))").over(station_window)
        )
        .where("reported")
        .select(
            "station_code",
            add_hours(lag("end_ts").over(station_window), 1).alias("first_silent"),
            add_hours("start_ts", -1).alias("last_silent"),
            (col("logged") - lag("logged").over(station_window)).alias(
                "n_logged_hours"
            ),
        )
    )
    return drop_null_rows(gaps, "first_silent").select(
        "station_code",
        col("first_silent").alias("start_ts"),
        col("last_silent").alias("end_ts"),
        (hours_between("first_silent", "last_silent") + 1).alias("n_hours"),
        "n_logged_hours",
    )
