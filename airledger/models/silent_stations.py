"""Estimate a station's hourly concentrations from the rest of the network.

Each station is modelled as the network level times a factor that depends on its site and the hour
of day. Normalising the other stations' readings by their factors gives the network level for an
hour, regardless of which stations report. Multiplying by the target station's factor gives its
estimate.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    expr,
    hour,
    least,
    lit,
    ln,
    map_from_entries,
    rint,
)

from airledger.distributed.frames import (
    join_summary,
    drop_null_rows,
    materialize_as_parquet,
)
from airledger.functions.clock import day_of, moment
from airledger.operators.validity import unpivot_readings
from airledger.schema import SERIES_KEY, TRAINING_CUTOFF
from airledger.session import get_shuffle_partitions

_HOUR_KEYS = ["item_name", "hour_ts"]

# Prior weight, in hours, for shrinking hourly factors toward the overall factor, and that toward 1.
_PRIOR_HOURS = 12


def _fit_log_factors(train_df: DataFrame) -> DataFrame:
    """Fit the log factors of each series, both ``overall`` and per hour of day (``by_hour``)."""
    log_values_df = drop_null_rows(train_df.withColumn("log", ln("value")), "log")
    levels_df = log_values_df.groupBy(*_HOUR_KEYS).agg(
        avg("log").alias("level"), count("*").alias("n")
    )
    residuals_df = (
        join_summary(log_values_df, levels_df.where("n > 1"), _HOUR_KEYS)
        .groupBy(*SERIES_KEY, hour("hour_ts").alias("hour"))
        .agg(expr("sum(log - level) AS excess"), count("*").alias("n"))
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    overall = F.sum("excess").over(series_window) / (
        F.sum("n").over(series_window) + _PRIOR_HOURS
    )
    by_hour = expr(
        f"struct(hour, (excess + {_PRIOR_HOURS} * overall) / (n + {_PRIOR_HOURS}))"
    )
    return (
        residuals_df.withColumn("overall", overall)
        .groupBy(*SERIES_KEY, "overall")
        .agg(map_from_entries(collect_list(by_hour)).alias("by_hour"))
    )


def _join_hourly_totals(series_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Join each series to all hourly totals for its pollutant, adding the day to the join key.

    The broadcast holds one list of days for each of six pollutants, so the date range bounds it.
    """
    totals_df = totals_df.withColumn("day", day_of("hour_ts"))
    days_df = totals_df.groupBy("item_name").agg(collect_set("day").alias("days"))
    repartitioned_df = series_df.repartition(
        get_shuffle_partitions(series_df.sparkSession), *SERIES_KEY
    )
    series_days_df = repartitioned_df.join(broadcast(days_df), "item_name").withColumn(
        "day", explode("days")
    )
    return join_summary(series_days_df.drop("days"), totals_df, ["item_name", "day"])


def silent_station_estimates(
    hourly_df: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each series for the hours from ``cutoff`` on with a reading from another station.

    Factors are fitted on data before the cutoff and default to 1 for unseen stations. A station's
    own later readings do not affect its estimate. They are returned as ``actual``, alongside the
    unweighted mean of the other stations.
    """
    readings_df = materialize_as_parquet(
        unpivot_readings(hourly_df, "station_code", "hour_ts").drop("weight")
    )
    is_training = col("hour_ts") < moment(cutoff)
    factors_df = _fit_log_factors(readings_df.where(is_training))
    series_df = materialize_as_parquet(
        readings_df.select(*SERIES_KEY)
        .distinct()
        .join(factors_df, list(SERIES_KEY), "left")
    )
    log_factor = expr("coalesce(by_hour[hour(hour_ts)], overall, 0)")

    # Round to multiples of 2**-20 so that the sums and the leave-one-out subtraction are exact.
    level = (rint((ln("value") - log_factor) * 2**20) / 2**20).alias("level")
    test_df = join_summary(readings_df.where(~is_training), series_df, SERIES_KEY)
    test_df = test_df.select(
        "station_code", *_HOUR_KEYS, col("value").alias("actual"), level
    )
    totals_df = test_df.groupBy(*_HOUR_KEYS).agg(
        *(count(name).alias(f"n_{name}") for name in ("actual", "level")),
        *(F.sum(name).alias(f"sum_{name}") for name in ("actual", "level")),
    )
    network_mean, network_level = (
        expr(f"try_divide(sum_{name} - nvl({name}, 0), n_{name} - nvl2({name}, 1, 0))")
        for name in ("actual", "level")
    )
    estimate = coalesce(exp(network_level + log_factor), lit(0.0))
    estimates_df = _join_hourly_totals(
        series_df, materialize_as_parquet(totals_df)
    ).join(test_df, ["station_code", *_HOUR_KEYS], "left")
    estimates_df = estimates_df.select(
        *SERIES_KEY,
        "hour_ts",
        "actual",
        network_mean.alias("network_mean"),
        least(estimate, lit(sys.float_info.max)).alias("estimate"),
    )
    return drop_null_rows(estimates_df, "network_mean")
