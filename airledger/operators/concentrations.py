"""Means, standard deviations and band counts of the valid readings.

Statistics are derived from *moments*: readings aggregated per station and timestamp.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    bround,
    col,
    count,
    expr,
    get,
    hour,
    lit,
    month,
    row_number,
    size,
    year,
)

from airledger.distributed.frames import (
    add_optimizer_barrier,
    drop_null_rows,
    full_outer_join_all,
)
from airledger.functions.bands import (
    VALUE_BAND_PREDICATES,
    band_column,
    band_level,
    band_name,
)
from airledger.functions.clock import day_of, floor_hour, season
from airledger.functions.numeric import (
    TOLERANCE,
    round_for_comparison,
    weighted_mean,
    weighted_stddev,
)
from airledger.operators.lookup import with_all_limits, with_limits
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.operators.validity import unpivot_readings
from airledger.schema import BANDS, POLLUTANTS, SERIES_KEY

# Published statistics have five decimal places.
STATISTIC_DECIMALS = 5

_WEIGHTED_MEAN_SQL = "sum({p} * {p}_weight) / sum({p}_weight) AS {p}"
_TOTAL_WEIGHT_SQL = "sum({p}_weight) AS {p}_weight"


def _aggregate_hourly(moments: DataFrame, *agg_templates: str) -> DataFrame:
    """Aggregate per station and clock hour. Grouping by ``day``, if present, avoids a shuffle."""
    keys = [column for column in ("station_code", "day") if column in moments.columns]
    grouped = moments.groupBy(*keys, floor_hour("ts").alias("hour_ts"))
    return grouped.agg(*for_each_pollutant(*agg_templates)).drop("day")


def compute_hourly_means(moments: DataFrame) -> DataFrame:
    """Compute wide-format means per station and clock hour, with reading counts as weights."""
    return _aggregate_hourly(moments, _WEIGHTED_MEAN_SQL, _TOTAL_WEIGHT_SQL)


def daily_means(moments: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum per station, pollutant and day."""
    min_max_templates = "min({p}_min) AS {p}_min", "max({p}_max) AS {p}_max"
    wide_df = moments.groupBy("station_code", day_of("ts").alias("day")).agg(
        *for_each_pollutant(_WEIGHTED_MEAN_SQL, _TOTAL_WEIGHT_SQL, *min_max_templates)
    )
    metrics = {
        "n_readings": "{p}_weight",
        "mean_value": "{p}",
        "min_value": "{p}_min",
        "max_value": "{p}_max",
    }
    long_df = unpivot_pollutants(wide_df, ["station_code", "day"], **metrics)
    return drop_null_rows(long_df, "n_readings").select(*SERIES_KEY, "day", *metrics)


def compute_network_means(daily: DataFrame) -> DataFrame:
    """Compute the unweighted mean of station-day means and the pooled mean per pollutant."""
    return daily.groupBy("item_name").agg(
        count("*").alias("n_station_days"),
        F.sum("n_readings").alias("n_readings"),
        bround(avg("mean_value"), STATISTIC_DECIMALS).alias("daily_mean"),
        bround(weighted_mean("mean_value", "n_readings"), STATISTIC_DECIMALS).alias(
            "pooled_mean"
        ),
    )


def compute_seasonal_means(moments: DataFrame) -> DataFrame:
    """Compute the count and mean per station, pollutant and season, pooling all years."""
    seasonal_means = moments.groupBy("station_code", season("ts").alias("season")).agg(
        *for_each_pollutant(_WEIGHTED_MEAN_SQL, _TOTAL_WEIGHT_SQL)
    )
    return unpivot_readings(seasonal_means, "station_code", "season").selectExpr(
        *SERIES_KEY,
        "string(season) AS season",
        "weight AS n_readings",
        "value AS mean_value",
    )


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation of a pollutant's readings in a group of moments."""
    return weighted_stddev(
        column, f"{column}_weight", sample=True, variance=f"{column}_variance"
    )


def compute_hourly_variability(moments: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation per pollutant and hour of day.

    ``most_variable`` flags each pollutant's hour with the highest standard deviation.
    """
    stddev_exprs = [sample_stddev(p).alias(f"{p}_stddev") for p in POLLUTANTS.values()]
    wide_df = moments.groupBy(hour("ts").alias("hour")).agg(
        *for_each_pollutant(_WEIGHTED_MEAN_SQL, _TOTAL_WEIGHT_SQL), *stddev_exprs
    )
    metrics = {
        "n_readings": "{p}_weight",
        "mean_value": "{p}",
        "stddev_value": "{p}_stddev",
    }
    long_df = unpivot_pollutants(wide_df, ["hour"], **metrics)
    long_df = drop_null_rows(long_df, "n_readings").select(
        "item_name", "hour", *metrics
    )
    rank_window = Window.partitionBy("item_name").orderBy(
        round_for_comparison("stddev_value").desc_nulls_last(), "hour"
    )
    is_most_variable = (row_number().over(rank_window) == 1) & col(
        "stddev_value"
    ).isNotNull()
    return long_df.withColumn("most_variable", is_most_variable)


def count_by_band(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count long-format readings and their share per pollutant and band, including empty bands."""
    count_exprs = [
        expr(f"sum(if({predicate}, weight, 0)) AS {band}")
        for band, predicate in VALUE_BAND_PREDICATES.items()
    ]
    totals = with_limits(readings, lookup).groupBy("item_name")
    totals = totals.agg(F.sum("weight").alias("weight"), *count_exprs)
    pollutant_names = readings.sparkSession.tvf.explode(lit(list(POLLUTANTS))).toDF(
        "item_name"
    )
    totals = full_outer_join_all([totals, pollutant_names], ["item_name"]).fillna(0)
    stack_args = ", ".join(f"'{band}', {band_column(band)}" for band in BANDS)
    return totals.selectExpr(
        "*", f"stack({len(BANDS)}, {stack_args}) AS (band, n_readings)"
    ).selectExpr(
        "item_name", "band", "n_readings", "try_divide(n_readings, weight) AS share"
    )


def find_worst_bands(moments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find the worst band per station and clock hour, and the first pollutant in that band.

    Bands are monotonic in the value, so only each pollutant's hourly maximum is needed. The six
    maxima are classified within one row, which avoids another shuffle and aggregation.
    """
    keys = ["station_code", "hour_ts"]
    hourly_maxima = with_all_limits(
        _aggregate_hourly(moments, "max({p}_max) AS {p}"), lookup
    )
    levels = [band_level(col(p), within=f"limits.{p}") for p in POLLUTANTS.values()]
    classified = add_optimizer_barrier(
        hourly_maxima.select(*keys, array(*levels).alias("levels"))
    )
    worst_level = array_max("levels")
    worst_index = array_position("levels", worst_level).cast("int") - 1
    return classified.where(worst_level.isNotNull()).select(
        *keys,
        band_name(worst_level).alias("band"),
        get(lit(list(POLLUTANTS)), worst_index).alias("leading_item"),
        size(array_compact("levels")).alias("n_pollutants"),
    )


def compute_network_bands(hourly: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the cross-station mean, its band and station counts by band per hour and pollutant."""
    station_means = with_limits(unpivot_readings(hourly, "hour_ts"), lookup)
    network_stats = (
        station_means.withColumn("level", band_level(col("value"), TOLERANCE))
        .groupBy("hour_ts", "item_name", "good", "normal", "bad")
        .agg(
            count("*").alias("n_stations"),
            F.sum("weight").alias("n_readings"),
            avg("value").alias("mean_value"),
            band_name(band_level(avg("value"), TOLERANCE)).alias("band"),
            *(
                expr(f"count_if(level = {level}) AS n_{band_column(band)}")
                for level, band in enumerate(BANDS)
            ),
        )
    )
    return network_stats.drop("good", "normal", "bad")


def rollup_daily_totals(daily: DataFrame) -> DataFrame:
    """Roll up daily statistics by month, year and all time, per station and network-wide.

    Station-days are pre-aggregated by month, so only monthly rows expand to the six grouping sets.
    """
    monthly = daily.groupBy(
        "item_name",
        "station_code",
        year("day").alias("year"),
        month("day").alias("month"),
    ).agg(
        F.sum("n_readings").alias("weight"),
        count("*").alias("n_days"),
        weighted_mean("mean_value", "n_readings").alias("value"),
        F.max("max_value").alias("peak"),
    )
    grouping_sets = [
        ("item_name", *station_keys, *period_keys)
        for station_keys in (("station_code",), ())
        for period_keys in (("year", "month"), ("year",), ())
    ]
    return monthly.groupingSets(
        grouping_sets, "item_name", "station_code", "year", "month"
    ).agg(
        F.sum("weight").alias("n_readings"),
        F.sum("n_days").alias("n_station_days"),
        weighted_mean().alias("mean_value"),
        F.max("peak").alias("max_value"),
    )


def compute_pollutant_correlations(hourly: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per station and pollutant pair over their shared hours."""
    pairs = [
        f"'{a}', '{b}', {POLLUTANTS[a]}, {POLLUTANTS[b]}"
        for a, b in combinations(POLLUTANTS, 2)
    ]
    paired_values = hourly.selectExpr(
        "station_code",
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (item_a, item_b, a, b)",
    )
    correlation_sql = f"""
        CASE WHEN max(a) - min(a) > {TOLERANCE} AND max(b) - min(b) > {TOLERANCE}
             THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END AS correlation"""
    return (
        drop_null_rows(paired_values, "a", "b")
        .groupBy("station_code", "item_a", "item_b")
        .agg(count("*").alias("n_hours"), expr(correlation_sql))
    )
