"""Yearly trends and weekly patterns in daily mean concentrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    month,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
    year,
)

from airledger.functions.clock import month_start
from airledger.functions.numeric import TOLERANCE
from airledger.schema import SERIES_KEY


def _compute_monthly_means(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*SERIES_KEY, month_start("day").alias("month_start")).agg(
        count("*").alias("n_days"), avg("mean_value").alias("mean_value")
    )


def compare_year_over_year(daily: DataFrame) -> DataFrame:
    """Compare each series' monthly mean of daily means with the same month a year earlier."""
    monthly = _compute_monthly_means(daily)
    window = Window.partitionBy(*SERIES_KEY, month("month_start")).orderBy(
        year("month_start")
    )
    previous_mean = F.max("mean_value").over(window.rangeBetween(-1, -1))
    return monthly.withColumn("previous_mean", previous_mean).withColumn(
        "ratio",
        expr(f"if(previous_mean > {TOLERANCE}, mean_value / previous_mean, NULL)"),
    )


def fit_yearly_trends(daily: DataFrame) -> DataFrame:
    """Estimate each series' seasonally adjusted change per year and its standard error.

    Fits least squares to the monthly means with a fixed effect per calendar month, so a series
    that starts in winter and ends in summer shows no spurious trend. Only calendar months
    observed in at least two years are included.
    """
    calendar_month_stats = (
        _compute_monthly_means(daily)
        .withColumn("year", year("month_start"))
        .groupBy(*SERIES_KEY, month("month_start"))
        .agg(
            count("*").alias("n"),
            regr_sxx("mean_value", "year").alias("xx"),
            regr_sxy("mean_value", "year").alias("xy"),
            regr_syy("mean_value", "year").alias("yy"),
        )
        .where("n > 1")
    )
    residual_ss = "greatest(sum(yy) - sum(xy) * sum(xy) / sum(xx), 0)"
    return calendar_month_stats.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n_months"),
        expr("sum(xy) / sum(xx) AS change_per_year"),
        expr(
            f"sqrt(try_divide({residual_ss}, sum(n - 1) - 1) / sum(xx)) AS standard_error"
        ),
    )


def compare_weekdays_to_weekends(daily: DataFrame) -> DataFrame:
    """Compare each series' weekday and weekend means using Welch's t-statistic."""
    agg_exprs = []
    for name, condition in (
        ("weekday", "weekday(day) < 5"),
        ("weekend", "weekday(day) >= 5"),
    ):
        value = f"if({condition}, mean_value, NULL)"
        agg_exprs += [
            expr(f"count({value}) AS {name}_days"),
            expr(f"avg({value}) AS {name}_mean"),
            expr(f"var_samp({value}) / count({value}) AS {name}_variance"),
        ]
    std_error = expr("sqrt(weekday_variance + weekend_variance)")
    t_value = when(
        std_error > TOLERANCE, expr("weekend_mean - weekday_mean") / std_error
    )
    comparison = (
        daily.groupBy(*SERIES_KEY).agg(*agg_exprs).withColumn("t_value", t_value)
    )
    return comparison.drop("weekday_variance", "weekend_variance")
