"""Detection of persistent instrument level shifts and drift against correlated stations.

Weather affects these partner stations alike, so the ratio of their daily levels is stable. A step
or trend in the ratio means one of the two instruments has changed. If it appears against most of a
station's partners at about the same time, the change is attributed to that station's instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    expr,
    greatest,
    lag,
    lit,
    ln,
    median,
    nth_value,
    row_number,
    struct,
)

from airledger.distributed.frames import join_summary, materialize, drop_null_rows
from airledger.functions.clock import day_of
from airledger.functions.numeric import TOLERANCE, round_for_comparison
from airledger.operators.similarity import (
    find_most_correlated_stations,
    build_daily_series,
)
from airledger.schema import SERIES_KEY

_PAIR_KEYS = [*SERIES_KEY, "other_station"]

# Lower bound on a daily level, as a fraction of the series' geometric mean. Keeps the logarithm
# finite when readings drop to zero.
_FLOOR = 0.05

# A change is modelled as a regressor x that is zero before the changepoint. From then on, x is 1
# for a jump and the elapsed days for a drift. This gives the sums of x, x * x and x * r, and the
# final value of x.
_CHANGE_SHAPES_SQL = """stack(2,
    'jump', double(n_days_after), double(n_days_after), sum_r, 1D,
    'drift', sum_t - t * n_days_after, sum_tt - 2 * t * sum_t + t * t * n_days_after,
             sum_tr - t * sum_r, -t
) AS (kind, sum_x, sum_xx, sum_xr, height)"""


def compute_daily_log_levels(readings: DataFrame) -> DataFrame:
    """Compute the logarithm of each series' daily level from long-format readings.

    The level is the geometric mean of the positive readings times the fraction that are positive.
    Zero and negative readings therefore lower it, down to a small floor.
    """
    daily_level = expr(
        "nvl(exp(avg(ln(value))), 0) * count(ln(value)) / count(*) AS typical"
    )
    daily = readings.groupBy(*SERIES_KEY, day_of("ts").alias("day")).agg(daily_level)
    geometric_mean = exp(avg(ln("typical")).over(Window.partitionBy(*SERIES_KEY)))
    floor = _FLOOR * coalesce(geometric_mean, lit(1.0))
    return daily.select(
        *SERIES_KEY, "day", ln(greatest("typical", floor)).alias("level")
    )


def _compute_weather_proxy(levels: DataFrame) -> DataFrame:
    """Compute each station's median daily change across pollutants, which is robust to drift."""
    previous_level = lag("level").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    diffs = drop_null_rows(
        levels.withColumn("step", col("level") - previous_level), "step"
    )
    median_diffs = diffs.groupBy("station_code", "day").agg(
        median("step").alias("mean_value")
    )
    return build_daily_series(median_diffs)


def _compute_log_ratios(levels: DataFrame, partners: DataFrame) -> DataFrame:
    partner_levels = levels.withColumnsRenamed(
        {"station_code": "other_station", "level": "other_level"}
    )
    pairs = levels.join(
        partners.select("station_code", "other_station"), "station_code"
    )
    pairs = join_summary(
        pairs, partner_levels.hint("merge"), ["other_station", "item_name", "day"]
    )
    return pairs.selectExpr(*_PAIR_KEYS, "day", "level - other_level AS ratio")


def _fit_pair_changepoints(ratios: DataFrame, min_days: int) -> DataFrame:
    """Find the change day and shape that explain the most variance in each pair's log ratio.

    Reverse cumulative sums fit both shapes for every candidate day in one pass. Local weather
    persists for days, so the score is a t-statistic adjusted for residual autocorrelation.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    reverse_window = pair_window.orderBy(desc("day"))
    centred = ratios.withColumns(
        {
            "r": col("ratio") - avg("ratio").over(pair_window),
            "t": datediff("day", F.max("day").over(pair_window)).cast("double"),
            "step": col("ratio") - lag("ratio").over(reverse_window),
            "n_days": count("*").over(pair_window),
        }
    )
    terms = {
        "n_days_after": "1",
        "sum_r": "r",
        "sum_t": "t",
        "sum_tt": "t * t",
        "sum_tr": "t * r",
    }
    sums = {
        name: expr(f"sum({term})").over(reverse_window) for name, term in terms.items()
    }
    sums["variation"] = expr("sum(r * r)").over(pair_window)
    sums["roughness"] = expr("sum(step * step)").over(pair_window)
    rank_window = pair_window.orderBy(
        round_for_comparison("explained").desc(), "day", "kind"
    )
    return (
        centred.withColumns(sums)
        .where(f"least(n_days_after, n_days - n_days_after) >= {min_days}")
        .selectExpr("*", _CHANGE_SHAPES_SQL)
        .withColumn("slope", expr("sum_xr / (sum_xx - sum_x * sum_x / n_days)"))
        .withColumn("explained", expr("slope * sum_xr"))
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .withColumn("noise", expr(f"greatest(variation - explained, {TOLERANCE})"))
        .withColumn("memory", expr("greatest(1 - roughness / (2 * noise), 0)"))
        .selectExpr(
            *_PAIR_KEYS,
            "day AS change_day",
            "kind",
            "slope * height AS shift",
            "sqrt((n_days - 2) * explained / noise * (1 - memory) / (1 + memory)) AS score",
            "n_days - n_days_after AS n_days_before",
            "n_days_after",
        )
    )


def detect_changepoints(
    levels: DataFrame,
    partners: DataFrame,
    min_days: int = 5,
    min_score: float = 5.0,
    min_change: float = 0.15,
    tolerance_days: int = 90,
) -> DataFrame:
    """Find the most likely changepoint for each instrument with a partner, and flag if confirmed.

    The highest-scoring change may come from the partner's instrument, so the second highest is
    reported if there is one. ``kind`` is ``jump`` or ``drift``, ``relative_change`` is the level
    change as of the last shared day, and ``score`` is its significance against ``other_station``.
    A change is ``confirmed`` if it meets ``min_change`` and ``min_score``, and at least two
    partners agree on its direction and, within ``tolerance_days``, its date.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    rank_window = series_window.orderBy(
        round_for_comparison("score").desc(), "other_station"
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    change = struct("other_station", "change_day", "shift")
    selected_change = coalesce(
        *(nth_value(change, n).over(rank_window) for n in (2, 1))
    )
    supports_change = expr(
        f"""score >= {min_score} AND abs(shift) >= ln(1 + {min_change}) AND shift * given.shift > 0
            AND abs(datediff(change_day, given.change_day)) <= {tolerance_days}"""
    )
    return (
        _fit_pair_changepoints(_compute_log_ratios(levels, partners), min_days)
        .withColumn("given", selected_change)
        .withColumn(
            "confirmed",
            supports_change & (count_if(supports_change).over(series_window) >= 2),
        )
        .where("other_station = given.other_station")
        .selectExpr(
            *SERIES_KEY,
            "change_day",
            "kind",
            "expm1(shift) AS relative_change",
            "score",
            "n_days_before",
            "n_days_after",
            "other_station",
            "confirmed",
        )
    )


def classify_instrument_changes(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Return one row per series with its `detect_changepoints` result and a ``finding``.

    Takes valid readings in long format. The finding is ``confirmed``, ``unconfirmed`` or the reason
    the series cannot be evaluated. A changepoint needs ``min_days`` days on either side: a series
    may have ``too_few_days``, or ``no_partner`` that measured its pollutant on enough of them.
    """
    levels = materialize(compute_daily_log_levels(readings))
    partners = find_most_correlated_stations(
        _compute_weather_proxy(levels), min_days=2 * min_days - 1
    )
    finding_sql = f"""CASE WHEN confirmed THEN 'confirmed' WHEN NOT confirmed THEN 'unconfirmed'
                       WHEN count < {2 * min_days} THEN 'too_few_days' ELSE 'no_partner' END"""
    return (
        levels.groupBy(*SERIES_KEY)
        .count()
        .join(detect_changepoints(levels, partners, min_days), list(SERIES_KEY), "left")
        .withColumn("finding", expr(finding_sql))
        .fillna({"confirmed": False})
        .drop("count")
    )
