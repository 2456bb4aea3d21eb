"""Reports that answer six standard questions about air quality and instrument faults.

1. What is the mean daily SO2 concentration?
2. What is the mean CO concentration in each season?
3. At which hour of the day does O3 vary most?
4. Which station logs abnormal data most often?
5. Which station logs faults of any kind most often?
6. How many PM2.5 readings fall into each quality band?
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    expr,
    hour,
    stddev_samp,
    struct,
    when,
    year,
)

from airledger.distributed.frames import (
    drop_null_rows,
    full_outer_join_all,
    materialize_as_parquet,
)
from airledger.functions.bands import BAND_PREDICATES, VALUE_BAND_PREDICATES
from airledger.functions.clock import SEASONS, day_of, season
from airledger.functions.numeric import round_for_comparison, weighted_mean
from airledger.operators.cleaning import clean, get_dedup_columns, filter_usable_rows
from airledger.operators.concentrations import STATISTIC_DECIMALS, sample_stddev
from airledger.operators.lookup import with_limits
from airledger.operators.reliability import count_faults
from airledger.schema import NORMAL_STATUS, POLLUTANTS, SERIES_KEY

_SEASON_COLUMNS = tuple(f"q2_{number}" for number in range(1, len(SEASONS) + 1))
_BAND_COLUMNS = tuple(f"q6_{band}" for band in BAND_PREDICATES)


@dataclass(frozen=True)
class Questions:
    """Report parameters: the ``station`` for question 2 and the pollutants for 1, 2, 3 and 6."""

    station: int = 209
    daily: str = "SO2"
    seasonal: str = "CO"
    variable: str = "O3"
    graded: str = "PM2.5"

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.pollutants) - POLLUTANTS.keys()):
            raise ValueError(
                f"Unknown pollutants {unknown}; choose from {list(POLLUTANTS)}"
            )

    @property
    def pollutants(self) -> tuple[str, ...]:
        """The four pollutants in question order."""
        return self.daily, self.seasonal, self.variable, self.graded


def _argmax(score: Column, candidate_col: str) -> Column:
    """Return the candidate with the highest non-null score, breaking ties by lowest candidate."""
    sort_key = struct((-score).alias("deficit"), col(candidate_col).alias("candidate"))
    return F.min(when(score.isNotNull(), sort_key))["candidate"]


def _compute_answers(
    aggregates: DataFrame, keys: Sequence[str], seasonal_predicate: str
) -> DataFrame:
    """Answer questions 1, 2, 3 and 6 from aggregates keyed by either ``day`` or ``hour``.

    Question 2 only uses the station-days that match ``seasonal_predicate``.
    """
    aggregates = aggregates.withColumn(
        "season", when(expr(seasonal_predicate), season("day"))
    )
    return aggregates.groupBy(*keys).agg(
        expr("avg(nvl2(day, daily_mean, NULL)) AS q1"),
        *(
            weighted_mean("seasonal_mean", f"if(season = {n}, weight, NULL)").alias(
                name
            )
            for n, name in enumerate(_SEASON_COLUMNS, start=1)
        ),
        _argmax(round_for_comparison(expr("nvl2(hour, spread, NULL)")), "hour").alias(
            "q3"
        ),
        *(
            expr(f"sum(nvl2(day, {column}, NULL)) AS {column}")
            for column in _BAND_COLUMNS
        ),
    )


def _group_by_day_and_by_hour(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Build grouping sets to aggregate by station-day and by hour of day in a single pass."""
    daily_keys = list(dict.fromkeys([*keys, "station_code", "day"]))
    df = df.withColumns({"day": day_of("ts"), "hour": hour("ts")})
    return df.groupingSets([daily_keys, [*keys, "hour"]], *daily_keys, "hour")


def _aggregate_moments(
    graded_moments: DataFrame, keys: Sequence[str], questions: Questions
) -> DataFrame:
    daily_col, seasonal_col, variable_col, graded_col = (
        POLLUTANTS[name] for name in questions.pollutants
    )
    return _group_by_day_and_by_hour(graded_moments, keys).agg(
        weighted_mean(daily_col, f"{daily_col}_weight").alias("daily_mean"),
        weighted_mean(seasonal_col, f"{seasonal_col}_weight").alias("seasonal_mean"),
        F.sum(f"{seasonal_col}_weight").alias("weight"),
        sample_stddev(variable_col).alias("spread"),
        *(
            F.sum(f"{graded_col}_{band}").alias(f"q6_{band}")
            for band in BAND_PREDICATES
        ),
    )


def _find_top_fault_stations(log: DataFrame) -> DataFrame:
    fault_counts = count_faults(
        clean(log.where(col("status") != NORMAL_STATUS)), "station_code"
    )
    return fault_counts.agg(
        _argmax(expr("if(n_abnormal > 0, n_abnormal, NULL)"), "station_code").alias(
            "q4"
        ),
        _argmax(col("n_not_normal"), "station_code").alias("q5"),
    )


def _with_defaults(answers: DataFrame, *keys: str) -> DataFrame:
    any_season = f"coalesce({', '.join(_SEASON_COLUMNS)})"
    return answers.selectExpr(
        *keys,
        "coalesce(q1, 0D) AS q1",
        *(
            f"nvl2({any_season}, {column}, 0D) AS {column}"
            for column in _SEASON_COLUMNS
        ),
        "coalesce(q3, 0) AS q3",
        "q4",
        "q5",
        *(f"coalesce({column}, 0) AS {column}" for column in _BAND_COLUMNS),
    )


def round_answers(answers: DataFrame) -> DataFrame:
    """Round the mean columns to their published precision."""
    return answers.withColumns(
        {q: bround(q, STATISTIC_DECIMALS) for q in ("q1", *_SEASON_COLUMNS)}
    )


def build_network_report(
    graded_moments: DataFrame, log: DataFrame, questions: Questions = Questions()
) -> DataFrame:
    """Return the six answers for the whole network as a single row.

    Only the fault rows in ``log`` are used. Without data, means, the hour and counts default to
    zero and stations to null. A season without data stays null if any other season has data.
    """
    aggregates = _aggregate_moments(graded_moments, [], questions)
    answers = _compute_answers(aggregates, [], f"station_code = {questions.station:d}")
    return round_answers(
        _with_defaults(
            full_outer_join_all([answers, _find_top_fault_stations(log)], [])
        )
    )


def build_reports_for_settings(
    settings: DataFrame, valid_readings: DataFrame, log: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build an unrounded report for each distinct station and measured pollutant in ``settings``.

    Like `build_network_report`, but all four questions about readings use the setting's pollutant.
    The readings are scanned once, regardless of the number of settings.
    """
    aggregates = _group_by_day_and_by_hour(
        with_limits(valid_readings, lookup), ["item_name"]
    ).agg(
        avg("value").alias("daily_mean"),
        avg("value").alias("seasonal_mean"),
        count("*").alias("weight"),
        stddev_samp("value").alias("spread"),
        *(
            expr(f"count_if({predicate}) AS q6_{band}")
            for band, predicate in VALUE_BAND_PREDICATES.items()
        ),
    )
    aggregates = materialize_as_parquet(aggregates)
    # Safe to broadcast: at most one row for each of the six pollutants.
    pollutant_answers = broadcast(
        _compute_answers(aggregates, ["item_name"], "false").drop(*_SEASON_COLUMNS)
    )
    series_answers = _compute_answers(aggregates, SERIES_KEY, "true").select(
        *SERIES_KEY, *_SEASON_COLUMNS
    )
    valid_settings = drop_null_rows(settings, "station_code").where(
        col("item_name").isin(*POLLUTANTS)
    )
    answers = (
        valid_settings.select(*SERIES_KEY)
        .distinct()
        .join(series_answers, list(SERIES_KEY), "left")
        .join(pollutant_answers, "item_name", "left")
        .withColumn(
            "leaders", _find_top_fault_stations(log).select(struct("q4", "q5")).scalar()
        )
    )
    return _with_defaults(answers.select("*", "leaders.*"), *SERIES_KEY)


def _count_yearly_faults(log: DataFrame) -> DataFrame:
    """Count faults for every station and year in the log.

    Normal rows are only needed to keep their station-year in the output, so their other columns
    are set to null and they deduplicate to a single row.
    """
    usable = filter_usable_rows(log).withColumn("year", year("ts"))
    detail_columns = get_dedup_columns(usable.drop("station_code", "year", "status"))
    detail_exprs = [
        f"if(status = {NORMAL_STATUS}, NULL, {column}) AS {column}"
        for column in detail_columns
    ]
    deduplicated = usable.selectExpr(
        "station_code", "year", "status", *detail_exprs
    ).distinct()
    return count_faults(deduplicated, "station_code", "year")


def build_yearly_reports(graded_moments: DataFrame, log: DataFrame) -> DataFrame:
    """Build an unrounded report for each station and year present in either feed."""
    keys = ["station_code", "year"]
    aggregates = _aggregate_moments(
        graded_moments.withColumn("year", year("ts")), keys, Questions()
    )
    answers = full_outer_join_all(
        [_compute_answers(aggregates, keys, "true"), _count_yearly_faults(log)], keys
    )
    return answers.selectExpr(
        *keys,
        "q1 AS so2_daily_mean",
        *(f"{column} AS co_{name}" for column, name in zip(_SEASON_COLUMNS, SEASONS)),
        "q3 AS o3_variable_hour",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_abnormal", "n_not_normal")
        ),
        *(f"coalesce(q6_{band}, 0) AS pm25_{band}" for band in BAND_PREDICATES),
    )
