"""Hourly concentration forecasts from one linear calendar model per station and pollutant.

Hour, weekday and month are used as numeric features. The training history consists of the clean,
complete measurements, regardless of instrument status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    count,
    expr,
    greatest,
    hour,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from airledger.distributed.frames import broadcast_if_small, join_summary
from airledger.functions.bands import band_level, band_name
from airledger.functions.clock import (
    CALENDAR_FEATURES,
    add_hours,
    calendar_features,
    day_of,
    floor_hour,
    season,
)
from airledger.functions.numeric import TOLERANCE
from airledger.models.regression import LeastSquares
from airledger.operators.lookup import with_limits
from airledger.operators.requests import expand_hours, compute_forecast_spans
from airledger.operators.reshape import unpivot_pollutants, pollutant_value
from airledger.operators.validity import unpivot_readings
from airledger.schema import (
    INSTRUMENT_KEY,
    MOMENT_KEY,
    NORMAL_STATUS,
    POLLUTANTS,
    SERIES_KEY,
)

CALENDAR_MODEL = LeastSquares(CALENDAR_FEATURES)

# Published forecasts have two decimal places.
FORECAST_DECIMALS = 2


def aggregate_history(
    history: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute regression sums, ``last_ts`` and ``extra_aggs`` per station, pollutant and ``by`` columns."""
    readings = unpivot_pollutants(
        history, [*MOMENT_KEY, *CALENDAR_FEATURES, *by], value="{p}"
    )
    last_ts = F.max("ts").alias("last_ts")
    return readings.groupBy(*SERIES_KEY, *by).agg(
        last_ts, *CALENDAR_MODEL.sums(), *extra_aggs
    )


def fit_models(history: DataFrame) -> DataFrame:
    """Fit one model per station and pollutant, with its latest history timestamp in ``last_ts``.

    Summing a constant value accumulates rounding error in one direction, which would give a stuck
    instrument a small spurious slope. Coefficients of constant series are set to zero instead.
    """
    sums = aggregate_history(history, (), expr("min(value) = max(value) AS is_flat"))
    slopes = {f"coef_{f}": expr(f"if(is_flat, 0, coef_{f})") for f in CALENDAR_FEATURES}
    return CALENDAR_MODEL.solve(sums).withColumns(slopes).drop("is_flat")


def fit_valid_models(valid_readings: DataFrame) -> DataFrame:
    """Fit one model per station and pollutant using only that pollutant's valid readings."""
    with_features = valid_readings.withColumns(calendar_features())
    readings = unpivot_readings(with_features, "station_code", *CALENDAR_FEATURES)
    return CALENDAR_MODEL.solve(
        readings.groupBy(*SERIES_KEY).agg(*CALENDAR_MODEL.sums("weight"))
    )


def pack_models(
    models: DataFrame, keys: Sequence[str] = ("station_code",)
) -> DataFrame:
    """Collect each key's models (up to six) into one row for joining to wide-format data."""
    model = struct(*models.drop(*keys).columns)
    return models.groupBy(*keys).agg(collect_list(model).alias("models"))


def explode_models(df: DataFrame) -> DataFrame:
    """Explode wide rows joined to `pack_models` output into one row per model with its pollutant's ``value``."""
    return (
        df.select("*", inline("models"))
        .drop("models")
        .withColumn("value", pollutant_value())
    )


def clipped_forecast(model_col: str | None = None) -> Column:
    """Return the prediction clipped to a minimum of zero, or zero if there is no model."""
    return greatest(CALENDAR_MODEL.predict(model_col), lit(0.0))


def published_forecast() -> Column:
    """Return the `clipped_forecast` rounded for publication."""
    return bround(clipped_forecast(), FORECAST_DECIMALS).alias("forecast")


def answer(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast each hour of each valid request, returning zeros where no model applies."""
    hours = expand_hours(
        join_summary(compute_forecast_spans(requests), models, SERIES_KEY, "left")
    )
    return hours.select("request_id", *SERIES_KEY, "ts", published_forecast())


def compare(requests: DataFrame, **models: DataFrame) -> DataFrame:
    """Return unrounded forecasts from several model sets, with one ``NAME_forecast`` column per set."""
    spans = compute_forecast_spans(requests)
    for name, fitted in models.items():
        packed = fitted.select(*SERIES_KEY, struct(*CALENDAR_MODEL.columns).alias(name))
        spans = join_summary(spans, packed, SERIES_KEY, "left")
    forecasts = [clipped_forecast(name).alias(f"{name}_forecast") for name in models]
    return expand_hours(spans).select("request_id", *SERIES_KEY, "ts", *forecasts)


def audit_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether each request gets a fitted forecast, zeros or no rows, and the history available."""
    station_stats = history.groupBy("station_code").agg(
        count("*").alias("n_history"), F.max("ts").alias("last_history_ts")
    )
    outcome = (
        when(col("n_hours") == 0, "invalid")
        .when(col("n_history").isNull(), "no_history")
        .when(col("item_name").isin(*POLLUTANTS), "fitted")
        .otherwise("unknown_pollutant")
    )
    return join_summary(
        compute_forecast_spans(requests), station_stats, ["station_code"], "left"
    ).select(
        "request_id",
        outcome.alias("outcome"),
        "n_hours",
        expr("coalesce(n_history, 0) AS n_history"),
        "last_history_ts",
    )


def answer_with_fault_rates(
    requests: DataFrame, models: DataFrame, statuses: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return forecasts with the instrument's historical fault rate for that season and hour of day.

    Each instrument's rates (at most 96) are joined to the request as a map before it is expanded,
    which avoids shuffling the hourly rows.
    """
    season_hour = season("ts") * 24 + hour("ts")
    rates = (
        statuses.groupBy(*INSTRUMENT_KEY, season_hour.alias("slot"))
        .agg(
            expr(
                f"struct(count(*) AS n, avg(int(status != {NORMAL_STATUS})) AS share) AS rate"
            )
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(expr("map_from_entries(collect_list(struct(slot, rate))) AS rates"))
    )
    item_codes = broadcast_if_small(lookup.select("item_name", "item_code"))
    spans = join_summary(
        compute_forecast_spans(requests), item_codes, ["item_name"], "left"
    )
    spans = join_summary(
        join_summary(spans, rates, INSTRUMENT_KEY, "left"), models, SERIES_KEY, "left"
    )
    return (
        expand_hours(spans)
        .withColumn("rate", try_element_at("rates", season_hour))
        .select(
            "request_id",
            "ts",
            published_forecast(),
            expr("coalesce(rate.n, 0) AS n_statuses"),
            expr("rate.share AS fault_rate"),
        )
    )


def forecast_next_hours(models: DataFrame, n_hours: int = 24) -> DataFrame:
    """Forecast the ``n_hours`` clock hours after the end of each model's history."""
    return (
        models.withColumn("lead_hours", expr(f"explode(sequence(1, {n_hours}))"))
        .withColumn("ts", add_hours(floor_hour("last_ts"), "lead_hours"))
        .withColumns(calendar_features())
        .select(
            *SERIES_KEY,
            "lead_hours",
            "ts",
            col("n_rows").alias("n_history"),
            clipped_forecast().alias("forecast"),
        )
    )


def forecast_daily_bands(
    models: DataFrame, lookup: DataFrame, n_days: int = 7
) -> DataFrame:
    """Forecast each model's daily mean, peak and band for ``n_days`` after the network's last measurement."""
    last_day = models.select(day_of(F.max("last_ts"))).scalar()
    daily_forecasts = (
        models.withColumn("last_day", last_day)
        .withColumn(
            "day", expr(f"explode(sequence(last_day + 1, last_day + {n_days}))")
        )
        .selectExpr("*", "weekday(day) AS weekday", "month(day) AS month")
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumn("forecast", clipped_forecast())
        .groupBy(*SERIES_KEY, "day")
        .agg(
            avg("forecast").alias("mean_forecast"),
            F.max("forecast").alias("peak_forecast"),
        )
    )
    band = band_name(band_level(col("mean_forecast"), TOLERANCE))
    return with_limits(daily_forecasts, lookup).select(
        *daily_forecasts.columns, band.alias("band")
    )
