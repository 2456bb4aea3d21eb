"""Evaluation of calendar forecasts against measured values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, inline

from airledger.distributed.frames import (
    broadcast_if_small,
    add_optimizer_barrier,
    join_summary,
    materialize,
    drop_null_rows,
    materialize_as_parquet,
)
from airledger.distributed.ordering import (
    preceding_rows_window,
    compute_order_statistics,
)
from airledger.functions.bands import band_level, band_name
from airledger.functions.clock import day_of, moment, month_start
from airledger.functions.numeric import TOLERANCE
from airledger.models.evaluation import classification_report
from airledger.models.forecast import (
    CALENDAR_MODEL,
    pack_models,
    clipped_forecast,
    fit_models,
    aggregate_history,
    explode_models,
)
from airledger.operators.lookup import with_limits
from airledger.operators.requests import expand_hours, compute_forecast_spans
from airledger.schema import POLLUTANTS, SERIES_KEY, TRAINING_CUTOFF


def backtest(history: DataFrame) -> DataFrame:
    """Compute errors per station, pollutant and month for models trained only on earlier months.

    Cumulative monthly sums fit all the expanding-window models in one pass over the history. A
    second pass scores each month with its own model.
    """
    history = add_optimizer_barrier(
        history.withColumn("month_start", month_start("ts"))
    )
    prior_months = preceding_rows_window(SERIES_KEY, "month_start")
    cumulative_sums = aggregate_history(history, ["month_start"]).select(
        *SERIES_KEY,
        "month_start",
        *(
            F.sum(column).over(prior_months).alias(column)
            for column in CALENDAR_MODEL.sum_columns
        ),
    )
    join_keys = ["station_code", "month_start"]
    models = pack_models(
        CALENDAR_MODEL.solve(cumulative_sums.where("n_rows > 0")), join_keys
    )
    return (
        explode_models(join_summary(history, models, join_keys))
        .withColumn("error", clipped_forecast() - col("value"))
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            F.max("n_rows").alias("n_train"),
            count("*").alias("n_test"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(intercept - value)) AS baseline_mae"),
        )
    )


def compute_prediction_intervals(
    requests: DataFrame, history: DataFrame, coverage_percent: int = 90
) -> DataFrame:
    """Return forecasts with intervals that cover ``coverage_percent`` of the training residuals.

    Requests without a model produce no rows.
    """
    history = materialize_as_parquet(history.drop("ingest_seq", "remark"))
    models = materialize(pack_models(fit_models(history)))
    hinted_models = broadcast_if_small(models, models.count() * len(POLLUTANTS))
    residuals = explode_models(
        join_summary(history, hinted_models, ["station_code"])
    ).select(
        *SERIES_KEY,
        (col("value") - CALENDAR_MODEL.predict()).alias("value"),
        F.expr("1 AS weight"),
    )
    quantile_ranks = {
        "below": lambda n: ceil(n * (100 - coverage_percent) / 200),
        "above": lambda n: ceil(n * (100 + coverage_percent) / 200),
    }
    models_with_quantiles = models.select("station_code", inline("models")).join(
        compute_order_statistics(residuals, SERIES_KEY, quantile_ranks),
        list(SERIES_KEY),
    )
    hours = expand_hours(
        join_summary(
            compute_forecast_spans(requests), models_with_quantiles, SERIES_KEY
        )
    )
    output_exprs = {
        "forecast": "fit",
        "lower_bound": "fit + below",
        "upper_bound": "fit + above",
    }
    return hours.withColumn("fit", CALENDAR_MODEL.predict()).selectExpr(
        "request_id",
        "ts",
        *(
            f"if({expr} < {TOLERANCE}, 0, {expr}) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def compute_daily_errors(history: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the daily mean value, mean forecast and MAE for each station and pollutant with a model."""
    return (
        explode_models(join_summary(history, pack_models(models), ["station_code"]))
        .withColumn("forecast", clipped_forecast())
        .groupBy(*SERIES_KEY, day_of("ts").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            avg("value").alias("mean_actual"),
            avg("forecast").alias("mean_forecast"),
            F.expr("avg(abs(forecast - value)) AS mae"),
        )
    )


def evaluate_band_forecasts(
    history: DataFrame, lookup: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on readings before ``cutoff`` and evaluate band predictions on the rest, per pollutant."""
    history = add_optimizer_barrier(history)
    is_train = col("ts") < moment(cutoff)
    models = pack_models(fit_models(history.where(is_train)))
    test_readings = explode_models(
        join_summary(history.where(~is_train), models, ["station_code"])
    )
    by_band = with_limits(
        test_readings.withColumn("forecast", clipped_forecast()), lookup
    ).groupBy(
        "item_name",
        band_name(band_level(col("value"))).alias("status"),
        band_name(band_level(col("forecast"), TOLERANCE)).alias("predicted_status"),
    )
    confusion_counts = drop_null_rows(
        add_optimizer_barrier(by_band.agg(count("*").alias("n_rows"))), "status"
    )
    return classification_report(confusion_counts, ["item_name"])
