"""Concentration forecasts: model fitting, request handling and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airledger.distributed.frames import union_all
from airledger.functions.clock import CALENDAR_FEATURES, time_key
from airledger.models import (
    forecast,
    forecast_errors,
    next_hour,
    robust,
    silent_stations,
)
from airledger.network import Network
from airledger.operators.requests import (
    expand_hours,
    compute_fault_spans,
    compute_forecast_spans,
)
from airledger.schema import MOMENT_KEY
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source
from airledger.sources.tables import Table


def request_horizons(spark: SparkSession, data: Source) -> DataFrame:
    """Expand each forecast and fault request to one row per hour, with the features for scoring."""
    network = Network(spark, data)
    spans = [
        compute_forecast_spans(network.forecast_requests).withColumn(
            "kind", lit("forecast")
        ),
        compute_fault_spans(network.fault_requests).withColumn("kind", lit("fault")),
    ]
    return expand_hours(union_all(spans)).select(
        "kind",
        "request_id",
        *MOMENT_KEY,
        time_key("ts").alias("time_key"),
        *CALENDAR_FEATURES,
    )


def forecast_request_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Report whether each forecast request yields predictions, zeros or no output, and why."""
    network = Network(spark, data)
    return forecast.audit_requests(network.forecast_requests, network.history)


def _store_models(network: Network, out: str | None) -> Table:
    table = Table(network.spark, resolve_output_folder(network.spark, out))
    return table.replace(forecast.fit_models(network.history))


def forecast_models(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Fit and save the feature scaling and linear calendar model for each station and pollutant."""
    return _store_models(Network(spark, data), out).read().drop("last_ts")


def forecast_band_outlook(
    spark: SparkSession, data: Source, models: str | None = None
) -> DataFrame:
    """Forecast the next week's daily levels and quality bands for all stations from saved models.

    ``models`` is the output path of `forecast_models`. If omitted, the models are fitted and
    saved first.
    """
    network = Network(spark, data)
    table = Table(spark, models) if models else _store_models(network, None)
    return forecast.forecast_daily_bands(table.read(), network.lookup)


def _load_forecast_network(spark: SparkSession, data: Source) -> Network:
    network = Network(spark, data)
    return network.narrowed_to(network.forecast_requests)


def valid_history_forecast(spark: SparkSession, data: Source) -> DataFrame:
    """Compare forecasts from valid readings only with standard ones, which faults can distort."""
    network = _load_forecast_network(spark, data)
    return forecast.compare(
        network.forecast_requests,
        standard=forecast.fit_models(network.history),
        valid=forecast.fit_valid_models(network.moments()),
    )


def forecast_backtest(spark: SparkSession, data: Source) -> DataFrame:
    """Backtest by month against a historical mean baseline, training only on earlier data."""
    return forecast_errors.backtest(Network(spark, data).history)


def forecast_band_report(spark: SparkSession, data: Source) -> DataFrame:
    """Report precision and recall of band forecasts on later data, to assess public alerting."""
    network = Network(spark, data)
    return forecast_errors.evaluate_band_forecasts(network.history, network.lookup)


def forecast_intervals(spark: SparkSession, data: Source) -> DataFrame:
    """Compute a 90% prediction interval for each requested forecast from its model's residuals."""
    network = _load_forecast_network(spark, data)
    return forecast_errors.compute_prediction_intervals(
        network.forecast_requests, network.history
    )


def forecast_with_fault_rates(spark: SparkSession, data: Source) -> DataFrame:
    """Return hourly forecasts with the instrument's past fault rate for that hour and season."""
    network = _load_forecast_network(spark, data)
    requests = network.forecast_requests
    models = forecast.fit_models(network.history)
    return forecast.answer_with_fault_rates(
        requests, models, network.statuses, network.lookup
    )


def robust_forecast_models(spark: SparkSession, data: Source) -> DataFrame:
    """Refit the calendar models with robust regression to downweight spikes and faulty values."""
    return robust.fit_robust_models(Network(spark, data).history)


def next_hour_forecast(spark: SparkSession, data: Source) -> DataFrame:
    """Forecast one hour ahead from recent readings, alongside a persistence baseline."""
    return next_hour.forecast_one_hour_ahead(Network(spark, data).hourly())


def silent_station_estimates(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate each station's hourly values from the rest of the network to cover outages."""
    return silent_stations.silent_station_estimates(Network(spark, data).hourly())
