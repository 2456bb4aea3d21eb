"""The forecast job: hourly concentrations, published as ``predictions_task_2.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.distributed.frames import materialize
from airledger.jobs.outcome import JobResult
from airledger.jobs.predictions import write_predictions
from airledger.models.forecast import answer, fit_models
from airledger.network import Network
from airledger.operators.requests import get_latest_request_per_station
from airledger.schema import FORECAST_REQUESTS, MEASUREMENTS, POLLUTANTS
from airledger.sources.documents import read_document

# Downstream consumers depend on this file name.
DOCUMENT = "predictions_task_2.json"

# Required inputs, each mapped to the otherwise optional columns that this job needs.
NEEDS = {MEASUREMENTS: list(POLLUTANTS.values()), FORECAST_REQUESTS: []}


def check(network: Network) -> None:
    """Raise `InputError` if a required input or column is missing."""
    network.require(NEEDS)


def run(network: Network, output: str) -> JobResult:
    """Publish the forecast for each station's latest request and return those for all requests."""
    check(network)
    requests = network.forecast_requests
    models = materialize(fit_models(network.narrowed_to(requests).history))
    if models.isEmpty():
        network.warn_if_rejected(MEASUREMENTS)
    latest_requests = materialize(get_latest_request_per_station(requests))
    write_predictions(
        latest_requests, answer(latest_requests, models), "forecast", output, DOCUMENT
    )
    return JobResult(
        answer(requests, models), lambda: network.history.count(), latest_requests.count
    )


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the document as rows. A station with no forecasts gets one row with null time and value."""
    stations = read_document(spark, f"{output}/{DOCUMENT}", "map<string, double>")
    return stations.selectExpr(
        "key AS station_key", "explode_outer(value) AS (time_key, forecast)"
    )
