"""The fault job: predicted instrument faults, published as ``predictions_task_3.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airledger.distributed.frames import materialize
from airledger.errors import InputError
from airledger.jobs.outcome import JobResult
from airledger.jobs.predictions import write_predictions
from airledger.models.faults import FaultModel, split_train_test_counts
from airledger.network import Network
from airledger.operators.requests import (
    compute_fault_spans,
    get_latest_request_per_station,
)
from airledger.schema import FAULT_REQUESTS, INSTRUMENT_LOG, POLLUTANT_FILE
from airledger.sources.documents import read_document
from airledger.sources.tables import Table

# Downstream consumers depend on this file name.
DOCUMENT = "predictions_task_3.json"

HOLDOUT_TABLE = "fault_holdout_report"

# Required inputs, each mapped to the otherwise optional columns that this job needs.
NEEDS = {INSTRUMENT_LOG: [], POLLUTANT_FILE: [], FAULT_REQUESTS: []}


def check(network: Network) -> None:
    """Raise `InputError` if an input is missing or the pollutant file lists no pollutants."""
    network.require(NEEDS)
    if network.raw(POLLUTANT_FILE).where("item_name IS NOT NULL").isEmpty():
        raise InputError(f"{network.path(POLLUTANT_FILE)} names no pollutant")


def run(network: Network, output_dir: str) -> JobResult:
    """Write the holdout report and the document, and return predicted faults for all requests."""
    check(network)
    counts = split_train_test_counts(network.statuses)
    model = FaultModel.fit(counts)
    Table(network.spark, f"{output_dir}/{HOLDOUT_TABLE}").replace(
        model.holdout_report(counts)
    )
    latest_requests = materialize(
        get_latest_request_per_station(network.fault_requests)
    )
    write_predictions(
        latest_requests,
        model.answer(latest_requests),
        "predicted_status",
        output_dir,
        DOCUMENT,
    )
    faults = model.answer(network.fault_requests)
    return JobResult(
        faults, lambda: counts.select(F.sum("n_rows")).first()[0], latest_requests.count
    )


def read_published(requests: DataFrame, output_dir: str) -> DataFrame:
    """Read the published document as one row per station, joined to its latest request."""
    stations = read_document(
        requests.sparkSession, f"{output_dir}/{DOCUMENT}", "map<string, bigint>"
    )
    request_spans = compute_fault_spans(get_latest_request_per_station(requests))
    return stations.join(
        request_spans, expr("key = string(station_code)"), "left"
    ).selectExpr(
        "key AS station_key",
        "request_id",
        "n_hours",
        "bigint(size(value)) AS n_faults",
        "to_json(value) AS faults_json",
    )
