"""Run the three JSON publishing jobs, individually or together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import faults, forecast, report, runner
from airledger.jobs.store import Store
from airledger.network import Network
from airledger.operators.report import Questions
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source


def air_quality_report_job(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    asked: Questions = Questions(),
) -> DataFrame:
    """Answer the six standing questions from the raw feeds and write ``questions.json``."""
    return report.run(
        Network(spark, data), resolve_output_folder(spark, out), asked
    ).answers


def stored_report_job(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Load cleaned feeds into a store and report from it per requested station and pollutant."""
    network = Network(spark, data)
    out = resolve_output_folder(spark, out)
    requests = network.forecast_requests
    store = Store(spark, f"{out}/store").fill(network)
    return report.run_from_store(store, requests, f"{out}/reports")


def concentration_forecast_job(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Forecast every hour of every request and write ``predictions_task_2.json``."""
    return forecast.run(Network(spark, data), resolve_output_folder(spark, out)).answers


def fault_prediction_job(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Predict the faulty hours of every request and write ``predictions_task_3.json``."""
    return faults.run(Network(spark, data), resolve_output_folder(spark, out)).answers


def run_all_jobs(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    jobs: Sequence[str] = tuple(runner.JOBS),
    asked: Questions = Questions(),
) -> DataFrame:
    """Write all three documents, skipping those that are up to date, and list their contents."""
    return runner.run_jobs(
        Network(spark, data), resolve_output_folder(spark, out), jobs, asked
    )


def forecast_json_export(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Publish the forecast document and read it back to verify what consumers will see."""
    out = resolve_output_folder(spark, out)
    forecast.run(Network(spark, data), out)
    return forecast.read_published(spark, out)


def fault_json_export(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Publish the fault document and read it back to verify what consumers will see."""
    network = Network(spark, data)
    out = resolve_output_folder(spark, out)
    faults.run(network, out)
    return faults.read_published(network.fault_requests, out)
