"""Resumable runner for the three publishing jobs, which share one output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import faults, forecast, report
from airledger.network import Network
from airledger.operators.report import Questions
from airledger.sources.files import Folder
from airledger.sources.inputs import compute_fingerprint

JOBS = {"report": report, "forecast": forecast, "faults": faults}

_MANIFEST_SCHEMA = (
    "job string, output_name string, n_clean_rows bigint, n_entries bigint"
)

_log = logging.getLogger(__name__)


def _completion_marker_path(job_name: str) -> str:
    return f"receipts/{job_name}.json"


def _is_up_to_date(
    spark: SparkSession, folder: Folder, job_name: str, input_fingerprint: str
) -> bool:
    """Return whether the input and output fingerprints match the job's completion marker."""
    document_name = JOBS[job_name].DOCUMENT
    if not (
        folder.exists(_completion_marker_path(job_name))
        and folder.exists(document_name)
    ):
        return False
    marker = json.loads(folder.read_text(_completion_marker_path(job_name)))
    output_fingerprint = compute_fingerprint(spark, [folder.locate(document_name)])
    return (marker["inputs"], marker["document"]) == (
        input_fingerprint,
        output_fingerprint,
    )


def _run_job(
    network: Network, folder: Folder, job_name: str, input_fingerprint: str, args: tuple
) -> None:
    spark, job = network.spark, JOBS[job_name]
    if _is_up_to_date(spark, folder, job_name, input_fingerprint):
        _log.info("Skipping %s: %s is up to date", job_name, job.DOCUMENT)
        return
    result = job.run(network, folder.path, *args)
    document_path = folder.locate(job.DOCUMENT)
    marker = {
        "job": job_name,
        "output_name": job.DOCUMENT,
        "n_clean_rows": result.count_clean_rows(),
        "n_entries": result.count_entries(),
        "inputs": input_fingerprint,
        "document": compute_fingerprint(spark, [document_path]),
    }
    folder.write_text(_completion_marker_path(job_name), json.dumps(marker))
    _log.info("Wrote %s", document_path)


def run_jobs(
    network: Network,
    output_dir: str,
    job_names: Sequence[str] = tuple(JOBS),
    questions: Questions = Questions(),
) -> DataFrame:
    """Run the named jobs and return a manifest with one row per output document.

    All inputs are validated before anything is written, and each raw feed is cleaned once for all
    jobs. Each job writes a completion marker and is skipped on later runs as long as its inputs,
    settings and output document still match that marker.
    """
    if unknown_jobs := [name for name in job_names if name not in JOBS]:
        raise ValueError(f"Unknown jobs {unknown_jobs}; choose from {list(JOBS)}")
    job_args = {
        name: (questions,) if JOBS[name] is report else () for name in job_names
    }
    # Fingerprint first, so a file that arrives mid-run is detected as a change on the next run.
    fingerprints = {
        name: compute_fingerprint(network.spark, map(network.path, JOBS[name].NEEDS))
        for name in job_args
    }
    for name, args in job_args.items():
        JOBS[name].check(network, *args)
    network, folder = network.cleaning_once(), Folder(network.spark, output_dir)
    for name, args in job_args.items():
        _run_job(
            network,
            folder,
            name,
            repr((fingerprints[name], network.inputs.time_formats, *args)),
            args,
        )
    marker_paths = [folder.locate(_completion_marker_path(name)) for name in job_args]
    return network.spark.read.json(marker_paths, _MANIFEST_SCHEMA)
