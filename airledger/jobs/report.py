"""The report job: six answers about the network, published as ``questions.json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, create_map, expr, lit, struct

from airledger.distributed.frames import materialize
from airledger.functions.bands import band_column
from airledger.jobs.outcome import JobResult
from airledger.jobs.store import Store
from airledger.network import Network
from airledger.operators.report import (
    Questions,
    build_network_report,
    build_reports_for_settings,
    round_answers,
)
from airledger.schema import (
    BANDS,
    FEEDS,
    INSTRUMENT_LOG,
    MEASUREMENTS,
    POLLUTANT_FILE,
    POLLUTANTS,
)
from airledger.sources.documents import to_json_members, entry_prefix, write_document
from airledger.sources.tables import Table

# Downstream consumers depend on this file name.
DOCUMENT = "questions.json"

# Required inputs, each mapped to the otherwise optional columns that this job needs.
NEEDS = {
    MEASUREMENTS: [],
    INSTRUMENT_LOG: [],
    POLLUTANT_FILE: ["good", "normal", "bad"],
}


def _build_non_null_map(columns: dict[str, str]) -> Column:
    """Build a map column from a key-to-column-name mapping, omitting null values."""
    map_args = ", ".join(f"'{key}', {column}" for key, column in columns.items())
    return expr(f"map_filter(map({map_args}), (key, value) -> value IS NOT NULL)")


def _build_report_entries() -> dict[str, Column]:
    return {
        "Q1": col("q1"),
        "Q2": _build_non_null_map({season: f"q2_{season}" for season in "1234"}),
        "Q3": col("q3"),
        "Q4": col("q4"),
        "Q5": col("q5"),
        "Q6": _build_non_null_map({band: f"q6_{band_column(band)}" for band in BANDS}),
    }


def check(network: Network, asked: Questions = Questions()) -> None:
    """Raise `InputError` if a required input or column is missing."""
    network.require(
        {**NEEDS, MEASUREMENTS: [POLLUTANTS[name] for name in asked.pollutants]}
    )


def run(network: Network, output_dir: str, asked: Questions = Questions()) -> JobResult:
    """Write the report document and return its answers as a single row."""
    check(network, asked)
    graded_df = network.graded_moments(*asked.pollutants)
    report = materialize(build_network_report(graded_df, network.faults, asked))
    if not report.first().q1:
        for feed in FEEDS:
            network.warn_if_rejected(feed)
    json_entries = [
        concat(
            entry_prefix(lit(i == 0)),
            to_json_members(create_map(lit(question), answer)),
        )
        for i, (question, answer) in enumerate(_build_report_entries().items())
    ]
    write_document(report.select(concat(*json_entries)), output_dir, DOCUMENT)

    def count_clean_rows() -> int:
        return network.clean_measurements.count() + network.clean_log.count()

    return JobResult(report, count_clean_rows, lambda: len(json_entries))


def run_from_store(store: Store, settings: DataFrame, output_dir: str) -> DataFrame:
    """Build a report per ``station_code`` and ``item_name`` in ``settings``, using only the store.

    Each report is the only file in its partition of the JSON table at ``output_dir``, so all are
    replaced atomically. For a single station with a separate pollutant per question, pass the
    store's network to `run`.
    """
    network = store.network()
    readings = store.valid_readings.read()
    answers = materialize(
        build_reports_for_settings(settings, readings, network.faults, network.lookup)
    )
    target = struct(
        *(
            answer.alias(question)
            for question, answer in _build_report_entries().items()
        )
    )
    partition_cols = ["item_name", "station_code"]
    documents = round_answers(answers).select(*partition_cols, target.alias("target"))
    Table(
        store.spark, output_dir, partition_by=partition_cols, file_format="json"
    ).replace(documents)
    return answers
