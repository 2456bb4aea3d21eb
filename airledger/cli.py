"""Command-line interface. Inherits the master and Spark config when run by ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from airledger import plans
from airledger.errors import InputError
from airledger.jobs import report
from airledger.jobs.faults import HOLDOUT_TABLE
from airledger.jobs.runner import JOBS, run_jobs
from airledger.jobs.store import Store
from airledger.network import Network
from airledger.operators.report import Questions
from airledger.schema import LAYOUTS, POLLUTANTS, TIME_FORMAT
from airledger.session import build_session, configure_partitioning
from airledger.sources.inputs import Inputs
from airledger.sources.tables import Table
from airledger.streaming import bulletins, matching, measurements, statuses
from airledger.streaming.base import StreamJob


def _build_forecast_errors_job(network: Network, folder: str) -> StreamJob:
    job = measurements.ForecastErrors(network.spark, folder)
    return job if job.models.exists() else job.freeze(network.measurements)


_STREAM_JOB_FACTORIES: dict[str, Callable[[Network, str], StreamJob]] = {
    "clean_measurements": lambda net, out: measurements.CleanMeasurements(
        net.spark, out
    ),
    "forecast_refresh": lambda net, out: measurements.ForecastRefresh(net.spark, out),
    "forecast_errors": _build_forecast_errors_job,
    "station_fault_counts": lambda net, out: statuses.StationFaultCounts(
        net.spark, out
    ),
    "current_status": lambda net, out: statuses.CurrentStatus(net.spark, out),
    "fault_sessions": lambda net, out: statuses.FaultSessions(net.spark, out),
    "valid_daily_means": lambda net, out: matching.ValidDailyMeans(net.lookup, out),
    "very_bad_alerts": lambda net, out: matching.VeryBadAlerts(net.lookup, out),
    "hourly_bulletins": lambda net, out: bulletins.HourlyBulletins(net.lookup, out),
}


def _build_network(arguments: argparse.Namespace) -> Network:
    inputs = Inputs(
        arguments.data,
        time_formats=arguments.time_format or [TIME_FORMAT],
        quarantine=arguments.quarantine,
        upload_feed=arguments.upload_feed,
        **{name: getattr(arguments, name) for name in LAYOUTS},
    )
    network = Network(build_session(), inputs)
    configure_partitioning(network.spark, network.feed_bytes())
    return network


def _build_questions(arguments: argparse.Namespace) -> Questions:
    return Questions(*(getattr(arguments, field.name) for field in fields(Questions)))


def _handle_run(arguments: argparse.Namespace) -> None:
    network = _build_network(arguments)
    job_names = arguments.job or tuple(JOBS)
    run_jobs(network, arguments.out, job_names, _build_questions(arguments)).show(
        truncate=False
    )
    if "faults" in job_names:
        Table(network.spark, f"{arguments.out}/{HOLDOUT_TABLE}").read().orderBy(
            "label"
        ).show()


def _handle_report(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    if arguments.settings:
        settings = store.spark.read.parquet(arguments.settings)
        answers = report.run_from_store(store, settings, arguments.out)
    else:
        answers = report.run(
            store.network(), arguments.out, _build_questions(arguments)
        ).answers
    answers.show(truncate=False)


def _handle_plan(arguments: argparse.Namespace) -> None:
    network = _build_network(arguments)
    plan = plans.catalog()[arguments.name]
    options = {"out": arguments.out, "asked": _build_questions(arguments)}
    kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(plan).parameters
    }
    result = plan(network.spark, network.inputs, **kwargs)
    if arguments.out and "out" not in kwargs:
        result = Table(network.spark, arguments.out).replace(result).read()
    result.show(truncate=False)


def _handle_stream(arguments: argparse.Namespace) -> None:
    network = _build_network(arguments)
    job = _STREAM_JOB_FACTORIES[arguments.name](network, arguments.out)
    formats = network.inputs.time_formats
    job.start(
        arguments.inbox, arguments.every, arguments.max_files, formats
    ).awaitTermination()


def _handle_compact(arguments: argparse.Namespace) -> None:
    Table(build_session(), arguments.table).compact()


def _handle_list(_: argparse.Namespace) -> None:
    for name, plan in plans.catalog().items():
        print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airledger", description="Air-quality analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_group = input_parser.add_argument_group("inputs, as Parquet or CSV")
    input_group.add_argument(
        "--data", metavar="FOLDER", help="holds the inputs under their own names"
    )
    for name in LAYOUTS:
        input_group.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    input_group.add_argument(
        "--time-format",
        action="append",
        help=f"in place of {TIME_FORMAT}; may be repeated",
    )
    input_group.add_argument(
        "--quarantine", metavar="FOLDER", help="takes malformed CSV lines"
    )
    input_group.add_argument("--upload-feed", choices=("measurement", "instrument"))

    question_parser = argparse.ArgumentParser(add_help=False)
    question_group = question_parser.add_argument_group("what the report is about")
    question_group.add_argument(
        "--station", type=int, default=Questions.station, help="of question 2"
    )
    for number, field in zip((1, 2, 3, 6), fields(Questions)[1:]):
        question_group.add_argument(
            f"--{field.name}",
            choices=POLLUTANTS,
            default=field.default,
            help=f"question {number}",
        )

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_command(
        "run",
        _handle_run,
        "publish the report, forecast and fault documents",
        input_parser,
        question_parser,
    )
    run_parser.add_argument("--out", required=True, metavar="FOLDER")
    run_parser.add_argument(
        "--job", action="append", choices=JOBS, help="only this job; may be repeated"
    )

    report_parser = add_command(
        "report",
        _handle_report,
        "publish reports from a store of clean tables",
        question_parser,
    )
    report_parser.add_argument(
        "store", metavar="STORE", help="filled by the plan load_store"
    )
    report_parser.add_argument("--out", required=True, metavar="FOLDER")
    report_parser.add_argument(
        "--settings", metavar="PARQUET", help="of station_code and item_name"
    )

    plan_parser = add_command(
        "plan",
        _handle_plan,
        "run one analysis and show its first rows",
        input_parser,
        question_parser,
    )
    plan_parser.add_argument(
        "name", choices=plans.catalog(), metavar="NAME", help="see the list command"
    )
    plan_parser.add_argument(
        "--out", metavar="FOLDER", help="for what the plan stores, or else its rows"
    )

    stream_parser = add_command(
        "stream",
        _handle_stream,
        "keep a table current from arriving deliveries",
        input_parser,
    )
    stream_parser.add_argument("name", choices=_STREAM_JOB_FACTORIES)
    stream_parser.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="has a folder per feed"
    )
    stream_parser.add_argument("--out", required=True, metavar="FOLDER")
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, metavar="N", help="per feed and batch"
    )

    compact_parser = add_command(
        "compact", _handle_compact, "fold a stored table's parts into one"
    )
    compact_parser.add_argument("table", metavar="FOLDER")

    add_command("list", _handle_list, "name the ready-made analyses")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on an `InputError`."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except InputError as error:
        print(f"airledger: {error}", file=sys.stderr)
        return 1
    return 0
