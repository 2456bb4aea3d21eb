"""Shared fixtures for the Spark session, test datasets and end-to-end plan results."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from airledger.plans import catalog
from airledger.session import build_session
from tests.compare import PlanRun, get_physical_plan
from tests.networks import DEFAULT_POLLUTANTS, write_dirty_network, write_network
from tests.recording import PlanRecorder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone. No result may depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _DataSets(dict):
    def __missing__(self, scale: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to input folders. Only samples like ``sf0.01`` need ``TEST_DATA_DIR``."""
    return _DataSets(
        messy=write_dirty_network(tmp_path_factory.mktemp("messy")),
        empty=write_network(
            tmp_path_factory.mktemp("empty"), pollutants=DEFAULT_POLLUTANTS
        ),
    )


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest, spark: SparkSession, data: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run each plan required by the selected tests once, concurrently with the other tests."""
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    run_keys = dict.fromkeys(
        spec.params["run"] for spec in callspecs if "run" in spec.params
    )

    def execute_plan(name: str, dataset: str) -> PlanRun:
        steps = recorder.start()
        result = catalog()[name](spark, data[dataset])
        return PlanRun(
            name, data[dataset], result.toArrow(), get_physical_plan(result), steps
        )

    # Plans make thousands of short JVM calls, and each has to reacquire the GIL.
    sys.setswitchinterval(0.0002)
    with PlanRecorder() as recorder:
        pool = ThreadPoolExecutor(4)
        yield {key: pool.submit(execute_plan, *key) for key in run_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(
    request: pytest.FixtureRequest, started_runs: dict[tuple[str, str], Future]
) -> PlanRun:
    """Return the result for the plan and dataset selected by `parametrize_plans`."""
    return started_runs[request.param].result()
