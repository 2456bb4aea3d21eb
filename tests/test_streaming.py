"""Tests for streaming failure recovery and handling of late or out-of-order data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger import Network, Table, cli
from airledger.models.forecast import fit_models, forecast_next_hours
from airledger.models.forecast_errors import compute_daily_errors
from airledger.plans import air, streams
from airledger.schema import FEEDS
from airledger.streaming.base import StreamJob
from airledger.streaming.bulletins import HourlyBulletins
from airledger.streaming.matching import ValidDailyMeans, VeryBadAlerts
from airledger.streaming.measurements import (
    CleanMeasurements,
    ForecastErrors,
    ForecastRefresh,
)
from airledger.streaming.replay import replay
from airledger.streaming.statuses import (
    CurrentStatus,
    FaultSessions,
    StationFaultCounts,
)
from tests.compare import assert_same, parametrize_plans, stated
from tests.networks import HOUR, DEFAULT_POLLUTANTS, write_network, write_table
from tests.recording import PlanRecorder

MIDNIGHT = datetime(2023, 3, 12)


def run_with_fault_injection(job: StreamJob, source_dir: str) -> None:
    """Run the job on out-of-order, partly duplicated feeds, failing and restarting it once.

    The failure occurs after a batch is applied but before Spark commits it to the checkpoint.
    """
    inbox = Path(job.folder) / "inbox"
    original_apply = job.apply
    batches_to_fail = [1]

    def apply_then_fail(batch_df, batch):
        original_apply(batch_df, batch)
        if batch.number in batches_to_fail:
            raise RuntimeError(f"stopped after batch {batches_to_fail.pop()}")

    job.apply = apply_then_fail
    for delivery in (0, 1):
        for feed_index, layout in enumerate(job.feeds):
            table = pq.read_table(f"{source_dir}/{layout.name}.parquet")
            offset = (delivery + feed_index) % 2 * table.num_rows * 2 // 5
            (inbox / layout.name).mkdir(parents=True, exist_ok=True)
            chunk = table.slice(offset, table.num_rows * 3 // 5 + 1)
            pq.write_table(chunk, inbox / layout.name / f"{delivery}.parquet")
        if delivery:
            with pytest.raises(StreamingQueryException, match="stopped after batch 1"):
                job.start(str(inbox)).awaitTermination()
        job.start(str(inbox)).awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (StationFaultCounts, "stream_station_fault_counts"),
        (CurrentStatus, "stream_current_status"),
        (FaultSessions, "stream_fault_sessions"),
    ],
)
def test_log_streams_resume(spark, data, tmp_path, job_class, statement):
    run_with_fault_injection(job_class(spark, tmp_path), data["messy"])
    assert_same(job_class(spark, tmp_path).result(), stated(data["messy"], statement))


def test_forecast_refresh_resumes(spark, data, tmp_path):
    job = ForecastRefresh(spark, tmp_path)
    run_with_fault_injection(job, data["messy"])
    expected = forecast_next_hours(fit_models(Network(spark, data["messy"]).history))
    assert_same(job.result(), expected.toArrow())


def test_frozen_models_persist_across_restarts(spark, data, tmp_path):
    network = Network(spark, data["messy"])
    ForecastErrors(spark, tmp_path).freeze(network.measurements)
    job = ForecastErrors(spark, tmp_path).freeze(network.measurements.limit(0))
    run_with_fault_injection(job, data["messy"])
    models = fit_models(network.history.where("year(ts) < 2023"))
    expected = compute_daily_errors(network.history.where("year(ts) >= 2023"), models)
    assert_same(job.result(), expected.toArrow())


def test_interrupted_backfill_resumes_from_checkpoint(spark, data, tmp_path):
    class FailingJob(StationFaultCounts):
        def apply(self, batch_df, batch):
            assert batch.number == 0, "stopped"
            super().apply(batch_df, batch)

    network = Network(spark, data["messy"])
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(FailingJob(spark, tmp_path), network)
    counts = replay(StationFaultCounts(spark, tmp_path), network)
    assert_same(counts, stated(data["messy"], "stream_station_fault_counts"))


class FeedWriter:
    """Writes synthetic rows to a job's input feeds, one file per feed on each call."""

    def __init__(self, folder: Path):
        self.path = folder / "inbox"
        self._sent = 0

    def deliver(self, measurements=(), log=()) -> str:
        for layout, rows in zip(FEEDS, (measurements, log)):
            sequenced_rows = [
                (self._sent + index, *row) for index, row in enumerate(rows)
            ]
            staging_path = self.path / layout.name / "_incoming"
            write_table(staging_path, layout, sequenced_rows)
            staging_path.rename(staging_path.with_name(f"{self._sent}.parquet"))
        self._sent += 1000
        return str(self.path)


def test_late_fault_merges_two_sessions(spark, tmp_path):
    inbox = FeedWriter(tmp_path)
    command = [
        "stream",
        "fault_sessions",
        "--inbox",
        str(inbox.path),
        "--out",
        str(tmp_path),
    ]
    inbox.deliver(log=[(MIDNIGHT + hour * HOUR, 1, 1, 8) for hour in (-1, 3, 9)])
    cli.main(command)
    assert Table(spark, tmp_path / "result").read().count() == 3

    inbox.deliver(log=[(MIDNIGHT + HOUR, 1, 2, 9), (MIDNIGHT + 3 * HOUR, 1, None, 8)])
    cli.main(command)
    merged_session = (1, MIDNIGHT - HOUR, MIDNIGHT + 3 * HOUR, 3, 2, True)
    separate_session = (1, MIDNIGHT + 9 * HOUR, MIDNIGHT + 9 * HOUR, 1, 1, False)
    assert_same(
        FaultSessions(spark, tmp_path).result(), [merged_session, separate_session]
    )


def test_late_row_does_not_overwrite_current_status_in_running_query(spark, tmp_path):
    job = CurrentStatus(spark, tmp_path)
    inbox = FeedWriter(tmp_path)
    query = job.start(
        inbox.deliver(log=[(MIDNIGHT, 1, 1, 9)]), every="1 second", max_files=1
    )
    try:
        query.processAllAvailable()
        inbox.deliver(log=[(MIDNIGHT - HOUR, 1, 1, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(job.result(), [(1, 1, MIDNIGHT, 9, MIDNIGHT - HOUR, MIDNIGHT)])


def test_alert_is_emitted_before_status_arrives(spark, data, tmp_path):
    job = VeryBadAlerts(Network(spark, data["empty"]).lookup, tmp_path)
    inbox = FeedWriter(tmp_path)
    alert = (1, "SO2", MIDNIGHT.date(), MIDNIGHT, 0.5)
    job.start(inbox.deliver(measurements=[(MIDNIGHT, 1, 0.5, 0.08)])).awaitTermination()
    assert_same(job.result(), [(*alert, False)])
    job.start(inbox.deliver(log=[(MIDNIGHT, 1, 1, 0)])).awaitTermination()
    assert_same(job.result(), [(*alert, True)])


def test_bulletins_are_published_once_and_late_rows_become_corrections(
    spark, data, tmp_path
):
    job = HourlyBulletins(Network(spark, data["empty"]).lookup, tmp_path)
    inbox = FeedWriter(tmp_path)

    def ingest(*readings):
        rows = [
            (MIDNIGHT + hour * HOUR, station, value)
            for hour, station, value in readings
        ]
        job.start(
            inbox.deliver(rows, [(*row[:2], 1, 0) for row in rows])
        ).awaitTermination()
        return job.result().selectExpr("hour(hour_ts) AS hour", "n_stations", "band")

    # Station 3's clock is two years ahead; this skew must not close earlier hourly windows.
    first = ingest(
        (0, 1, 0.001), (1, 1, 0.001), (4, 1, 0.004), (4, 2, 0.004), (17_520, 3, 0.001)
    )
    assert_same(first, [(0, 1, "Good")])
    second = ingest((0, 1, 0.001), (0, 2, 0.9), (1, 2, 0.02), (5, 1, 0.9))
    assert_same(second, [(0, 1, "Good"), (1, 2, "Bad")])
    assert job.flush().count() == job.flush().count() == 5
    assert ingest((5, 2, 0.1), (0, 2, 0.9), (6, 1, 0.001), (10, 1, 0.001)).count() == 6
    corrections = job.corrections.read().select("ts", "station_code", "value")
    assert_same(corrections, [(MIDNIGHT, 2, 0.9), (MIDNIGHT + 5 * HOUR, 2, 0.1)])


def write_small_network(folder: Path, *stations: int) -> str:
    return write_network(
        folder,
        measurements=[(MIDNIGHT, station, 0.001) for station in stations],
        instrument_log=[(MIDNIGHT, station, 1, 0) for station in stations],
        pollutants=DEFAULT_POLLUTANTS,
    )


def test_stream_loses_no_data_after_batch_load_or_input_change(spark, tmp_path):
    out = str(tmp_path / "out")
    air.daily_station_means(spark, write_small_network(tmp_path / "batch", 1), out)
    streams.stream_valid_daily_means(
        spark, write_small_network(tmp_path / "feeds", 2), out
    )
    means = streams.stream_valid_daily_means(
        spark, write_small_network(tmp_path / "feeds", 2, 3), out
    )
    assert_same(means.select("station_code", "n_readings"), [(1, 1), (2, 1), (3, 1)])


@pytest.mark.parametrize(
    ("job_class", "count"), [(FaultSessions, "n_times"), (StationFaultCounts, "n_rows")]
)
def test_small_batch_scans_only_affected_station_and_day(
    spark, tmp_path, job_class, count
):
    job = job_class(spark, tmp_path)
    inbox = FeedWriter(tmp_path)
    ongoing_faults = [
        (MIDNIGHT - hour * HOUR, station, 1, 8)
        for hour in range(480)
        for station in (1, 2)
    ]
    job.start(inbox.deliver(log=ongoing_faults)).awaitTermination()
    # Deliberately corrupt the earlier day partitions so that reading any of them fails.
    for file in tmp_path.glob("archive/*/*/day=*/*.parquet"):
        if file.parent.name != f"day={MIDNIGHT.date()}":
            file.write_text("not Parquet")
    with PlanRecorder() as recorder:
        plans = recorder.start()
        job.start(inbox.deliver(log=[(MIDNIGHT + HOUR, 1, 1, 8)])).awaitTermination()
    assert any("EqualTo(station_code,1)" in plan for plan in plans)
    assert_same(job.result().groupBy("station_code").sum(count), [(1, 481), (2, 480)])
