"""Tests for the store of clean tables and the analyses, reports and backfills that use it."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from airledger import InputError, Network, Store, Table
from airledger.plans import air, catalog, feeds
from tests.compare import assert_same, stated
from tests.networks import HOUR, DEFAULT_POLLUTANTS, frame, write_network

NOON = datetime(2023, 1, 2, 12)


@pytest.fixture(scope="module")
def store(spark, data, tmp_path_factory) -> Store:
    return Store(spark, tmp_path_factory.mktemp("store")).fill(
        Network(spark, data["messy"])
    )


def test_band_counts_use_stored_valid_readings(spark, store):
    files = air.quality_band_counts(spark, store.folder.path).inputFiles()
    assert set(re.findall(r"(\w+)/edition", str(files))) == {
        "valid_readings",
        "pollutants",
    }


def inject_failure_before_commit(monkeypatch, path: Path) -> None:
    original_commit = Table._commit

    def failing_commit(table, state, *args):
        if table._folder.path == str(path):
            raise KeyboardInterrupt
        return original_commit(table, state, *args)

    monkeypatch.setattr(Table, "_commit", failing_commit)


def test_partially_written_store_is_rejected(spark, data, tmp_path, monkeypatch):
    inject_failure_before_commit(monkeypatch, tmp_path / "instrument_log")
    with pytest.raises(KeyboardInterrupt):
        Store(spark, tmp_path).fill(Network(spark, data["empty"]))
    with pytest.raises(InputError, match="no complete store"):
        Store(spark, tmp_path).network()
    with pytest.raises(InputError, match="no complete store"):
        feeds.complete_measurements(spark, str(tmp_path))


def test_backfills_recover_from_interruption_and_accumulate(
    spark, tmp_path, monkeypatch
):
    def run_backfill(name, feed, content):
        folder = write_network(
            tmp_path / name,
            measurements=[(NOON, 1, 1.0), (NOON + HOUR, 1, 5.0)],
            instrument_log=[(NOON, 1, 1, 0), (NOON + 2 * HOUR, 1, 1, 0)],
            pollutants=DEFAULT_POLLUTANTS,
            csv_uploads=[
                (feed, "logger.csv", f"Measurement date,Station code,{content}")
            ],
        )
        changes = feeds.outage_backfill_job(spark, folder, str(tmp_path / "store"))
        return changes.drop("station_code", "item_name", "day")

    # Synthetic uploads: one fills a gap and tries to overwrite a reading, the other adds a status.
    readings = "first", "measurement", f"SO2\n{NOON + 2 * HOUR},1,3\n{NOON},1,99"
    statuses = (
        "second",
        "instrument",
        f"Item code,Instrument status\n{NOON + HOUR},1,1,0",
    )
    with monkeypatch.context() as patches, pytest.raises(KeyboardInterrupt):
        inject_failure_before_commit(patches, tmp_path / "store/restatements")
        run_backfill(*readings)
    assert_same(run_backfill(*readings), [(1, 2, 1.0, 2.0)])
    assert_same(run_backfill(*statuses), [(1, 3, 1.0, 3.0)])
    store = Store(spark, tmp_path / "store")
    assert_same(store.valid_readings.read().select("value"), [(1.0,), (3.0,), (5.0,)])
    assert_same(store.table("daily_means").read(), [(1, "SO2", NOON.date(), 3, 3.0)])
