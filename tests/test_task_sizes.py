"""Per-station, per-timestamp aggregates are spread over more partitions as the feeds grow."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from airledger import Network
from airledger.plans import air
from tests.compare import assert_same, get_physical_plan, parametrize_plans
from tests.networks import HOUR, DEFAULT_POLLUTANTS, write_network

STATION_HOURS = [
    (datetime(2023, 1, 2) + n * HOUR, station)
    for n in range(240)
    for station in range(40)
]

STATION_HOUR_JOBS = [
    "hourly_variability",
    "airshed_groups",
    "similar_stations",
    "concentration_rollup",
    "air_quality_report_job",
    "station_yearly_report",
    "concentration_trends",
    "exceedance_days",
    "hourly_station_means",
    "hourly_worst_band",
    "mean_of_daily_means",
    "network_pollution_events",
    "next_hour_forecast",
    "pollutant_correlations",
    "pollution_episodes",
    "valid_history_forecast",
    "weekend_effect",
    "worst_station_days",
    "year_over_year_change",
    "rolling_exposure_means",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_network(
        tmp_path_factory.mktemp("moments"),
        measurements=[(*station_hour, 0.01) for station_hour in STATION_HOURS],
        instrument_log=[(*station_hour, 1, 0) for station_hour in STATION_HOURS],
        pollutants=DEFAULT_POLLUTANTS,
    )


def test_large_feeds_are_split_into_small_partitions(spark, folder, monkeypatch):
    network = Network(spark, folder)
    monkeypatch.setattr(network, "feed_bytes", lambda: 200 << 20)
    partition_totals = (
        network.moments().groupBy(spark_partition_id()).sum("so2_weight").collect()
    )
    sizes = [size for _, size in partition_totals]
    assert sum(sizes) == len(STATION_HOURS) and max(sizes) < len(STATION_HOURS) / 20


def test_hourly_aggregation_reuses_existing_partitioning(spark, folder):
    last_shuffle = re.search(
        "Exchange .*", get_physical_plan(Network(spark, folder).hourly())
    )[0]
    assert "REPARTITION_BY_NUM" in last_shuffle


def test_hourly_worst_band_reuses_existing_partitioning(spark, folder):
    worst_band_df = air.hourly_worst_band(spark, folder)
    last_shuffle = re.search(
        "Exchange hashpartitioning.station_code.*", get_physical_plan(worst_band_df)
    )[0]
    assert "REPARTITION_BY_NUM" in last_shuffle
    assert_same(
        worst_band_df,
        [(station, hour, "Bad", "SO2", 1) for hour, station in STATION_HOURS],
    )


@parametrize_plans(*STATION_HOUR_JOBS, on=["messy"])
def test_repartitions_by_station_and_day_without_coalescing(run):
    repartition_pattern = (
        r"hashpartitioning\(station_code#\d+L, day#\d+, \d+\), REPARTITION_BY_NUM"
    )
    assert any(
        re.search(repartition_pattern, plan) for plan in (*run.stored_steps, run.plan)
    )
