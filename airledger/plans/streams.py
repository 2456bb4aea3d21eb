"""Streaming jobs, each backfilled by replaying the stored feeds in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.network import Network
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source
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


def stream_clean_measurements(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Deduplicate and append incoming readings, quarantining invalid ones."""
    return replay(
        CleanMeasurements(spark, resolve_output_folder(spark, out)),
        Network(spark, data),
    )


def stream_valid_daily_means(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Join readings to statuses regardless of arrival order and update the daily means."""
    network = Network(spark, data)
    job = ValidDailyMeans(network.lookup, resolve_output_folder(spark, out))
    return replay(job, network).drop("min_value", "max_value")


def stream_station_fault_counts(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Maintain daily fault counts per station, ignoring redelivered rows."""
    return replay(
        StationFaultCounts(spark, resolve_output_folder(spark, out)),
        Network(spark, data),
    )


def stream_current_status(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Maintain the latest status per instrument. Late rows never overwrite a newer status."""
    return replay(
        CurrentStatus(spark, resolve_output_folder(spark, out)), Network(spark, data)
    )


def stream_fault_sessions(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Sessionize each station's faults so that operators get one ticket per incident."""
    return replay(
        FaultSessions(spark, resolve_output_folder(spark, out)), Network(spark, data)
    )


def stream_very_bad_alerts(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Raise daily alerts for Very bad readings immediately; confirm them when statuses arrive."""
    network = Network(spark, data)
    return replay(
        VeryBadAlerts(network.lookup, resolve_output_folder(spark, out)), network
    )


def stream_forecast_refresh(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Update each station's models and 24-hour forecast as readings arrive."""
    return replay(
        ForecastRefresh(spark, resolve_output_folder(spark, out)), Network(spark, data)
    )


def stream_forecast_errors(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Score incoming readings against frozen models to detect when a model needs refitting."""
    network = Network(spark, data)
    job = ForecastErrors(spark, resolve_output_folder(spark, out)).freeze(
        network.measurements
    )
    return replay(job, network)


def stream_hourly_bulletins(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Publish hourly network bands once, after a grace period, storing late readings separately."""
    network = Network(spark, data)
    job = HourlyBulletins(network.lookup, resolve_output_folder(spark, out))
    replay(job, network)
    return job.flush()
