"""Station and instrument health, based on reported statuses and anomalies in the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.network import Network
from airledger.operators import (
    coverage,
    drift,
    labelling,
    reliability,
    sensor_checks,
    sketches,
)
from airledger.operators.validity import unpivot_readings
from airledger.schema import MOMENT_KEY
from airledger.sources.inputs import Source


def station_fault_ranking(spark: SparkSession, data: Source) -> DataFrame:
    """Rank all stations by abnormal-data row count and by total fault count."""
    return reliability.rank_stations_by_faults(Network(spark, data).clean_log)


def fault_episodes(spark: SparkSession, data: Source) -> DataFrame:
    """Find each instrument's consecutive runs of the same fault and when it returned to normal."""
    return reliability.find_fault_episodes(Network(spark, data).statuses)


def instrument_reliability(spark: SparkSession, data: Source) -> DataFrame:
    """Compute availability, hours between failures and hours to repair for each instrument."""
    return reliability.compute_availability(Network(spark, data).statuses)


def status_transitions(spark: SparkSession, data: Source) -> DataFrame:
    """Count status transitions for each instrument type."""
    return reliability.count_status_transitions(Network(spark, data).statuses)


def station_wide_faults(spark: SparkSession, data: Source) -> DataFrame:
    """Find likely site faults, where three or more instruments at a station fail at once."""
    return reliability.find_site_faults(Network(spark, data).statuses)


def readings_by_status(spark: SparkSession, data: Source) -> DataFrame:
    """Summarise readings by status to show what the validity rule filters out."""
    network = Network(spark, data)
    labelled = labelling.with_statuses(
        network.clean_measurements, network.log, network.lookup
    )
    return labelling.summarise_values_by_status(labelled)


def reporting_gaps(spark: SparkSession, data: Source) -> DataFrame:
    """Find gaps in each station's readings and report whether its log continued during them."""
    network = Network(spark, data)
    return coverage.reporting_gaps(network.measurements, network.log)


def status_as_of_readings(spark: SparkSession, data: Source) -> DataFrame:
    """As-of join unmatched readings to their instrument's last status in the previous two hours."""
    network = Network(spark, data)
    return labelling.join_statuses_as_of(
        network.clean_measurements, network.log, network.lookup
    )


def stuck_sensor_runs(spark: SparkSession, data: Source) -> DataFrame:
    """Find instruments that repeat one value for at least five hours with a normal status."""
    network = Network(spark, data)
    return sensor_checks.find_stuck_runs(
        network.measurements, network.log, network.lookup
    )


def unflagged_outliers(spark: SparkSession, data: Source) -> DataFrame:
    """Find valid station-hours that are outliers against the rest of the network in that hour."""
    return sensor_checks.find_network_outliers(Network(spark, data).hourly())


def sensor_drift_changepoints(spark: SparkSession, data: Source) -> DataFrame:
    """Detect step changes and drift in normal-status readings relative to similar stations.

    Lists every instrument with a valid reading. Those marked ``confirmed`` need a site visit.
    """
    return drift.classify_instrument_changes(
        unpivot_readings(Network(spark, data).moments(), *MOMENT_KEY)
    )


def sampler_drift_changepoints(spark: SparkSession, data: Source) -> DataFrame:
    """Detect step changes and drift in samplers, which report one mean per day."""
    return drift.classify_instrument_changes(Network(spark, data).sampler_readings)


def approx_faulty_station_hours(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct station-hours and instruments per fault code from the raw log."""
    return sketches.estimate_distinct_fault_counts(Network(spark, data).faults)


def approx_frequent_faults(spark: SparkSession, data: Source) -> DataFrame:
    """Find frequent (instrument, fault code) pairs in the raw log, with estimated row counts."""
    return sketches.estimate_frequent_faults(Network(spark, data).faults)
