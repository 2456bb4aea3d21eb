"""Ingestion, cleaning and data quality reporting for feeds and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.distributed.frames import union_all
from airledger.functions.clock import floor_hour
from airledger.jobs import ingest
from airledger.jobs.backfill import Backfill
from airledger.jobs.store import Store, load_feeds
from airledger.network import Network
from airledger.operators import feed_quality, labelling, validity
from airledger.operators.cleaning import STATUS_KEY
from airledger.operators.lookup import with_item_names
from airledger.operators.revisions import mark_first_statuses, summarise_revisions
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source
from airledger.sources.tables import Table


def _stored(df: DataFrame, out: str | None, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    return (
        Table(spark, resolve_output_folder(spark, out), partition_by=partition_by)
        .replace(df)
        .read()
    )


def csv_upload_audit(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Validate each uploaded CSV file and quarantine those that cannot be loaded."""
    return ingest.quarantine_uploads(
        Network(spark, data).uploads, resolve_output_folder(spark, out)
    )


def read_measurement_csv(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Load all accepted measurement uploads into one typed table, recording each row's source."""
    return _stored(Network(spark, data).uploaded("measurement"), out)


def read_instrument_csv(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Load all accepted log uploads into one table, flagging the first status per key."""
    uploaded_log = Network(spark, data).uploaded("instrument").drop("remark")
    return _stored(mark_first_statuses(uploaded_log), out)


def merge_uploaded_measurements(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Write the latest values per station and timestamp, then upsert the uploaded measurements."""
    network = Network(spark, data)
    table = ingest.store_latest_measurements(
        network.clean_measurements, resolve_output_folder(spark, out)
    )
    return ingest.upsert_uploads(table, network.uploaded("measurement")).read()


def load_store(spark: SparkSession, data: Source, out: str | None = None) -> DataFrame:
    """Clean and load both feeds into a reusable store, and return a daily row count audit."""
    network = Network(spark, data)
    store = Store(spark, resolve_output_folder(spark, out))
    pollutant_lines = network.pollutant_lines
    load_audit = load_feeds(network, store)
    store.complete(pollutant_lines)
    return load_audit


def outage_backfill_job(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Backfill gaps in a store from data logger readouts and return the restated daily means.

    The store is loaded from the feeds first, unless ``out`` already contains a complete one.
    """
    network = Network(spark, data)
    store = Store(spark, resolve_output_folder(spark, out))
    return Backfill(store if store.is_complete() else store.fill(network)).run(network)


def pollutant_lookup(spark: SparkSession, data: Source) -> DataFrame:
    """Return one code and one set of band thresholds per name in the pollutant file."""
    return Network(spark, data).lookup.drop("first_line")


def clean_measurements(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Write the typed, deduplicated measurements that have a timestamp and station."""
    return _stored(Network(spark, data).clean_measurements, out)


def complete_measurements(spark: SparkSession, data: Source) -> DataFrame:
    """Return the forecast training data: clean rows with all six values, plus calendar features."""
    return Network(spark, data).history.drop("remark")


def clean_instrument_log(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Write the typed, deduplicated log rows that have a timestamp, station and status."""
    return _stored(Network(spark, data).clean_log, out)


def training_statuses(spark: SparkSession, data: Source) -> DataFrame:
    """Return the fault model training labels: the first status per station, timestamp and item."""
    network = Network(spark, data)
    return with_item_names(network.statuses, network.lookup).select(
        *STATUS_KEY,
        "status",
        "item_name",
        floor_hour("ts").alias("hour_ts"),
        "ingest_seq",
    )


def valid_readings(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Write the readings with a normal instrument status, partitioned by pollutant and month."""
    network = Network(spark, data)
    pairs = validity.join_valid_status_pairs(
        network.clean_measurements, network.log, network.lookup
    )
    return _stored(pairs, out, "item_name", "month_start").drop("month_start")


def rejected_rows(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Quarantine every raw row dropped during cleaning, with its rejection reason."""
    rejected = ingest.quarantine_invalid_rows(
        Network(spark, data), resolve_output_folder(spark, out)
    )
    return rejected.select("source", "ingest_seq", "reason", "duplicate_of")


def cell_quality_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Count null, malformed and negative values per raw column to show what casting discards."""
    network = Network(spark, data)
    profiles = (
        feed_quality.profile_columns(network.raw_feed(feed), feed)
        for feed in network.feeds
    )
    return union_all(profiles)


def conflicting_statuses(spark: SparkSession, data: Source) -> DataFrame:
    """Find conflicting statuses per moment. Statistics use all; fault models use only the first."""
    return feed_quality.find_status_conflicts(Network(spark, data).log)


def measurement_revisions(spark: SparkSession, data: Source) -> DataFrame:
    """Summarise the frequency and size of revisions to show how reliable initial values are."""
    network = Network(spark, data)
    return summarise_revisions(network.clean_measurements, network.lookup)


def reading_status_reconciliation(spark: SparkSession, data: Source) -> DataFrame:
    """Count valid, faulty and unmatched readings, and statuses with no matching reading."""
    network = Network(spark, data)
    presence = labelling.build_presence_masks(
        network.measurements, network.log, network.lookup
    )
    return labelling.reconcile_feeds(presence)


def late_arrivals(spark: SparkSession, data: Source) -> DataFrame:
    """Measure each station's out-of-order lateness to show when results can be finalised."""
    network = Network(spark, data)
    return union_all(
        feed_quality.compute_lateness(network.raw(feed), feed) for feed in network.feeds
    )
