"""Cleaning and deduplication of the parsed feeds.

Deduplication uses aggregation rather than window ranking. Partial aggregation collapses duplicates
within each task, so even a heavily duplicated row is shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from airledger.distributed.frames import add_optimizer_barrier, drop_null_rows
from airledger.functions.clock import calendar_features
from airledger.schema import MOMENT_KEY, POLLUTANTS

STATUS_KEY = (*MOMENT_KEY, "item_code")


def get_dedup_columns(df: DataFrame) -> list[str]:
    """Return the deduplication key: every column except ``ingest_seq``."""
    return [column for column in df.columns if column != "ingest_seq"]


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, keeping the earliest ingested copy."""
    deduplicated = df.groupBy(*get_dedup_columns(df)).agg(
        F.min("ingest_seq").alias("ingest_seq")
    )
    return deduplicated.selectExpr(*df.columns)


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep rows of either feed with a non-null timestamp, station and (for the log) status."""
    return drop_null_rows(
        df, *(column for column in (*MOMENT_KEY, "status") if column in df.columns)
    )


def clean(df: DataFrame) -> DataFrame:
    """Filter either feed to its usable rows and deduplicate them.

    Rows that share a station and timestamp but differ in a value, status or remark are all kept.
    """
    return deduplicate(filter_usable_rows(df))


def complete(measurements: DataFrame) -> DataFrame:
    """Keep usable measurements in which all six pollutant values are non-null."""
    return drop_null_rows(
        add_optimizer_barrier(filter_usable_rows(measurements)), *POLLUTANTS.values()
    )


def build_forecast_history(measurements: DataFrame) -> DataFrame:
    """Deduplicate the complete measurements and add calendar features."""
    return deduplicate(complete(measurements)).withColumns(calendar_features())


def first_statuses(log: DataFrame) -> DataFrame:
    """Return the earliest ingested non-null status per station, timestamp and item."""
    return (
        drop_null_rows(log, *STATUS_KEY, "status")
        .groupBy(*STATUS_KEY)
        .agg(
            min_by("status", "ingest_seq").alias("status"),
            F.min("ingest_seq").alias("ingest_seq"),
        )
    )
