"""Resolve multiple records for the same station and timestamp, and merge data logger uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct

from airledger.distributed.frames import drop_null_rows
from airledger.functions.bands import band_level
from airledger.operators.cleaning import STATUS_KEY
from airledger.operators.lookup import with_limits
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.schema import MOMENT_KEY, POLLUTANTS, SERIES_KEY

_UPLOAD_LINE_KEY = ["upload_id", "line_no"]


def mark_first_statuses(upload_lines: DataFrame) -> DataFrame:
    """Flag the first valid uploaded log line per station, timestamp and item with ``is_first``.

    The flags are joined back on upload ID and line number, which are unique even if a key repeats.
    """
    first_lines = (
        drop_null_rows(upload_lines, *STATUS_KEY, "status")
        .groupBy(*STATUS_KEY)
        .agg(F.min(struct(*_UPLOAD_LINE_KEY)).alias("origin"))
        .selectExpr("origin.*", "true AS is_first")
    )
    return upload_lines.join(first_lines, _UPLOAD_LINE_KEY, "left").fillna(
        {"is_first": False}
    )


def get_latest_measurements(df: DataFrame, order_by: Column) -> DataFrame:
    """Return the pollutant values of the latest row per station and timestamp, by ``order_by``."""
    sequenced = drop_null_rows(df, *MOMENT_KEY).withColumn("arrival", order_by)
    return sequenced.groupBy(*MOMENT_KEY).agg(
        *for_each_pollutant("max_by({p}, arrival) AS {p}")
    )


def build_upload_upserts(target: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Build the upserts that merge uploaded lines into stored measurements, with their ``action``.

    The last line per station and timestamp is used. Nulls never overwrite stored values.
    """
    value_columns = list(POLLUTANTS.values())
    uploaded = get_latest_measurements(upload_lines, struct(*_UPLOAD_LINE_KEY))
    has_changes = " OR ".join(
        f"({p} IS NOT NULL AND NOT {p} <=> old.{p})" for p in value_columns
    )
    action = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN {has_changes} THEN 'updated' ELSE 'unchanged' END AS action"""
    existing = target.select(*MOMENT_KEY, struct(*value_columns).alias("old")).hint(
        "merge"
    )
    merge_exprs = for_each_pollutant("coalesce({p}, old.{p}) AS {p}")
    return uploaded.join(existing, list(MOMENT_KEY), "left").select(
        *MOMENT_KEY, *merge_exprs, expr(action)
    )


def build_feed_upserts(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Build the upserts that merge the feed's `get_latest_measurements` into stored measurements.

    For rows already merged with an upload, the feed only fills values that are still null.
    """
    value_columns = list(POLLUTANTS.values())
    existing = target.select(
        *MOMENT_KEY, "action", struct(*value_columns).alias("old")
    ).hint("merge")
    merge_exprs = for_each_pollutant(
        "if(action = 'kept', {p}, coalesce(old.{p}, {p})) AS {p}"
    )
    merged = latest.join(existing, list(MOMENT_KEY), "left").fillna({"action": "kept"})
    merged = merged.select(*MOMENT_KEY, *merge_exprs, "action", "old")
    return merged.where(~struct(*value_columns).eqNullSafe(col("old"))).drop("old")


def summarise_revisions(measurements: DataFrame, lookup: DataFrame) -> DataFrame:
    """Summarise changes between each timestamp's first and last value, per station and pollutant.

    ``measurements`` must be cleaned first, so that a redelivered duplicate cannot undo a revision.
    """
    first_last_values = measurements.groupBy(*MOMENT_KEY).agg(
        *for_each_pollutant(
            "min_by({p}, nvl2({p}, ingest_seq, NULL)) AS {p}_first",
            "max_by({p}, nvl2({p}, ingest_seq, NULL)) AS {p}_last",
        )
    )
    readings = unpivot_pollutants(
        first_last_values, ["station_code"], first="{p}_first", last="{p}_last"
    )
    band_changed = band_level(col("first")) != band_level(col("last"))
    return (
        with_limits(drop_null_rows(readings, "first"), lookup)
        .withColumn("change", expr("if(last != first, abs(last - first), NULL)"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_times"),
            count("change").alias("n_revised"),
            count_if(band_changed).alias("n_band_changes"),
            avg("change").alias("mean_change"),
            F.max("change").alias("max_change"),
        )
    )
