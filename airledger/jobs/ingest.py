"""Ingestion jobs: quarantine rejected rows and upsert data logger uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airledger.distributed.frames import broadcast_if_small, materialize, union_all
from airledger.network import Network
from airledger.operators.feed_quality import find_duplicate_groups, get_rejected_rows
from airledger.operators.revisions import (
    build_feed_upserts,
    get_latest_measurements,
    build_upload_upserts,
)
from airledger.schema import MOMENT_KEY
from airledger.sources.tables import Table
from airledger.sources.uploads import ACCEPTED, audit_uploads


def quarantine_invalid_rows(network: Network, path: str) -> DataFrame:
    """Quarantine the rows that cleaning drops from both feeds, with their values and the reason.

    Fails if the quarantined and clean row counts do not reconcile with each feed's raw row count.
    """
    rejected_dfs, signed_counts = [], []
    for layout in network.feeds:
        raw_df = network.raw_feed(layout)
        source_expr = f"'{layout.name}' AS source"
        duplicate_groups = materialize(find_duplicate_groups(raw_df, layout))
        rejected_dfs.append(
            get_rejected_rows(raw_df, layout, broadcast_if_small(duplicate_groups))
        )
        signed_counts.append(
            network.raw(layout).selectExpr(source_expr, "count(*) AS n")
        )
        signed_counts.append(duplicate_groups.selectExpr(source_expr, "-n_kept AS n"))
    quarantined_df = Table(network.spark, path).replace(union_all(rejected_dfs)).read()
    signed_counts.append(quarantined_df.selectExpr("source", "-1L AS n"))
    count_diffs = union_all(signed_counts).groupBy("source").agg(F.sum("n").alias("n"))
    if mismatch := count_diffs.where("n != 0").first():
        raise RuntimeError(
            f"Clean and rejected rows of {mismatch.source} miss its total by {mismatch.n}"
        )
    return quarantined_df


def quarantine_uploads(uploads: DataFrame, path: str) -> DataFrame:
    """Quarantine rejected uploads in full with their verdict, and return every upload's verdict."""
    audit_df = audit_uploads(uploads)
    Table(uploads.sparkSession, path).replace(
        audit_df.where(col("verdict") != ACCEPTED)
    )
    return audit_df.select("upload_id", "verdict", "n_lines")


def store_latest_measurements(clean_measurements: DataFrame, path: str) -> Table:
    """Upsert the most recently ingested values for each station and timestamp.

    If the table already exists, rows with other keys and values set by uploads are preserved.
    """
    latest_df = get_latest_measurements(clean_measurements, col("ingest_seq"))
    table = Table(latest_df.sparkSession, path, key=MOMENT_KEY)
    if table.exists():
        return table.add(build_feed_upserts(table.read(), latest_df))
    return table.replace(latest_df.withColumn("action", lit("kept")))


def upsert_uploads(table: Table, upload_lines: DataFrame) -> Table:
    """Upsert uploaded measurements atomically, writing only the keys present in the uploads."""
    return table.add(build_upload_upserts(table.read(), upload_lines))
