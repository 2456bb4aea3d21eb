"""Shared helpers for the corpus operators: text sanitisation, row keys and bounded sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    log2,
    make_valid_utf8,
    struct,
    xxhash64,
)

from airledger.distributed.frames import broadcast_if_small, join_summary, materialize
from airledger.functions.numeric import uniform_hash

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# A sample undershoots its limit by at most one histogram bucket, about 1% of the limit.
_SLICES_PER_DOUBLING = 64


def sanitize_text(text_col: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a document join key that tolerates null and duplicate ids.

    Only rows with the same id and text share a key, and every operator treats those identically.
    """
    return struct(
        col(id_col).cast("long").alias("doc_id"),
        xxhash64(col(text_col).cast("string")).alias("text_hash"),
    )


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitised ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `row_key` as ``row``, along with the sanitised ``text``."""
    return docs.select(row_key().alias("row"), sanitize_text().alias("text"))


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select the `row_key` as ``row`` and a struct of all columns as ``document``."""
    return docs.select(row_key().alias("row"), struct("*").alias("document"))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow, cheap-to-count lookup table: broadcast it if small, else split skewed keys."""
    return join_summary(df, broadcast_if_small(lookup_df), on, how)


def sample_per_group(
    df: DataFrame, group_col: str, hash_cols: Sequence[str], limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows per group, deterministically by a hash of ``hash_cols``.

    Each group is deduplicated on these columns. The hash, from 0 to 1, is added as ``draw``.
    The sampling threshold comes from a log-scale histogram of the hashes, so no group is sorted.
    """
    df = df.withColumn("draw", uniform_hash(*hash_cols))
    buckets = df.groupBy(group_col, floor(_SLICES_PER_DOUBLING * log2("draw"))).agg(
        count_distinct("draw").alias("n"), F.max("draw").alias("cut")
    )
    buckets = buckets.withColumn(
        "n", F.sum("n").over(Window.partitionBy(group_col).orderBy("cut"))
    )
    thresholds = (
        buckets.where(col("n") <= limit)
        .groupBy(group_col)
        .agg(F.max("cut").alias("cut"))
    )
    sampled_df = join_lookup(df, materialize(thresholds), [group_col], "inner").where(
        "draw <= cut"
    )
    return sampled_df.dropDuplicates([group_col, "draw"]).drop("cut")
