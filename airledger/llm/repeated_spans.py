"""Exact substring deduplication by super-k-mer partitioning.

Identical word windows have the same minimiser, so they are shuffled to the same bucket.
Consecutive windows usually share a minimiser and are packed into one string, as in k-mer counters
(Deorowicz et al., "KMC 2", 2015). Hashes are only used for partitioning; windows are compared by
their words.

Buckets emit the windows that occur exactly *once*. Each of those has a single position, so
duplicate passages can be aggregated into one row before the shuffle without tracking positions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from airledger.distributed.frames import materialize_as_parquet
from airledger.llm.corpus import ROW_KEY_TYPE, select_keyed_texts
from airledger.llm.kernels import superkmers

# Maximum number of hot buckets to split. Any left unsplit holds at most a millionth of all super-k-mers.
_MAX_HOT_BUCKETS = 1_000_000

_RUN_SCHEMA = f"row {ROW_KEY_TYPE}, start int, n_windows int"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: int, length: int>>, text string"
)


def _singleton_position() -> list[Column]:
    """Return aggregates for the position of a group's only member. Not meaningful for larger groups."""
    row_key = struct(
        F.min("row.doc_id").alias("doc_id"), F.min("row.text_hash").alias("text_hash")
    )
    return [row_key.alias("row"), F.min("start").alias("start")]


def _find_singletons_and_hot_buckets(
    docs: DataFrame, window: int, bucket_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the super-k-mers in singleton buckets and the minimisers of oversized buckets.

    Singletons make up most of a corpus. Their windows are unique, so their text need not be shuffled.
    """
    superkmer_metadata = docs.mapInArrow(
        partial(superkmers.outline, window=window),
        f"minimiser bigint, n_places bigint, {_RUN_SCHEMA}",
    )
    buckets = superkmer_metadata.groupBy("minimiser").agg(
        F.sum("n_places").alias("size"),
        *_singleton_position(),
        F.min("n_windows").alias("n_windows"),
    )
    singleton_or_hot = buckets.where(f"size = 1 OR size > {bucket_rows}")
    singleton_or_hot = materialize_as_parquet(
        singleton_or_hot.withColumn("minimiser", expr("if(size > 1, minimiser, NULL)"))
    )
    hot_buckets = singleton_or_hot.where("size > 1").select("minimiser", "size")
    n_hot, total_size = hot_buckets.selectExpr("count(*)", "sum(size)").first()
    if n_hot > _MAX_HOT_BUCKETS:
        hot_buckets = hot_buckets.where(col("size") > total_size / _MAX_HOT_BUCKETS)
    return singleton_or_hot.where("size = 1"), np.sort(
        hot_buckets.toArrow()["minimiser"].to_numpy()
    )


def _find_unique_runs_in_buckets(
    docs: DataFrame, window: int, hot: np.ndarray
) -> DataFrame:
    """Find runs of unique windows among super-k-mers that share a minimiser."""
    packed = docs.mapInArrow(
        partial(superkmers.pack, window=window, hot=hot),
        f"bucket bigint, text string, copies bigint, row {ROW_KEY_TYPE}, start int",
    )
    deduplicated = packed.groupBy("bucket", "text").agg(
        F.sum("copies").alias("copies"), *_singleton_position()
    )
    buckets = deduplicated.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(superkmers.unique_windows, window=window), _RUN_SCHEMA
    )


def _collect_runs_per_document(runs: DataFrame, output_col: str) -> DataFrame:
    return runs.groupBy("row").agg(
        collect_list(struct("start", "n_windows")).alias(output_col)
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, bucket_rows: int = 500
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one document, and duplicate rows count as separate occurrences.
    Nothing is removed from a text shorter than one window; a null text has no words.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    spans as zero-based word offsets, and ``text``, the remaining words joined by single spaces.

    Buckets with more than ``bucket_rows`` super-k-mers are split; this does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    docs = select_keyed_texts(docs)
    singletons, hot_minimisers = _find_singletons_and_hot_buckets(
        docs, window, bucket_rows
    )
    docs = docs.join(_collect_runs_per_document(singletons, "unique"), "row", "left")
    bucket_runs = _collect_runs_per_document(
        _find_unique_runs_in_buckets(docs, window, hot_minimisers), "counted"
    )
    docs_with_runs = docs.join(bucket_runs, "row", "left").selectExpr(
        "row", "text", "flatten(array_compact(array(unique, counted))) AS unique"
    )
    return docs_with_runs.mapInArrow(
        partial(superkmers.remove, window=window), _RESULT_SCHEMA
    )
