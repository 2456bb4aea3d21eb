"""Helpers for caching, materializing and joining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from airledger.session import resolve_output_folder, get_shared_folder

# Summary rows are at most a few hundred bytes each, so this many fit in any executor's memory.
MAX_BROADCAST_ROWS = 200_000


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate and projection pushdown.

    Without it, a downstream filter re-evaluates the expressions it depends on, such as cell
    parsing, and two uses of one DataFrame get different plans that cannot reuse shuffles.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a new temporary Parquet folder and read it back.

    This has more startup overhead than `materialize`, but is smaller and faster for large data.
    The folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(spark)
    rows.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if there are at most `MAX_BROADCAST_ROWS` rows.

    Triggers a count unless ``n_rows`` is given, so the input should be cheap to read twice.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def clear_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide the existing partitioning on ``key`` from the planner without changing the data.

    Adaptive query execution splits skewed join partitions only if both sides come directly from
    a shuffle and no downstream operator relies on the join's output partitioning.
    """
    return rows.withColumn(key, expr(f"greatest({key}, {key})"))


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary, keeping the join eligible for skew-join optimization."""
    return clear_partitioning(
        rows.join(clear_partitioning(summary, on[0]), list(on), how), on[0]
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most ``max_rows`` and those in larger groups.

    The second result is None if there are no larger groups. The input is read more than once,
    so it should be stored or materialized.
    """
    group_sizes = rows.groupBy(*keys).count()
    hot_keys = materialize(group_sizes.where(f"count > {max_rows}").drop("count"))
    if not (n_hot_keys := hot_keys.count()):
        return rows, None
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    return join_summary(rows, hot_keys, keys, "anti"), join_summary(
        rows, hot_keys, keys, "semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join in one shuffle. Inputs must be unique on ``keys``."""
    combined = union_all(dfs)
    agg_exprs = [
        expr(f"max({name}) AS {name}") for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*agg_exprs)


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))
