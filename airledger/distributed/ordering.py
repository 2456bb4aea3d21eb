"""Ranks, running aggregates and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    materialize,
    drop_null_rows,
    clear_partitioning,
)
from airledger.functions.numeric import uniform_hash

# Maximum number of rows from one group to sort in a single task.
MAX_ROWS_PER_TASK = 1_000_000

# At most about two million unique bigints differ only in this many low bits, so they fit one task.
BLOCK_BITS = 21

_SAMPLES_PER_BLOCK = 100

# Two order-preserving bucketing schemes for doubles: 16 logarithmic buckets per power of two,
# and 1,024 equal-width buckets between two bounds.
_LOG_BUCKET_EXPR = "coalesce(signum(value) * (20000 + rint(16 * log2(abs(value)))), 0)"
_EQUAL_WIDTH_BUCKET_EXPR = "rint(1024 * try_divide(value - low, high - low))"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given order.

    Rows are numbered within each partition of a distributed sort. Only each partition's first ID
    and row count are collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"task": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("task").agg(F.min(output_col), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"{output_col} + array({offsets_sql})[task]")
    ).drop("task")


def with_blocks(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add the range index ``block``: the number of ``bounds`` at or below the column's value."""
    if not bounds:
        return df.withColumn("block", lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(
        df
    )
    return bucketed.withColumn("block", col("block").cast("int"))


def estimate_range_bounds(df: DataFrame, column: str, n_blocks: int) -> list[float]:
    """Estimate bounds that split a unique numeric column into blocks of roughly equal size.

    As in Spark's range partitioning, the bounds are estimated from a fixed number of samples per
    block. Sampling is hash-based, so the bounds are deterministic.
    """
    n_rows = df.count()
    n_blocks = min(n_blocks, n_rows)
    if n_blocks < 2:
        return []
    sample_df = df.where(uniform_hash(column) < _SAMPLES_PER_BLOCK * n_blocks / n_rows)
    quantiles_sql = ", ".join(f"{block / n_blocks}D" for block in range(1, n_blocks))
    return sorted(
        set(
            sample_df.selectExpr(
                f"percentile({column}, array({quantiles_sql}))"
            ).first()[0]
        )
    )


def preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    """Return a window over all preceding rows with the same key. Use only for bounded groups."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
    depth: int = 1,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the key's preceding rows, or null if there are none.

    The input must have a ``block`` column that is non-decreasing in ``order_by``. Each block is
    sorted independently, and its maximum is propagated to later blocks. With ``depth`` above 1,
    the block maxima are themselves processed recursively in blocks of `BLOCK_BITS` bits.
    """
    block_keys = [*keys, "block"]
    df = drop_null_rows(df, *block_keys).repartition(*block_keys)
    block_maxima = df.groupBy(*block_keys).agg(
        F.max(value_col).alias(value_col), F.min(order_by).alias(order_by)
    )
    if depth > 1:
        inner_block_col = f"block_{depth}"
        outer_block = shiftright("block", BLOCK_BITS)
        block_maxima = block_maxima.withColumns(
            {inner_block_col: col("block"), "block": outer_block}
        )
        block_maxima = with_preceding_max(
            block_maxima, keys, order_by, value_col, output_col, depth - 1
        )
        prefix_maxima = block_maxima.select(
            *keys, col(inner_block_col).alias("block"), output_col
        )
    else:
        prefix_maxima = block_maxima.select(
            *block_keys,
            F.max(value_col)
            .over(preceding_rows_window(keys, order_by))
            .alias(output_col),
        )
    max_in_block = F.max(value_col).over(preceding_rows_window(block_keys, order_by))
    return df.join(prefix_maxima, block_keys, "left").withColumn(
        output_col, greatest(output_col, max_in_block)
    )


def _aggregate_buckets(
    df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    buckets = df.groupBy(*keys, expr(bucket_expr).alias("slice")).agg(
        F.sum("weight").alias("weight"),
        count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets.drop("slice")


def _find_bucket_at_rank(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank relative to that bucket."""
    preceding_weight = coalesce(
        F.sum("weight").over(preceding_rows_window([*keys, "statistic"], "low")), lit(0)
    )
    return buckets.withColumn("rank", col("rank") - preceding_weight).where(
        "rank BETWEEN 1 AND weight"
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Callable[[Column], Column]],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact k-th smallest ``value`` per group, counting each row ``weight`` times.

    ``ranks`` maps each output column to a function from the group's total weight to k. Values
    are bucketed, and only the bucket containing a target rank is refined: it is subdivided
    while it has more than ``task_rows`` rows, and then sorted. The input is read at least
    twice and must be identical each time, so it should be stored or materialized.
    """
    buckets = _aggregate_buckets(df, keys, _LOG_BUCKET_EXPR)
    buckets = buckets.withColumn(
        "total", F.sum("weight").over(Window.partitionBy(*keys))
    )
    target_ranks = [
        struct(lit(name).alias("statistic"), rank_fn(col("total")).alias("rank"))
        for name, rank_fn in ranks.items()
    ]
    buckets = buckets.select("*", inline(array(*target_ranks)))

    aliased_keys = [f"{key} AS target_{key}" for key in keys]
    same_group = " AND ".join(f"{key} <=> target_{key}" for key in keys)
    in_bucket = expr(f"{same_group} AND value >= low AND value <= high")
    bucket_expr = None
    while bucket_expr != "value":
        targets = materialize(_find_bucket_at_rank(buckets, keys))
        n_targets, n_oversized = targets.selectExpr(
            "count(*)", f"count_if(low < high AND n_rows > {task_rows})"
        ).first()
        bucket_expr = _EQUAL_WIDTH_BUCKET_EXPR if n_oversized else "value"
        targets = targets.selectExpr(*aliased_keys, "statistic", "rank", "low", "high")
        candidates = df.join(broadcast_if_small(targets, n_targets), in_bucket)
        buckets = _aggregate_buckets(
            clear_partitioning(candidates, keys[0]),
            [*keys, "statistic", "rank"],
            bucket_expr,
        )

    pivot_exprs = [
        F.max(when(col("statistic") == name, col("low"))).alias(name) for name in ranks
    ]
    return _find_bucket_at_rank(buckets, keys).groupBy(*keys).agg(*pivot_exprs)


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact median per group. See `compute_order_statistics` for input requirements."""
    median_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    order_stats = compute_order_statistics(df, keys, median_ranks, task_rows)
    return order_stats.select(*keys, expr("lower / 2 + upper / 2").alias(output_col))
