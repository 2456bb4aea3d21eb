"""Fault and reliability metrics for stations and instruments, computed from the instrument log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lit,
    mode,
    shiftright,
    size,
)

from airledger.distributed.frames import add_optimizer_barrier
from airledger.distributed.ordering import with_global_row_number, with_preceding_max
from airledger.distributed.timeline import (
    PERIOD_SECONDS,
    with_lookback_columns,
    find_runs,
)
from airledger.functions.clock import (
    HOUR,
    from_second_index,
    to_hour_index,
    to_second_index,
)
from airledger.schema import (
    ABNORMAL_DATA_STATUS,
    INSTRUMENT_KEY,
    MOMENT_KEY,
    NORMAL_STATUS,
)

# Hours per bigint bitmask, chosen to avoid the sign bit.
_MASK_HOURS = 62


def count_faults(clean_log: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total, abnormal-data and faulty (any non-normal status) log rows per group."""
    return clean_log.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        expr(f"count_if(status = {ABNORMAL_DATA_STATUS}) AS n_abnormal"),
        expr(f"count_if(status != {NORMAL_STATUS}) AS n_not_normal"),
    )


def rank_stations_by_faults(clean_log: DataFrame) -> DataFrame:
    """Count faults per station and rank by each count. The rank is null if the count is zero."""
    stations = count_faults(clean_log, "station_code")
    stations = stations.withColumn("not_normal_share", expr("n_not_normal / n_rows"))
    for count_col, rank_col in (
        ("n_abnormal", "abnormal_rank"),
        ("n_not_normal", "not_normal_rank"),
    ):
        stations = with_global_row_number(
            stations, [desc(count_col), "station_code"], rank_col
        )
        stations = stations.withColumn(
            rank_col, expr(f"if({count_col} > 0, {rank_col}, NULL)")
        )
    return stations


def find_fault_episodes(statuses: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Find runs of the same fault status per instrument, with the next normal status timestamp."""
    runs = add_optimizer_barrier(
        find_runs(statuses, INSTRUMENT_KEY, "ts", max_gap, same=["status"])
    )
    # Negate the start time so that the next normal run is the maximum over the preceding rows.
    reversed_runs = runs.withColumn(
        "countdown", -to_second_index("start_ts")
    ).selectExpr(
        "*",
        f"countdown DIV {PERIOD_SECONDS} AS block",
        f"if(status = {NORMAL_STATUS}, countdown, NULL) AS normal_at",
    )
    return (
        with_preceding_max(
            reversed_runs, INSTRUMENT_KEY, "countdown", "normal_at", "recovery"
        )
        .where(col("status") != NORMAL_STATUS)
        .select(
            *INSTRUMENT_KEY,
            "start_ts",
            "end_ts",
            "status",
            "n_rows",
            from_second_index(-col("recovery")).alias("recovered_ts"),
        )
    )


def compute_availability(statuses: DataFrame) -> DataFrame:
    """Compute availability, mean hours between failures and mean hours to repair per instrument.

    Hours are packed into bitmasks. A failure starts at a faulty bit whose next lower bit is unset,
    so only the lowest bit needs a carry from the previous mask.
    """
    masks = (
        statuses.withColumn("hour", to_hour_index("ts"))
        .withColumn("bit", expr(f"shiftleft(1L, int(hour % {_MASK_HOURS}))"))
        .groupBy(*INSTRUMENT_KEY, expr(f"hour DIV {_MASK_HOURS}").alias("stretch"))
        .agg(
            bit_or("bit").alias("logged"),
            expr(f"bit_or(if(status = {NORMAL_STATUS}, 0, bit)) AS faulty"),
        )
    )
    prev_mask_window = (
        Window.partitionBy(*INSTRUMENT_KEY).orderBy("stretch").rangeBetween(-1, -1)
    )
    carry = shiftright(
        coalesce(F.max("faulty").over(prev_mask_window), lit(0)), _MASK_HOURS - 1
    )
    return (
        masks.withColumn("carry", carry)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            expr("sum(bit_count(logged)) AS logged_hours"),
            expr("sum(bit_count(faulty)) AS faulty_hours"),
            expr(
                "sum(bit_count(faulty & ~(shiftleft(faulty, 1) | carry))) AS n_failures"
            ),
        )
        .selectExpr(
            "*",
            "(logged_hours - faulty_hours) / logged_hours AS availability",
            "try_divide(logged_hours - faulty_hours, n_failures) AS hours_between_failures",
            "try_divide(faulty_hours, n_failures) AS hours_to_repair",
        )
    )


def count_status_transitions(statuses: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Count transitions between consecutive statuses within ``max_gap`` seconds, per item code."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_status": lag("status").over(window),
            "since": lag("second").over(window),
        }

    counts = (
        with_lookback_columns(
            statuses, INSTRUMENT_KEY, "ts", max_gap, build_lag_columns
        )
        .where(f"second - since <= {max_gap}")
        .groupBy("item_code", "from_status", col("status").alias("to_status"))
        .agg(count("*").alias("n_transitions"))
    )
    total_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("item_code", "from_status")
    )
    return counts.withColumn("share", col("n_transitions") / total_outgoing)


def find_site_faults(statuses: DataFrame, min_items: int = 3) -> DataFrame:
    """Find timestamps at which at least ``min_items`` instruments at a station report a fault."""
    statuses = add_optimizer_barrier(statuses.drop("ingest_seq"))
    item_counts = statuses.groupBy(*MOMENT_KEY).agg(count("*").alias("n_items"))
    site_faults = (
        statuses.where(col("status") != NORMAL_STATUS)
        .groupBy(*MOMENT_KEY)
        .agg(
            collect_list("item_code").alias("items"),
            mode("status", deterministic=True).alias("main_status"),
        )
        .where(size("items") >= min_items)
    )
    return site_faults.join(item_counts.hint("merge"), list(MOMENT_KEY)).selectExpr(
        *MOMENT_KEY,
        "n_items",
        "bigint(size(items)) AS n_faulty",
        "main_status",
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS faulty_items",
    )
