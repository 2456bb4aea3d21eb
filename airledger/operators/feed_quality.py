"""Data quality checks on the raw feeds: invalid values, rejected rows, conflicts and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    materialize,
    drop_null_rows,
)
from airledger.distributed.ordering import BLOCK_BITS, with_preceding_max
from airledger.functions.clock import DAY, to_second_index
from airledger.operators.cleaning import (
    STATUS_KEY,
    get_dedup_columns,
    deduplicate,
    filter_usable_rows,
)
from airledger.schema import MOMENT_KEY, NORMAL_STATUS, Layout
from airledger.sources.inputs import parse_fields

# Rejection reason for a null in each parsed column, in order of precedence.
_REJECTION_REASONS = {
    "ts": "bad_time",
    "station_code": "bad_station",
    "status": "bad_status",
}


def profile_columns(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count null, unparseable, parseable and negative values per typed column in a single scan."""
    fields = [field for field in layout.fields if field.kind != "text"]
    not_null_exprs = [
        f"{field.column} IS NOT NULL AS {field.name}_filled" for field in fields
    ]
    parsed = parse_fields(
        raw.selectExpr(*(field.column for field in fields), *not_null_exprs), layout
    )
    profile_exprs = [
        f"""struct(
            '{field.column}' AS column_name,
            count_if(NOT {field.name}_filled) AS n_null,
            count_if({field.name}_filled) - count({field.name}) AS n_junk,
            count({field.name}) AS n_readable,
            {"0L" if field.kind == "time" else f"count_if({field.name} < 0)"} AS n_negative)"""
        for field in fields
    ]
    totals = parsed.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return totals.select(lit(layout.name).alias("source"), inline("profiles"))


def with_rejection_reasons(raw: DataFrame, layout: Layout) -> DataFrame:
    """Parse rows, keeping raw values in ``delivered`` and setting ``reason`` on unusable rows."""
    parsed = parse_fields(
        raw.withColumn("delivered", struct(*get_dedup_columns(raw))), layout
    )
    cases = [
        f"WHEN {c} IS NULL THEN '{reason}'"
        for c, reason in _REJECTION_REASONS.items()
        if c in parsed.columns
    ]
    return parsed.withColumn("reason", expr(f"CASE {' '.join(cases)} END"))


def find_duplicate_groups(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return each duplicated ``content`` among usable rows, with the retained row's ``ingest_seq``.

    Unique rows are counted in a single null-keyed row, so ``n_kept`` sums to the clean row count.
    """
    usable = filter_usable_rows(parse_fields(raw, layout))
    dedup_columns = get_dedup_columns(usable)
    groups = usable.groupBy(*dedup_columns).agg(
        F.min("ingest_seq").alias("first"), count("*").alias("n")
    )
    keyed_groups = groups.selectExpr(
        f"if(n > 1, struct({', '.join(dedup_columns)}), NULL) AS content",
        "if(n > 1, first, NULL) AS duplicate_of",
    )
    return keyed_groups.groupBy("content", "duplicate_of").agg(
        count("*").alias("n_kept")
    )


def get_rejected_rows(
    raw: DataFrame, layout: Layout, duplicate_groups: DataFrame
) -> DataFrame:
    """Return the rows dropped by cleaning, with their raw values, ``reason`` and ``duplicate_of``.

    ``duplicate_groups`` is the output of `find_duplicate_groups` for the same feed.
    """
    parsed = with_rejection_reasons(raw, layout)
    content = struct(*get_dedup_columns(parsed.drop("reason", "delivered"))).alias(
        "content"
    )
    return (
        parsed.select("ingest_seq", "reason", "delivered", content)
        .join(duplicate_groups, "content", "left")
        .where("reason IS NOT NULL OR ingest_seq > duplicate_of")
        .selectExpr(
            f"'{layout.name}' AS source",
            "ingest_seq",
            "coalesce(reason, 'duplicate') AS reason",
            "duplicate_of",
            "delivered.*",
        )
    )


def find_status_conflicts(log: DataFrame) -> DataFrame:
    """Find the (station, timestamp, item) keys with conflicting statuses in the log.

    A single aggregation finds these keys, so only their rows are deduplicated and fully compared.
    """
    usable = drop_null_rows(filter_usable_rows(log), "item_code")
    conflict_keys = usable.groupBy(*STATUS_KEY).agg(
        expr("min(status) < max(status) AS in_conflict")
    )
    conflict_keys = broadcast_if_small(
        materialize(conflict_keys.where("in_conflict").select(*STATUS_KEY))
    )
    return (
        deduplicate(join_summary(usable, conflict_keys, STATUS_KEY, "semi"))
        .groupBy(*STATUS_KEY)
        .agg(
            count_distinct("status").alias("n_statuses"),
            min_by("status", "ingest_seq").alias("first_status"),
            max_by("status", "ingest_seq").alias("last_status"),
            bool_or(col("status") == NORMAL_STATUS).alias("has_normal"),
        )
    )


def compute_lateness(raw: DataFrame, layout: Layout) -> DataFrame:
    """Compute, per station, how far rows lag behind the latest event time ingested before them.

    ``ingest_seq`` is unique, so splitting its bits into three levels bounds the size of every
    window partition, regardless of station skew or feed length.
    """
    arrivals = parse_fields(
        raw.select("ingest_seq", "measurement_date", "station_code"), layout
    )
    arrivals = (
        drop_null_rows(arrivals, *MOMENT_KEY)
        .withColumn("second", to_second_index("ts"))
        .drop("ts")
    )
    arrivals = arrivals.withColumn("block", shiftright("ingest_seq", BLOCK_BITS))
    return (
        with_preceding_max(
            arrivals, ["station_code"], "ingest_seq", "second", "latest", depth=2
        )
        .withColumn("lag", expr("greatest(latest - second, 0)"))
        .groupBy(lit(layout.name).alias("source"), "station_code")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(lag > 0) AS n_late"),
            expr(f"count_if(lag > {DAY}) AS n_over_day"),
            F.max("lag").alias("max_lateness_s"),
        )
    )
