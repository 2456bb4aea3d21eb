"""Validate readings against the instrument status for the same moment (station and timestamp).

A value counts as *valid* once per distinct normal-status row for its station, time and pollutant.
The log is pivoted to wide format before the shuffle, which reduces it to about a sixth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from airledger.distributed.frames import join_summary, drop_null_rows, union_all
from airledger.functions.clock import day_of, month_start
from airledger.operators.cleaning import get_dedup_columns, filter_usable_rows
from airledger.operators.lookup import with_positions
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.schema import MOMENT_KEY, NORMAL_STATUS
from airledger.session import get_shuffle_partitions

_NORMAL_COUNT_SQL = "sum(bit_get(normal, {i})) AS {p}_vouchers"


def join_moments(
    measurements: DataFrame, moments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join measurements to ``moments`` on station and timestamp.

    Both sides grow with the feeds. Spark estimates their size from files that are compressed
    20x, so without the sort-merge hint it would broadcast millions of rows.
    """
    return join_summary(measurements, moments.hint("merge"), MOMENT_KEY, how)


def _group_normal_statuses(log: DataFrame, lookup: DataFrame) -> GroupedData:
    """Group normal statuses so that each group has at most one distinct row per pollutant."""
    statuses = filter_usable_rows(log).where(f"status = {NORMAL_STATUS}").drop("status")
    return with_positions(statuses, lookup).groupBy(
        *get_dedup_columns(statuses.drop("item_code"))
    )


def join_valid_status_pairs(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return one row per valid value and matching normal-status row, partitioned by month.

    ``measurements`` must be clean; ``log`` may contain duplicates.
    """
    seq_exprs = for_each_pollutant(
        "min(if(position = {i}, ingest_seq, NULL)) AS {p}_seq"
    )
    matched = join_moments(
        measurements, _group_normal_statuses(log, lookup).agg(*seq_exprs)
    )
    matched = matched.withColumn("month_start", month_start("ts")).hint(
        "rebalance", "month_start"
    )
    id_cols = ["ingest_seq AS measurement_seq", *MOMENT_KEY, "month_start"]
    pairs = unpivot_pollutants(matched, id_cols, status_seq="{p}_seq", value="{p}")
    return drop_null_rows(pairs, "status_seq", "value").select(
        "measurement_seq",
        "status_seq",
        "item_name",
        *MOMENT_KEY,
        "value",
        "month_start",
    )


def build_normal_status_masks(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build ``normal``, a bitmask of pollutants reported normal, per station, time and remark."""
    mask = F.expr("bit_or(shiftleft(1, position)) AS normal")
    return _group_normal_statuses(log, lookup).agg(mask)


def validate_readings(measurements: DataFrame, normal_masks: DataFrame) -> DataFrame:
    """Return wide valid readings from clean measurements and `build_normal_status_masks` output.

    Each pollutant has a value and a frequency weight, ``*_weight``; both are null unless the
    value is valid. Weighted statistics equal those over `join_valid_status_pairs`, without
    joining every revision to every status of the same moment.
    """
    normal_counts = normal_masks.groupBy(*MOMENT_KEY).agg(
        *for_each_pollutant(_NORMAL_COUNT_SQL)
    )
    return join_moments(measurements, normal_counts).select(
        *MOMENT_KEY,
        *for_each_pollutant(
            "if({p}_vouchers > 0, {p}, NULL) AS {p}",
            "if({p}_vouchers > 0 AND {p} IS NOT NULL, {p}_vouchers, NULL) AS {p}_weight",
        ),
    )


def _repartition_by_station_day(df: DataFrame, n_tasks: int) -> DataFrame:
    """Add a ``day`` column and repartition by station and day.

    The explicit partition count prevents adaptive query execution from coalescing partitions by
    compressed size, since the per-moment aggregation state is many times larger.
    """
    return df.withColumn("day", day_of("ts")).repartition(
        n_tasks, "station_code", "day"
    )


def aggregate_valid_moments(
    *feeds: DataFrame, n_tasks: int | None = None, **conditions: str
) -> DataFrame:
    """Like `validate_readings`, but aggregate each moment's revisions into one row.

    Each pollutant column holds the mean, alongside ``*_min``, ``*_max`` and ``*_variance``. Each
    entry in ``conditions`` is a SQL predicate on ``{p}`` and adds a ``*_NAME`` count of the valid
    readings that satisfy it. Moments without valid readings are kept, with null values.

    Uses a single aggregation and no join, so memory per moment is independent of its row count,
    and measurements and statuses can be passed separately or combined. ``n_tasks`` defaults to
    the number of shuffle partitions; use `estimate_moment_partitions` to size it for the feeds.
    Rows are partitioned by station and ``day``, so aggregating within a station-day needs no
    further shuffle.
    """
    n_tasks = n_tasks or get_shuffle_partitions(feeds[0].sparkSession)
    moments = union_all(
        _repartition_by_station_day(feed, n_tasks) for feed in feeds
    ).groupBy(*MOMENT_KEY, "day")
    moments = moments.agg(
        *for_each_pollutant(
            _NORMAL_COUNT_SQL,
            "count({p}) AS {p}_values",
            "sum({p}) AS {p}_sum",
            "min({p}) AS {p}_min",
            "max({p}) AS {p}_max",
            "var_pop({p}) AS {p}_variance",
            *(
                f"count_if({condition}) AS {{p}}_{name}"
                for name, condition in conditions.items()
            ),
        )
    )
    metrics = {
        "{p}": "{p}_sum / {p}_values",
        "{p}_weight": "{p}_vouchers * {p}_values",
        **{name: name for name in ("{p}_min", "{p}_max", "{p}_variance")},
        **{f"{{p}}_{name}": f"{{p}}_vouchers * {{p}}_{name}" for name in conditions},
    }
    is_valid = "{p}_vouchers > 0 AND {p}_values > 0"
    valid_exprs = (
        f"if({is_valid}, {expr}, NULL) AS {name}" for name, expr in metrics.items()
    )
    return moments.select(*MOMENT_KEY, *for_each_pollutant(*valid_exprs), "day")


def unpivot_readings(wide_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot valid or hourly readings to ``id_cols``, ``item_name``, ``value`` and ``weight``."""
    return drop_null_rows(
        unpivot_pollutants(wide_df, id_cols, value="{p}", weight="{p}_weight"), "value"
    )


def union_feeds(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Union usable measurements and normal statuses so they can be streamed or archived together.

    Status rows have null values and their pollutant's bit set in ``normal``. For measurement
    rows, ``normal`` is null.
    """
    statuses = with_positions(
        filter_usable_rows(log).where(col("status") == NORMAL_STATUS), lookup
    )
    statuses = statuses.withColumn("normal", F.expr("shiftleft(1, position)"))
    combined = union_all([filter_usable_rows(measurements), statuses])
    if "other_cells" not in combined.columns:
        combined = combined.withColumn("other_cells", lit(None).cast("string"))
    return combined.drop("ingest_seq", "item_code", "status", "position")


def compact_combined_feed(combined: DataFrame) -> DataFrame:
    """Deduplicate the combined feed and merge statuses into one row per moment and remark."""
    return combined.groupBy(*combined.drop("normal").columns).agg(
        bit_or("normal").alias("normal")
    )


def extract_valid_moments(combined: DataFrame) -> DataFrame:
    """Compact the combined feed and aggregate its valid readings per moment."""
    return aggregate_valid_moments(compact_combined_feed(combined))
