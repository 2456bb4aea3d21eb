"""Label readings with their instrument status from the log: normal, faulty or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from airledger.distributed.frames import (
    add_optimizer_barrier,
    materialize,
    drop_null_rows,
    full_outer_join_all,
    union_all,
)
from airledger.distributed.ordering import compute_exact_medians
from airledger.distributed.timeline import with_last_known
from airledger.functions.clock import HOUR
from airledger.functions.numeric import weighted_mean
from airledger.operators.cleaning import filter_usable_rows
from airledger.operators.lookup import with_codes, with_positions
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.operators.validity import join_moments
from airledger.schema import MOMENT_KEY, NORMAL_STATUS, POLLUTANTS


def build_presence_masks(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build bitmasks, one bit per pollutant, for each station and timestamp in either feed.

    ``valued`` flags non-null values, ``logged`` any status and ``normal`` a normal status.
    ``measured`` is true if a measurement row exists. Duplicates do not affect the result.
    """
    bit_exprs = [
        f"if({p} IS NULL, 0, {1 << i})" for i, p in enumerate(POLLUTANTS.values())
    ]
    value_masks = filter_usable_rows(measurements).selectExpr(
        *MOMENT_KEY, f"{' + '.join(bit_exprs)} AS valued"
    )
    status_masks = with_positions(filter_usable_rows(log), lookup).selectExpr(
        *MOMENT_KEY,
        "shiftleft(1, position) AS logged",
        f"shiftleft(int(status = {NORMAL_STATUS}), position) AS normal",
    )
    mask_aggs = [
        expr(f"coalesce(bit_or({m}), 0) AS {m}") for m in ("valued", "logged", "normal")
    ]
    grouped = union_all([value_masks, status_masks]).groupBy(*MOMENT_KEY)
    return grouped.agg(*mask_aggs, expr("count(valued) > 0 AS measured"))


def reconcile_feeds(presence_masks: DataFrame) -> DataFrame:
    """Count feed matches and mismatches per station and pollutant, from `build_presence_masks`."""
    mask_exprs = {
        "n_valid": "valued & normal",
        "n_faulty": "valued & logged & ~normal",
        "n_no_status": "valued & ~logged",
        "n_no_value": "logged & ~valued",
    }
    sum_templates = [
        f"sum(bit_get({mask}, {{i}})) AS {{p}}_{name}"
        for name, mask in mask_exprs.items()
    ]
    station_totals = presence_masks.groupBy("station_code").agg(
        *for_each_pollutant(*sum_templates)
    )
    counts = unpivot_pollutants(
        station_totals,
        ["station_code"],
        **{name: f"{{p}}_{name}" for name in mask_exprs},
    )
    return counts.where(f"{' + '.join(mask_exprs)} > 0")


def _pivot_first_statuses(statuses: DataFrame) -> DataFrame:
    """Pivot each pollutant's first status per station and timestamp into ``*_status`` columns."""
    first_status_template = (
        "min_by(status, if(position = {i}, ingest_seq, NULL)) AS {p}_status"
    )
    return statuses.groupBy(*MOMENT_KEY).agg(*for_each_pollutant(first_status_template))


def with_statuses(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Add each pollutant's first status for the station and timestamp as ``*_status``, or null."""
    statuses = _pivot_first_statuses(with_positions(filter_usable_rows(log), lookup))
    return join_moments(measurements, statuses, "left")


def summarise_values_by_status(labelled: DataFrame) -> DataFrame:
    """Compute counts, mean and exact median per pollutant and status from `with_statuses` rows."""
    keys = ["item_name", "status"]
    readings = unpivot_pollutants(labelled, [], status="{p}_status", value="{p}")
    histogram = materialize(
        readings.groupBy(*keys, "value").agg(count("*").alias("weight"))
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("weight").alias("n_rows"),
        expr("sum(if(value IS NULL, weight, 0)) AS n_missing"),
        expr("sum(if(value < 0, weight, 0)) AS n_negative"),
        weighted_mean(weight="if(value IS NULL, NULL, weight)").alias("mean_value"),
    )
    return full_outer_join_all(
        [
            totals,
            compute_exact_medians(
                drop_null_rows(histogram, "value"), keys, "median_value"
            ),
        ],
        keys,
    )


def join_statuses_as_of(
    measurements: DataFrame, log: DataFrame, lookup: DataFrame, max_age: int = 2 * HOUR
) -> DataFrame:
    """As-of join readings that have no status to the latest one in the prior ``max_age`` seconds.

    Statuses are forward-filled along a per-station timeline of the distinct timestamps in both
    feeds, so each reading is compared with at most one status.
    """
    measurements = add_optimizer_barrier(measurements.drop("remark"))
    events = union_all(
        [
            with_positions(filter_usable_rows(log), lookup),
            measurements.select(*MOMENT_KEY),
        ]
    )
    status_columns = [f"{p}_status" for p in POLLUTANTS.values()]
    timeline = with_last_known(
        _pivot_first_statuses(events), ["station_code"], "ts", max_age, status_columns
    )
    incomplete = timeline.where(
        " OR ".join(f"{column} IS NULL" for column in status_columns)
    )
    readings = unpivot_pollutants(
        join_moments(measurements, incomplete),
        ["ingest_seq AS measurement_seq", *MOMENT_KEY],
        value="{p}",
        own_status="{p}_status",
        status="{p}_status_before",
        age="{p}_status_age",
    ).where("value IS NOT NULL AND own_status IS NULL")
    return with_codes(readings, lookup).selectExpr(
        "measurement_seq",
        "item_name",
        *MOMENT_KEY,
        "value",
        "status",
        "ts - age * INTERVAL 1 SECOND AS status_ts",
    )
