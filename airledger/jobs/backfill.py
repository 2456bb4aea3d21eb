"""Backfill missing records in a store from logger uploads and restate the affected daily means.

Recovered records are first written to a write-ahead journal. Each entry is then applied to every
table exactly once, so the next run completes an interrupted one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, max_by, min_by

from airledger.distributed.frames import (
    drop_null_rows,
    materialize_as_parquet,
    union_all,
)
from airledger.distributed.ordering import with_global_row_number
from airledger.functions.clock import day_of
from airledger.jobs.store import Store
from airledger.network import Network
from airledger.operators import validity
from airledger.operators.cleaning import STATUS_KEY
from airledger.schema import INSTRUMENT_LOG, MEASUREMENTS, MOMENT_KEY, SERIES_KEY
from airledger.sources.archive import StationDays
from airledger.sources.tables import Batch, Table

_WRITER_ID = "backfill"
_DAILY_KEY = [*SERIES_KEY, "day"]
_LINEAGE_COLUMNS = ["upload_id", "line_no"]


def _compute_daily_means(valid_readings: DataFrame) -> DataFrame:
    by_day = valid_readings.groupBy(*SERIES_KEY, day_of("ts").alias("day"))
    return by_day.agg(count("*").alias("n_readings"), avg("value").alias("mean_value"))


def _select_lines_for_missing_keys(
    lines: DataFrame, agg_name: str, keys: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Return the first (``min``) or last (``max``) uploaded line per key not in ``existing_df``."""
    struct_fields = ", ".join(
        [*_LINEAGE_COLUMNS, *lines.drop(*_LINEAGE_COLUMNS, *keys).columns]
    )
    deduplicated = (
        drop_null_rows(lines, *keys)
        .groupBy(*keys)
        .agg(expr(f"{agg_name}(struct({struct_fields})) AS line"))
    )
    return deduplicated.join(
        existing_df.select(*keys).hint("merge"), list(keys), "anti"
    ).select(*keys, "line.*")


class Backfill:
    """Maintains a store's ``daily_means`` table and logs each change in ``restatements``."""

    def __init__(self, store: Store):
        self._store = store
        self._journal = store.table("recovered")
        self.daily_means = store.table(
            "daily_means", key=_DAILY_KEY, sort_by=_DAILY_KEY
        )
        self.restatements = store.table("restatements")

    def _recover(self, source: Network) -> DataFrame:
        """Return missing readings and statuses, with ``ingest_seq`` following all stored rows."""
        stored_network = self._store.network()
        statuses = drop_null_rows(source.uploaded("instrument"), "status")
        missing_dfs = [
            _select_lines_for_missing_keys(
                source.uploaded("measurement"),
                "max",
                MOMENT_KEY,
                stored_network.measurements,
            ),
            _select_lines_for_missing_keys(
                statuses, "min", STATUS_KEY, stored_network.log
            ),
        ]
        existing_df = union_all([stored_network.measurements, stored_network.log])
        max_seq = existing_df.selectExpr("nvl(max(ingest_seq), 0)").first()[0]
        recovered = with_global_row_number(
            materialize_as_parquet(union_all(missing_dfs)),
            _LINEAGE_COLUMNS,
            "ingest_seq",
        )
        return recovered.withColumn("ingest_seq", col("ingest_seq") + max_seq)

    def _touched(self, table: Table, affected_days: StationDays) -> DataFrame:
        months = {f"{day[:7]}-01" for day in affected_days.days}
        df = table.read(months.__contains__).withColumn("day", day_of("ts"))
        return affected_days.select(df).drop("day", "month_start")

    def _apply(self, batch: Batch) -> None:
        """Apply the latest journal entry to each table, writing ``daily_means`` last."""
        store = self._store
        recovered = self._journal.read_newest()
        feed_filters = {
            MEASUREMENTS: "status IS NULL",
            INSTRUMENT_LOG: "status IS NOT NULL",
        }
        for layout, predicate in feed_filters.items():
            columns = [layout.order, *(field.name for field in layout.fields)]
            store.extend(layout, recovered.where(predicate).select(*columns), batch)

        affected_days = StationDays(recovered)
        readings, log = (
            self._touched(store.table(layout.name), affected_days)
            for layout in feed_filters
        )
        valid_df = materialize_as_parquet(
            validity.join_valid_status_pairs(readings, log, store.network().lookup)
        )
        first_new_seq = recovered.select(F.min("ingest_seq")).scalar()
        is_new = greatest("measurement_seq", "status_seq") >= first_new_seq
        store.valid_readings.add(valid_df.where(is_new), batch)

        new_means = _compute_daily_means(valid_df).toDF(
            *_DAILY_KEY, "n_after", "mean_after"
        )
        old_means = affected_days.select(self.daily_means.read()).toDF(
            *_DAILY_KEY, "n_before", "mean_before"
        )
        changes = new_means.join(old_means, _DAILY_KEY, "left").fillna({"n_before": 0})
        changes = changes.where("n_after > n_before").withColumn(
            "backfill", lit(batch.number)
        )
        changes = self.restatements.add(changes, batch).read_newest()
        restated = changes.selectExpr(
            *_DAILY_KEY, "n_after AS n_readings", "mean_after AS mean_value"
        )
        self.daily_means.add(restated, batch)

    def run(self, source: Network) -> DataFrame:
        """Ingest the uploads from ``source`` and return every daily mean restated by any backfill.

        Each row has the count and mean from before the first restatement and after the last.
        Existing records are never modified, so rerunning with the same uploads is idempotent.
        """
        if not self.daily_means.exists():
            self.daily_means.replace(
                _compute_daily_means(self._store.valid_readings.read())
            )
        last_batch = Batch(_WRITER_ID, self._journal.writers().get(_WRITER_ID, -1))
        if not self.daily_means.has_batch(last_batch):
            self._apply(last_batch)
        batch = Batch(_WRITER_ID, last_batch.number + 1)
        self._journal.add(self._recover(source), batch)
        self._apply(batch)
        return (
            self.restatements.read()
            .groupBy(*_DAILY_KEY)
            .agg(
                F.min("n_before").alias("n_before"),
                F.max("n_after").alias("n_after"),
                min_by("mean_before", "backfill").alias("mean_before"),
                max_by("mean_after", "backfill").alias("mean_after"),
            )
        )
