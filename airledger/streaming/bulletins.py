"""Network-wide hourly bulletins, each published once and never revised.

Spark's watermark could also close the hours, but it tracks the maximum event time and silently drops
late rows. This job's custom watermark tracks the majority of stations, so one faulty clock cannot
advance it, and every valid reading ends up either in a bulletin or in the corrections table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from airledger.distributed.frames import cached, materialize, union_all
from airledger.distributed.ordering import preceding_rows_window
from airledger.functions.clock import from_hour_index, floor_hour, to_hour_index
from airledger.operators import validity
from airledger.operators.cleaning import deduplicate, filter_usable_rows
from airledger.operators.concentrations import (
    compute_hourly_means,
    compute_network_bands,
)
from airledger.schema import NORMAL_STATUS, POLLUTANTS
from airledger.sources.archive import Archive, StationDays
from airledger.sources.files import Folder
from airledger.sources.tables import Batch, Table
from airledger.streaming.matching import MatchingJob

# File that stores the index of the first open hour, counted from the start of the calendar.
_WATERMARK_KEY = "first_open_hour"

_CLOCK_KEYS = ["is_status", "station_code"]


def _split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    readings = df.where("status IS NULL").drop("item_code", "status")
    return readings, df.where("status IS NOT NULL").drop(*POLLUTANTS.values())


def _hour_to_date(hour_index: int) -> date:
    return date.fromordinal(1 + hour_index // 24)


class HourlyBulletins(MatchingJob):
    """Publishes an hour's quality bands once most stations are ``wait_hours`` past its end.

    A majority is required in both feeds, among stations seen in the last ``max_idle_batches``
    batches. A reading that becomes valid after its hour has closed is written to the
    `corrections` table exactly once.
    """

    def __init__(
        self,
        lookup: DataFrame,
        folder: str,
        wait_hours: int = 3,
        max_idle_batches: int = 24,
    ):
        super().__init__(lookup, folder)
        self._wait_hours = wait_hours
        self._patience = max_idle_batches
        self._files = Folder(self.spark, folder)
        self._archive = Archive(self.spark, f"{folder}/archive")
        self._clocks = Table(self.spark, f"{folder}/clocks", key=_CLOCK_KEYS)
        self.table = Table(self.spark, f"{folder}/result", sort_by=["hour_ts"])
        self.corrections = Table(self.spark, f"{folder}/corrections")

    def prepare(self, measurements: DataFrame, log: DataFrame) -> DataFrame:
        return union_all(
            [
                filter_usable_rows(measurements),
                filter_usable_rows(log).where(col("status") == NORMAL_STATUS),
            ]
        )

    def _first_open_hour(self) -> int:
        return (
            int(self._files.read_text(_WATERMARK_KEY))
            if self._files.exists(_WATERMARK_KEY)
            else 0
        )

    def _with_closed(self, df: DataFrame, watermark: int) -> DataFrame:
        """Flag rows as ``closed`` if their hour precedes the watermark or was already flushed."""
        df = df.withColumn("closed", to_hour_index("ts") < watermark)
        if not self.table.exists():
            return df
        flushed_hours = self.table.read().where(
            col("hour_ts") >= from_hour_index(lit(watermark))
        )
        flushed_hours = flushed_hours.select("hour_ts").distinct()
        df = df.join(flushed_hours, floor_hour("ts") == col("hour_ts"), "left")
        return df.withColumn("closed", expr("closed OR hour_ts IS NOT NULL")).drop(
            "hour_ts"
        )

    def _correct(self, new_rows: DataFrame, watermark: int, batch: Batch) -> None:
        def get_valid_readings(df: DataFrame) -> DataFrame:
            return validity.join_valid_status_pairs(
                *_split_feeds(df), self.lookup
            ).drop("month_start")

        late_rows = (
            self._with_closed(new_rows, watermark).where("closed").drop("closed")
        )
        archived_rows = self._with_closed(
            self._archive.read(StationDays(late_rows)), watermark
        ).where("closed")
        archived_rows = materialize(archived_rows.drop("closed"))
        self.corrections.add(
            get_valid_readings(archived_rows).subtract(
                get_valid_readings(archived_rows.subtract(late_rows))
            ),
            batch,
        )

    def _majority_hour(self, new_rows: DataFrame, batch: Batch) -> int:
        """Return the latest hour reached by more than half of the active stations in each feed."""
        progress = new_rows.withColumn("is_status", isnotnull("status")).groupBy(
            *_CLOCK_KEYS
        )
        progress = progress.agg(F.max(to_hour_index("ts")).alias("hour"))
        progress = progress.withColumn("heard", lit(batch.number).cast("bigint"))
        if self._clocks.exists():
            combined = union_all(
                [progress, self._clocks.read().join(progress, _CLOCK_KEYS, "semi")]
            )
            progress = combined.groupBy(*_CLOCK_KEYS).agg(
                *(F.max(c).alias(c) for c in ("hour", "heard"))
            )
        clocks = self._clocks.add(progress, batch).read()
        # The size of these window partitions is bounded by the number of calendar hours.
        hours = clocks.where(col("heard") > batch.number - self._patience)
        hours = (
            hours.groupBy("is_status", "hour")
            .count()
            .withColumn("countdown", -col("hour"))
        )
        n_behind, n_ahead = (
            coalesce(
                F.sum("count").over(preceding_rows_window(["is_status"], order_column)),
                lit(0),
            )
            for order_column in ("hour", "countdown")
        )
        majority_hours = hours.withColumn(
            "by_most", n_ahead + col("count") > n_behind
        ).where("by_most")
        latest_per_feed = majority_hours.groupBy("is_status").max("hour").collect()
        return (
            min(hour for _, hour in latest_per_feed)
            if len(latest_per_feed) == len(self.feeds)
            else 0
        )

    def _publish(
        self, watermark: int, end_hour: int | None, batch: Batch | None
    ) -> None:
        """Publish the open hours before ``end_hour``, or all open hours if it is None."""
        last_day = date.max if end_hour is None else _hour_to_date(end_hour)
        df = self._with_closed(
            self._archive.read_days(_hour_to_date(watermark), last_day), watermark
        )
        is_due = lit(True) if end_hour is None else to_hour_index("ts") < end_hour
        readings, log = _split_feeds(df.where(~col("closed") & is_due).drop("closed"))
        moments = validity.aggregate_valid_moments(
            readings, validity.build_normal_status_masks(log, self.lookup)
        )
        self.table.add(
            compute_network_bands(compute_hourly_means(moments), self.lookup), batch
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Archive new rows, record corrections and publish the hours that are due.

        Each step is idempotent and the watermark advances last, so a retry gives the same result.
        """
        watermark = self._first_open_hour()
        with cached(batch_df):
            new_rows = self._archive.append_unseen(deduplicate(batch_df), batch)
        self._correct(new_rows, watermark, batch)
        next_watermark = max(
            watermark, self._majority_hour(new_rows, batch) - self._wait_hours
        )
        self._publish(watermark, next_watermark, batch)
        self._files.write_text(_WATERMARK_KEY, str(next_watermark))

    def flush(self) -> DataFrame:
        """Publish all pending hours, e.g. at the end of a backfill, and return all bulletins.

        Hours with no valid reading yet stay open. The query must have finished its last
        batch and must not be running.
        """
        if self._archive.table.writers() != self.table.writers():
            raise RuntimeError("Let the query finish its last batch before flushing")
        self._publish(self._first_open_hour(), None, None)
        return self.result()
