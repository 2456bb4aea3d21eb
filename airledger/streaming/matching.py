"""Streaming jobs that match readings with statuses, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or

from airledger.functions.clock import day_of
from airledger.jobs.daily import DailyTable, daily_means_table
from airledger.operators.lookup import with_limits
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.operators.validity import compact_combined_feed, union_feeds
from airledger.schema import FEEDS, MOMENT_KEY, SERIES_KEY
from airledger.sources.tables import Batch, Table
from airledger.streaming.base import StreamJob


class MatchingJob(StreamJob):
    """Base class for jobs that consume both feeds, using a snapshot of the pollutant lookup."""

    feeds = FEEDS

    def __init__(self, lookup: DataFrame, folder: str):
        super().__init__(lookup.sparkSession, folder)
        self.lookup = Table(self.spark, f"{folder}/lookup").replace(lookup).read()

    def prepare(self, measurements: DataFrame, log: DataFrame) -> DataFrame:
        return union_feeds(measurements, log, self.lookup)


class ValidDailyMeans(MatchingJob):
    """Maintains daily means of valid readings per station and pollutant."""

    def __init__(self, lookup: DataFrame, folder: str):
        super().__init__(lookup, folder)
        self._days = daily_means_table(self.spark, folder)
        self.table = self._days.table

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._days.load(compact_combined_feed(batch_df), batch)


class VeryBadAlerts(MatchingJob):
    """Maintains one alert per station, pollutant and day with a reading in the Very bad band.

    Alerts are raised immediately and ``confirmed`` once a normal status arrives for such a reading.
    """

    def __init__(self, lookup: DataFrame, folder: str):
        super().__init__(lookup, folder)
        self._days = DailyTable(self.spark, folder, [*SERIES_KEY, "day"], self._alerts)
        self.table = self._days.table

    def _alerts(self, combined_feed: DataFrame) -> DataFrame:
        peaks = combined_feed.groupBy(*MOMENT_KEY).agg(
            bit_or("normal").alias("vouched"), *for_each_pollutant("max({p}) AS {p}")
        )
        readings = unpivot_pollutants(
            peaks, MOMENT_KEY, value="{p}", is_valid="bit_get(vouched, {i}) <=> 1"
        )
        return (
            with_limits(readings, self.lookup)
            .where("value > bad")
            .groupBy(*SERIES_KEY, day_of("ts").alias("day"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("value").alias("peak_value"),
                bool_or("is_valid").alias("confirmed"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._days.load(compact_combined_feed(batch_df), batch)
