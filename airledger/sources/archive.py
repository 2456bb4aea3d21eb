"""An append-only archive of parsed rows that supports lookups by station and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from airledger.distributed.frames import broadcast_if_small, materialize
from airledger.functions.clock import day_of
from airledger.sources.tables import Batch, Table

# Maximum number of stations in a scan's IN filter. Larger sets fall back to a range filter.
_MAX_COLLECTED_STATIONS = 1_000


class StationDays:
    """The distinct (station, day) keys of a DataFrame.

    Only the dates and a bounded number of station codes are collected to the driver.
    """

    def __init__(self, df: DataFrame):
        keys = materialize(
            df.select("station_code", day_of("ts").alias("day")).distinct()
        )
        days, n_keys, min_station, max_station = keys.selectExpr(
            "collect_set(string(day))",
            "count(*)",
            "min(station_code)",
            "max(station_code)",
        ).first()
        stations = (
            keys.select("station_code").distinct().head(_MAX_COLLECTED_STATIONS + 1)
        )
        self.days = frozenset(days)
        self._keys = broadcast_if_small(keys, n_keys)
        self.station_filter: Column = col("station_code").between(
            min_station, max_station
        )
        if 0 < len(stations) <= _MAX_COLLECTED_STATIONS:
            in_list = ", ".join(f"{station}L" for (station,) in stations)
            self.station_filter = expr(f"station_code IN ({in_list})")

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys. It must have ``station_code`` and ``day`` columns."""
        matched = df.where(self.station_filter).join(
            self._keys, ["station_code", "day"], "semi"
        )
        return matched.select(*df.columns)


class Archive:
    """A table of timestamped station rows, partitioned by day and sorted by station."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=["day"], sort_by=["station_code"])

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append the rows and return them as stored. Replaying a batch writes nothing."""
        with_day = df.withColumn("day", day_of("ts")).hint("rebalance", "day")
        return self.table.add(with_day, batch).read_newest().drop("day")

    def append_unseen(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Like `append`, but skip rows that are already archived. ``df`` must be deduplicated."""
        if self.table.exists() and not self.table.has_batch(batch):
            dedup_key = struct(*df.drop("ingest_seq").columns)
            existing = self.read(StationDays(df)).select(dedup_key.alias("seen"))
            df = df.join(existing, dedup_key == col("seen"), "anti")
        return self.append(df, batch)

    def read(self, station_days: StationDays) -> DataFrame:
        """Read all archived rows for the given (station, day) keys."""
        return station_days.select(
            self.table.read(station_days.days.__contains__)
        ).drop("day")

    def read_days(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read all archived rows from ``start`` to ``end``, inclusive."""
        return self.table.read(lambda day: str(start) <= day <= str(end)).drop("day")
