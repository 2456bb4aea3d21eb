"""Streaming jobs that consume the instrument log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from airledger.distributed.frames import materialize, drop_null_rows, union_all
from airledger.functions.clock import HOUR, day_of, moment, to_second_index
from airledger.jobs.daily import DailyTable
from airledger.operators.cleaning import STATUS_KEY, clean, filter_usable_rows
from airledger.operators.reliability import count_faults
from airledger.schema import (
    ABNORMAL_DATA_STATUS,
    INSTRUMENT_KEY,
    INSTRUMENT_LOG,
    MOMENT_KEY,
    NORMAL_STATUS,
    Layout,
)
from airledger.session import setting, get_task_slots
from airledger.sources.archive import Archive, StationDays
from airledger.sources.inputs import parse_fault_rows
from airledger.sources.tables import Batch, Table
from airledger.streaming.base import StreamJob

_INCIDENT_KEY = ["station_code", "start_ts", "end_ts"]


class StationFaultCounts(StreamJob):
    """Maintains counts of distinct log rows and faults per station and day."""

    feeds = (INSTRUMENT_LOG,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = DailyTable(spark, folder, ["station_code", "day"], self._counts)
        self.table = self._days.table

    @staticmethod
    def _counts(log: DataFrame) -> DataFrame:
        return count_faults(clean(log), "station_code", day_of("ts").alias("day"))

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_usable_rows(log)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._days.load(batch_df, batch)


class CurrentStatus(StreamJob):
    """Maintains each instrument's latest status. State only advances in event time.

    The number of state store partitions is fixed at the first start, and every batch commits all
    of them. ``state_partitions`` defaults to the application's task slot count at that time.
    """

    feeds = (INSTRUMENT_LOG,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self._state_partitions = state_partitions or get_task_slots(spark)
        self.table = Table(spark, f"{folder}/result", key=INSTRUMENT_KEY)

    def prepare(self, log: DataFrame) -> DataFrame:
        state = (
            drop_null_rows(log, *STATUS_KEY, "status")
            .groupBy(*INSTRUMENT_KEY)
            .agg(
                expr("max(struct(ts, ~ingest_seq AS earliness, status)) AS newest"),
                expr(f"max(if(status = {NORMAL_STATUS}, ts, NULL)) AS last_normal_ts"),
                expr(f"max(if(status != {NORMAL_STATUS}, ts, NULL)) AS last_fault_ts"),
            )
        )
        return state.select(
            *INSTRUMENT_KEY,
            "newest.ts",
            "newest.status",
            "last_normal_ts",
            "last_fault_ts",
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has_batch(batch):
            # The state store commits a batch only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        self.table.add(batch_df, batch)

    def start(self, inbox: str, *args, **kwargs) -> StreamingQuery:
        with setting(
            self.spark, "spark.sql.shuffle.partitions", self._state_partitions
        ):
            return super().start(inbox, *args, **kwargs)


class FaultSessions(StreamJob):
    """Sessionizes a station's faults at most ``max_gap`` seconds apart into one row per incident.

    Each batch's faults are grouped into intervals and merged with stored incidents within the gap.
    Counts are additive because timestamps are deduplicated against the archive for the batch's
    days, so the cost of a batch does not depend on how long an incident has lasted.
    """

    feeds = (INSTRUMENT_LOG,)

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 2 * HOUR):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._times = Archive(spark, f"{folder}/archive")
        # Both bounds are in the key so that filters on them push down to every part of the table.
        self.table = Table(
            spark, f"{folder}/result", key=_INCIDENT_KEY, sort_by=_INCIDENT_KEY
        )

    def read_cells(self, raw_df: DataFrame, layout: Layout) -> DataFrame:
        return parse_fault_rows(raw_df, layout)

    def prepare(self, faults: DataFrame) -> DataFrame:
        return filter_usable_rows(faults).select(*STATUS_KEY, "status")

    def _incidents(self, intervals: DataFrame, *partition_columns: str) -> DataFrame:
        """Merge a station's intervals within ``max_gap``, listing the stored ones in ``former``."""
        window = Window.partitionBy("station_code", *partition_columns).orderBy(
            "start_ts", "end_ts"
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        gap = to_second_index("start_ts") - to_second_index(
            F.max("end_ts").over(preceding_window)
        )
        intervals = intervals.withColumn("opens", gap > self._max_gap)
        intervals = intervals.withColumn("incident", count_if("opens").over(window))
        merged = intervals.groupBy("station_code", *partition_columns, "incident").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_times").alias("n_times"),
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
            bool_or("has_abnormal").alias("has_abnormal"),
            expr(
                "collect_list(if(is_stored, struct(start_ts, end_ts), NULL)) AS former"
            ),
        )
        return merged.drop(*partition_columns, "incident")

    def _new_spans(self, faults: DataFrame, batch: Batch) -> DataFrame:
        """Sessionize the batch's faults per day, to avoid sorting a station in one partition."""
        fault_times = materialize(
            faults.groupBy(*MOMENT_KEY).agg(
                collect_set("item_code").alias("items"),
                bool_or(col("status") == ABNORMAL_DATA_STATUS).alias("has_abnormal"),
            )
        )
        new_times = self._times.append_unseen(fault_times.select(*MOMENT_KEY), batch)
        fault_times = fault_times.join(
            new_times.withColumn("n_times", lit(1)), list(MOMENT_KEY), "left"
        )
        bounds = {"start_ts": col("ts"), "end_ts": col("ts"), "day": day_of("ts")}
        fault_times = fault_times.fillna({"n_times": 0}).withColumns(
            {**bounds, "is_stored": lit(False)}
        )
        return materialize(self._incidents(fault_times, "day").drop("former"))

    def _within_reach(self, intervals: DataFrame) -> DataFrame:
        """Read the same stations' stored incidents within ``max_gap`` of the intervals' range."""
        gap = expr(f"INTERVAL {self._max_gap} SECOND")
        bounds = (F.min("start_ts") - gap).cast("string"), (F.max("end_ts") + gap).cast(
            "string"
        )
        min_ts, max_ts = map(moment, intervals.select(*bounds).first())
        station_filter = StationDays(
            intervals.withColumnRenamed("start_ts", "ts")
        ).station_filter
        candidates = self.table.read().where(
            (col("end_ts") >= min_ts) & (col("start_ts") <= max_ts)
        )
        return candidates.where(station_filter).join(intervals, "station_code", "semi")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has_batch(batch):
            return
        new_intervals = self._new_spans(batch_df, batch)
        interval_dfs = [new_intervals.withColumn("is_stored", lit(False))]
        if self.table.exists():
            interval_dfs.append(
                self._within_reach(new_intervals).withColumn("is_stored", lit(True))
            )
        incidents = materialize(self._incidents(union_all(interval_dfs)))
        superseded_bounds = expr(
            "inline(array_remove(former, struct(start_ts, end_ts)))"
        )
        keys_to_delete = incidents.select("station_code", superseded_bounds)
        self.table.add(incidents.drop("former"), batch, withdraw=keys_to_delete)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *_INCIDENT_KEY, "n_times", "bigint(size(items)) AS n_items", "has_abnormal"
        )
