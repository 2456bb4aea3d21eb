"""Streaming jobs that consume the measurement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.distributed.frames import cached, union_all
from airledger.functions.clock import calendar_features, moment
from airledger.jobs.daily import DailyTable
from airledger.models.forecast import (
    CALENDAR_MODEL,
    fit_models,
    aggregate_history,
    forecast_next_hours,
)
from airledger.models.forecast_errors import compute_daily_errors
from airledger.operators.cleaning import complete, build_forecast_history
from airledger.operators.feed_quality import with_rejection_reasons
from airledger.schema import MEASUREMENTS, SERIES_KEY, TRAINING_CUTOFF, Layout
from airledger.sources.archive import Archive, StationDays
from airledger.sources.tables import Batch, Table
from airledger.streaming.base import StreamJob


class CleanMeasurements(StreamJob):
    """Appends deduplicated usable rows and quarantines rows missing a timestamp or station."""

    feeds = (MEASUREMENTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._archive = Archive(spark, f"{folder}/result")
        self.table = self._archive.table
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def read_cells(self, raw_df: DataFrame, layout: Layout) -> DataFrame:
        return with_rejection_reasons(raw_df, layout)

    def prepare(self, measurements: DataFrame) -> DataFrame:
        return measurements.withColumn(
            "delivered", expr("nvl2(reason, delivered, NULL)")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            rejected_df = batch_df.where("reason IS NOT NULL")
            self.quarantine.add(
                rejected_df.select("ingest_seq", "delivered.*", "reason"), batch
            )
            usable_df = batch_df.where("reason IS NULL").drop(
                "ingest_seq", "delivered", "reason"
            )
            self._archive.append_unseen(usable_df.distinct(), batch)

    def result(self) -> DataFrame:
        return self._archive.read_days()


class ForecastRefresh(StreamJob):
    """Incrementally updates each station's models and its forecasts for the next 24 hours.

    New rows are added to each model's stored sums, so refitting does not rescan the history.
    """

    feeds = (MEASUREMENTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = Archive(spark, f"{folder}/history")
        self._sums = Table(spark, f"{folder}/sums", key=SERIES_KEY, sort_by=SERIES_KEY)
        self.table = Table(spark, f"{folder}/result", key=[*SERIES_KEY, "lead_hours"])

    def prepare(self, measurements: DataFrame) -> DataFrame:
        return complete(measurements).drop("ingest_seq")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            new_rows = self._history.append_unseen(batch_df.distinct(), batch)
        sums = aggregate_history(new_rows.withColumns(calendar_features()))
        if self._sums.exists():
            stored_sums = self._sums.read().where(StationDays(new_rows).station_filter)
            stored_sums = stored_sums.join(sums, list(SERIES_KEY), "left_semi")
            sum_exprs = [
                F.sum(column).alias(column) for column in CALENDAR_MODEL.sum_columns
            ]
            grouped = union_all([sums, stored_sums]).groupBy(*SERIES_KEY)
            sums = grouped.agg(F.max("last_ts").alias("last_ts"), *sum_exprs)
        updated_sums = self._sums.add(sums, batch).read_newest()
        self.table.add(forecast_next_hours(CALENDAR_MODEL.solve(updated_sums)), batch)


class ForecastErrors(StreamJob):
    """Scores readings from ``cutoff`` onward against frozen models and maintains daily errors."""

    feeds = (MEASUREMENTS,)

    def __init__(self, spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF):
        super().__init__(spark, folder)
        self._cutoff = cutoff
        self.models = Table(spark, f"{folder}/models")
        self._days = DailyTable(spark, folder, [*SERIES_KEY, "day"], self._errors)
        self.table = self._days.table

    def freeze(self, measurements: DataFrame) -> ForecastErrors:
        """Fit models on the rows before the cutoff and store them, unless they already exist."""
        if not self.models.exists():
            training_df = measurements.where(col("ts") < moment(self._cutoff))
            self.models.replace(fit_models(build_forecast_history(training_df)))
        return self

    def _errors(self, measurements: DataFrame) -> DataFrame:
        return compute_daily_errors(
            build_forecast_history(measurements), self.models.read()
        )

    def prepare(self, measurements: DataFrame) -> DataFrame:
        return complete(measurements.where(col("ts") >= moment(self._cutoff)))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._days.load(batch_df, batch)
