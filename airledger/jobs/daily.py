"""Incremental daily aggregates per station that tolerate late and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.concentrations import daily_means
from airledger.operators.validity import extract_valid_moments
from airledger.schema import SERIES_KEY
from airledger.sources.archive import Archive, StationDays
from airledger.sources.tables import Batch, Table


class DailyTable:
    """Archives each batch and recomputes only the station-days that it affects.

    ``aggregate_fn`` maps archived rows to result rows and must ignore duplicates. This makes
    loads idempotent and the result independent of how the rows were batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        key: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self._archive = Archive(spark, f"{base_dir}/archive")
        self._summarize = aggregate_fn
        self.table = Table(spark, f"{base_dir}/result", key)

    def load(self, df: DataFrame, batch: Batch | None = None) -> Table:
        """Ingest rows with a station and timestamp, and upsert the affected daily aggregates."""
        if self.table.has_batch(batch):
            return self.table
        affected_days = StationDays(self._archive.append(df, batch))
        return self.table.add(self._summarize(self._archive.read(affected_days)), batch)


def daily_means_table(spark: SparkSession, base_dir: str) -> DailyTable:
    """Return the table of daily means of valid readings. Load it with the union of both feeds."""
    return DailyTable(
        spark,
        base_dir,
        [*SERIES_KEY, "day"],
        lambda df: daily_means(extract_valid_moments(df)),
    )
