"""Base class for streaming jobs that read from an inbox and resume from a checkpoint."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.schema import TIME_FORMAT, Layout
from airledger.sources.files import Folder
from airledger.sources.inputs import parse_fields
from airledger.sources.tables import Batch, Table


class StreamJob(ABC):
    """A streaming job that consumes one or more feeds and stores all its state under one folder.

    If the job stops mid-batch, Spark retries the micro-batch with the same batch id.
    `apply` must therefore be idempotent.
    """

    feeds: ClassVar[tuple[Layout, ...]]
    output_mode: ClassVar[str] = "append"
    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def read_cells(self, raw_df: DataFrame, layout: Layout) -> DataFrame:
        """Parse one feed's raw stream into typed columns."""
        return parse_fields(raw_df, layout)

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the job's tables with one micro-batch."""

    def _offer(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch keyed by query id and batch id, since batch ids reset for each new query."""
        query_metadata = json.loads(
            Folder(self.spark, self.folder).read_text("checkpoint/metadata")
        )
        self.apply(batch_df, Batch(query_metadata["id"], batch_id))

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_files: int | None = None,
        time_formats: Sequence[str] = (TIME_FORMAT,),
    ) -> StreamingQuery:
        """Start streaming the Parquet files that arrive anywhere under ``inbox/FEED``.

        With a trigger interval ``every``, such as ``"5 minutes"``, the query runs until stopped.
        Otherwise it processes the available files and terminates. ``max_files`` limits the number
        of files per feed in each micro-batch.
        """
        options = {"recursiveFileLookup": True}
        if max_files:
            options["maxFilesPerTrigger"] = max_files
        streams = []
        for layout in self.feeds:
            reader = self.spark.readStream.schema(layout.ddl).options(**options)
            raw_df = reader.parquet(f"{inbox}/{layout.name}")
            streams.append(
                self.read_cells(raw_df, layout.with_time_formats(time_formats))
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._offer)
            .start()
        )
