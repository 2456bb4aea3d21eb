"""Capture physical plans of a job's materialized steps, which its final plan shows only as scans."""

from __future__ import annotations

import threading
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import get_physical_plan


class PlanRecorder:
    """Records each thread's write and checkpoint plans, including its streaming micro-batches."""

    def __init__(self) -> None:
        self._thread = threading.local()
        self._patches = pytest.MonkeyPatch()

    def start(self) -> list[str]:
        """Start recording on the calling thread and return the list that collects its plans."""
        self._thread.plans = []
        return self._thread.plans

    def _watch(
        self, owner: type, method_name: str, get_df: Callable[[object], DataFrame]
    ) -> None:
        original = getattr(owner, method_name)

        def wrapper(instance, *args, **kwargs):
            if (plans := getattr(self._thread, "plans", None)) is not None:
                plans.append(get_physical_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        self._patches.setattr(owner, method_name, wrapper)

    def __enter__(self) -> PlanRecorder:
        for method_name in ("parquet", "save", "text"):
            self._watch(DataFrameWriter, method_name, lambda writer: writer._df)
        self._watch(ClassicDataFrame, "checkpoint", lambda df: df)
        original_foreach_batch = DataStreamWriter.foreachBatch

        def patched_foreach_batch(writer, batch_fn):
            plans = getattr(self._thread, "plans", None)

            def run_with_recording(batch_df, batch_id):
                self._thread.plans = plans
                batch_fn(batch_df, batch_id)

            return original_foreach_batch(writer, run_with_recording)

        self._patches.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        return self

    def __exit__(self, *_) -> None:
        self._patches.undo()
