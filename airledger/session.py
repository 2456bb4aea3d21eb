"""Spark session configuration and the shared folder for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint on every batch, so checkpoints would otherwise accumulate indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs about ten JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Feed rows take 5 to 15 bytes as Parquet and ten times that in memory, so use smaller input
# partitions than Spark's default.
_FEED_BYTES_PER_TASK = 32 << 20

# This much feed data covers 100,000 to 150,000 (station, timestamp) keys, each with 500 bytes of
# aggregated sums.
_MOMENT_BYTES_PER_TASK = 4 << 20

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_TASKS = 200_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Results do not depend on session settings."""
    builder = SparkSession.builder.appName("airledger")
    builder = builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()


def configure_partitioning(spark: SparkSession, feed_bytes: int) -> None:
    """Tune scan and shuffle partitioning to the feed size, unless already configured.

    The shuffle partition count is an upper bound; adaptive query execution coalesces from there.
    """
    task_bytes = max(_FEED_BYTES_PER_TASK, feed_bytes // _MAX_TASKS)
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.shuffle.partitions": max(
            get_task_slots(spark), feed_bytes // task_bytes
        ),
    }
    for name, value in partition_settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few MB, unless already configured.

    The default batch of 10,000 rows is tens of MB for documents, and each task holds several
    off-heap copies across the JVM and the worker. The setting is left on the session because
    Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared folder."""
    return path or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that cost far more than their input size suggests."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimate_moment_partitions(spark: SparkSession, feed_bytes: int) -> int:
    """Estimate the partition count for aggregating the feeds by station and timestamp."""
    return max(
        get_task_slots(spark), min(feed_bytes // _MOMENT_BYTES_PER_TASK, _MAX_TASKS)
    )
