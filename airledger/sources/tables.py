"""File-based tables built from immutable folders, so an interrupted write cannot corrupt them.

Rows are stored in the ``edition=E/part=P`` folders listed in the table's metadata file. Each commit
writes a new folder and then replaces the metadata with a single rename, so readers see changes
atomically and never list the table folder. Nothing is deleted: active readers keep their files,
and unreferenced folders can be left to expire. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from airledger.distributed.frames import union_all
from airledger.errors import InputError
from airledger.sources.files import Folder

METADATA_FILE = "_table.json"


class Batch(NamedTuple):
    """An idempotency key for a write: the writer ID and a monotonically increasing batch number."""

    writer: str
    number: int


class Table:
    """A file-based table. With a ``key``, writes are upserts and the latest row per key is kept.

    Key columns must not be null. Files are sorted by ``sort_by`` to enable data skipping on those
    columns. The layout is stored in the metadata, so only the first writer needs to specify it.
    """

    # Number of parts at one level that are compacted into a single part at the next. This keeps
    # write amplification logarithmic in the number of batches.
    fan_in = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = {
            "key": list(key),
            "partition_by": list(partition_by),
            "sort_by": list(sort_by),
            "format": file_format,
        }

    def _state(self) -> dict:
        if not self.exists():
            raise InputError(f"No table has been written to {self._folder.path}")
        return json.loads(self._folder.read_text(METADATA_FILE))

    def _free_name(self, pattern: str, start: int) -> tuple[int, str]:
        """Return the first unused number and name from ``start``, skipping orphaned folders."""
        number = next(
            n for n in count(start) if not self._folder.exists(pattern.format(n))
        )
        return number, pattern.format(number)

    def _commit(self, state: dict, df: DataFrame, level: int | None) -> Table:
        """Write ``df`` as a new part after those in ``state`` and commit the updated metadata."""
        number, name = self._free_name(
            f"edition={state['edition']}/part={{}}", state["next_part"]
        )
        partition_by = state["partition_by"]
        if state["sort_by"]:
            df = df.sortWithinPartitions(*partition_by, *state["sort_by"])
        with self._folder.draft() as staging_name:
            writer = df.write.partitionBy(*partition_by).option(
                "ignoreNullFields", False
            )
            writer.save(self._folder.locate(staging_name), state["format"])
            self._folder.move(staging_name, name)
        part_folder = Folder(self._spark, self._folder.locate(name))
        partitions = part_folder.names(f"{partition_by[0]}=*") if partition_by else []
        parts = [
            *state["parts"],
            {"name": name, "level": level, "partitions": partitions},
        ]
        state = {**state, "parts": parts, "next_part": number + 1}
        self._folder.write_text(METADATA_FILE, json.dumps(state))
        return self

    def _start_edition(
        self, layout: dict, df: DataFrame, writers: dict[str, int]
    ) -> Table:
        edition, _ = self._free_name(
            "edition={}", self._state()["edition"] if self.exists() else 0
        )
        state = {"edition": edition, "next_part": 0, "parts": [], "writers": writers}
        return self._commit(
            {**layout, **state, "schema": df.schema.jsonValue()}, df, None
        )

    def _stored(
        self,
        state: dict,
        parts: Sequence[dict],
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the given parts, appending the ``withdrawn`` (tombstone) and ``part`` columns."""
        schema = StructType.fromJson(state["schema"])
        schema = schema.add("withdrawn", "boolean").add("part", "long")
        names = [part["name"] for part in parts]
        if partition_filter:
            names = [
                f"{part['name']}/{name}"
                for part in parts
                for name in part["partitions"]
            ]
            names = [
                name for name in names if partition_filter(name.rpartition("=")[2])
            ]
        reader = self._spark.read.schema(schema).format(state["format"])
        if names:
            reader = reader.option(
                "basePath", self._folder.locate(f"edition={state['edition']}")
            )
        return reader.load([self._folder.locate(name) for name in names]).select(
            *schema.names
        )

    def _folded(
        self,
        state: dict,
        parts: Sequence[dict],
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Merge the given parts. Keyed tables keep the latest row per key, including tombstones."""
        df = self._stored(state, parts, partition_filter)
        if not state["key"]:
            return df.drop("part")
        value_columns = df.drop(*state["key"], "part").columns
        latest_exprs = (
            expr(f"max_by({column}, part) AS {column}") for column in value_columns
        )
        return df.groupBy(*state["key"]).agg(*latest_exprs)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.exists(METADATA_FILE)

    def writers(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        return self._state()["writers"] if self.exists() else {}

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.writers().get(
            batch.writer, -1
        )

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the table with ``df``."""
        return self._start_edition(self._layout, df, {})

    def add(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        withdraw: DataFrame | None = None,
    ) -> Table:
        """Append the rows, or upsert them if the table has a key.

        Passing ``batch`` makes the write idempotent. ``withdraw`` contains keys to delete in the
        same commit, which must not overlap with the keys in ``df``.
        """
        if self.has_batch(batch):
            return self
        writers = self.writers() | dict([batch] if batch else [])
        if not self.exists():
            return self._start_edition(self._layout, df, writers)
        state = self._fold_full_levels()
        if withdraw is not None:
            df = union_all(
                [df, withdraw.select(*state["key"], lit(True).alias("withdrawn"))]
            )
        return self._commit({**state, "writers": writers}, df, 0)

    def _fold_full_levels(self) -> dict:
        while True:
            state = self._state()
            retained = state["parts"][: -self.fan_in]
            to_compact = state["parts"][-self.fan_in :]
            if not retained or to_compact[0]["level"] != to_compact[-1]["level"]:
                return state
            compacted = self._folded(state, to_compact).hint(
                "rebalance", *state["partition_by"]
            )
            self._commit(
                {**state, "parts": retained}, compacted, to_compact[0]["level"] + 1
            )

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current snapshot. Filters on key or partition columns are pushed down.

        ``partition_filter`` is a predicate on the string value of the first partition column.
        Pruned partitions are skipped without listing their folders.

        The first part usually holds most of the data. It is only anti-joined against the keys in
        later parts, which avoids a shuffle as long as those are few.
        """
        state = self._state()
        key, parts = state["key"], state["parts"]
        if not key or len(parts) < 2:
            return self._stored(state, parts, partition_filter).drop(
                "withdrawn", "part"
            )
        base = self._stored(state, parts[:1], partition_filter).drop(
            "withdrawn", "part"
        )
        unchanged = base.join(
            self._stored(state, parts[1:], partition_filter), key, "left_anti"
        )
        changed = self._folded(state, parts[1:], partition_filter).where(
            "withdrawn IS NULL"
        )
        return union_all([unchanged, changed]).select(*base.columns)

    def read_newest(self) -> DataFrame:
        """Read the rows written by the latest commit, excluding tombstones."""
        state = self._state()
        latest = self._stored(state, state["parts"][-1:])
        return latest.where("withdrawn IS NULL").drop("withdrawn", "part")

    def compact(self) -> Table:
        """Compact all parts into a new edition that any reader of the format can load directly."""
        state = self._state()
        df = self.read().hint("rebalance", *state["partition_by"])
        return self._start_edition(state, df, state["writers"])
