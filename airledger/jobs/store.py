"""Clean the feeds once and persist them in a store for downstream analyses."""

from __future__ import annotations

import json
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from airledger.distributed.frames import (
    full_outer_join_all,
    materialize_as_parquet,
    union_all,
)
from airledger.errors import InputError
from airledger.functions.clock import day_of, month_start
from airledger.network import Network
from airledger.operators import cleaning, validity
from airledger.operators.feed_quality import with_rejection_reasons
from airledger.operators.lookup import resolve_pollutants
from airledger.schema import FEEDS, MOMENT_KEY, POLLUTANT_FILE, Layout
from airledger.sources.files import Folder
from airledger.sources.inputs import (
    STORE_STATE_FILE,
    VALID_READINGS,
    is_csv,
    store_is_complete,
)
from airledger.sources.tables import Batch, Table


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start("ts")).hint(
        "rebalance", "month_start"
    )


class Store:
    """A directory of tables holding both clean feeds, the valid readings and the pollutant file.

    Tables are named after their inputs, so the directory can be used in place of raw inputs. The
    feeds are partitioned by month and sorted by station and timestamp.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = Folder(spark, base_dir)
        self.valid_readings = self.table(
            VALID_READINGS, partition_by=["item_name", "month_start"]
        )

    def table(self, name: str, **options) -> Table:
        """Return the named table in the store's directory."""
        return Table(self.spark, self.folder.locate(name), **options)

    def _feed(self, layout: Layout) -> Table:
        return self.table(layout.name, partition_by=["month_start"], sort_by=MOMENT_KEY)

    def _mark(self, complete: bool) -> None:
        self.folder.write_text(STORE_STATE_FILE, json.dumps({"complete": complete}))

    def is_complete(self) -> bool:
        """Return whether all tables exist and were built from the same inputs."""
        return bool(store_is_complete(self.spark, self.folder.path))

    def network(self) -> Network:
        """Return a `Network` over the store. Raise `InputError` if it is missing or incomplete."""
        if not self.is_complete():
            raise InputError(f"{self.folder.path} holds no complete store")
        return Network(self.spark, self.folder.path)

    def replace_feed(self, layout: Layout, clean_df: DataFrame) -> DataFrame:
        """Overwrite a feed's clean table and return the stored rows. Call `complete` afterwards."""
        self._mark(complete=False)
        return self._feed(layout).replace(_rebalance_by_month(clean_df)).read()

    def complete(self, pollutant_lines: DataFrame) -> Store:
        """Write the pollutant table, rebuild the valid readings and mark the store complete."""
        self._mark(complete=False)
        lookup = resolve_pollutants(
            self.table(POLLUTANT_FILE.name).replace(pollutant_lines).read()
        )
        feeds = (self._feed(layout).read().drop("month_start") for layout in FEEDS)
        self.valid_readings.replace(validity.join_valid_status_pairs(*feeds, lookup))
        self._mark(complete=True)
        return self

    def fill(self, network: Network) -> Store:
        """Overwrite the store with the network's data, reading each raw feed once."""
        pollutant_lines = network.pollutant_lines
        for layout, clean_df in zip(
            FEEDS, (network.clean_measurements, network.clean_log)
        ):
            if self.replace_feed(layout, clean_df).isEmpty():
                network.warn_if_rejected(layout)
        return self.complete(pollutant_lines)

    def extend(self, layout: Layout, new_rows: DataFrame, batch: Batch) -> None:
        """Append new clean rows to a stored feed. Idempotent per batch."""
        self._feed(layout).add(_rebalance_by_month(new_rows), batch)


def _load_feed(network: Network, layout: Layout, store: Store) -> DataFrame:
    """Parse a feed once, write its clean and quarantine tables, and return daily load statistics."""
    parsed_df = with_rejection_reasons(network.raw_feed(layout), layout)
    parsed_df = materialize_as_parquet(
        parsed_df.withColumn("delivered", expr("nvl2(reason, delivered, NULL)"))
    )
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "ingest_seq", "reason", "delivered.*"
    )
    store.table(f"quarantine/unusable/{layout.name}").replace(rejected_df)
    clean_df = store.replace_feed(
        layout, cleaning.clean(parsed_df.drop("delivered", "reason"))
    )
    if clean_df.isEmpty():
        network.warn_if_rejected(layout)

    raw_dfs = [parsed_df.select("ts")]
    day = day_of("ts").alias("day")
    if is_csv(store.spark, network.path(layout)):
        raw_dfs.append(
            Table(store.spark, f"{network.inputs.quarantine}/{layout.name}").read()
        )
    raw_counts = union_all(raw_dfs).groupBy(day).agg(count("*").alias("n_lines"))
    clean_stats = clean_df.groupBy(day).agg(
        count("*").alias("n_clean"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    daily_stats = full_outer_join_all([raw_counts, clean_stats], ["day"]).fillna(
        {"n_clean": 0}
    )
    return daily_stats.select(lit(layout.name).alias("source"), "*")


def load_feeds(network: Network, store: Store) -> DataFrame:
    """Overwrite the store's feeds, quarantine invalid rows and return daily load statistics.

    ``n_lines`` counts input lines and ``n_clean`` counts clean rows, which span ``first_ts`` to
    ``last_ts``. Lines with an unparseable timestamp are counted under a null ``day``.
    """
    inputs = copy(network.inputs)
    inputs.quarantine = inputs.quarantine or store.folder.locate("quarantine/malformed")
    network = Network(network.spark, inputs)
    network.require(dict.fromkeys(FEEDS, ()))
    return union_all(_load_feed(network, layout, store) for layout in network.feeds)
