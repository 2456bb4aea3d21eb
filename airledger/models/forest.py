"""Random forests for low-cardinality features.

Training only needs the row count for each combination of features and status. Spark aggregates
these counts once, regardless of log size, and each task then trains a shard of the trees from
them, to full depth and with an exact bootstrap. A forest is stored as a DataFrame with one row
per tree.

MLlib's forest is not used because it is limited to depth 30, cannot bootstrap from counts,
and needs a job for every level, which makes full-depth trees many times slower.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from airledger.errors import InputError
from airledger.functions.numeric import round_for_comparison
from airledger.kernels.trees import TREE_SCHEMA, predict_votes, grow_trees
from airledger.models.preparation import SEED
from airledger.schema import NORMAL_STATUS
from airledger.session import get_task_slots

# Each task holds one value per status and node, which takes a few hundred MB at this limit.
MAX_STATUSES = 5_000


def _build_schema_ddl(df: DataFrame, *extra_fields: str) -> str:
    return ", ".join([*(f"{name} {dtype}" for name, dtype in df.dtypes), *extra_fields])


@dataclass(frozen=True)
class RandomForest:
    """Settings for a forest that predicts ``status``. A separate forest is trained per ``by`` group."""

    features: Sequence[str]
    n_trees: int = 100
    max_depth: int | None = None
    seed: int = SEED
    by: Sequence[str] = ()

    def _n_shares(self, df: DataFrame) -> int:
        return min(self.n_trees, get_task_slots(df.sparkSession))

    def _shared_out(self, df: DataFrame, shard_expr: str) -> GroupedData:
        """Group rows by shard, with one task per shard because the data is small but compute-heavy."""
        n_shards = self._n_shares(df)
        sharded = df.withColumn("share", expr(shard_expr.format(n=n_shards)))
        return sharded.repartitionById(n_shards, "share").groupBy("share", *self.by)

    def grow(self, counts: DataFrame) -> DataFrame:
        """Train the trees from the features, ``status``, ``n_rows`` and each row's class ``weight``."""
        if (n_statuses := counts.select("status").distinct().count()) > MAX_STATUSES:
            raise InputError(
                f"The log has {n_statuses} statuses; a forest takes {MAX_STATUSES}"
            )
        features = list(self.features)
        by = list(self.by)
        max_depth = self.max_depth
        seed = self.seed
        n_trees = self.n_trees
        n_shards = self._n_shares(counts)

        def train_shard(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
            trees = grow_trees(
                counts_pdf, features, range(key[0], n_trees, n_shards), max_depth, seed
            )
            return trees.assign(**dict(zip(by, key[1:])))

        train_counts = counts.select(*by, *features, "status", "n_rows", "weight")
        shards = self._shared_out(train_counts, "explode(sequence(0, {n} - 1))")
        return shards.applyInPandas(
            train_shard, _build_schema_ddl(counts.select(*by), TREE_SCHEMA)
        )

    def predict(self, trees: DataFrame, points: DataFrame) -> DataFrame:
        """Predict the most probable status and the probability of any fault for each distinct point."""
        features = list(self.features)

        def predict_shard(
            trees_pdf: pd.DataFrame, points_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            return predict_votes(trees_pdf, points_pdf.drop(columns="share"), features)

        votes = (
            self._shared_out(trees, "tree % {n}")
            .cogroup(self._shared_out(points, "explode(sequence(0, {n} - 1))"))
            .applyInPandas(
                predict_shard,
                _build_schema_ddl(points, "status bigint", "votes double"),
            )
            .groupBy(*points.columns, "status")
            .agg(F.sum("votes").alias("votes"))
        )
        predicted_status = F.min(
            struct((-round_for_comparison("votes")).alias("deficit"), "status")
        )["status"]
        normal_probability = expr(
            f"sum(if(status = {NORMAL_STATUS}, votes, 0)) / sum(votes)"
        )
        return votes.groupBy(*points.columns).agg(
            predicted_status.alias("predicted_status"),
            round_for_comparison(1 - normal_probability).alias("fault_score"),
        )
