"""Preprocessing for status classifiers: train/test split, class weights and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from airledger.distributed.frames import add_optimizer_barrier, drop_null_rows
from airledger.functions.clock import CALENDAR_FEATURES, calendar_features, moment
from airledger.functions.numeric import uniform_hash, weighted_mean, weighted_stddev
from airledger.operators.cleaning import STATUS_KEY
from airledger.schema import INSTRUMENT_KEY, TRAINING_CUTOFF

# Seed for all random operations, and the fraction of status records held out for testing.
SEED = 42
HOLDOUT_SHARE = 0.2


def held_out(fraction: float = HOLDOUT_SHARE, seed: int = SEED) -> Column:
    """Return a boolean column that marks the status records in the holdout set.

    The split hashes the status key, so it is deterministic regardless of partitioning, row order
    or task retries.
    """
    return uniform_hash(lit(seed), *STATUS_KEY) < fraction


def compute_class_weights(df: DataFrame, count_sql: str = "1") -> DataFrame:
    """Return each status's row count and the per-row weight that balances the classes."""
    class_counts_df = add_optimizer_barrier(
        df.groupBy("status").agg(expr(f"sum({count_sql}) AS n_rows"))
    )
    mean_class_size = class_counts_df.select(expr("sum(n_rows) / count(*)")).scalar()
    return class_counts_df.withColumn("weight", mean_class_size / col("n_rows"))


@dataclass(frozen=True)
class Scaler:
    """Feature means and population standard deviations; ``None`` if there are no training rows."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(cls, counts_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit on feature values weighted by ``n_rows``. A constant feature gets scale 1."""
        means, scales = [], []
        for name in features:
            weight = f"nvl2({name}, n_rows, NULL)"
            stddev = weighted_stddev(name, weight, sample=False)
            means.append(weighted_mean(name, weight).alias(name))
            scales.append(
                when(F.min(name) == F.max(name), 1.0).otherwise(stddev).alias(name)
            )
        stats = counts_df.agg(struct(*means), struct(*scales)).first()
        return cls(*(row.asDict() for row in stats))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each feature's z-score as ``z_*``, imputing nulls with the training mean."""
        z_scores = {}
        for name in self.means:
            mean, scale = (
                lit(stats[name]).cast("double") for stats in (self.means, self.scales)
            )
            z_scores[f"z_{name}"] = (coalesce(name, mean) - mean) / scale
        return df.withColumns(z_scores)


def build_scaled_features(
    log_df: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Standardise the calendar features of labelled log rows, fitting on rows before ``cutoff``.

    Rows with an unparseable timestamp are kept and flagged as ``imputed``.
    """
    features_df = drop_null_rows(log_df, *INSTRUMENT_KEY, "status").withColumns(
        {
            "in_training": coalesce(col("ts") < moment(cutoff), lit(False)),
            "imputed": col("ts").isNull(),
            **calendar_features(),
        }
    )
    counts_df = (
        features_df.where("in_training")
        .groupBy(*CALENDAR_FEATURES)
        .agg(count("*").alias("n_rows"))
    )
    scaled_df = Scaler.fit(counts_df, CALENDAR_FEATURES).transform(features_df)
    return scaled_df.select(
        "ingest_seq", "in_training", "imputed", "z_hour", "z_weekday", "z_month"
    )
