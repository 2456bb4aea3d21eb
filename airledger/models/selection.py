"""Model selection for the random forest fault classifier using time series cross-validation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    materialize,
    materialize_as_parquet,
    union_all,
)
from airledger.errors import InputError
from airledger.functions.clock import (
    CALENDAR_FEATURES,
    from_hour_index,
    calendar_features,
    to_hour_index,
)
from airledger.functions.numeric import round_for_comparison
from airledger.models.evaluation import classification_report
from airledger.models.forest import RandomForest
from airledger.models.preparation import compute_class_weights
from airledger.schema import INSTRUMENT_KEY, NORMAL_STATUS
from airledger.sources.tables import Table

# Stations and items are target-encoded as tiers of their smoothed historical fault rate, with two
# tiers per doubling. This keeps feature cardinality low regardless of the number of stations.
_TIER_KEYS = {"station_tier": "station_code", "item_tier": "item_code"}
_TIER_SQL = "int(greatest(0, rint(16 + 2 * log2((n_faults + 1) / (n_rows + 20)))))"
_UNKNOWN_TIER = -1
_FEATURES = (*CALENDAR_FEATURES, *_TIER_KEYS)


@dataclass(frozen=True)
class Candidate:
    """A random forest configuration to evaluate."""

    name: str
    features: Sequence[str] = CALENDAR_FEATURES
    n_trees: int = 24
    max_depth: int | None = 8
    balanced: bool = True

    def forest(self, *group_keys: str) -> RandomForest:
        """Create a forest with this configuration, or one per group if ``group_keys`` is given."""
        return RandomForest(self.features, self.n_trees, self.max_depth, by=group_keys)

    def grow(self, counts_df: DataFrame, *group_keys: str) -> DataFrame:
        """Train trees on row counts grouped by all features, with class weights in ``weight``."""
        weight = F.max("weight") if self.balanced else lit(1.0)
        train_df = counts_df.groupBy(*group_keys, *self.features, "status").agg(
            F.sum("n_rows").alias("n_rows"), weight.alias("weight")
        )
        return self.forest(*group_keys).grow(train_df)


CANDIDATES = (
    Candidate("standard", n_trees=100, max_depth=None),
    Candidate("small", max_depth=None),
    Candidate("shallow"),
    Candidate("shallow_unweighted", balanced=False),
    Candidate("shallow_with_item", (*CALENDAR_FEATURES, "item_tier")),
    Candidate("shallow_with_station", (*CALENDAR_FEATURES, "station_tier")),
)


def _with_tiers(df: DataFrame, tiers_df: DataFrame, *group_keys: str) -> DataFrame:
    for feature, key in _TIER_KEYS.items():
        lookup_df = tiers_df.where(f"{feature} IS NOT NULL").select(
            *group_keys, key, feature
        )
        df = join_summary(df, broadcast_if_small(lookup_df), [*group_keys, key], "left")
    return df.fillna(dict.fromkeys(_TIER_KEYS, _UNKNOWN_TIER))


@dataclass
class SelectedModel:
    """A candidate trained on the full log, with its station and item tier lookup."""

    candidate: Candidate
    trees: DataFrame
    tiers: DataFrame

    def save(self, path: str) -> None:
        """Write the configuration, trees and tiers to one table so they are replaced together."""
        config_json = lit(json.dumps(asdict(self.candidate)))
        model_df = union_all([self.trees, self.tiers]).withColumn(
            "candidate", config_json
        )
        Table(model_df.sparkSession, path).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SelectedModel:
        """Load the latest model saved at ``path``."""
        model_df = Table(spark, path).read()
        candidate = Candidate(
            **json.loads(model_df.select("candidate").first().candidate)
        )
        tier_columns = [*_TIER_KEYS, *_TIER_KEYS.values()]
        trees_df = model_df.where("tree IS NOT NULL").drop("candidate", *tier_columns)
        return cls(
            candidate, trees_df, model_df.where("tree IS NULL").select(*tier_columns)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_status`` and ``fault_score`` to rows with station, item and ``ts``."""
        features = list(self.candidate.features)
        features_df = _with_tiers(df, self.tiers).withColumns(calendar_features())
        scores_df = self.candidate.forest().predict(
            self.trees, features_df.select(*features).distinct()
        )
        scored_df = join_summary(features_df, scores_df, features)
        return scored_df.select(*df.columns, "predicted_status", "fault_score")


def _build_fold_counts(
    statuses_df: DataFrame, n_folds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row counts per feature combination and the tier lookup for each fold.

    The log is split into ``n_folds + 1`` periods of about equal size. Fold k trains on the periods
    before k and tests on period k; a final fold trains on all data. Tiers are computed only from
    each fold's training rows.
    """
    hourly_counts = statuses_df.groupBy(
        *INSTRUMENT_KEY, to_hour_index("ts").alias("hour_no"), "status"
    )
    hourly_counts = materialize_as_parquet(
        hourly_counts.agg(count("*").alias("n_rows"))
    )
    quantiles = [fold / (n_folds + 1) for fold in range(1, n_folds + 1)]
    hourly_totals_df = hourly_counts.groupBy("hour_no").agg(
        F.sum("n_rows").alias("n_rows")
    )
    period_ends = hourly_totals_df.select(
        percentile("hour_no", quantiles, col("n_rows"))
    ).first()[0]
    if not period_ends:
        raise InputError("The instrument log has no readable status to learn from")

    period_sql = " + ".join(f"int(hour_no > {int(end)})" for end in period_ends)
    folds_df = (
        hourly_counts.withColumns(
            {
                **calendar_features(from_hour_index("hour_no")),
                "period": expr(period_sql),
            }
        )
        .withColumn(
            "fold", expr(f"explode(sequence(greatest(period, 1), {n_folds + 1}))")
        )
        .withColumn("is_test", expr("period = fold"))
    )
    fault_counts_df = (
        folds_df.where("NOT is_test")
        .groupingSets(
            [("fold", key) for key in _TIER_KEYS.values()], "fold", *_TIER_KEYS.values()
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"sum(if(status = {NORMAL_STATUS}, 0, n_rows)) AS n_faults"),
        )
    )
    tier_exprs = [
        f"nvl2({key}, {_TIER_SQL}, NULL) AS {feature}"
        for feature, key in _TIER_KEYS.items()
    ]
    tiers_df = materialize(
        fault_counts_df.selectExpr("fold", *_TIER_KEYS.values(), *tier_exprs)
    )
    grouped = _with_tiers(folds_df, tiers_df, "fold").groupBy(
        "fold", "is_test", *_FEATURES, "status"
    )
    return materialize(grouped.agg(F.sum("n_rows").alias("n_rows"))), tiers_df


def _evaluate_candidate(
    candidate: Candidate, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    join_keys = ["fold", *candidate.features]
    trees_df = candidate.grow(train_df, "fold")
    predictions_df = candidate.forest("fold").predict(
        trees_df, test_df.select(*join_keys).distinct()
    )
    return test_df.join(predictions_df, join_keys).select(
        lit(candidate.name).alias("candidate"),
        lit(",".join(candidate.features)).alias("features"),
        lit(candidate.n_trees).alias("n_trees"),
        lit(candidate.max_depth).cast("int").alias("max_depth"),
        lit(candidate.balanced).alias("balanced"),
        "fold",
        "status",
        "predicted_status",
        "n_rows",
    )


def select_model(
    statuses_df: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    n_folds: int = 3,
) -> tuple[DataFrame, SelectedModel]:
    """Return metrics per candidate and time-ordered fold, and the best model refitted on all data.

    Candidates are ranked by mean macro F1. If the log is too short for any fold, the first
    candidate is selected.
    """
    counts_df, tiers_df = _build_fold_counts(statuses_df, n_folds)
    fold_dfs = [
        counts_df.where(f"fold = {fold} AND NOT is_test")
        for fold in range(1, n_folds + 2)
    ]
    train_df = materialize(
        union_all(
            fold_df.join(
                compute_class_weights(fold_df, "n_rows").drop("n_rows"), "status"
            )
            for fold_df in fold_dfs
        )
    )
    is_final_fold = col("fold") > n_folds
    predictions_df = union_all(
        _evaluate_candidate(
            candidate, train_df.where(~is_final_fold), counts_df.where("is_test")
        )
        for candidate in candidates
    )
    trial_columns = predictions_df.drop("status", "predicted_status", "n_rows").columns
    metrics_df = materialize(
        classification_report(predictions_df, trial_columns)
        .where("label = 'macro avg'")
        .selectExpr(
            *trial_columns,
            "support AS n_test",
            "n_correct / support AS accuracy",
            "recall AS macro_recall",
            "f1 AS macro_f1",
            "avg(f1) OVER (PARTITION BY candidate) AS mean_macro_f1",
        )
    )
    best_row = metrics_df.orderBy(
        round_for_comparison("mean_macro_f1").desc(), "n_trees", "candidate"
    ).first()
    best_candidate = next(
        c for c in candidates if best_row is None or c.name == best_row.candidate
    )
    trees_df = best_candidate.grow(train_df.where(is_final_fold))
    best_model = SelectedModel(
        best_candidate, trees_df, tiers_df.where(is_final_fold).drop("fold")
    )
    return (
        metrics_df.withColumn("selected", col("candidate") == best_candidate.name),
        best_model,
    )
