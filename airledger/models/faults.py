"""Fault model: a single random forest that predicts instrument status from calendar features.

Station and pollutant are not features, so predictions are the same for every instrument.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from airledger.distributed.frames import materialize
from airledger.errors import InputError
from airledger.functions.clock import CALENDAR_FEATURES
from airledger.models.evaluation import calendar_counts, classification_report
from airledger.models.forest import RandomForest
from airledger.models.preparation import Scaler, compute_class_weights, held_out
from airledger.operators.requests import expand_hours, compute_fault_spans
from airledger.schema import NORMAL_STATUS, SERIES_KEY
from airledger.sources.tables import Table

_FOREST = RandomForest(features=tuple(f"z_{name}" for name in CALENDAR_FEATURES))


def split_train_test_counts(statuses: DataFrame) -> DataFrame:
    """Return the training and test counts for a `FaultModel`, using a random 20% holdout.

    Nothing is held out if the log is so short that the training set would be empty.
    """
    counts = calendar_counts(statuses, held_out())
    has_training_rows = not counts.where("NOT is_test").isEmpty()
    return counts.withColumn("is_test", col("is_test") & lit(has_training_rows))


@dataclass
class FaultModel:
    """Status classifier using mean imputation, scaling and 100 full-depth trees with balanced class weights."""

    scaler: Scaler
    trees: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> FaultModel:
        """Fit the scaler, class weights and forest on the training split of `split_train_test_counts`."""
        train_counts = counts.where("NOT is_test")
        scaler = Scaler.fit(train_counts, CALENDAR_FEATURES)
        if None in scaler.means.values():
            raise InputError("The instrument log has no readable status to learn from")
        weights = compute_class_weights(train_counts, "n_rows").drop("n_rows")
        return cls(
            scaler, _FOREST.grow(scaler.transform(train_counts).join(weights, "status"))
        )

    def save(self, path: str) -> None:
        """Save the trees, their status codes and the scaler parameters as one table."""
        scaler_json = lit(json.dumps(asdict(self.scaler)))
        Table(self.trees.sparkSession, path).replace(
            self.trees.withColumn("scaler", scaler_json)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultModel:
        """Load the model most recently saved at ``path``."""
        model_df = Table(spark, path).read()
        scaler_params = json.loads(model_df.select("scaler").first().scaler)
        return cls(Scaler(**scaler_params), model_df.drop("scaler"))

    @cached_property
    def calendar(self) -> DataFrame:
        """Lookup table of ``predicted_status`` and ``fault_score`` for all 2,016 feature combinations."""
        feature_grid = (
            self.trees.sparkSession.sql("SELECT explode(sequence(1, 12)) AS month")
            .withColumn("weekday", expr("explode(sequence(0, 6))"))
            .withColumn("hour", expr("explode(sequence(0, 23))"))
        )
        predictions = _FOREST.predict(self.trees, self.scaler.transform(feature_grid))
        return materialize(predictions.drop(*_FOREST.features))

    def transform(self, df: DataFrame) -> DataFrame:
        """Score rows by joining their calendar features to the `calendar` lookup table."""
        return df.join(broadcast(self.calendar), list(CALENDAR_FEATURES))

    def holdout_report(self, counts: DataFrame) -> DataFrame:
        """Return the classification report for the test split of `split_train_test_counts`."""
        return classification_report(self.transform(counts.where("is_test")))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the hours of each request for which a fault is predicted."""
        hours = self.transform(expand_hours(compute_fault_spans(requests)))
        faults = hours.where(col("predicted_status") != NORMAL_STATUS)
        return faults.select("request_id", *SERIES_KEY, "ts", "predicted_status")
