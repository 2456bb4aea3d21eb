"""Fault models: training data preparation, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from airledger.models import evaluation, preparation, risk, selection
from airledger.models.faults import FaultModel, split_train_test_counts
from airledger.network import Network
from airledger.operators.cleaning import STATUS_KEY
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source


def holdout_split(spark: SparkSession, data: Source) -> DataFrame:
    """Assign the labelled statuses to a reproducible random 80/20 train/test split."""
    split = when(preparation.held_out(), "test").otherwise("train")
    return Network(spark, data).statuses.select(
        *STATUS_KEY, "status", split.alias("split")
    )


def class_weights(spark: SparkSession, data: Source) -> DataFrame:
    """Compute per-row class weights that balance each rare status against the normal status."""
    return preparation.compute_class_weights(Network(spark, data).statuses)


def scaled_fault_features(spark: SparkSession, data: Source) -> DataFrame:
    """Impute and scale calendar features for all labelled rows, using training statistics only."""
    return preparation.build_scaled_features(Network(spark, data).log)


def fault_holdout_report(spark: SparkSession, data: Source) -> DataFrame:
    """Report precision, recall and F1 of the random forest fault model on the 20% holdout set."""
    counts = split_train_test_counts(Network(spark, data).statuses)
    return FaultModel.fit(counts).holdout_report(counts)


def fault_risk_calendar(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Fit and save the fault model, then score each hour, weekday and month to plan maintenance."""
    out = resolve_output_folder(spark, out)
    FaultModel.fit(split_train_test_counts(Network(spark, data).statuses)).save(out)
    return FaultModel.load(spark, out).calendar


def calendar_baseline_report(spark: SparkSession, data: Source) -> DataFrame:
    """Evaluate a simple calendar rule on later statuses, as a baseline for the random forest."""
    return evaluation.calendar_rule_report(Network(spark, data).statuses)


def instrument_fault_risk(spark: SparkSession, data: Source) -> DataFrame:
    """Predict each instrument's daily risk of abnormal data from instrument and station history."""
    return risk.predict_instrument_risk(Network(spark, data).statuses)


def reading_fault_detector(spark: SparkSession, data: Source) -> DataFrame:
    """Score each reading's fault probability from its values alone, for late or missing logs."""
    network = Network(spark, data)
    return risk.score_reading_faults(
        network.clean_measurements, network.log, network.lookup
    )


def fault_model_selection(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Tune forest size, depth, weighting and features on later data, and save the best model."""
    scores, best_model = selection.select_model(Network(spark, data).statuses)
    best_model.save(resolve_output_folder(spark, out))
    return scores
