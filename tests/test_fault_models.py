"""Test fault model invariants and accuracy on held-out data."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from airledger import InputError, Network
from airledger.kernels.trees import predict_votes, grow_trees
from airledger.models import risk
from airledger.models.evaluation import classification_report
from airledger.models.faults import FaultModel, split_train_test_counts
from airledger.models.forest import MAX_STATUSES, RandomForest
from airledger.models.preparation import Scaler, compute_class_weights, held_out
from airledger.models.selection import Candidate, SelectedModel, select_model
from airledger.schema import POLLUTANTS
from tests.compare import assert_same, parametrize_plans
from tests.networks import HOUR, frame

CALENDAR_KEYS = ["month", "weekday", "hour"]
CUTOFF = pd.Timestamp("2023-01-01")
STATUS_COLUMNS = (
    "station_code bigint, ts timestamp_ntz, item_code bigint, status bigint"
)


def with_calendar_keys(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(
        month=df.ts.dt.month, weekday=df.ts.dt.dayofweek, hour=df.ts.dt.hour
    )


def find_dominant_status_cells(run) -> pd.DataFrame:
    """Return calendar cells where a status has at least 20 rows and 2/3 of the balanced weight."""
    counts = with_calendar_keys(run.stated("first_statuses")).value_counts(
        [*CALENDAR_KEYS, "status"]
    )
    weights = counts / counts.groupby("status").transform("sum")
    dominant = (counts >= 20) & (
        weights >= 2 / 3 * weights.groupby(CALENDAR_KEYS).transform("sum")
    )
    return counts[dominant].reset_index()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def is_about_a_fifth(count, total) -> bool:
    return np.all(abs(count - total / 5) <= 1 + 2 * np.sqrt(total))


@parametrize_plans("holdout_split")
def test_holdout_contains_about_a_fifth_of_each_group(run):
    assert_same(run.rows.drop_columns("split"), run.stated("first_statuses"))
    df = with_calendar_keys(run.frame).assign(everything=0)
    assert set(df.split) == {"train", "test"}
    for column in ("everything", "status", "item_code", "hour", "month"):
        holdout_flags = (df.split == "test").groupby(df[column])
        assert is_about_a_fifth(holdout_flags.sum(), holdout_flags.size())


def test_split_is_independent_of_partitioning_and_row_order(spark, data):
    statuses = Network(spark, data["messy"]).statuses
    shuffled = statuses.repartition(5).sortWithinPartitions("status").checkpoint()
    assert_same(shuffled.where(held_out()), statuses.where(held_out()).toArrow())


def test_class_weights_and_report_match_hand_computed_values(spark):
    rows = [
        (status, pred, 1)
        for status, pred in zip((0, 0, 0, 1, 1, 9), (0, 0, 1, 1, 0, 0))
    ]
    predictions = frame(
        spark, rows, "status bigint, predicted_status bigint, n_rows bigint"
    )
    assert_same(
        compute_class_weights(predictions), [(0, 3, 2 / 3), (1, 2, 1.0), (9, 1, 2.0)]
    )
    per_status = [("0", 4 / 7), ("1", 1 / 2), ("9", 0.0)]
    overall = [("accuracy", 1 / 2), ("macro avg", 5 / 14), ("weighted avg", 19 / 42)]
    assert_same(
        classification_report(predictions).select("label", "f1"), per_status + overall
    )


def test_scaler_imputes_nulls_and_handles_constant_features(spark):
    df = frame(
        spark, [(1, 5, 3), (5, 5, 1), (None, 5, 9)], "a int, b int, n_rows bigint"
    )
    scaled = Scaler.fit(df, ["a", "b"]).transform(df).select("z_a", "z_b")
    assert_same(scaled, [(-(3**-0.5), 0.0), (3**0.5, 0.0), (0.0, 0.0)])


@parametrize_plans("fault_prediction_job")
def test_fault_predictions_depend_only_on_calendar_features(run):
    faults = run.frame
    hours = with_calendar_keys(run.stated("fault_hours"))
    assert set(faults.predicted_status) <= set(run.stated("first_statuses").status) - {
        0
    }
    joined = hours.merge(faults, "left", validate="one_to_one")
    assert joined.predicted_status.count() == len(faults) > 0
    predictions = joined.fillna({"predicted_status": 0})[
        [*CALENDAR_KEYS, "predicted_status"]
    ]
    predictions = predictions.drop_duplicates()
    assert not predictions.duplicated(CALENDAR_KEYS).any()
    dominant = predictions.merge(find_dominant_status_cells(run))
    assert (dominant.predicted_status == dominant.status).sum() >= int(
        0.9 * len(dominant)
    )


@parametrize_plans("fault_json_export")
def test_fault_json_export_includes_every_requested_station(run):
    hours = run.stated("fault_hours").groupby("request_id").ts
    requested_hours = {
        request_id: set(ts.dt.strftime("%F %T")) for request_id, ts in hours
    }
    latest = run.stated("latest_requests").query("kind == 'fault'")
    expected = [
        (str(station), request_id, len(requested_hours.get(request_id, ())))
        for station, request_id in zip(latest.station_code, latest.request_id)
    ]
    assert_same(run.rows.select(["station_key", "request_id", "n_hours"]), expected)
    for row in run.frame.itertuples():
        faults = json.loads(row.faults_json)
        assert len(faults) == row.n_faults
        assert faults.keys() <= requested_hours.get(row.request_id, set())
        assert all(
            isinstance(status, int) and status != 0 for status in faults.values()
        )


@parametrize_plans("fault_risk_calendar")
def test_calendar_scores_every_cell(run):
    cells = run.frame
    assert len(cells) == len(cells.drop_duplicates(CALENDAR_KEYS)) == 12 * 7 * 24
    assert cells.fault_score.between(0, 1).all()
    assert (cells[cells.fault_score < 0.5].predicted_status == 0).all()
    assert set(cells.predicted_status) <= set(run.stated("first_statuses").status)
    dominant = cells.merge(find_dominant_status_cells(run))
    assert (dominant.predicted_status == dominant.status).sum() >= int(
        0.9 * len(dominant)
    )


@parametrize_plans("fault_holdout_report")
def test_holdout_report_totals_are_consistent(run):
    report = run.frame.set_index("label")
    classes = report.drop(["macro avg", "weighted avg", "accuracy"])
    class_counts = run.stated("first_statuses").status.astype(str).value_counts()
    assert (classes.support <= class_counts[classes.index]).all()
    assert is_about_a_fifth(classes.support.sum(), class_counts.sum())
    assert (
        classes.n_predicted.sum() == classes.support.sum() == report.support["accuracy"]
    )
    assert report.recall["macro avg"] == pytest.approx(classes.recall.mean())


@parametrize_plans("fault_holdout_report", on=["sf0.01"])
def test_forest_detects_periodic_faults(run):
    assert run.frame.set_index("label").recall["macro avg"] >= 0.45


def test_model_save_load_round_trip_preserves_scores(spark, data, tmp_path):
    model = FaultModel.fit(
        split_train_test_counts(Network(spark, data["messy"]).statuses)
    )
    model.save(str(tmp_path))
    reloaded = FaultModel.load(spark, str(tmp_path))
    assert reloaded.scaler == model.scaler
    assert reloaded.trees.count() == 100
    assert_same(reloaded.calendar, model.calendar.toArrow(), tolerance=0)


def test_train_and_test_sets_are_disjoint_for_tiny_log(spark, data):
    holdout_only = Network(spark, data["messy"]).statuses.where(held_out()).limit(2)
    counts = split_train_test_counts(holdout_only.withColumn("status", lit(10**14)))
    model = FaultModel.fit(counts)
    assert model.holdout_report(counts).isEmpty()
    predictions = model.calendar.select("predicted_status", "fault_score").distinct()
    assert_same(predictions, [(10**14, 1.0)])


def test_forest_supports_thousands_of_statuses_and_enforces_limit(spark):
    def make_counts(n_statuses):
        exprs = ("double(id % 24) AS a", "double(id DIV 24) AS b", "id AS status")
        return spark.range(n_statuses).selectExpr(
            *exprs, "1000L AS n_rows", "1D AS weight"
        )

    forest = RandomForest(features="ab", n_trees=3)
    predictions = forest.predict(
        forest.grow(make_counts(2016)), make_counts(2016).select("a", "b")
    )
    assert predictions.where("predicted_status = 24 * b + a").count() == 2016
    with pytest.raises(InputError, match="statuses"):
        forest.grow(make_counts(MAX_STATUSES + 1))


def test_detector_features_are_invariant_to_whole_day_shifts(spark):
    histories = spark.range(8).selectExpr(
        "id AS station_code", "explode(array(0, 3, 20, 26)) AS h"
    )
    readings = histories.selectExpr(
        "station_code",
        "timestamp_ntz '2023-01-01 10:00' + (24 * station_code + h) * INTERVAL 1 HOUR AS ts",
        "h AS ingest_seq",
        *(f"exp(h) AS {column}" for column in POLLUTANTS.values()),
    )
    features = risk.build_recent_reading_features(readings).selectExpr(
        "hour(ts)", "ln(back1.co)", "co_recent"
    )
    expected = [(10, None, None), (13, 0.0, 0.0), (6, None, None), (12, 20.0, 20.0)]
    assert_same(features.toDF("hour", "last", "recent"), 8 * expected)


@settings(deadline=None, max_examples=50, database=None)
@given(
    st.dictionaries(
        st.tuples(*[st.integers(-3, 6)] * 3), st.integers(-1, 3), min_size=1
    )
)
def test_full_depth_trees_fit_single_status_cells_exactly(cells):
    points = pd.DataFrame(list(cells), columns=list("abc"))
    counts = points.assign(status=list(cells.values()), n_rows=1000, weight=1.0)
    votes = predict_votes(grow_trees(counts, "abc", range(3), None, 42), points, "abc")
    assert votes.status.tolist() == list(cells.values())
    assert (votes.votes == 3).all()


def test_stump_splits_at_midpoint_with_lowest_weighted_impurity():
    counts = pd.DataFrame(
        {"x": [0, 2, 10, 12], "status": [0, 1, 1, 9], "n_rows": 10**9}
    )
    for weights, threshold in (([5, 1, 1, 1], 1), ([1, 1, 1, 5], 11)):
        tree = grow_trees(counts.assign(weight=weights), ["x"], [0], 1, 42).iloc[0]
        assert tree.feature.tolist() == [0, -1, -1]
        assert tree.threshold[0] == threshold


@parametrize_plans("instrument_fault_risk")
def test_risk_covers_every_instrument_day_from_cutoff(run):
    df = run.stated("first_statuses").query("ts >= @CUTOFF")
    df = df.assign(day=df.ts.dt.date, abnormal=df.status == 9)
    expected = df.groupby(
        ["station_code", "item_code", "day"], as_index=False
    ).abnormal.any()
    assert_same(run.rows.drop_columns("risk"), expected)
    assert run.frame.risk.between(0, 1).all()


@parametrize_plans("instrument_fault_risk", on=["sf0.01"])
def test_risk_ranks_abnormal_days_higher(run):
    assert compute_roc_auc(run.frame.risk, run.frame.abnormal) >= 0.62


def test_risk_has_no_same_day_or_future_leakage(spark, data):
    statuses = Network(spark, data["messy"]).statuses.checkpoint()
    relabelled = statuses.withColumn(
        "status", expr("if(date(ts) < '2023-01-02', status, 9)")
    )
    baseline, perturbed = (
        risk.predict_instrument_risk(df).where("day <= '2023-01-02'").drop("abnormal")
        for df in (statuses, relabelled)
    )
    assert_same(perturbed, baseline.toArrow(), tolerance=1e-6)


@parametrize_plans("reading_fault_detector", on=["sf0.01"])
def test_detector_recognises_faulty_readings(run):
    assert compute_roc_auc(run.frame.fault_score, run.frame.faulty) >= 0.95


def test_detector_has_no_leakage_from_future_statuses_or_readings(spark, data):
    network = Network(spark, data["messy"])
    as_of = "timestamp_ntz '2023-01-02 10:00:00'"
    readings = network.clean_measurements
    log = network.log
    relabelled = log.withColumn(
        "status", expr("if(year(ts) < 2023, status, status + 1)")
    )
    baseline = risk.score_reading_faults(readings, log, network.lookup).where(
        f"ts <= {as_of}"
    )
    past_readings = readings.where(f"ts <= {as_of}")
    perturbed = risk.score_reading_faults(past_readings, relabelled, network.lookup)
    assert_same(
        perturbed.drop("faulty"), baseline.drop("faulty").toArrow(), tolerance=1e-6
    )


@parametrize_plans("fault_model_selection", on=["messy"])
def test_selection_scores_all_candidates_on_the_same_folds(run):
    scores = run.frame
    assert all(
        sorted(folds) == [1, 2, 3] for _, folds in scores.groupby("candidate").fold
    )
    assert (scores.groupby("fold").n_test.nunique() == 1).all()
    selected = scores[scores.selected]
    assert selected.candidate.nunique() == 1
    assert selected.macro_f1.mean() == pytest.approx(scores.mean_macro_f1.max())


def test_selection_picks_candidate_with_predictive_feature(spark, tmp_path):
    start = datetime(2022, 1, 1)
    rows = [
        (s, start + h * HOUR, 1, 9 * (s == 3)) for s in range(6) for h in range(400)
    ]
    statuses = frame(spark, rows, STATUS_COLUMNS)
    candidates = [
        Candidate("calendar", n_trees=4),
        Candidate("station", ["station_tier"], 4),
    ]
    scores, best_model = select_model(statuses, candidates, n_folds=2)
    assert_same(
        scores.where("selected").select("candidate", "macro_f1"), [("station", 1.0)] * 2
    )

    best_model.save(str(tmp_path))
    future_df = frame(
        spark, [(s, datetime(2023, 7, 1), 1, None) for s in (2, 3)], STATUS_COLUMNS
    )
    predictions = SelectedModel.load(spark, str(tmp_path)).transform(future_df)
    assert_same(
        predictions.select("station_code", "predicted_status"), [(2, 0), (3, 9)]
    )
