"""Tests for iterative and cross-station analyses against NumPy and synthetic ground truth."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
from airledger.models import site_types
from airledger.operators import drift, similarity
from airledger.schema import POLLUTANTS
from tests.compare import assert_same, get_physical_plan, parametrize_plans, stated
from tests.networks import frame


def compute_clipped_stats(valid_readings: pd.DataFrame) -> list[tuple]:
    expected = []
    for key, values in valid_readings.groupby(["station_code", "item_name"]).value:
        inliers, n_passes = values.to_numpy(), 0
        while (
            n_passes < 10
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        expected.append(
            (*key, len(values), len(inliers), n_passes, inliers.mean(), inliers.max())
        )
    return expected


def fit_k_means(profiles: pd.DataFrame, max_passes: int = 20) -> list[tuple]:
    points = profiles.sort_index().to_numpy()
    centroids, labels = points[:4].copy(), None
    for _ in range(max_passes):
        previous_labels = labels
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    return list(zip(sorted(profiles.index), labels + 1, distances))


def test_k_means_with_duplicate_initial_centroids_and_iteration_limit(spark):
    points = np.random.default_rng(3).random((60, 24))
    points[1] = points[0]
    profiles = frame(
        spark, list(enumerate(points)), "station_code bigint, profile array<double>"
    )
    actual = site_types.cluster_profiles(profiles, max_passes=2)
    assert_same(actual, fit_k_means(pd.DataFrame(points), max_passes=2))


def test_most_correlated_stations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(8)
    means = pd.DataFrame(rng.normal(size=(1500, 40))).where(
        rng.random((1500, 40)) < 0.07
    )
    means[1] = means[2] = means[3] = means[4] = 2 * means[0] + 1
    # Constant on the days shared with most other stations, with extreme outliers on a few days.
    means[5] = pd.Series(np.r_[np.full(1490, 0.1), np.arange(10) + 1e9])
    means[6] = means[0] * 1e-3 + 1e3

    expected = []
    for station in means:
        matches = []
        for other in means.columns.drop(station):
            overlap = means[[station, other]].dropna().to_numpy()
            if len(overlap) >= 5 and np.ptp(overlap, axis=0).min() > 1e-9:
                matches.append((other, len(overlap), np.corrcoef(overlap.T)[0, 1]))
        matches.sort(key=lambda match: (-round(match[2], 9), match[0]))
        expected += [
            (station, rank, *match) for rank, match in enumerate(matches[:3], start=1)
        ]

    first_day = date(2020, 1, 1)
    rows = [
        (s, first_day + timedelta(day), mean)
        for (day, s), mean in means.stack().items()
    ]
    daily_means = frame(spark, rows, "station_code bigint, day date, mean_value double")
    series = similarity.build_daily_series(daily_means)
    for block_stations in (2, 24, 1000):
        assert_same(
            similarity.find_most_correlated_stations(
                series, block_stations=block_stations
            ),
            expected,
        )
    blockwise_df = similarity.find_most_correlated_stations(series, block_stations=6)
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(blockwise_df))


def test_injected_changes_are_attributed_to_correct_instruments(spark):
    rng = np.random.default_rng(4)
    days = np.arange(120)
    levels = rng.normal(0, 0.5, (120, 1)) + rng.normal(0, 0.04, (8, 120, 6))
    levels[2, :, 0] += np.log(1.5) * (days >= 70)
    levels[5, :, 3] += np.log(0.6) * np.maximum(days - 39, 0) / 80
    levels[6, 50, 1] += 1.0
    # Simulate local weather: a large, slow oscillation with no trend.
    levels[7, :, 2] += 0.3 * np.sin(days / 6)
    levels[0, 90:, 4] = -np.inf
    start = datetime(2022, 1, 1)
    rows = [
        (station, list(POLLUTANTS)[item], start + timedelta(day), np.exp(level))
        for (station, day, item), level in np.ndenumerate(levels[:, :, :5])
    ]
    rows += [(1, "PM2.5", start + timedelta(day), 9.0) for day in range(120)]
    rows.append((8, "CO", start, -1))
    schema = "station_code bigint, item_name string, ts timestamp_ntz, value double"

    changes = sorted(
        drift.classify_instrument_changes(frame(spark, rows, schema)).collect()
    )
    assert len(changes) == 8 * 5 + 2
    unscored = [
        (*change[:2], change.finding) for change in changes if change.score is None
    ]
    assert unscored == [(1, "PM2.5", "no_partner"), (8, "CO", "too_few_days")]
    flatline, jump, gradual_drift = (change for change in changes if change.confirmed)
    assert flatline[:4] == (0, "PM10", date(2022, 1, 1) + timedelta(90), "jump")
    assert jump[:4] == (2, "SO2", date(2022, 1, 1) + timedelta(70), "jump")
    assert (
        gradual_drift.station_code,
        gradual_drift.item_name,
        gradual_drift.kind,
    ) == (5, "CO", "drift")
    assert abs((gradual_drift.change_day - date(2022, 1, 1)).days - 39) <= 10
    relative_changes = [
        flatline.relative_change,
        jump.relative_change,
        gradual_drift.relative_change,
    ]
    np.testing.assert_allclose(relative_changes, [-0.95, 0.5, -0.4], atol=0.05)


def test_detected_changes_are_independent_of_block_size(spark, monkeypatch):
    rng = np.random.default_rng(6)
    start = datetime(2022, 1, 1)
    levels = np.tile(rng.normal(0, 0.5, (6, 60)), (4, 1)) + rng.normal(
        0, 0.04, (24, 60)
    )
    levels[:6, 30:] += np.log(1.5)
    rows = [
        (station, list(POLLUTANTS)[station % 6], start + timedelta(day), np.exp(level))
        for (station, day), level in np.ndenumerate(levels)
    ]
    schema = "station_code bigint, item_name string, ts timestamp_ntz, value double"
    readings = frame(spark, rows, schema)
    expected = drift.classify_instrument_changes(readings).toArrow()

    # Limit blocks to three stations, fewer than the four in each correlated group.
    monkeypatch.setattr(similarity, "_BLOCK_POINTS", 3 * 60)
    actual = drift.classify_instrument_changes(readings).toArrow()
    assert set(actual.to_pandas().query("confirmed").station_code) == set(range(6))
    assert_same(actual, expected)


def test_stations_match_within_correlated_group_with_small_blocks(spark):
    rng = np.random.default_rng(5)
    means = np.tile(rng.normal(size=(6, 60)), (20, 1)) + rng.normal(0, 0.3, (120, 60))
    rows = [
        (station, list(range(60)), values.tolist())
        for station, values in enumerate(means)
    ]
    series = frame(
        spark, rows, "station_code bigint, days array<int>, means array<double>"
    )
    matches = similarity.find_most_correlated_stations(
        series, block_stations=12
    ).toPandas()
    assert len(matches) == 3 * 120
    assert ((matches.station_code - matches.other_station) % 6 == 0).all()


@parametrize_plans("sampler_drift_changepoints", on=["sf0.1"])
def test_drift_scores_separate_faulty_samplers(run):
    """Nearly a fifth of the instruments in the sample data have an unflagged jump or drift."""
    scores = run.frame.groupby("confirmed").score
    assert 0.15 < run.frame.confirmed.mean() < 0.25
    assert scores.quantile(0.1)[True] > 2 * scores.quantile(0.75)[False]
