"""Test forecasts against NumPy least-squares fits on the same history."""

from __future__ import annotations
from datetime import datetime

import numpy as np
import pandas as pd
from pyarrow.compute import field
from pyspark.sql.functions import expr

from airledger import Network
from airledger.functions.clock import calendar_features
from airledger.models import next_hour, silent_stations
from airledger.models.forecast import fit_models
from airledger.plans import forecasts, publishing
from airledger.schema import BANDS, POLLUTANTS
from tests.compare import assert_same, parametrize_plans, stated
from tests.networks import HOUR, write_network

CUTOFF = pd.Timestamp("2023-01-01")


def features(times) -> np.ndarray:
    times = pd.DatetimeIndex(times)
    return np.column_stack([times.hour, times.dayofweek, times.month]).astype(float)


class ReferenceModel:
    """In-memory least-squares model for a single time series."""

    def __init__(self, times, values):
        self.times = times
        self.values = np.asarray(values)
        x = features(times)
        self.means = x.mean(axis=0)
        self.scales = np.where(np.ptp(x, axis=0), x.std(axis=0), 1)
        self.refit(np.ones(len(x)))

    def scaled(self, times) -> np.ndarray:
        return (features(times) - self.means) / self.scales

    def refit(self, weights: np.ndarray) -> None:
        z = self.scaled(self.times)
        sqrt_weights = np.sqrt(weights)
        z_mean = np.average(z, 0, weights)
        y_mean = np.average(self.values, 0, weights)
        system = (z - z_mean) * sqrt_weights[:, None], (
            self.values - y_mean
        ) * sqrt_weights
        self.coefficients = np.linalg.lstsq(*system, rcond=1e-9)[0]
        self.intercept = y_mean - z_mean @ self.coefficients

    def __call__(self, times) -> np.ndarray:
        return self.intercept + self.scaled(times) @ self.coefficients

    @property
    def residuals(self) -> np.ndarray:
        return self.values - self(self.times)


def fit_series_models(history: pd.DataFrame) -> dict[tuple[int, str], ReferenceModel]:
    return {
        (station, pollutant): ReferenceModel(station_df.ts, station_df[column])
        for station, station_df in history.groupby("station_code")
        for pollutant, column in POLLUTANTS.items()
    }


def fit_standard_models(run) -> dict[tuple[int, str], ReferenceModel]:
    return fit_series_models(run.stated("complete_measurements"))


def answers(hours: pd.DataFrame, models: dict) -> pd.Series:
    """Return the unclipped prediction for each requested hour, or NaN if there is no model."""
    predictions = pd.Series(np.nan, hours.index)
    for series_key, series_df in hours.groupby(["station_code", "item_name"]):
        if series_key in models:
            predictions[series_df.index] = models[series_key](series_df.ts)
    return predictions


def compute_expected_forecasts(run) -> pd.DataFrame:
    hours = run.stated("forecast_hours")
    return hours.assign(
        forecast=answers(hours, fit_standard_models(run)).fillna(0).clip(lower=0)
    )


def get_quality_band(value: float, limits: list[float]) -> str | None:
    within_limit = [*(value <= limit + 1e-9 for limit in limits), True]
    return None if np.isnan(limits).any() else BANDS[within_limit.index(True)]


def assert_forecast_rounded(run, expected: pd.DataFrame) -> None:
    """Assert forecasts match the expected values rounded to two decimals, with ties either way."""
    assert_same(run.rows.drop_columns("forecast"), expected)
    assert_same(run.rows, expected, tolerance=0.005 + 1e-9)
    np.testing.assert_allclose(
        run.frame.forecast, run.frame.forecast.round(2), rtol=0, atol=1e-12
    )


def test_long_constant_series_has_zero_slopes(spark):
    history = spark.range(300_000, numPartitions=1).selectExpr(
        "1L AS station_code",
        "timestamp_ntz '2022-01-01 00:00:00' + id * INTERVAL 77 SECOND AS ts",
        *(f"333.3D AS {column}" for column in POLLUTANTS.values()),
    )
    models = fit_models(history.withColumns(calendar_features()))
    slopes = models.select("coef_hour", "coef_weekday", "coef_month").distinct()
    assert_same(slopes, [(0.0, 0.0, 0.0)], tolerance=0)


def test_outlook_from_stored_models_needs_no_measurements(spark, data, tmp_path):
    stored_models = forecasts.forecast_models(
        spark, data["messy"], f"{tmp_path}/models"
    )
    outlook = forecasts.forecast_band_outlook(
        spark, data["empty"], f"{tmp_path}/models"
    )
    assert outlook.count() == 7 * stored_models.count() > 0


def compute_robust_fits(models: dict) -> list[tuple]:
    fits = []
    for series_key, model in models.items():
        huber_delta = np.abs(model.residuals).mean()
        huber_delta *= huber_delta >= 1e-9
        for _ in range(10 if huber_delta else 0):
            model.refit(huber_delta / np.maximum(np.abs(model.residuals), huber_delta))
        fits.append((*series_key, huber_delta, model.intercept, *model.coefficients))
    return fits


def test_forecasts_match_hand_computed_values(spark, tmp_path):
    def make_rows(station, times, value_fn):
        return [(ts, station, *[value_fn(ts)] * 6) for ts in times]

    year = pd.date_range("2022-01-01", "2022-12-31", freq="5h")
    monday = datetime(2023, 1, 2)
    july = datetime(2023, 7, 1)
    measurements = [
        *make_rows(
            1, year, lambda ts: 10 + 0.5 * ts.hour - ts.dayofweek + 2 * ts.month
        ),
        *make_rows(2, year[year.month <= 6], lambda ts: 13 - 2 * ts.month),
        *make_rows(3, [monday], lambda ts: 7),
        *make_rows(4, [monday, monday + 25 * HOUR], lambda ts: 10 * ts.hour),
    ]
    requests = [(station, "CO", july, july) for station in (1, 2, 3, 4, 5)]
    data_dir = write_network(
        tmp_path, measurements=measurements, forecast_requests=requests
    )
    forecast_df = publishing.concentration_forecast_job(spark, data_dir)
    by_station = forecast_df.select("station_code", "forecast")
    assert_same(by_station, [(1, 19.0), (2, 0.0), (3, 7.0), (4, 25.0), (5, 0.0)])


@parametrize_plans("next_hour_forecast", on=["sf0.01"])
def test_next_hour_outperforms_persistence_baseline(run):
    df = run.frame.set_index("item_name")
    errors = df[["predicted", "previous_value"]].sub(df.actual, axis=0).abs()
    mae = errors.groupby("item_name").mean()
    assert (mae.predicted < mae.previous_value).all()


def test_next_hour_has_no_future_leakage(spark, data):
    hourly = Network(spark, data["messy"]).hourly().checkpoint()
    as_of = "timestamp_ntz '2023-01-02 10:00:00'"
    tripled = [
        f"if(hour_ts < {as_of}, {p}, 3 * {p}) AS {p}" for p in POLLUTANTS.values()
    ]
    baseline, perturbed = (
        next_hour.forecast_one_hour_ahead(df)
        .where(f"hour_ts <= {as_of}")
        .drop("actual")
        for df in (hourly, hourly.selectExpr("station_code", "hour_ts", *tripled))
    )
    assert_same(perturbed, baseline.toArrow())

    untrained = next_hour.forecast_one_hour_ahead(
        hourly, cutoff="1900-01-01"
    ).toPandas()
    assert untrained.predicted.tolist() == untrained.previous_value.clip(0).tolist()


@parametrize_plans("next_hour_forecast", on=["sf0.001"])
def test_next_hour_trains_on_short_history(run):
    df = run.frame.query("previous_value > 0")
    assert (df.predicted != df.previous_value).all()


@parametrize_plans("silent_station_estimates", on=["sf0.01"])
def test_estimates_outperform_network_mean_baseline(run):
    df = run.frame.set_index("item_name")
    errors = df[["estimate", "network_mean"]].sub(df.actual, axis=0).abs()
    mae = errors.groupby("item_name").mean()
    assert (mae.estimate / mae.network_mean).mean() <= 0.85


def test_estimates_ignore_target_station_readings_from_cutoff(spark, data):
    hourly = Network(spark, data["messy"]).hourly().checkpoint()
    is_target = f"station_code = 204 AND hour_ts >= timestamp_ntz '{CUTOFF}'"
    tripled = {p: expr(f"if({is_target}, 3 * {p}, {p})") for p in POLLUTANTS.values()}
    baseline, perturbed = (
        silent_stations.silent_station_estimates(df)
        .where(is_target)
        .drop("actual", "network_mean")
        for df in (hourly, hourly.withColumns(tripled))
    )
    assert_same(perturbed, baseline.toArrow())
