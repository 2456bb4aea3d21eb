"""Test analyses on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from airledger.plans import air, feeds, instruments
from tests.compare import assert_same
from tests.networks import HOUR, DEFAULT_POLLUTANTS, write_network

MONDAY = datetime(2023, 1, 2)
DAY = timedelta(days=1)
CO = 4


@pytest.fixture
def network(tmp_path):
    """Return a writer for CO readings (thresholds 0.3, 0.6 and 1.5); status defaults to normal."""

    def write_readings(readings, status_log=None):
        default_log = [(ts, station, 0) for ts, station, _ in readings]
        return write_network(
            tmp_path,
            measurements=[
                (ts, station, None, None, None, co) for ts, station, co in readings
            ],
            instrument_log=[
                (ts, station, CO, status)
                for ts, station, status in status_log or default_log
            ],
            pollutants=DEFAULT_POLLUTANTS,
        )

    return write_readings


def make_series(start, step, values):
    return [
        (start + n * step, 1, value)
        for n, value in enumerate(values)
        if value is not None
    ]


def test_exceedance_streaks_reset_at_gaps_and_year_boundaries(spark, network):
    folder = network(
        make_series(MONDAY - 3 * DAY, DAY, [0.7, 2, 0.8, 0.9, 1.5, None, 0.7, 0.6])
    )
    expected = [(1, "CO", 2022, 2, 2, 1, 2, 2.0), (1, "CO", 2023, 5, 4, 0, 3, 1.5)]
    assert_same(air.exceedance_days(spark, folder), expected)


def test_failures_separated_by_unlogged_hour_are_counted_separately(spark, network):
    folder = network(
        [], status_log=make_series(MONDAY, HOUR, [0, 9, 8, None, 1, 0, 0, 0, 0])
    )
    result_df = instruments.instrument_reliability(spark, folder)
    assert_same(result_df, [(1, CO, 8, 3, 2, 0.625, 2.5, 1.5)])


def test_rolling_means_require_six_of_eight_hours(spark, network):
    folder = network(
        make_series(MONDAY, HOUR, [1, 2, 3, 4, 5, 6, None, None, 10, None, 20])
    )
    result_df = air.rolling_exposure_means(spark, folder).select(
        "n_hours", "rolling_mean"
    )
    assert_same(
        result_df, [*((n, None) for n in (1, 2, 3, 4, 5, 5)), (6, 3.5), (6, 5.0)]
    )


def test_interpolates_only_gaps_up_to_three_hours(spark, network):
    folder = network(
        make_series(MONDAY, HOUR, [1, None, None, None, 3, *[None] * 4, 9])
    )
    result_df = air.short_gap_fill(spark, folder).selectExpr(
        "hour(hour_ts) AS hour", "value", "filled"
    )
    filled_rows = [(1, 1.5, True), (2, 2.0, True), (3, 2.5, True)]
    assert_same(
        result_df, [(0, 1.0, False), *filled_rows, (4, 3.0, False), (9, 9.0, False)]
    )


def test_status_as_of_join_has_two_hour_tolerance(spark, network):
    folder = network(
        make_series(MONDAY - HOUR, HOUR, [1, 2, 3, 4, 5]), status_log=[(MONDAY, 1, 8)]
    )
    result_df = instruments.status_as_of_readings(spark, folder).select(
        "value", "status", "status_ts"
    )
    assert_same(
        result_df,
        [(1.0, None, None), (3.0, 8, MONDAY), (4.0, 8, MONDAY), (5.0, None, None)],
    )


def test_resending_an_old_value_does_not_undo_a_revision(spark, network):
    original = make_series(MONDAY, HOUR, [0.25, 0.4, 1])
    revised = make_series(MONDAY, HOUR, [0.75, 0.5])
    result_df = feeds.measurement_revisions(
        spark, network(original + revised + original)
    )
    assert_same(result_df, [(1, "CO", 3, 2, 1, 0.3, 0.5)])


def test_detects_network_event_with_four_stations(spark, network):
    hourly_values = [
        (1, 1, 1, 0.2),
        (2, 2, 2, 2),
        (1, 1, 0.1),
        (1, 1, 0.1, 0.1),
        (2,) * 4,
        (2,) * 4,
    ]
    readings = [
        (MONDAY + n * HOUR, *row)
        for n, values in enumerate(hourly_values)
        for row in enumerate(values)
    ]
    result_df = air.network_pollution_events(spark, network(readings))
    assert_same(result_df, [("CO", MONDAY, MONDAY + 2 * HOUR, 3, 3, 1.0, 2.0)])


def test_trends_compare_only_same_month_across_years(spark, network):
    monthly_values = {
        (2021, 1): 10,
        (2022, 1): 11,
        (2021, 7): 1,
        (2022, 7): 4,
        (2023, 3): 99,
    }
    folder = network(
        [(datetime(*month, 1), 1, value) for month, value in monthly_values.items()]
    )
    assert_same(air.concentration_trends(spark, folder), [(1, "CO", 4, 2.0, 1.0)])


def test_weekend_effect_compares_weekends_with_weekdays(spark, network):
    folder = network(make_series(MONDAY, DAY, [17, 23, None, None, None, 6, 14]))
    assert_same(air.weekend_effect(spark, folder), [(1, "CO", 2, 20.0, 2, 10.0, -2.0)])
