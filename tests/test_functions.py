"""Edge-case tests for column expressions."""

import itertools
import random
from datetime import datetime

import numpy as np
from pyspark.sql.functions import col, expr

from airledger.functions import bands, cells, clock, numeric
from tests.by_hand import parse_code, parse_number, parse_timestamp
from tests.compare import assert_same
from tests.networks import frame


def test_numbers_and_codes_are_parsed_strictly(spark):
    # Synthetic inputs: every short string over the relevant characters, plus some longer ones.
    texts = [
        "".join(p)
        for n in range(5)
        for p in itertools.product("05.e+- \td\n", repeat=n)
    ]
    texts += [
        None,
        "NaN",
        "inf",
        "1e999",
        "1e-999",
        "0x1p3",
        "９",
        "٣",
        "1_0",
        "0,5",
        "5f",
    ]
    texts += [
        "9" * 15,
        "1" + "0" * 15,
        "-" + "9" * 15,
        "2147483648",
        "209.5",
        "2.09E2",
        "9" * 400,
    ]
    parsed = frame(spark, [(text,) for text in texts], "cell string").selectExpr(
        "cell",
        cells.read_code("cell") + " AS code",
        cells.read_number("cell") + " AS number",
    )
    assert_same(
        parsed,
        [(text, parse_code(text), parse_number(text)) for text in texts],
        tolerance=0,
    )


def test_timestamps_are_parsed_strictly(spark):
    # Synthetic inputs: valid timestamps, plus variants with one character changed, added or removed.
    valid_timestamps = ["2023-03-12 02:30:00", "2024-02-29 23:59:59"]
    valid_timestamps += ["1900-01-01 00:00:00", "2199-12-31 20:50:50"]
    texts = {
        ts[:index] + character + ts[index + n_deleted :]
        for ts in valid_timestamps
        for index in range(len(ts) + 1)
        for character in (*"0123469 \t\nTZ.:-+１", "")
        for n_deleted in (0, 1)
    }
    df = frame(spark, [(text,) for text in texts], "cell string")
    expected = [(text, parse_timestamp(text)) for text in texts]
    assert_same(df.withColumn("ts", expr(cells.parse_time("cell"))), expected)


def test_time_functions_ignore_daylight_saving(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 0, 250_000)
    df = frame(spark, [(dst_gap_ts,)], "ts timestamp_ntz").select(
        clock.floor_hour("ts"),
        clock.ceil_hour("ts"),
        clock.ceil_hour(clock.floor_hour("ts")),
        clock.from_hour_index(clock.to_hour_index("ts")),
        clock.from_second_index(clock.to_second_index("ts")),
        clock.hours_between(clock.moment("2023-03-12"), clock.moment("2023-03-13")),
        clock.time_key(clock.add_hours("ts", -24)),
        *clock.calendar_features().values(),
    )
    two_am = datetime(2023, 3, 12, 2)
    three_am = datetime(2023, 3, 12, 3)
    truncated = dst_gap_ts.replace(microsecond=0)
    assert df.first() == (
        two_am,
        three_am,
        two_am,
        two_am,
        truncated,
        24,
        "2023-03-11 02:30:00",
        2,
        6,
        3,
    )


def test_season_maps_december_to_winter(spark):
    months = frame(
        spark, [(datetime(2022, n, 1),) for n in range(1, 13)], "ts timestamp_ntz"
    )
    seasons = [row[0] for row in months.select(clock.season("ts")).collect()]
    assert seasons == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]


def test_band_limits_are_inclusive(spark):
    cases = {
        -1.0: "Good",
        15.0: "Good",
        35.0: "Normal",
        75.0: "Bad",
        75.1: "Very bad",
        None: None,
    }
    rows = [(value, 15.0, 35.0, 75.0) for value in cases] + [(1.0, 15.0, None, 75.0)]
    actual = frame(
        spark, rows, "value double, good double, normal double, bad double"
    ).select("value", bands.band_name(bands.band_level(col("value"))).alias("band"))
    assert_same(actual, [*cases.items(), (1.0, None)])


def test_weighted_stddev_is_numerically_stable_with_large_offset(spark):
    rng = random.Random(5)
    rows = [(1e7 + rng.gauss(0, 1), rng.randint(1, 4)) for _ in range(500)]
    readings = np.repeat(*zip(*rows))
    df = frame(spark, rows, "value double, weight bigint").repartition(3)
    df = df.select(
        numeric.weighted_mean(),
        numeric.weighted_stddev(sample=True),
        numeric.weighted_stddev(sample=False),
    )
    expected = readings.mean(), readings.std(ddof=1), readings.std()
    np.testing.assert_allclose(df.first(), expected, rtol=1e-6)
