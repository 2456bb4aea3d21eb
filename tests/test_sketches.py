"""Tests that sketch estimates stay within their documented error bounds."""

import pandas as pd
from pyspark.sql.functions import desc

from airledger.operators import sketches
from tests.compare import assert_same, parametrize_plans


def with_periods(df: pd.DataFrame, *formats: str) -> pd.DataFrame:
    return pd.concat(df.assign(period=df.ts.dt.strftime(fmt)) for fmt in formats)


@parametrize_plans("approx_faulty_station_hours")
def test_small_distinct_counts_are_exact(run):
    faults = run.stated("clean_instrument_log").query("status != 0")
    faults = with_periods(faults, "%Y-%m", "%Y", "all")
    expected = [
        (
            *key,
            len(set(zip(group.station_code, group.ts.dt.floor("h")))),
            len(group[["station_code", "item_code"]].dropna().drop_duplicates()),
        )
        for key, group in faults.groupby(["status", "period"])
    ]
    assert_same(run.rows, expected)


def assert_frequent_items(estimates: pd.DataFrame, faults: pd.DataFrame) -> None:
    key_columns = ["station_code", "item_code", "status"]
    exact_counts = faults.value_counts(key_columns)
    estimates = estimates.set_index(key_columns)
    total = exact_counts.sum()
    assert (estimates.n_faults == total).all()
    assert set(exact_counts[exact_counts >= 0.005 * total].index) <= set(
        estimates.index
    )
    assert set(estimates.index) <= set(
        exact_counts[exact_counts >= 0.004 * total].index
    )
    assert (
        estimates.estimated_rows - exact_counts[estimates.index]
    ).abs().max() <= 0.001 * total


@parametrize_plans("approx_frequent_faults")
def test_frequent_faults(run):
    assert_frequent_items(run.frame, run.stated("typed_log").query("status != 0"))


def test_sketches_over_capacity_stay_within_error_bounds(spark):
    log_df = spark.range(400_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, int(sqrt(id % 9001)), id) AS station_code",
        "timestamp_ntz '2023-01-01 00:00:00' AS ts",
        "1L AS item_code",
        "9L AS status",
    )
    log_pdf = log_df.toPandas()
    assert_frequent_items(sketches.estimate_frequent_faults(log_df).toPandas(), log_pdf)

    distinct_counts = sketches.estimate_distinct_fault_counts(log_df)
    assert (
        abs(distinct_counts.first().station_hours / log_pdf.station_code.nunique() - 1)
        < 0.05
    )
    duplicated_df = (
        log_df.union(log_df).repartition(3).sortWithinPartitions(desc("station_code"))
    )
    assert_same(
        sketches.estimate_distinct_fault_counts(duplicated_df),
        distinct_counts.toArrow(),
    )
