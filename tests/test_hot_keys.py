"""Tests for skewed feeds, where a single row or timestamp makes up much of the data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airledger import Network
from airledger.operators.feed_quality import compute_lateness
from airledger.plans import air, feeds
from airledger.schema import INSTRUMENT_LOG
from airledger.session import get_task_slots
from airledger.sources import inputs
from tests.compare import assert_same, get_physical_plan
from tests.networks import HOUR, DEFAULT_POLLUTANTS, frame, write_network

NOON = datetime(2023, 1, 2, 12)
N_REVISIONS = 20_000
N_COPIES = 150_000


@pytest.fixture(scope="module")
def hot(tmp_path_factory) -> str:
    """Write feeds with many revisions and remarks at one timestamp and a heavily duplicated status."""
    revisions = [(NOON, 209, n) for n in range(1, N_REVISIONS + 1)]
    remarks = [(NOON, 209, 1, 0, f"check {n}") for n in range(N_REVISIONS)]
    return write_network(
        tmp_path_factory.mktemp("hot"),
        measurements=[*revisions, (NOON + HOUR, 209, 0.001)],
        instrument_log=remarks + [(NOON + HOUR, 209, 1, 0)] * N_COPIES,
        pollutants=DEFAULT_POLLUTANTS,
    )


def test_means_count_all_pairs_without_join_explosion(spark, hot):
    hot_key_row = (209, "SO2", NOON, N_REVISIONS**2, (N_REVISIONS + 1) / 2)
    assert_same(
        air.hourly_station_means(spark, hot),
        [hot_key_row, (209, "SO2", NOON + HOUR, 1, 0.001)],
    )


def test_bands_count_all_pairs_without_join_explosion(spark, hot):
    counts = air.quality_band_counts(spark, hot).where("n_readings > 0")
    assert_same(
        counts.select("band", "n_readings"), [("Good", 1), ("Very bad", N_REVISIONS**2)]
    )


def test_baselines_count_all_pairs_without_join_explosion(spark, hot):
    assert (
        air.sigma_clipped_baselines(spark, hot).first().n_readings == N_REVISIONS**2 + 1
    )


def test_duplicates_are_rejected_in_favour_of_first_occurrence(spark, hot):
    rejected = feeds.rejected_rows(spark, hot).groupBy("reason", "duplicate_of").count()
    assert_same(rejected.drop("duplicate_of"), [("duplicate", N_COPIES - 1)])


def test_duplicates_are_balanced_across_partitions(spark, hot):
    raw_df = Network(spark, hot).raw_feed(INSTRUMENT_LOG)
    max_partition_rows = (
        raw_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 2 * (N_COPIES + N_REVISIONS) / get_task_slots(spark)


def test_feed_too_large_to_repartition_is_deduplicated_before_shuffle(
    spark, hot, monkeypatch
):
    monkeypatch.setattr(inputs, "_SPREAD_BYTES_PER_SLOT", 0)
    clean_df = Network(spark, hot).clean_log
    plan = get_physical_plan(clean_df)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min"
    )
    assert clean_df.count() == N_REVISIONS + 1


def test_lateness_is_computed_across_sparse_ingest_seq_blocks(spark):
    ingest_seqs = [-(2**62), -1, 0, 2**21 - 1, 2**21, 2**42, 2**42 + 2**22, 2**63 - 1]
    hours = [5, 1, 9, 2, 3, 4, 10, 8]
    rows = [
        (seq, str(NOON + hour * HOUR), "1") for seq, hour in zip(ingest_seqs, hours)
    ]
    raw_df = frame(
        spark, rows, "ingest_seq bigint, measurement_date string, station_code string"
    )
    assert_same(
        compute_lateness(raw_df, INSTRUMENT_LOG),
        [("instrument_log", 1, 8, 5, 0, 7 * 3600)],
    )
