"""Check that skew-resistant distributed operations match single-machine reference results."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from airledger.distributed import frames, ordering, timeline
from airledger.distributed.components import connected_components
from airledger.session import get_shared_folder, configure_partitioning
from tests.compare import assert_same, get_physical_plan
from tests.networks import frame


def test_global_row_number_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000, numPartitions=5).selectExpr("id", "id * 7 % 3 AS score")
    expected = sorted(
        ((i, i * 7 % 3) for i in range(1000)), key=lambda row: (-row[1], row[0])
    )
    actual = ordering.with_global_row_number(df, [desc("score"), "id"], "place")
    assert_same(
        actual, [(*row, row_number) for row_number, row in enumerate(expected, start=1)]
    )
    assert actual.select(spark_partition_id()).distinct().count() > 1


def test_running_maximum_carries_over_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), n**3 - 5000, rng.randrange(n + 1)) for n in range(300)]
    df = frame(spark, rows, "key string, step bigint, value bigint")
    df = ordering.with_blocks(
        df, "step", ordering.estimate_range_bounds(df, "step", 10)
    )
    assert df.groupBy("block").count().agg(F.max("count")).first()[0] <= 36
    expected = [
        (key, step, max((v for k, s, v in rows if k == key and s < step), default=None))
        for key, step, _ in rows
    ]
    df = ordering.with_preceding_max(df, ["key"], "step", "value", "peak")
    assert_same(df.select("key", "step", "peak"), expected)


def test_medians_are_exact_when_buckets_need_further_splitting(spark):
    rng = random.Random(6)
    groups = {
        None: [1000 + rng.random() * 1e-6 for _ in range(400)] + [1010.0],
        "signs": [rng.gauss(0, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(200)],
        "flat": [0.0] * 50,
        "pair": [-1.0, 2.0],
    }
    rows = [(key, value, rng.randint(1, 3)) for key in groups for value in groups[key]]
    expected = [
        (key, np.median([value for k, value, n in rows if k == key for _ in range(n)]))
        for key in groups
    ]
    df = frame(spark, rows, "key string, value double, weight bigint")
    actual = ordering.compute_exact_medians(df, ["key"], "median", task_rows=10)
    assert dict(actual.collect()) == dict(expected)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return two series that are dense near period boundaries, with multi-period runs."""
    rng, rows = random.Random(9), []
    boundary = datetime.min + timedelta(seconds=52_700 * timeline.PERIOD_SECONDS)
    for series, period in itertools.product("ab", range(12)):
        offsets = {rng.randint(-8, 8) for _ in range(10)}
        offsets |= set(range(0, timeline.PERIOD_SECONDS, timeline.PERIOD_SECONDS // 4))
        for offset in offsets:
            ts = boundary + timedelta(seconds=period * timeline.PERIOD_SECONDS + offset)
            rows.append(
                (series, ts, int(series == "a" and rng.random() < 0.3), rng.random())
            )
    return sorted(rows)


EVENT_COLUMNS = "series string, ts timestamp_ntz, state int, peak double"


@pytest.mark.parametrize(
    ("max_gap", "min_span"), [(2, 0), (3, 4), (timeline.PERIOD_SECONDS // 4, 1)]
)
def test_runs_are_merged_across_periods(spark, events, max_gap, min_span):
    runs = []
    for row in events:
        series, ts, state, _ = runs[-1][-1] if runs else (None, row[1], None, None)
        if (series, state) != (row[0], row[2]) or (
            row[1] - ts
        ).total_seconds() > max_gap:
            runs.append([])
        runs[-1].append(row)
    expected = [
        (
            run[0][0],
            run[0][2],
            len(run),
            max(row[3] for row in run),
            run[0][1],
            run[-1][1],
        )
        for run in runs
        if (run[-1][1] - run[0][1]).total_seconds() >= min_span
    ]
    options = {"same": ["state"], "totals": {"peak": F.max}, "min_span": min_span}
    actual = timeline.find_runs(
        frame(spark, events, EVENT_COLUMNS), ["series"], "ts", max_gap, **options
    )
    assert_same(actual, expected)


def test_lookback_windows_include_rows_from_previous_period(spark, events):
    actual = timeline.with_lookback_columns(
        frame(spark, events, EVENT_COLUMNS),
        ["series"],
        "ts",
        5,
        lambda window: {"n_recent": count("*").over(window.rangeBetween(-5, 0))},
    )
    expected = [
        (
            series,
            ts,
            sum(
                s == series and 0 <= (ts - t).total_seconds() <= 5
                for s, t, *_ in events
            ),
        )
        for series, ts, *_ in events
    ]
    assert_same(actual.select("series", "ts", "n_recent"), expected)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(-500, 500), 330)
    chain = nodes[:300]
    star = nodes[300:320]
    ring = nodes[320:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*ring, ring[0]]),
        (999, 999),
    ]
    edges += [(max(star), node) for node in star * 2]
    actual = connected_components(frame(spark, edges, "a bigint, b bigint"), "a", "b")
    components = (sorted(component) for component in (chain, star, ring))
    assert_same(
        actual,
        [(node, min_node) for min_node, *others in components for node in others],
    )


def test_summary_join_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined = frames.join_summary(df, df.groupBy("key").count(), ["key"])
    aggregated = joined.groupBy("key").agg(F.sum(col("id") / col("count")))
    assert aggregated.toArrow().num_rows == 2_000
    assert "skew=true" in get_physical_plan(aggregated)


def test_broadcast_respects_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows, expected in (
        (frames.MAX_BROADCAST_ROWS, True),
        (frames.MAX_BROADCAST_ROWS + 1, False),
    ):
        joined = session.range(10).join(
            frames.broadcast_if_small(session.range(n_rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == expected


def test_optimizer_barrier_prevents_recomputation_in_filter(spark):
    df = frames.add_optimizer_barrier(
        spark.range(10).selectExpr("sha1(string(id)) AS digest")
    )
    assert get_physical_plan(df.where("digest > '5'")).count("sha1(") == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    configure_partitioning(session, 1 << 40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_partitioning(session, 1 << 40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "32768"
