"""Fault scoring from an instrument's status history or readings, beyond calendar features.

Features are bucketed so that examples can be aggregated into counts per feature combination.
Fitting a weighted logistic regression on those counts takes about the same time at any data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    hour,
    lag,
    lit,
    ln,
    log2,
    rint,
    struct,
    when,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    add_optimizer_barrier,
    join_summary,
    materialize,
    drop_null_rows,
    materialize_as_parquet,
)
from airledger.distributed.ordering import preceding_rows_window
from airledger.distributed.timeline import with_lookback_columns
from airledger.functions.clock import HOUR, day_of, moment
from airledger.functions.numeric import clamp
from airledger.operators.labelling import with_statuses
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.operators.validity import join_moments
from airledger.schema import (
    ABNORMAL_DATA_STATUS,
    INSTRUMENT_KEY,
    MOMENT_KEY,
    NORMAL_STATUS,
    TRAINING_CUTOFF,
)

_NUM_HASHED_FEATURES = 1 << 13

# Smooth the rates of short histories with a prior of one abnormal day in this many days.
_PRIOR_DAYS = 15

_RECENT_READINGS = 8


def _fit_and_score(
    examples_df: DataFrame,
    features: Sequence[str],
    label_column: str,
    score_column: str,
) -> DataFrame:
    """Train on the non-test rows and return the ``is_test`` rows with a positive-class probability.

    String and boolean features are categorical. If the training set does not contain both
    classes, every score falls back to its smoothed positive rate.
    """
    counts_df = materialize(
        examples_df.groupBy(*features).agg(
            expr(f"count_if(NOT is_test AND {label_column}) AS n_yes"),
            expr(f"count_if(NOT is_test AND NOT {label_column}) AS n_no"),
        )
    )
    totals_df = counts_df.selectExpr(
        "count(*)", "coalesce(sum(n_yes), 0)", "coalesce(sum(n_no), 0)"
    )
    n_combinations, n_positive, n_negative = totals_df.first()
    test_df = examples_df.where("is_test")
    if not (n_positive and n_negative):
        return test_df.withColumn(
            score_column, lit((n_positive + 1) / (n_positive + n_negative + 2))
        )

    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    counts_df = hasher.transform(counts_df)
    train_df = counts_df.selectExpr(
        "features", "stack(2, 1D, n_yes, 0D, n_no) AS (label, n_rows)"
    )
    estimator = LogisticRegression(
        weightCol="n_rows", regParam=1e-4, maxIter=25, tol=1e-4
    )
    scores_df = estimator.fit(train_df.where("n_rows > 0")).transform(counts_df)
    scores_df = scores_df.select(
        *features, vector_to_array("probability")[1].alias(score_column)
    )
    return test_df.join(broadcast_if_small(scores_df, n_combinations), list(features))


def _historical_log_rate(*keys: str) -> Column:
    """Return ``rint(10 * ln(rate))`` for the smoothed abnormal-day rate over preceding days."""
    n_abnormal, n_days = (
        coalesce(F.sum(column).over(preceding_rows_window(keys, "day")), lit(0))
        for column in ("n_abnormal", "n_days")
    )
    return rint(10 * ln((n_abnormal + 1) / (n_days + _PRIOR_DAYS)))


def predict_instrument_risk(
    statuses_df: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each instrument's risk of abnormal data for each logged day from ``cutoff`` on.

    Features use only earlier days: the abnormal-day rates of the instrument and its station, the
    mean hours logged per day, and whether the previous day ended with an abnormal status.
    """
    daily_df = statuses_df.groupBy(*INSTRUMENT_KEY, day_of("ts").alias("day")).agg(
        expr(f"bool_or(status = {ABNORMAL_DATA_STATUS}) AS abnormal"),
        expr(f"max_by(status, ts) = {ABNORMAL_DATA_STATUS} AS ends_abnormal"),
        expr("bit_count(bit_or(shiftleft(1, hour(ts)))) AS n_hours"),
    )
    daily_df = add_optimizer_barrier(daily_df).selectExpr(
        "*", "int(abnormal) AS n_abnormal", "1 AS n_days"
    )
    station_rates_df = (
        daily_df.groupBy("station_code", "day")
        .agg(F.sum("n_abnormal").alias("n_abnormal"), F.sum("n_days").alias("n_days"))
        .select(
            "station_code",
            "day",
            _historical_log_rate("station_code").alias("station_rate"),
        )
    )
    history_window = preceding_rows_window(INSTRUMENT_KEY, "day")
    last_ended_abnormal = expr("max(if(ends_abnormal, day, NULL))").over(history_window)
    features = {
        "own_rate": _historical_log_rate(*INSTRUMENT_KEY),
        "density": rint(log2(coalesce(avg("n_hours").over(history_window), lit(12)))),
        "ongoing": last_ended_abnormal.eqNullSafe(col("day") - 1),
    }
    examples_df = join_summary(
        daily_df.withColumns(features), station_rates_df, ["station_code", "day"]
    )
    examples_df = materialize(
        examples_df.withColumn("is_test", col("day") >= day_of(moment(cutoff)))
    )
    scored_df = _fit_and_score(
        examples_df, [*features, "station_rate"], "abnormal", "risk"
    )
    return scored_df.select(*INSTRUMENT_KEY, "day", "abnormal", "risk")


def build_recent_reading_features(measurements_df: DataFrame) -> DataFrame:
    """Return the two previous wide rows and the rolling log means per station and timestamp.

    The lookback covers the previous eight rows, excluding any more than eight hours old.
    """
    lags = range(1, _RECENT_READINGS + 1)
    lookback_seconds = _RECENT_READINGS * HOUR

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        def lag_within_lookback(n: int) -> Column:
            age_seconds = col("second") - lag("second", n).over(window)
            return when(age_seconds <= lookback_seconds, lag("now", n).over(window))

        return {f"back{n}": lag_within_lookback(n) for n in lags}

    deduplicated_df = measurements_df.groupBy(*MOMENT_KEY).agg(
        struct(*for_each_pollutant("min_by({p}, ingest_seq) AS {p}")).alias("now")
    )
    sum_sql = " + ".join(f"nvl(ln(back{n}.{{p}}), 0)" for n in lags)
    count_sql = " + ".join(f"if(back{n}.{{p}} > 0, 1, 0)" for n in lags)
    rolling_means = for_each_pollutant(
        f"try_divide({sum_sql}, {count_sql}) AS {{p}}_recent"
    )
    return with_lookback_columns(
        deduplicated_df,
        ["station_code"],
        "ts",
        lookback_seconds,
        build_lookback_columns,
    ).select(*MOMENT_KEY, "back1", "back2", *rolling_means)


def _to_category(value_sql: str, limit: int) -> Column:
    """Bucket an expression into an integer from ``-limit`` to ``limit``, cast to string."""
    return floor(clamp(expr(value_sql), limit)).cast("string")


def score_reading_faults(
    measurements_df: DataFrame,
    log_df: DataFrame,
    lookup_df: DataFrame,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the fault probability of each labelled reading from ``cutoff`` on.

    Features cover missing, negative or zero values, the level for the pollutant, the change from
    the station's recent readings, repeated values and the hour of day. The reading's own status
    is not a feature.
    """
    measurements_df = add_optimizer_barrier(measurements_df.drop("remark"))
    labelled_df = with_statuses(measurements_df, log_df, lookup_df)
    wide_df = materialize_as_parquet(
        join_moments(labelled_df, build_recent_reading_features(measurements_df))
    )
    long_df = unpivot_pollutants(
        wide_df.withColumn("hour", hour("ts").cast("string")),
        ["ingest_seq AS measurement_seq", *MOMENT_KEY, "hour"],
        status="{p}_status",
        value="{p}",
        change="ln({p}) - {p}_recent",
        repeats="if({p} = back1.{p}, if({p} = back2.{p}, 'twice', 'once'), 'never')",
    )
    sign = expr(
        "CASE WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero' ELSE 'none' END"
    )
    level_bucket = concat("item_name", lit(" "), _to_category("2 * log2(value)", 40))
    features = {
        "level": coalesce(level_bucket, sign),
        "jump": coalesce(_to_category("4 * change", 10), lit("none")),
        "stuck": concat_ws(" ", "item_name", "repeats"),
        "timing": concat_ws(" ", "hour", "repeats"),
    }
    labels = {
        "faulty": col("status") != NORMAL_STATUS,
        "is_test": col("ts") >= moment(cutoff),
    }
    examples_df = drop_null_rows(long_df, "status").withColumns({**labels, **features})
    scored_df = _fit_and_score(examples_df, list(features), "faulty", "fault_score")
    return scored_df.select(
        "measurement_seq", "item_name", *MOMENT_KEY, "faulty", "fault_score"
    )
