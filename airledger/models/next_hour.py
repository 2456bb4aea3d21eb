"""One-hour-ahead concentration forecast that predicts the change from the previous value.

Concentrations change multiplicatively, so the model works in log space. For each pollutant and
hour of day, it regresses the next change on three features, each relative to the lag-1 value: the
lag-2 value, the median of the last three values and the trailing 24-hour mean. The intercept
captures daily seasonality.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    hour,
    lag,
    lit,
    struct,
)

from airledger.distributed.frames import (
    materialize,
    drop_null_rows,
    materialize_as_parquet,
    union_all,
)
from airledger.distributed.timeline import with_lookback_columns
from airledger.functions.clock import DAY, HOUR, moment
from airledger.functions.numeric import clamp
from airledger.models.regression import LeastSquares
from airledger.operators.reshape import unpivot_pollutants, for_each_pollutant
from airledger.schema import POLLUTANTS, SERIES_KEY, TRAINING_CUTOFF

_STEP_MODEL = LeastSquares(("to_earlier", "to_median", "to_day"))
_GROUP_KEYS = ["item_name", "hour"]
_LAGS = (1, 2, 3)

# Weight, in examples, of the pollutant's pooled all-hours prior in each hourly model.
_PRIOR_EXAMPLES = 30

# Both limits are in log space. Values more than _SPIKE_THRESHOLD from the recent median are
# clipped as spikes, and a forecast differs from the previous value by at most _MAX_STEP.
_SPIKE_THRESHOLD = 0.4
_MAX_STEP = 4.0


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Return current values (``now``), N-hour lags (``backN``) and trailing 24-hour log means."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_day_window = window.rangeBetween(-DAY, -HOUR)
        columns = {f"back{n}": lag("now", n).over(window) for n in _LAGS}
        for pollutant in POLLUTANTS.values():
            columns[f"{pollutant}_day"] = avg(f"{pollutant}_log").over(
                trailing_day_window
            )
        return columns

    values_df = hourly_df.select(
        "station_code",
        "hour_ts",
        struct("hour_ts", *POLLUTANTS.values()).alias("now"),
        *for_each_pollutant("ln({p}) AS {p}_log"),
    )
    exact_lag_sql = (
        "if(hour_ts - back{n}.hour_ts = INTERVAL {n} HOUR, back{n}, NULL) AS back{n}"
    )
    return with_lookback_columns(
        values_df, ["station_code"], "hour_ts", DAY, build_lookback_columns
    ).selectExpr(
        "station_code",
        "hour_ts",
        "now",
        *(exact_lag_sql.format(n=n) for n in _LAGS),
        *(f"{pollutant}_day" for pollutant in POLLUTANTS.values()),
    )


def _clip_spike(log_change: Column) -> Column:
    return col("to_median") + clamp(log_change - col("to_median"), _SPIKE_THRESHOLD)


def _build_examples(lagged_df: DataFrame) -> DataFrame:
    long_df = unpivot_pollutants(
        lagged_df.withColumn("hour", hour("hour_ts")),
        ["station_code", "hour_ts", "hour"],
        actual="now.{p}",
        previous_value="back1.{p}",
        last="ln(back1.{p})",
        second_last="ln(back2.{p})",
        third_last="ln(back3.{p})",
        day="{p}_day",
    )
    deltas_df = drop_null_rows(long_df, "actual", "previous_value").selectExpr(
        "*",
        "day - last AS to_day",
        "coalesce(second_last - last, 0) AS to_second",
        "coalesce(third_last, day) - last AS to_third",
    )
    median_sql = (
        "greatest(least(to_second, to_third), least(greatest(to_second, to_third), 0))"
    )
    deltas_df = deltas_df.withColumn("to_median", expr(median_sql))
    return deltas_df.withColumn("to_earlier", _clip_spike(col("to_second")))


def _apply_shrinkage(sums_df: DataFrame) -> DataFrame:
    """Add a pooled prior to the sums of all 24 hours, shrinking sparse hours toward it the most."""
    sum_columns = _STEP_MODEL.sum_columns
    prior_aggs = (
        expr(f"{_PRIOR_EXAMPLES} * sum({name}) / sum(n_rows) AS {name}")
        for name in sum_columns
    )
    prior_df = sums_df.groupBy("item_name").agg(*prior_aggs)
    combined_df = union_all(
        [sums_df, prior_df.withColumn("hour", expr("explode(sequence(0, 23))"))]
    )
    return combined_df.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def forecast_one_hour_ahead(
    hourly_df: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the hours before ``cutoff`` and predict each remaining hour from its lag features."""
    examples_df = _build_examples(materialize_as_parquet(_with_lag_features(hourly_df)))
    is_training = col("hour_ts") < moment(cutoff)
    sums_df = (
        examples_df.where(is_training)
        .where("actual > 0 AND previous_value > 0")
        .withColumn("value", _clip_spike(expr("ln(actual) - last")))
        .groupBy(*_GROUP_KEYS)
        .agg(*_STEP_MODEL.sums())
    )
    models_df = materialize(_STEP_MODEL.solve(_apply_shrinkage(sums_df)))

    # Safe to broadcast: at most one model for each of the six pollutants and 24 hours.
    test_df = examples_df.where(~is_training).join(
        broadcast(models_df), _GROUP_KEYS, "left"
    )
    log_change = clamp(coalesce(_STEP_MODEL.predict(), lit(0.0)), _MAX_STEP)
    predicted = clamp(
        expr("greatest(previous_value, 0)") * exp(log_change), sys.float_info.max
    )
    return test_df.select(
        *SERIES_KEY, "hour_ts", "actual", "previous_value", predicted.alias("predicted")
    )
