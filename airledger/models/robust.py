"""Huber regression on calendar features, robust to spikes and faulty readings.

Models are fitted by iteratively reweighted least squares (IRLS). The Huber threshold, ``cutoff``,
is the mean absolute residual of the ordinary least squares fit. Each iteration downweights rows
above the threshold in inverse proportion to their absolute residual, then refits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    materialize,
    split_by_group_size,
    materialize_as_parquet,
)
from airledger.functions.clock import CALENDAR_FEATURES
from airledger.functions.numeric import TOLERANCE
from airledger.kernels.huber import fit_huber
from airledger.models.forecast import (
    CALENDAR_MODEL,
    pack_models,
    fit_models,
    explode_models,
)
from airledger.models.regression import snap_to_zero_sql
from airledger.schema import MOMENT_KEY, POLLUTANTS, SERIES_KEY

# Maximum rows per station to fit in a single task: over ten years of hourly data.
ROWS_PER_TASK = 100_000

_RESULT_COLUMNS = ("cutoff", *CALENDAR_MODEL.fit_columns)


def _fit_within_partitions(history_df: DataFrame, n_iterations: int) -> DataFrame:
    """Run all iterations for each station in a single task, which requires one shuffle."""

    def fit_station(key: tuple, station_pdf: pd.DataFrame) -> pd.DataFrame:
        features = station_pdf[list(CALENDAR_FEATURES)].to_numpy(dtype=float)
        return pd.DataFrame(
            (
                *key,
                name,
                *fit_huber(
                    features, station_pdf[column].to_numpy(), n_iterations, TOLERANCE
                ),
            )
            for name, column in POLLUTANTS.items()
        )

    schema = f"station_code bigint, item_name string, {', '.join(f'{c} double' for c in _RESULT_COLUMNS)}"
    models_df = (
        history_df.drop("ts").groupBy("station_code").applyInPandas(fit_station, schema)
    )
    return models_df.selectExpr(
        *SERIES_KEY,
        *(f"{snap_to_zero_sql(column)} AS {column}" for column in _RESULT_COLUMNS),
    )


def _any_value_aggs(*columns: str) -> list[Column]:
    return [expr(f"any_value({column}) AS {column}") for column in columns]


def _fit_across_partitions(history_df: DataFrame, n_iterations: int) -> DataFrame:
    """Run each iteration as a distributed aggregation of weighted sums."""
    initial_models_df = materialize(
        pack_models(fit_models(history_df).drop("n_rows", "last_ts"))
    )
    n_stations = initial_models_df.count()

    def with_abs_residuals(packed_models_df: DataFrame) -> DataFrame:
        packed_models_df = broadcast_if_small(
            packed_models_df, n_stations * len(POLLUTANTS)
        )
        joined_df = explode_models(
            join_summary(history_df, packed_models_df, ["station_code"])
        )
        return joined_df.withColumn(
            "distance", F.abs(col("value") - CALENDAR_MODEL.predict())
        )

    threshold = expr(f"if(avg(distance) < {TOLERANCE}, 0, avg(distance)) AS cutoff")
    models_df = (
        with_abs_residuals(initial_models_df)
        .groupBy(*SERIES_KEY)
        .agg(threshold, *_any_value_aggs(*CALENDAR_MODEL.columns))
    )
    weight = expr("if(cutoff = 0 OR distance <= cutoff, 1, cutoff / distance)")
    training_columns = {"weight": weight, **CALENDAR_MODEL.standardized()}
    aggs = [
        *_any_value_aggs("cutoff", *CALENDAR_MODEL.scaler_columns),
        *CALENDAR_MODEL.sums("weight"),
    ]
    for _ in range(n_iterations):
        weighted_df = with_abs_residuals(
            materialize(pack_models(models_df))
        ).withColumns(training_columns)
        models_df = CALENDAR_MODEL.solve(
            weighted_df.groupBy(*SERIES_KEY).agg(*aggs), standardize=False
        )
    return models_df.select(*SERIES_KEY, *_RESULT_COLUMNS)


def fit_robust_models(
    history_df: DataFrame, n_iterations: int = 10, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Fit a Huber regression model for each station and pollutant.

    Stations with more than ``rows_per_task`` rows are never loaded into a single task. They are
    fitted with one Spark job per iteration instead, which gives the same result.
    """
    history_df = materialize_as_parquet(
        history_df.select(*MOMENT_KEY, *CALENDAR_FEATURES, *POLLUTANTS.values())
    )
    small_groups_df, large_groups_df = split_by_group_size(
        history_df, ["station_code"], rows_per_task
    )
    models_df = _fit_within_partitions(small_groups_df, n_iterations)
    return (
        models_df
        if large_groups_df is None
        else models_df.unionByName(
            _fit_across_partitions(
                materialize_as_parquet(large_groups_df), n_iterations
            )
        )
    )
