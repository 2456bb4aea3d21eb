"""Build and join the pollutant lookup table, with one code and one set of band limits per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    join_summary,
    drop_null_rows,
)
from airledger.schema import POLLUTANTS

_LIMIT_COLUMNS = ("good", "normal", "bad")


def resolve_pollutants(pollutant_lines: DataFrame) -> DataFrame:
    """Deduplicate by name, taking the code from the last line and the limits from the first."""
    return (
        drop_null_rows(pollutant_lines, "item_name")
        .groupBy("item_name")
        .agg(
            max_by("item_code", "line_no").alias("item_code"),
            *(expr(f"min_by({limit}, line_no) AS {limit}") for limit in _LIMIT_COLUMNS),
            count("*").alias("n_lines"),
            F.min("line_no").alias("first_line"),
        )
        .withColumn("measured", col("item_name").isin(*POLLUTANTS))
    )


def filter_pollutants(lookup: DataFrame, *names: str) -> DataFrame:
    """Filter the lookup to ``names``. Other pollutants then get no statuses or valid readings."""
    return lookup.where(col("item_name").isin(*names))


def with_positions(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep log rows of measured pollutants and add their zero-based ``position`` in `POLLUTANTS`.

    A row whose code maps to two pollutants appears once for each. The broadcast side has at
    most six rows, since the lookup has one row per name.
    """
    position = array_position(lit(list(POLLUTANTS)), col("item_name")).cast("int") - 1
    positions = lookup.where("measured").select("item_code", position.alias("position"))
    return log.join(broadcast(positions), "item_code")


def with_codes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``item_code`` to long-format rows, dropping those whose pollutant has no code."""
    codes = drop_null_rows(lookup.where("measured"), "item_code").select(
        "item_name", "item_code"
    )
    return df.join(broadcast(codes), "item_name")


def with_limits(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the pollutant's band limits to long-format rows, or nulls if the lookup has none."""
    limits = lookup.where("measured").select("item_name", *_LIMIT_COLUMNS)
    return df.join(broadcast(limits), "item_name", "left")


def with_all_limits(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a ``limits`` struct to wide-format rows, with band limits keyed by pollutant column."""
    limit_exprs = [
        f"max(if(item_name = '{name}', struct({', '.join(_LIMIT_COLUMNS)}), NULL)) AS {column}"
        for name, column in POLLUTANTS.items()
    ]
    return df.withColumn(
        "limits", lookup.selectExpr(f"struct({', '.join(limit_exprs)})").scalar()
    )


def with_item_names(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``item_name`` to log rows. If a code has several names, use the one introduced last."""
    names = lookup.groupBy("item_code").agg(
        max_by("item_name", "first_line").alias("item_name")
    )
    return join_summary(log, broadcast_if_small(names), ["item_code"], "left")
