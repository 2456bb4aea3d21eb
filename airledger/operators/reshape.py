"""Reshape from wide format (one column per pollutant) to long format (one row per pollutant)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.schema import POLLUTANTS


def for_each_pollutant(*templates: str) -> list[Column]:
    """Render SQL templates into column expressions for each of the six pollutants.

    ``{p}`` is replaced with the pollutant's column name and ``{i}`` with its zero-based position.
    """
    return [
        F.expr(template.format(p=column, i=position))
        for position, column in enumerate(POLLUTANTS.values())
        for template in templates
    ]


def unpivot_pollutants(
    df: DataFrame, id_columns: Sequence[str], **templates: str
) -> DataFrame:
    """Unpivot each row into six, with ``id_columns``, ``item_name`` and a column per SQL template.

    Templates are rendered as in `for_each_pollutant`, so ``value="{p}"`` selects the values.
    Unlike with ``stack``, Spark can prune unused columns and skip computing them.
    """

    def build_case_expr(template: str) -> str:
        exprs = (
            template.format(p=column, i=i)
            for i, column in enumerate(POLLUTANTS.values())
        )
        return f"CASE item_no {' '.join(f'WHEN {i} THEN {expr}' for i, expr in enumerate(exprs))} END"

    names = ", ".join(f"'{name}'" for name in POLLUTANTS)
    value_exprs = (
        f"{build_case_expr(template)} AS {name}" for name, template in templates.items()
    )
    exploded = df.selectExpr("*", f"posexplode(array({names})) AS (item_no, item_name)")
    return exploded.selectExpr(*id_columns, "item_name", *value_exprs)


def pollutant_value() -> Column:
    """Return the value of the pollutant named by ``item_name`` in a wide-format row."""
    cases = " ".join(
        f"WHEN '{name}' THEN {column}" for name, column in POLLUTANTS.items()
    )
    return F.expr(f"CASE item_name {cases} END")
