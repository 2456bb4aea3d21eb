"""Helpers to run reference SQL in DuckDB and compare results within a floating-point tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from airledger.plans import sql
from airledger.schema import LAYOUTS


@dataclass(frozen=True)
class PlanRun:
    """A plan's result for an input folder, along with the physical plans of its steps."""

    name: str
    folder: str
    rows: pa.Table
    plan: str
    stored_steps: list[str]

    @property
    def frame(self) -> pd.DataFrame:
        return self.rows.to_pandas()

    def stated(self, name: str) -> pd.DataFrame:
        """Return the result of the named reference SQL query on the same inputs."""
        return stated(self.folder, name).to_pandas()


def parametrize_plans(
    *names: str, on: Sequence[str] = ("messy", "sf0.01")
) -> pytest.MarkDecorator:
    """Parametrize a test's ``run`` fixture with every combination of plan and dataset."""
    cases = [(name, dataset) for name in names for dataset in on]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the rows are collected, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def query(folder: str, sql_text: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        for table in LAYOUTS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql_text).to_arrow_table()


@cache
def stated(folder: str, name: str) -> pa.Table:
    """Return the result of one of the library's reference SQL queries."""
    return query(folder, sql.build_query(name))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame | list[tuple],
    tolerance: float = 1e-10,
) -> None:
    """Assert equal rows in any order. An Arrow table must also match in column names and types."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    if isinstance(expected, list):
        records = [dict(zip(schema.names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, schema)
    elif isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, schema, preserve_index=False)
    assert schema.names == expected.schema.names
    assert schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col))
                if a.as_py() != b.as_py()
            )
            assert (
                actual.slice(row, 1).to_pylist() == expected.slice(row, 1).to_pylist()
            ), name
