"""Reference implementations of the plans in DuckDB SQL. Tests compare each plan with its query.

The queries favour readability over scalability. They reference the input tables by name and may
depend on each other; `build_query` adds those dependencies as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TRIM_SQL = "trim({0}, ' ' || chr(9))"
_CAST_DOUBLE_SQL = f"try_cast({_TRIM_SQL} AS DOUBLE)"
_IS_NUMBER_SQL = (
    rf"regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
)
_TIMESTAMP_PATTERN = r"(19|20|21)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# SQL macros for parsing raw values and for evaluating a joined calendar model at a timestamp.
_MACROS = {
    "read_number": f"if({_IS_NUMBER_SQL} AND isfinite({_CAST_DOUBLE_SQL}), {_CAST_DOUBLE_SQL}, NULL)",
    "read_code": (
        f"if({_IS_NUMBER_SQL} AND abs({_CAST_DOUBLE_SQL}) < 1e15 AND {_CAST_DOUBLE_SQL} = floor({_CAST_DOUBLE_SQL}),"
        f" try_cast({_CAST_DOUBLE_SQL} AS BIGINT), NULL)"
    ),
    "read_time": (
        f"if(regexp_full_match({_TRIM_SQL}, '{_TIMESTAMP_PATTERN}'), try_cast({_TRIM_SQL} AS TIMESTAMP), NULL)"
    ),
    "fit_at": (
        "(intercept + coefficients[1] * (hour({0}) - means[1]) / scales[1]"
        " + coefficients[2] * (isodow({0}) - 1 - means[2]) / scales[2]"
        " + coefficients[3] * (month({0}) - means[3]) / scales[3])"
    ),
}


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def names() -> list[str]:
    """Return all query names. Those without a matching plan are dependencies of other queries."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *dict.fromkeys(
            dep for table in direct_deps for dep in _resolve_dependencies(table)
        ),
        name,
    ]


def build_query(name: str) -> str:
    """Build a self-contained query, with its dependencies as CTEs and its macros expanded."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    macro_pattern = rf"({'|'.join(_MACROS)})\((\w+)\)"
    return re.sub(
        macro_pattern, lambda match: _MACROS[match[1]].format(match[2]), query
    )
