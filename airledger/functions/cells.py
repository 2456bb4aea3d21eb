"""SQL expression builders for strict parsing of text cells. Malformed values become null.

Spark's casts alone are too permissive: they accept ``NaN``, ``1d`` and ``2023-1-2``.
Each parser therefore validates the format first, allowing only spaces and tabs as padding.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from airledger.schema import TIME_FORMAT, Field

# With input restricted to these characters, the cast to double accepts only decimal numbers.
_NUMBER_PATTERN = r"\A[0123456789.+\-eE \t]*+\z"

# Regex for each time format field, ordered from year to second.
_TIME_FIELD_PATTERNS = {
    "yyyy": r"(?:19|2[01])\d\d",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
}
_TIME_FIELD_REGEX = re.compile(f"({'|'.join(_TIME_FIELD_PATTERNS)})")


def read_number(column: str) -> str:
    """Build SQL that parses a finite decimal with optional sign and exponent as a double."""
    as_double = f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({column} AS double) END"
    return f"nullif(nullif({as_double}, double('inf')), double('-inf'))"


def read_code(column: str) -> str:
    """Build SQL that parses a whole number of at most 15 digits as a bigint.

    For example, ``9.0`` becomes 9 and ``209.5`` becomes null. Nearly all codes are plain
    integers, so the first two branches are fast paths that skip the regex.
    """
    as_int = f"try_cast({column} AS int)"
    as_double = f"try_cast({column} AS double)"
    return f"""CASE WHEN octet_length({column}) = 1 THEN bigint({as_int})
                    WHEN string({as_int}) = {column} THEN bigint({as_int})
                    WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({as_double}) < 1e15 AND {as_double} % 1 = 0
                    THEN try_cast({as_double} AS bigint) END"""


def reformat_time(text: str, source_format: str, target_format: str) -> str:
    """Build SQL that reformats a timestamp string. Missing fields default to ``00``."""

    def token_to_sql(token: str) -> str:
        if token not in _TIME_FIELD_PATTERNS:
            return f"r'{token}'"
        offset = source_format.find(token)
        return f"substr({text}, {offset + 1}, {len(token)})" if offset >= 0 else "'00'"

    return f"concat({', '.join(map(token_to_sql, filter(None, _TIME_FIELD_REGEX.split(target_format))))})"


def _parse_time_with_format(column: str, time_format: str) -> str:
    tokens = _TIME_FIELD_REGEX.split(time_format)
    if not {"yyyy", "MM", "dd"} <= set(tokens):
        raise ValueError(f"The time format {time_format!r} needs yyyy, MM and dd")
    pattern = "".join(
        _TIME_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    matches_format = rf"{column} RLIKE r'\A[ \t]*+{pattern}[ \t]*+\z'"
    if time_format != TIME_FORMAT:
        column = reformat_time(f"btrim({column}, ' \\t')", time_format, TIME_FORMAT)
    return f"CASE WHEN {matches_format} THEN try_cast({column} AS timestamp_ntz) END"


def parse_time(column: str, formats: Sequence[str] = (TIME_FORMAT,)) -> str:
    """Build SQL that parses a ``timestamp_ntz`` using the first format that succeeds.

    Only valid timestamps in the years 1900 to 2199 are accepted. A format must contain ``yyyy``,
    ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``. All other text is literal,
    with or without enclosing single quotes.
    """
    parse_exprs = [
        _parse_time_with_format(column, time_format.replace("'", ""))
        for time_format in formats
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def read_timestamp(column: str) -> str:
    """Build SQL that casts a request's time bound from a timestamp or any ISO date or datetime."""
    return f"try_cast({column} AS timestamp_ntz)"


_FIELD_PARSERS = {
    "number": read_number,
    "code": read_code,
    "timestamp": read_timestamp,
    "text": str,
}


def parse_field(field: Field, time_formats: Sequence[str]) -> str:
    """Build SQL that parses the field's source column and aliases it to ``field.name``."""
    if field.kind == "time":
        return f"{parse_time(field.column, time_formats)} AS {field.name}"
    return f"{_FIELD_PARSERS[field.kind](field.column)} AS {field.name}"
