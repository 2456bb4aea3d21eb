"""Expressions for parsing CSV text stored in a column.

Lines end in LF or CRLF. A cell either contains no double quotes or is fully quoted, in which
case it may contain commas and escaped (doubled) quotes. The regexes use possessive quantifiers
to run in linear time and constant stack space on lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"


def split_lines(content: Column) -> Column:
    """Split text into non-blank lines, stripping any leading byte order mark."""
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    return F.filter(split(text, r"\r?\n"), lambda line: line.rlike(r"[^ \t]"))


def is_badly_quoted(line: Column) -> Column:
    """Check whether a line has malformed quoting."""
    return line.contains('"') & ~line.rlike(_LINE_PATTERN)


def split_cells(line: Column) -> Column:
    """Split a well-formed line into cells, preserving their quotes."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"))
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Empty cells become null."""
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, trimming spaces and tabs."""
    return transform(
        split_cells(line),
        lambda cell: btrim(coalesce(unquote(cell), lit("")), lit(" \t")),
    )


def find_column_index(column_names: Column | str, name: str) -> Column:
    """Return the 0-based index of the first column called ``name``, or -1 if there is none."""
    return array_position(column_names, name).cast("int") - 1
