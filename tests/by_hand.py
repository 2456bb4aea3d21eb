"""Pure Python reference implementations of the cell parsing rules."""

from __future__ import annotations

import math
from datetime import datetime


def parse_number(cell: str | None) -> float | None:
    text = (cell or "").strip(" \t")
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if set(text) <= set("0123456789+-.eE") and math.isfinite(value) else None
    )


def parse_code(cell: str | None) -> int | None:
    value = parse_number(cell)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 1e15
        else None
    )


def parse_timestamp(cell: str | None) -> datetime | None:
    text = (cell or "").strip(" \t")
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (
        timestamp if str(timestamp) == text and 1900 <= timestamp.year <= 2199 else None
    )
