"""Wall-clock arithmetic on ``timestamp_ntz`` columns, in which every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    month,
    substring,
    substring_index,
    trunc,
    weekday,
)

HOUR = 3_600
DAY = 24 * HOUR

CALENDAR_FEATURES = ("hour", "weekday", "month")

# Ordered by season number, 1 to 4. Winter is December to February.
SEASONS = ("winter", "spring", "summer", "autumn")


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def moment(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date or timestamp string."""
    return lit(text).cast("timestamp_ntz")


def _calendar_epoch() -> Column:
    return expr("timestamp_ntz '0001-01-01 00:00:00'")


def to_second_index(ts: Column | str) -> Column:
    """Return the number of whole seconds since 0001-01-01."""
    return (_to_column(ts) - _calendar_epoch()).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("interval hour").cast("bigint")


def to_hour_index(ts: Column | str) -> Column:
    """Return the number of whole hours since 0001-01-01."""
    return hours_between(_calendar_epoch(), ts)


def from_second_index(index: Column | str) -> Column:
    """Convert an index from `to_second_index` back to a timestamp."""
    return _calendar_epoch() + _to_column(index) * expr("INTERVAL 1 SECOND")


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return _to_column(ts) + expr("INTERVAL 1 HOUR") * _to_column(hours)


def from_hour_index(index: Column | str) -> Column:
    """Convert an index from `to_hour_index` to the timestamp at the start of that hour."""
    return add_hours(_calendar_epoch(), index)


def floor_hour(ts: Column | str) -> Column:
    """Round a timestamp down to the hour."""
    return _calendar_epoch() + (_to_column(ts) - _calendar_epoch()).cast(
        "interval hour"
    )


def ceil_hour(ts: Column | str) -> Column:
    """Round a timestamp up to the hour. Timestamps already on the hour are unchanged."""
    return floor_hour(_to_column(ts) + expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))


def day_of(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(ts), "month")


def month_key(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(day_of(ts).cast("string"), 1, 7)


def time_key(ts: Column | str) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss``, with fractions of a second cut off."""
    return substring_index(_to_column(ts).cast("string"), ".", 1)


def season(ts: Column | str) -> Column:
    """Return the season number, from 1 (December to February) to 4 (September to November)."""
    return (month(ts) % 12 / 3).cast("int") + 1


def calendar_features(ts: Column | str = "ts") -> dict[str, Column]:
    """Return hour (0-23), weekday (Monday is 0) and month (1-12) columns for ``withColumns``."""
    return {"hour": hour(ts), "weekday": weekday(ts), "month": month(ts)}
