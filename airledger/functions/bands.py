"""Air-quality bands, defined by the inclusive upper limits ``good``, ``normal`` and ``bad``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, when

from airledger.schema import BANDS

# SQL predicate template per band, for wide-format rows with a ``limits`` struct covering all
# pollutants. A predicate that depends on a null limit never matches.
BAND_PREDICATES = {
    "good": "{p} <= limits.{p}.good",
    "normal": "{p} > limits.{p}.good AND {p} <= limits.{p}.normal",
    "bad": "{p} > limits.{p}.normal AND {p} <= limits.{p}.bad",
    "very_bad": "{p} > limits.{p}.bad",
}

# The same predicates for long-format rows with a ``value`` and top-level limit columns.
VALUE_BAND_PREDICATES = {
    band: predicate.replace("limits.{p}.", "").format(p="value")
    for band, predicate in BAND_PREDICATES.items()
}


def band_level(
    value: Column, tolerance: float = 0.0, within: str | None = None
) -> Column:
    """Return the index of the first band containing the value, or null if it or any limit is null.

    ``within`` names the struct containing the limits when they are not top-level columns.
    """
    limits = [
        f"{within}.{name}" if within else name for name in ("good", "normal", "bad")
    ]
    level = when(expr(" OR ".join(f"{limit} IS NULL" for limit in limits)), None)
    for index, limit in enumerate(limits):
        level = level.when(value <= col(limit) + tolerance, index)
    return level.when(value.isNotNull(), len(BANDS) - 1)


def band_name(level: Column) -> Column:
    """Return the band name for an index from `band_level`."""
    return get(lit(list(BANDS)), level)


def band_column(band: str) -> str:
    """Convert a band name to snake case for use in column names, such as ``very_bad``."""
    return band.lower().replace(" ", "_")
