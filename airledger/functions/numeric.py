"""Numeric helpers and frequency-weighted aggregates.

A weight is the number of readings a row represents. It must be null wherever the value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, when, xxhash64

# Floating-point sums depend on summation order. Treat smaller differences as rounding error.
TOLERANCE = 1e-9
COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round a value for ranking so that floating-point error cannot break a tie."""
    return F.round(value, COMPARISON_DECIMALS)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(-limit)), lit(limit)))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def weighted_mean(value: str = "value", weight: str = "weight") -> Column:
    """Return the weighted mean, or null if there are no readings."""
    return expr(f"sum({value} * {weight}) / sum({weight})")


def weighted_stddev(
    value: str = "value", weight: str = "weight", *, sample: bool, variance: str = "0"
) -> Column:
    """Return the weighted standard deviation. With ``sample``, a single reading yields null.

    If a value is itself a mean of readings, ``variance`` is their population variance.

    The sum of squared deviations is ``n * (cov(wv, v) - mean * cov(w, v))``. Spark accumulates
    covariances around running means, which avoids the catastrophic cancellation of a naive sum
    of squares.
    """
    sum_squared_deviations = f"""sum({weight} * {variance}) + count({value}) * (
        covar_pop({weight} * {value}, {value})
        - sum({value} * {weight}) / sum({weight}) * covar_pop({weight}, {value}))"""
    return expr(
        f"sqrt(try_divide(greatest({sum_squared_deviations}, 0), sum({weight}) - {int(sample)}))"
    )
