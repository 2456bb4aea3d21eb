"""Grouped least squares regression on three features.

A single aggregation computes each group's sufficient statistics (sums of products), and the 3 x 3
normal equations are solved as column expressions. The statistics are additive, so models can also
be fitted on running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Relative tolerances below which a variance or a minor of the normal matrix is rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-14
_SINGULARITY_TOLERANCE = 1e-13

_NEGLIGIBLE_COEFFICIENT = 1e-12

_AXES = range(3)


def _matrix_entry_column(matrix: str, row: int, column: int) -> str:
    """Return the column name for an entry of a symmetric matrix. Indices are taken modulo 3."""
    return "{}{}{}".format(matrix, *sorted((row % 3, column % 3)))


def _times(matrix: str, row: int) -> str:
    """Return SQL for the dot product of one row of a symmetric matrix and the vector ``g``."""
    return (
        "("
        + " + ".join(f"{_matrix_entry_column(matrix, row, k)} * g{k}" for k in _AXES)
        + ")"
    )


def _solve_min_norm(equations_df: DataFrame) -> DataFrame:
    """Add ``b0`` to ``b2``, the minimum-norm solution of the normal equations ``a b = g``.

    ``a`` is singular whenever a feature is constant or two are collinear. By Cayley-Hamilton its
    pseudo-inverse acts on ``g`` as ``adj(a) / det`` at rank 3, as ``(trace - a) / minors`` at
    rank 2 and as ``1 / trace`` at rank 1.
    """
    cofactors = [
        f"{_matrix_entry_column('a', i + 1, j + 1)} * {_matrix_entry_column('a', i + 2, j + 2)}"
        f" - {_matrix_entry_column('a', i + 1, j + 2)} * {_matrix_entry_column('a', i + 2, j + 1)} AS c{i}{j}"
        for i, j in combinations_with_replacement(_AXES, 2)
    ]
    invariants = [
        "a00 + a11 + a22 AS trace",
        "c00 + c11 + c22 AS minors",
        "a00 * c00 + a01 * c01 + a02 * c02 AS det",
    ]
    solution = [
        f"""CASE WHEN det > {_SINGULARITY_TOLERANCE} * pow(trace, 3) THEN {_times("c", i)} / det
                 WHEN minors > {_SINGULARITY_TOLERANCE} * pow(trace, 2)
                 THEN (trace * g{i} - {_times("a", i)}) / minors
                 WHEN trace > 0 THEN g{i} / trace
                 ELSE 0 END AS b{i}"""
        for i in _AXES
    ]
    for exprs in (cofactors, invariants, solution):
        equations_df = equations_df.selectExpr("*", *exprs)
    return equations_df


def snap_to_zero_sql(value: str) -> str:
    """Return SQL that replaces a coefficient within rounding error of zero with exactly zero."""
    return f"if(abs({value}) <= {_NEGLIGIBLE_COEFFICIENT}, 0, {value})"


class LeastSquares:
    """Linear regression of ``value`` on three features with an intercept.

    A model is a row with ``intercept`` and, per feature, ``mean_*``, ``scale_*`` and ``coef_*``.
    Coefficients apply to ``(feature - mean) / scale``. Rank-deficient fits use the minimum-norm
    solution, so a constant feature gets a coefficient of 0.
    """

    def __init__(self, features: Sequence[str]):
        self.features = tuple(features)
        terms = (*self.features, "value")
        products = [(term,) for term in terms] + list(
            combinations_with_replacement(terms, 2)
        )[:-1]
        self._products = {"sum_" + "_".join(factors): factors for factors in products}
        self.sum_columns = ("n_rows", *self._products)
        self.scaler_columns = tuple(
            f"{stat}_{f}" for stat in ("mean", "scale") for f in self.features
        )
        self.fit_columns = (
            "intercept",
            *(f"coef_{feature}" for feature in self.features),
        )
        self.columns = (*self.scaler_columns, *self.fit_columns)

    def sums(self, weight: str = "1") -> list[Column]:
        """Return the aggregate expressions for a group's sufficient statistics."""
        products = [
            expr(f"sum({' * '.join((weight, *factors))}) AS {name}")
            for name, factors in self._products.items()
        ]
        return [expr(f"sum({weight}) AS n_rows"), *products]

    def solve(self, sums_df: DataFrame, standardize: bool = True) -> DataFrame:
        """Fit one model per row of `sums` aggregates, preserving ``n_rows`` and any extra columns.

        Features are scaled by their population standard deviation, or by 1 if they are constant.
        If ``standardize`` is false, raw features are used and only ``fit_columns`` are added.
        """
        passthrough_columns = [
            column for column in sums_df.columns if column not in self._products
        ]
        indexed_features = list(enumerate(self.features))

        def covariance_sql(a: str, b: str) -> str:
            return f"(double(n_rows) * sum_{a}_{b} - double(sum_{a}) * sum_{b}) / n_rows / n_rows"

        moments_df = sums_df.selectExpr(
            "*",
            *(f"sum_{name} / n_rows AS centre{i}" for i, name in indexed_features),
            *(
                f"{covariance_sql(name, name)} AS variance{i}"
                for i, name in indexed_features
            ),
        )
        scales = [
            f"if(variance{i} > {_ZERO_VARIANCE_TOLERANCE} * centre{i} * centre{i},"
            f" {f'sqrt(variance{i})' if standardize else '1D'}, NULL) AS unit{i}"
            for i in _AXES
        ]
        equations_df = moments_df.selectExpr("*", *scales).selectExpr(
            "*",
            *(
                f"coalesce({covariance_sql(a, b)} / (unit{i} * unit{j}), 0) AS a{i}{j}"
                for (i, a), (j, b) in combinations_with_replacement(indexed_features, 2)
            ),
            *(
                f"coalesce({covariance_sql(name, 'value')} / unit{i}, 0) AS g{i}"
                for i, name in indexed_features
            ),
        )

        intercept_sql = "sum_value / n_rows"
        scaler_exprs = []
        if standardize:
            scaler_exprs += [
                f"centre{i} AS mean_{name}" for i, name in indexed_features
            ]
            scaler_exprs += [
                f"coalesce(unit{i}, 1) AS scale_{name}" for i, name in indexed_features
            ]
        else:
            intercept_sql += "".join(f" - b{i} * centre{i}" for i in _AXES)
        return _solve_min_norm(equations_df).selectExpr(
            *passthrough_columns,
            *scaler_exprs,
            f"{snap_to_zero_sql(intercept_sql)} AS intercept",
            *(
                f"{snap_to_zero_sql(f'b{i}')} AS coef_{name}"
                for i, name in indexed_features
            ),
        )

    def standardized(self) -> dict[str, Column]:
        """Return expressions that standardise each feature using the row's model columns."""
        return {f: expr(f"({f} - mean_{f}) / scale_{f}") for f in self.features}

    def predict(self, model_column: str | None = None) -> Column:
        """Return the prediction, reading the model from top-level columns or from a struct."""
        prefix = f"{model_column}." if model_column else ""
        terms = [
            f"{prefix}coef_{f} * (({f} - {prefix}mean_{f}) / {prefix}scale_{f})"
            for f in self.features
        ]
        return expr(" + ".join([f"{prefix}intercept", *terms]))
