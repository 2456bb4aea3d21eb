"""Huber regression by iteratively reweighted least squares, for a series that fits in one task."""

import numpy as np

# Eigenvalues of the normal matrix below this fraction of the largest are rounding noise.
_SINGULARITY_TOLERANCE = 1e-12


def _fit_weighted_least_squares(
    features: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and minimum-norm coefficients that minimise weighted squared error."""
    feature_means = weights @ features / weights.sum()
    y_mean = weights @ y / weights.sum()
    weighted_features = (features - feature_means).T * weights
    inverse = np.linalg.pinv(
        weighted_features @ (features - feature_means),
        _SINGULARITY_TOLERANCE,
        hermitian=True,
    )
    coefficients = inverse @ (weighted_features @ (y - y_mean))
    return y_mean - feature_means @ coefficients, coefficients


def fit_huber(
    features: np.ndarray, y: np.ndarray, n_iterations: int, min_cutoff: float
) -> tuple[float, ...]:
    """Fit on standardised features and return the Huber cutoff, intercept and coefficients."""
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    z_scores = (features - features.mean(axis=0)) / scale
    intercept, coefficients = _fit_weighted_least_squares(z_scores, y, np.ones(len(y)))
    cutoff = np.abs(y - intercept - z_scores @ coefficients).mean()
    if cutoff < min_cutoff:
        return 0.0, intercept, *coefficients
    for _ in range(n_iterations if np.isfinite(cutoff) else 0):
        abs_residuals = np.abs(y - intercept - z_scores @ coefficients)
        intercept, coefficients = _fit_weighted_least_squares(
            z_scores, y, cutoff / np.maximum(abs_residuals, cutoff)
        )
    return cutoff, intercept, *coefficients
