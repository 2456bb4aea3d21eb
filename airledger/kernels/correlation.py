"""Pearson correlations between two blocks of daily series, over each pair's overlapping days."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd

_DAYS_PER_CHUNK = 1_024

# A variance below this fraction of its sum of squares has lost too much precision to cancellation.
_MIN_STABLE_RATIO = 1e-4


def _iter_day_chunks(
    block: pd.DataFrame, all_days: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a presence mask and median-centred means (stations x days) for each chunk of days."""
    rows = np.repeat(np.arange(len(block)), [len(days) for days in block["days"]])
    columns = np.searchsorted(all_days, np.concatenate(block["days"].tolist()))
    centred = np.concatenate([means - np.median(means) for means in block["means"]])
    for start in range(0, len(all_days), _DAYS_PER_CHUNK):
        width = min(_DAYS_PER_CHUNK, len(all_days) - start)
        in_chunk = (columns >= start) & (columns < start + width)
        mask, values = np.zeros((2, len(block), width))
        mask[rows[in_chunk], columns[in_chunk] - start] = 1
        values[rows[in_chunk], columns[in_chunk] - start] = centred[in_chunk]
        yield mask, values


def _to_dense_matrix(block: pd.DataFrame, all_days: np.ndarray) -> np.ndarray:
    """Return a stations x days matrix of daily means, with NaN for missing values."""
    values = np.full((len(block), len(all_days)), np.nan)
    for row, days, means in zip(values, block["days"], block["means"]):
        row[np.searchsorted(all_days, days)] = means
    return values


@dataclass(frozen=True)
class BlockMatcher:
    """Finds each station's top ``places`` most correlated stations in the other block.

    A pair needs ``min_days`` overlapping days, over which both series vary by more than
    ``min_range``. Pairs are ranked by correlation rounded to ``decimals`` places. Each matrix
    covers at most ``chunk`` stations.
    """

    places: int
    min_days: int
    min_range: float
    decimals: int
    chunk: int

    def match(self, tile: pd.DataFrame) -> pd.DataFrame:
        """Return the top matches in both directions. A single-block tile is matched with itself."""
        blocks = [
            [
                block.iloc[start : start + self.chunk]
                for start in range(0, len(block), self.chunk)
            ]
            for _, block in tile.sort_values("station_code").groupby("block")
        ]
        chunk_pairs = (
            product(*blocks)
            if blocks[1:]
            else combinations_with_replacement(blocks[0], 2)
        )
        candidates = []
        for left, right in chunk_pairs:
            n_days, correlation = self._correlate(left, right)
            if left is right:
                np.fill_diagonal(correlation, np.nan)
            else:
                candidates.append(self._best(right, left, n_days.T, correlation.T))
            candidates.append(self._best(left, right, n_days, correlation))
        ranked = pd.concat(candidates).sort_values(
            ["score", "other_station"], ascending=[False, True]
        )
        return ranked.groupby("station_code").head(self.places)

    def _correlate(
        self, left: pd.DataFrame, right: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's overlapping day count and correlation (NaN if it is ineligible)."""
        all_days = np.unique(np.concatenate([*left["days"], *right["days"]]))
        n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = np.zeros((6, len(left), len(right)))
        with np.errstate(all="ignore"):
            for (mask_x, x), (mask_y, y) in zip(
                _iter_day_chunks(left, all_days), _iter_day_chunks(right, all_days)
            ):
                n += mask_x @ mask_y.T
                sum_x += x @ mask_y.T
                sum_y += mask_x @ y.T
                sum_xx += x**2 @ mask_y.T
                sum_yy += mask_x @ (y**2).T
                sum_xy += x @ y.T
            sq_dev_x = sum_xx - sum_x * sum_x / n
            sq_dev_y = sum_yy - sum_y * sum_y / n
            correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
            min_sq_dev = n * self.min_range**2
            is_stable = (
                sq_dev_x > np.maximum(min_sq_dev, _MIN_STABLE_RATIO * sum_xx)
            ) & (sq_dev_y > np.maximum(min_sq_dev, _MIN_STABLE_RATIO * sum_yy))
        correlation[n < self.min_days] = np.nan
        needs_recompute = (n >= self.min_days) & ~is_stable
        if needs_recompute.any():
            left_matrix = _to_dense_matrix(left, all_days)
            right_matrix = _to_dense_matrix(right, all_days)
            for row in np.flatnonzero(needs_recompute.any(axis=1)):
                day_mask = ~np.isnan(left_matrix[row])
                other_series = right_matrix[np.ix_(needs_recompute[row], day_mask)]
                correlation[row, needs_recompute[row]] = self._from_values(
                    left_matrix[row, day_mask], other_series
                )
        return n, np.clip(correlation, -1, 1)

    def _from_values(self, series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
        """Correlate one series with many in two passes, for pairs with a near-constant overlap."""
        pairs = np.stack(
            [np.where(np.isnan(other_series), np.nan, series), other_series]
        )
        ranges = np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2)
        x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
        with np.errstate(all="ignore"):
            correlation = (x * y).sum(axis=1) / np.sqrt(
                (x * x).sum(axis=1) * (y * y).sum(axis=1)
            )
        return np.where(ranges.min(axis=0) > self.min_range, correlation, np.nan)

    def _best(
        self,
        left: pd.DataFrame,
        right: pd.DataFrame,
        n_days: np.ndarray,
        correlation: np.ndarray,
    ) -> pd.DataFrame:
        """Return each left station's top matches. Input is sorted, so the lower code wins ties."""
        score = np.where(
            np.isnan(correlation), -np.inf, correlation.round(self.decimals)
        )
        rows, columns = [], []
        for _ in range(self.places):
            best_columns = score.argmax(axis=1)
            matched_rows = np.flatnonzero(
                np.isfinite(score[np.arange(len(left)), best_columns])
            )
            score[matched_rows, best_columns[matched_rows]] = -np.inf
            rows.append(matched_rows)
            columns.append(best_columns[matched_rows])
        rows = np.concatenate(rows)
        columns = np.concatenate(columns)
        matches = {
            "station_code": left["station_code"].to_numpy()[rows],
            "other_station": right["station_code"].to_numpy()[columns],
            "n_days": n_days[rows, columns].astype(np.int64),
            "correlation": correlation[rows, columns],
            "score": correlation[rows, columns].round(self.decimals),
        }
        return pd.DataFrame(matches)
