"""Training and inference for one task's subset of a random forest's classification trees.

Training data is aggregated to counts, with one row per combination of feature values and status.
A tree is stored as arrays. ``feature``, ``threshold`` and ``child`` have one entry per node; the
feature is -1 at a leaf, and the right child directly follows the left. The ``leaf`` arrays hold
each leaf's status distribution.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, child array<int>, "
    "leaf array<int>, leaf_status array<bigint>, leaf_share array<double>"
)


def _find_best_splits(
    slots: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Gini purity of each node's best split and the non-empty bins on either side.

    A row's slot is ``node * n_bins + bin``, and ``totals`` holds the weights by node and class.
    Purity is -inf for a node whose rows all fall in one bin.
    """
    n_nodes, n_classes = totals.shape
    occupied = np.zeros(n_nodes * n_bins, dtype=bool)
    occupied[slots] = True
    node, bin_idx = np.divmod(np.flatnonzero(occupied), n_bins)
    histogram_idx = (occupied.cumsum() - 1)[slots] * n_classes + labels
    histogram = np.bincount(histogram_idx, weights, len(node) * n_classes).reshape(
        -1, n_classes
    )

    candidates = np.flatnonzero(node[:-1] == node[1:])
    right_totals = (
        totals.cumsum(axis=0)[node[candidates]] - histogram.cumsum(axis=0)[candidates]
    )
    child_totals = totals[node[candidates]] - right_totals, right_totals
    purity = np.full((n_nodes, n_bins), -np.inf)
    next_bin = np.zeros((n_nodes, n_bins), dtype=int)
    split_idx = node[candidates], bin_idx[candidates]
    purity[split_idx] = sum(
        (side**2).sum(axis=1) / side.sum(axis=1) for side in child_totals
    )
    next_bin[split_idx] = bin_idx[candidates + 1]
    best_idx = np.arange(n_nodes), purity.argmax(axis=1)
    return purity[best_idx], best_idx[1], next_bin[best_idx]


def _varying_feature_mask(
    bins: np.ndarray, node: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return a nodes x features mask of the features that are non-constant within each node."""
    reference_by_node = np.empty(n_nodes, dtype=int)
    reference_by_node[node] = np.arange(len(node))
    reference_idx = reference_by_node[node]
    return np.column_stack(
        [
            np.bincount(node, bin_idx != bin_idx[reference_idx], n_nodes) > 0
            for bin_idx in bins
        ]
    )


def _grow_tree(
    bins: np.ndarray,
    bin_values: np.ndarray,
    statuses: np.ndarray,
    weights: np.ndarray,
    max_depth: int | None,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Grow a tree level by level until every leaf is pure or cannot be split.

    For each feature, ``bin_values`` holds its sorted values and ``bins`` each row's index into
    them. Each node evaluates sqrt(n_features) features, sampled from the non-constant ones.
    """
    n_features, n_bins = bin_values.shape
    classes, labels = np.unique(statuses, return_inverse=True)
    n_classes = len(classes)
    node = np.zeros(len(labels), dtype=int)
    node_offset, n_nodes = 0, 1
    levels = []
    for depth in count():
        rows, nodes = np.arange(len(node)), np.arange(n_nodes)
        totals = np.bincount(node * n_classes + labels, weights, n_nodes * n_classes)
        totals = totals.reshape(n_nodes, n_classes)
        is_varying = _varying_feature_mask(bins, node, n_nodes)
        sampled_features = np.argsort(rng.random(is_varying.shape) - is_varying)[
            :, : int(n_features**0.5)
        ].T
        candidate_splits = [
            _find_best_splits(
                node * n_bins + bins[feature[node], rows],
                labels,
                weights,
                totals,
                n_bins,
            )
            for feature in sampled_features
        ]
        purity, lower_bin, upper_bin = map(np.array, zip(*candidate_splits))
        best_idx = purity.argmax(axis=0), nodes
        feature, lower_bin, upper_bin = (
            sampled_features[best_idx],
            lower_bin[best_idx],
            upper_bin[best_idx],
        )

        should_split = (
            is_varying.any(axis=1)
            & ((totals > 0).sum(axis=1) > 1)
            & (depth != max_depth)
        )
        left_child = 2 * (should_split.cumsum() - 1)
        leaf, label = np.nonzero(totals * ~should_split[:, None])
        levels.append(
            {
                "feature": np.where(should_split, feature, -1).astype(np.int32),
                "threshold": (
                    bin_values[feature, lower_bin] + bin_values[feature, upper_bin]
                )
                / 2
                * should_split,
                "child": np.where(
                    should_split, node_offset + n_nodes + left_child, -1
                ).astype(np.int32),
                "leaf": (node_offset + leaf).astype(np.int32),
                "leaf_status": classes[label],
                "leaf_share": totals[leaf, label] / totals.sum(axis=1)[leaf],
            }
        )
        if not should_split.any():
            return {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
        active_rows = np.flatnonzero(should_split[node])
        node = (left_child[node] + (bins[feature[node], rows] > lower_bin[node]))[
            active_rows
        ]
        bins, labels, weights = (
            bins.take(active_rows, axis=1),
            labels[active_rows],
            weights[active_rows],
        )
        node_offset = node_offset + n_nodes
        n_nodes = 2 * should_split.sum()


def grow_trees(
    counts: pd.DataFrame,
    features: Sequence[str],
    tree_ids: Sequence[int],
    max_depth: int | None,
    seed: int,
) -> pd.DataFrame:
    """Train one tree per id from the ``features``, ``status``, ``n_rows`` and ``weight`` columns.

    A multinomial draw over the counts is equivalent to bootstrapping the underlying rows. Each
    tree's randomness depends only on the seed and its id, not on the task that trains it.
    """
    counts = counts.sort_values([*features, "status"])
    uniques, bins = zip(
        *(np.unique(counts[name], return_inverse=True) for name in features)
    )
    bin_values = np.array(
        [np.resize(values, max(map(len, uniques))) for values in uniques], dtype=float
    )
    bins = np.array(bins)
    statuses, n_rows, weights = (
        counts[name].to_numpy() for name in ("status", "n_rows", "weight")
    )
    trees = []
    for tree_id in tree_ids:
        rng = np.random.default_rng([seed, tree_id])
        bootstrap_counts = rng.multinomial(n_rows.sum(), n_rows / n_rows.sum())
        in_bag = bootstrap_counts > 0
        sample = (
            bins[:, in_bag],
            bin_values,
            statuses[in_bag],
            (bootstrap_counts * weights)[in_bag],
        )
        trees.append({"tree": tree_id, **_grow_tree(*sample, max_depth, rng)})
    return pd.DataFrame(trees)


def predict_votes(
    trees: pd.DataFrame, samples: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    """Sum leaf probabilities over all trees into ``votes`` per sample and ``status``, omitting zeros."""
    values = samples[list(features)].to_numpy(dtype=float)
    statuses = np.unique(
        np.concatenate([np.empty(0, dtype=np.int64), *trees["leaf_status"]])
    )
    votes = np.zeros((len(samples), len(statuses)))
    for tree in trees.sort_values("tree").itertuples():
        node = np.zeros(len(samples), dtype=np.int64)
        while (active_rows := np.flatnonzero(tree.feature[node] >= 0)).size:
            parent = node[active_rows]
            node[active_rows] = tree.child[parent] + (
                values[active_rows, tree.feature[parent]] > tree.threshold[parent]
            )
        leaf_probs = np.zeros((len(tree.feature), len(statuses)))
        leaf_probs[tree.leaf, np.searchsorted(statuses, tree.leaf_status)] = (
            tree.leaf_share
        )
        votes += leaf_probs[node]
    rows, columns = np.nonzero(votes)
    return samples.iloc[rows].assign(
        status=statuses[columns], votes=votes[rows, columns]
    )
