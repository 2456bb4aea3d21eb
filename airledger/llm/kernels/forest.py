"""Random projection spill trees and pairwise cosine similarity search within their leaves."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airledger.llm.kernels import arrays

NO_CLUSTER = 0

# A leaf id stores the tree index in its high bits and the root-to-leaf path in this many low bits.
_PATH_BITS = 48

# Nodes down to this level have their own split point. Deeper nodes share one split point per
# ancestor at this level.
_FITTED_LEVELS = 8

# A vector spills into both children if its distance from the split point is within this fraction
# of the maximum distance between matching vectors.
_SPILL_MARGIN = 0.22

_N_PROBES = 4000
_SAMPLE_ROWS_PER_CHUNK = 256
_VALUES_PER_CHUNK = 1 << 20


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow when squared."""
    values = arrays.flatten(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to a fixed precision so dot products are exact and deterministic across tasks."""
    return np.round(values * 2**18) / 2**18


@dataclass(frozen=True)
class ProjectionTree:
    """A spill tree with per-level projection ``directions`` and node split points in ``cuts``."""

    directions: np.ndarray
    cuts: np.ndarray
    margin: float

    def descend(
        self, unit_vectors: np.ndarray, fit: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors to their leaves and return parallel arrays of row indices and leaf paths.

        With ``fit``, first set each split point to the smoothed mean projection of its vectors.
        """
        projections = _quantize(unit_vectors) @ self.directions.T
        rows = np.arange(len(unit_vectors))
        paths = np.zeros(len(unit_vectors), np.int64)
        for level, splits in enumerate(self.cuts):
            nodes = paths >> max(level - _FITTED_LEVELS, 0)
            values = projections[rows, level]
            if fit:
                sums = np.bincount(nodes, values, len(splits)) + values.mean()
                splits[:] = sums / (np.bincount(nodes, minlength=len(splits)) + 1)
            left = values < splits[nodes] + self.margin
            right = values >= splits[nodes] - self.margin
            rows = np.concatenate([rows[left], rows[right]])
            paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
        return rows, paths

    def n_parted(self, left: np.ndarray, right: np.ndarray) -> int:
        """Count the pairs ``(left[i], right[i])`` that have no leaf in common."""
        depth = len(self.cuts)
        row_leaf_keys = [
            rows << depth | paths for rows, paths in map(self.descend, (left, right))
        ]
        return len(left) - len(np.unique(np.intersect1d(*row_leaf_keys) >> depth))


@dataclass(frozen=True)
class ProjectionForest:
    """A set of projection trees and the ``centres`` of dense clusters.

    A dense cluster contains the vectors within half the threshold angle of its centre. By the
    triangle inequality they all match each other, so their pairwise comparisons can be skipped.
    """

    threshold: float
    trees: list[ProjectionTree]
    centres: np.ndarray

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's dense cluster id (``crowd``) and its ``leaves`` across all trees."""
        chunk_size = max(_VALUES_PER_CHUNK // max(self.centres.shape), 1)
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            unit_vectors = normalize_rows(to_scaled_matrix(chunk["embedding"]))
            in_cluster = unit_vectors @ self.centres.T >= _cluster_cosine_threshold(
                self.threshold
            )
            cluster_ids = np.column_stack(
                [np.zeros(len(unit_vectors), bool), in_cluster]
            ).argmax(axis=1)
            rows, paths = zip(*(tree.descend(unit_vectors) for tree in self.trees))
            leaves = np.concatenate(
                [tree_paths | i << _PATH_BITS for i, tree_paths in enumerate(paths)]
            )
            rows = np.concatenate(rows)
            leaves = arrays.to_list_array(
                leaves[np.argsort(rows, kind="stable")], np.bincount(rows)
            )
            yield chunk.append_column("crowd", pa.array(cluster_ids)).append_column(
                "leaves", leaves
            )

    def _first_met_in(
        self, leaf_id: int, unit_vectors: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Deduplicate pairs across leaves by dropping those that share a leaf with a lower id."""
        for tree_idx, tree in enumerate(self.trees[: (leaf_id >> _PATH_BITS) + 1]):
            if not pairs.size:
                break
            is_paired = np.bincount(pairs.ravel(), minlength=len(unit_vectors)) > 0
            rows, paths = tree.descend(unit_vectors[is_paired])
            is_earlier = (paths | tree_idx << _PATH_BITS) < leaf_id
            unique_paths, columns = np.unique(paths[is_earlier], return_inverse=True)
            membership = np.zeros((is_paired.sum(), len(unique_paths)), np.float32)
            membership[rows[is_earlier], columns] = 1
            pairs = pairs[
                :,
                (membership @ membership.T)[tuple(np.cumsum(is_paired)[pairs] - 1)]
                == 0,
            ]
        return pairs

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return each matched node, its new edge count and the lowest node id in its component.

        A tile is one block of a leaf, or two blocks that are compared only with each other.
        """
        tile = tile.sort_by("node")
        nodes, copies, cluster_ids, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "crowd", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        vectors = to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        a, b = np.nonzero(cosines >= self.threshold)
        a, b = left[a], right[b]
        no_shared_cluster = (cluster_ids[a] != cluster_ids[b]) | (
            cluster_ids[a] == NO_CLUSTER
        )
        pairs = np.stack([a, b])[
            :, no_shared_cluster & ((a < b) | (blocks[a] != blocks[b]))
        ]
        pairs = self._first_met_in(
            tile["leaf"][0].as_py(), normalize_rows(vectors), pairs
        )
        n_links = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes))
        columns = {"node": nodes, "n_links": n_links.astype(np.int64)}
        component_ids = nodes[_label_components(len(nodes), pairs)]
        return pa.table({**columns, "other": component_ids}).filter(n_links > 0)


def _label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (edge_labels := labels[edges]).size and (
        edge_labels[0] != edge_labels[1]
    ).any():
        np.minimum.at(labels, edge_labels.max(axis=0), edge_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _cluster_cosine_threshold(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _cluster_by_leader(
    unit_vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run leader clustering at ``min_cosine`` and return each cluster's unit centroid and size."""
    unassigned = np.ones(len(unit_vectors), bool)
    vector_sums = []
    sizes = []
    for start in range(0, len(unit_vectors), _SAMPLE_ROWS_PER_CHUNK):
        adjacency = (
            unit_vectors[start : start + _SAMPLE_ROWS_PER_CHUNK] @ unit_vectors.T
            >= min_cosine
        )
        for row, neighbours in enumerate(adjacency, start):
            if unassigned[row]:
                neighbours[row] = True
                members = np.flatnonzero(neighbours & unassigned)
                unassigned[members] = False
                vector_sums.append(unit_vectors[members].sum(axis=0))
                sizes.append(len(members))
    return normalize_rows(np.array(vector_sums)), np.array(sizes)


def _find_farthest_neighbours(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors that have a match at ``threshold`` and the least similar match of each."""
    neighbours = []
    for start in range(0, len(unit_vectors), _SAMPLE_ROWS_PER_CHUNK):
        cosines = unit_vectors[start : start + _SAMPLE_ROWS_PER_CHUNK] @ unit_vectors.T
        cosines[cosines < threshold] = np.inf
        np.fill_diagonal(cosines[:, start:], 2)
        neighbours.append(cosines.argmin(axis=1))
    neighbours = np.concatenate(neighbours)
    has_neighbour = neighbours != np.arange(len(unit_vectors))
    return unit_vectors[has_neighbour], unit_vectors[neighbours[has_neighbour]]


def grow(
    sample: np.ndarray,
    n_vectors: int,
    threshold: float,
    recall: float,
    leaf_size: int,
    seed: int,
) -> ProjectionForest:
    """Add trees until the least similar matching pairs share a leaf with probability ``recall``.

    Each tree's recall is estimated on two sets of pairs: probes from the sample with copies rotated
    by exactly the threshold angle, and sample vectors with their least similar matches. Each
    cluster of matching vectors counts once when fitting split points, because a split pulled
    towards a cluster's centre separates far more pairs than other splits do.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_rows(sample)
    centres, sizes = _cluster_by_leader(
        unit_vectors, _cluster_cosine_threshold(threshold)
    )
    is_dense = (sizes > 2) & (sizes * n_vectors / len(sample) > leaf_size / 8)
    leaders = centres
    while len(merged := _cluster_by_leader(leaders, threshold)[0]) < len(leaders):
        leaders = merged
    probes = leaders[rng.integers(len(leaders), size=_N_PROBES)]
    orthogonal = rng.normal(size=probes.shape)
    orthogonal = normalize_rows(
        orthogonal - probes * np.sum(orthogonal * probes, axis=1, keepdims=True)
    )
    rotated = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
    farthest_pairs = _find_farthest_neighbours(unit_vectors, threshold)

    margin = _SPILL_MARGIN * math.sqrt(2 - 2 * threshold)
    shrink_factor = 2 / (1 + math.erf(margin / math.sqrt(2)))
    depth = max(math.ceil(math.log(n_vectors / leaf_size, shrink_factor)), 0)
    trees = []
    probe_miss_rate = 1.0
    pair_miss_rate = 1.0
    while max(probe_miss_rate, pair_miss_rate) > 1 - recall:
        directions = _quantize(rng.normal(size=(depth, sample.shape[1])))
        trees.append(
            tree := ProjectionTree(
                directions, np.zeros((depth, 1 << _FITTED_LEVELS)), margin
            )
        )
        tree.descend(leaders, fit=True)
        probe_miss_rate *= (
            (tree.n_parted(probes, rotated) + 1) / (_N_PROBES + 1) if depth else 0
        )
        pair_miss_rate *= tree.n_parted(*farthest_pairs) / max(
            len(farthest_pairs[0]), 1
        )
    return ProjectionForest(threshold, trees, centres[is_dense])
