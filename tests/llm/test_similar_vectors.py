"""Test near-duplicate embedding detection against the full cosine similarity matrix."""

import numpy as np
import pytest

from airledger.llm.kernels import forest
from airledger.llm.similar_vectors import SearchConfig, find_near_duplicate_vectors
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    table,
    with_clashing_columns,
)


def make_vectors_df(spark, rows, element_type="double"):
    return with_clashing_columns(
        table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def rotate_vectors(vectors, cosine, rng):
    unit_vectors = forest.normalize_rows(vectors)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = forest.normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def group_vectors_brute_force(vectors):
    unit_vectors = forest.normalize_rows(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_matches_brute_force_with_dense_clusters_and_split_leaves(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 24))
    tight_cluster = rotate_vectors(np.repeat(base_vectors[:1], 400, axis=0), 0.999, rng)
    border_vectors = rotate_vectors(np.repeat(base_vectors[:1], 40, axis=0), 0.902, rng)
    loose_cluster = rotate_vectors(np.repeat(base_vectors[1:2], 250, axis=0), 0.95, rng)
    duplicates = np.repeat(
        np.stack(
            [base_vectors[2], tight_cluster[0], loose_cluster[0], 3 * base_vectors[2]]
        ),
        30,
        axis=0,
    )
    near_threshold = [
        rotate_vectors(base_vectors[100:200], cosine, rng) for cosine in (0.901, 0.899)
    ]
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                tight_cluster,
                border_vectors,
                loose_cluster,
                duplicates,
                *near_threshold,
            ]
        )
    )
    vectors = vectors.astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()), "float")
    result = find_near_duplicate_vectors(
        vectors_df, SearchConfig(leaf_size=100, sample_size=500)
    )
    assert to_multiset(result) == to_multiset(group_vectors_brute_force(vectors))


@pytest.mark.parametrize("shift", [0.0, 1.5])
def test_deep_forest_recall_on_isotropic_and_anisotropic_vectors(shift):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 64)) + shift
    index = forest.grow(vectors[:2000], 10**7, 0.9, 0.99, 1024, seed=0)
    pairs = forest.normalize_rows(vectors[2000:]), rotate_vectors(
        vectors[2000:], 0.9, rng
    )
    recalled_pair_ids = set()
    for tree in index.trees:
        left, right = (set(zip(*tree.descend(side))) for side in pairs)
        recalled_pair_ids.update(pair_id for pair_id, _ in left & right)
    assert len(recalled_pair_ids) >= 0.97 * 2000


def test_recall_when_every_split_divides_one_loose_cluster():
    rng = np.random.default_rng(3)
    unit_vectors = rotate_vectors(
        np.repeat(rng.normal(size=(1, 24)), 800, axis=0), 0.95, rng
    )
    similar_pairs = missed_pairs = np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)
    for tree in forest.grow(
        unit_vectors[:500], len(unit_vectors), 0.9, 0.9999, 100, seed=0
    ).trees:
        leaf_membership = np.zeros((len(unit_vectors), 1 << len(tree.cuts)))
        leaf_membership[tree.descend(unit_vectors)] = 1
        missed_pairs = missed_pairs & (leaf_membership @ leaf_membership.T == 0)
    assert missed_pairs.sum() <= 0.0001 * similar_pairs.sum()


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors, 10),
        (20, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    matched_rows = [
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (3, [1e-300, 1e-300]),
    ]
    one_dim_rows = [(30, [2.0]), (31, [5.0]), (32, [-1.0])]
    assert to_multiset(
        find_near_duplicate_vectors(
            make_vectors_df(spark, unmatched_rows + matched_rows + one_dim_rows)
        )
    ) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows]
        + [(vec_id, 2, 1, vec_id == 1) for vec_id, _ in matched_rows]
        + [(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)]
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
