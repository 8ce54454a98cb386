"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from mercastat.llm.embedding_dedup import (
    HashFamily,
    collision_probability,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>"


def search(spark, vectors, **kwargs):
    vectors = np.float32(vectors)
    result_df = find_near_duplicate_vectors(
        create_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA), **kwargs
    )
    normalized = vectors / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    return result_df.orderBy("vec_id").collect(), (
        normalized @ normalized.T >= 0.9
    ) & ~np.eye(len(normalized), dtype=bool)


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.standard_normal((800, 64, 2)))[0]
    cosines = np.tile([0.9001, 0.8999], 400)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    result, adjacency = search(spark, np.vstack([bases[..., 0], 7 * neighbors]))
    degrees = np.array([row.n_links for row in result])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.96 * adjacency.sum() == 0.96 * 800


@pytest.mark.parametrize("block_size", [512, 16])
def test_counts_each_edge_once_in_large_cluster(spark, block_size):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(16) + 0.35 * rng.standard_normal((120, 16))
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:1].repeat(100, axis=0), rng.standard_normal((80, 16))]
        )
    )
    result, adjacency = search(spark, vectors, recall=1 - 1e-9, block_size=block_size)
    component_ids = connected_components(np.argwhere(adjacency).tolist())
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    assert all(
        row.component_id == component_ids.get(row.vec_id, row.vec_id) for row in result
    )
    assert all(row.kept == (row.component_id == row.vec_id) for row in result)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e38, -0.0]),
        (3, [1e-40, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(5, [-1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = (
            (3, 1, row.vec_id == 1)
            if row.vec_id in (1, 2, 3)
            else (0, row.vec_id, True)
        )
        assert (row.n_links, row.component_id, row.kept) == expected
    assert_columns_preserved(result, {"kept"})


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_documents_df(spark, [], SCHEMA)).collect()
        == []
    )


def test_lsh_tuning_bounds_collisions_as_row_count_grows():
    rng = np.random.default_rng(2)
    same_bucket = (
        np.floor(rng.standard_normal(200_000) / 1.5 + rng.random(200_000)) == 0
    )
    assert collision_probability(1.0, 1.5) == pytest.approx(
        same_bucket.mean(), abs=0.005
    )
    for n_vectors in (10**3, 10**6, 10**9):
        family = HashFamily.tuned(n_vectors, 0.9, 0.99, seed=0)
        assert (
            n_vectors
            * collision_probability(math.sqrt(2), family.width) ** family.projections
            <= 0.25
        )
