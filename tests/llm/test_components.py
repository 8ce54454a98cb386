"""Test distributed connected components, where no single task holds the whole graph."""

import random

import pytest

from mercastat.llm.components import connected_components
from tests.llm.corpus import create_documents_df


@pytest.mark.parametrize("edges_per_task", [10, 1_000_000])
def test_handles_path_star_and_self_loops(spark, edges_per_task):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
        (500, 100),
    ]
    rng.shuffle(edges)
    result = connected_components(
        create_documents_df(spark, edges, "a long, b long"), edges_per_task
    ).collect()
    assert sorted(result) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]


def test_empty_input(spark):
    assert (
        connected_components(create_documents_df(spark, [], "a long, b long")).collect()
        == []
    )
