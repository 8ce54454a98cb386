"""Test source mixing: targets against explicit expected values, and budgets against exhaustive search."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercastat.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    repeat_rows,
)
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, tokens int"


def test_assigns_weights_round_robin_in_code_point_order(spark):
    sources = ["B", "a", "é", "\uffff", "😀", None]
    docs_df = create_documents_df(
        spark, [(1, source, 1) for source in sources[::-1] * 2], SCHEMA
    )
    assert dict(assign_cyclic_weights(docs_df, [3, 1, 2]).collect()) == dict(
        zip(sources, [3, 1, 2, 3, 1, 2])
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 20),
        (2, "b", 20),
        (None, "b", None),
        (3, "empty", 0),
        (4, "unweighted", 10),
    ]
    rows += [(doc_id, None, 1) for doc_id in range(10, 70)]
    weights_df = create_documents_df(
        spark,
        [("a", 2), ("b", 3), (None, 2), ("empty", 1)],
        "source string, weight int",
    )
    mixed_df = mix_sources(
        with_conflicting_columns(create_documents_df(spark, rows, SCHEMA)),
        F.col("tokens"),
        weights_df,
        1.5,
    )
    result = mixed_df.collect()
    expected = {
        "a": (10, 20),
        "b": (40, 80),
        None: (60, 80),
        "empty": (0, 0),
        "unweighted": (10, 0),
    }
    assert Counter(row[:3] for row in result) == Counter(rows)
    assert {row.source: (row.source_size, row.target) for row in result} == expected
    assert dict(repeat_rows(mixed_df).groupBy("source").sum("size").collect()) == {
        "a": 20,
        "b": 80,
        None: 80,
    }
    assert_columns_preserved(result, {"size"})


def test_meets_token_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aabcde"), rng.choice([50, int(rng.lognormvariate(5, 1))]))
        for n in range(3000)
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)

    def mix(df, seed):
        return mix_sources(
            df, F.col("tokens"), assign_cyclic_weights(df, [3, 1, 2]), 1.5, seed=seed
        ).orderBy("doc_id")

    mixed_df = mix(docs_df, 0)
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.expr("sum(copies * size)"), F.expr("max(copies) - min(copies)")
    )
    assert all(
        abs(n_tokens - target) <= 0.5 and spread <= 1
        for _, target, n_tokens, spread in totals_df.collect()
    )
    assert (
        mixed_df.collect()
        == mix(docs_df.repartition(7), 0).collect()
        != mix(docs_df, 1).collect()
    )


def test_caps_copies_at_max_epochs_when_volume_is_infeasible(spark):
    docs_df = create_documents_df(spark, [(1, "a", 5), (2, "b", 7)], SCHEMA)
    mixed_df = mix_sources(
        docs_df,
        F.col("tokens"),
        assign_cyclic_weights(docs_df, [1]),
        volume=9,
        max_epochs=3,
    )
    assert [row.copies for row in mixed_df.collect()] == [3, 3]


@given(
    st.dictionaries(st.integers(0, 30), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_size, budget_fraction):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(budget_fraction * min(4 * sizes[-1], sizes @ counts))
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(sizes @ selected - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_large_budget_preserves_length_distribution():
    sizes = np.arange(1, 2001)
    counts = np.full(2000, 10**9)
    selected = fit_budget(
        sizes, counts, budget := sizes @ counts // 3 + 1, np.random.default_rng(0)
    )
    assert sizes @ selected == budget and selected / counts == pytest.approx(
        1 / 3, abs=1e-6
    )
