"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mercastat.llm.jaccard_join import find_near_duplicate_groups
from mercastat.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    replace_random_words,
    connected_components,
    edge_case_rows,
    random_text,
    shingle_set,
    with_conflicting_columns,
)


def assert_groups_found(rows, result, shingle_size=5, threshold_pct=75):
    shingle_sets = {row: shingle_set(row[1], shingle_size) for row in rows}
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in shingle_sets.items()
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    component_ids = connected_components(edges)
    expected = [
        (
            doc_id,
            text,
            len(shingle_sets[doc_id, text]),
            component_ids.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_shingles, row.component_id) for row in result
    ) == Counter(expected)


def test_threshold_boundary_and_short_texts(spark):
    texts = [
        "a b c d e f g h",
        "A b  c\td e f g",
        "a b c d e f",
        "x y",
        "X Y",
        "x y z",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    result = (
        find_near_duplicate_groups(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in result] == [4, 3, 2, 1, 1, 1, 1, 1, 0, 0, 0]
    assert [row.component_id for row in result] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 10]


def test_groups_edge_case_rows_and_long_documents(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 30_000)
    rows = edge_case_rows() + [
        (-100, long_text),
        (-101, replace_random_words(rng, long_text, 500)),
        (-102, long_text[:100_000] + random_text(rng, 15_000)),
    ]
    result = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_groups_found(rows, result)
    assert_columns_preserved(result, set())


@pytest.mark.parametrize("words, percent", [(5, 75), (1, 60)])
def test_clusters_exceeding_tile_size_stay_connected(spark, words, percent):
    rng = random.Random(words)
    texts = [random_text(rng, 120)]
    for _ in range(150):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(1, 7)))
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randrange(3, 10)))
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = find_near_duplicate_groups(
        create_documents_df(spark, rows), words, percent / 100, tile_tokens=1500
    ).collect()
    assert_groups_found(rows, result, words, percent)


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)),
        max_size=14,
    ),
    st.integers(1, 4),
)
def test_prefix_tree_components_match_brute_force(records, threshold_quarters):
    def weight(tokens):
        return sum(1 + token % 3 for token in tokens)

    tree = PrefixTree(Fraction(threshold_quarters, 4))
    for label, (tokens, unshared_weight) in enumerate(records):
        tree.add(
            label,
            weight(tokens) + unshared_weight,
            sorted(tokens),
            [weight([token]) for token in sorted(tokens)],
        )
    pairs = combinations(enumerate(records), 2)
    edges = [
        (a, b)
        for (a, (x, p)), (b, (y, q)) in pairs
        if 4 * weight(x & y) >= threshold_quarters * (weight(x | y) + p + q)
    ]
    assert dict(tree.links()) == {
        label: root
        for label, root in connected_components(edges).items()
        if label != root
    }
