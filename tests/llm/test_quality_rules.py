"""Test text statistics against a reference implementation, and learned rules by held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from mercastat.llm.decision_list import DecisionList
from mercastat.llm.quality_rules import (
    STATISTICS,
    evaluate_quality,
    learn_quality_rules,
)
from mercastat.llm.tables import CORPUS_SCHEMAS, read_corpus
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    edge_case_rows,
    random_text,
    split_words,
    with_conflicting_columns,
)


def statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_and_base_checks_handle_edge_cases(spark):
    def distinct_words(n_words):
        return " ".join(map(str, range(n_words)))

    boundary_texts = [
        distinct_words(49),
        distinct_words(50),
        distinct_words(25) + " x" * 25,
        distinct_words(24) + " x" * 26,
        "#" + distinct_words(60),
    ]
    texts = [
        *boundary_texts,
        "a a a",
        "a a a a",
        "<a>|\n \n \n<a>|\n<a>| \n<a>|",
        random_text(random.Random(0), 100_000, 60),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = evaluate_quality(
        docs, DecisionList(("symbols_per_word > 0", "mean_word_length > 1e9"))
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert [[row[name] for name in STATISTICS] for row in result] == [
        statistics(text or "") for _, text in rows
    ]
    verdicts = [(row.base_failed, row.kept) for row in result[: len(boundary_texts)]]
    assert verdicts == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (False, False),
    ]
    assert result[4].failed_rule == "symbols_per_word > 0"
    assert_columns_preserved(result, {"n_words", "kept"})


def test_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = rng.random((4000, 4))
    true_labels = ((features[:, 0] > 0.6) & (features[:, 1] <= 0.4)) | (
        features[:, 2] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(4000) < 0.03)
    rows = list(
        zip(
            range(4000),
            true_labels.tolist(),
            noisy_labels.tolist(),
            *features.T.tolist(),
        )
    )
    schema = (
        "id long, truth boolean, noisy boolean, a double, b double, c double, d double"
    )
    examples = create_documents_df(spark, rows, schema)
    model = DecisionList.learn(
        examples.filter("id < 2500"), "id", "noisy", list("abcd")
    )
    misclassified = examples.filter("id >= 2500").filter(
        model.first_match().isNotNull() != examples.truth
    )
    assert misclassified.count() <= 15 and len(model.rules) <= 4


def test_rules_generalize_to_held_out_documents(spark, sample):
    docs = read_corpus(spark, sample.dir)
    labels = read_corpus(spark, sample.dir, "labels")
    evaluated = evaluate_quality(
        docs,
        learn_quality_rules(
            docs, labels.filter("doc_id % 2 = 0"), max_training_rows=180
        ),
    )
    held_out = evaluated.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "n_words >= 50"
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


@pytest.mark.parametrize(
    "labels", [[], [(1, None, 0), (None, 0, 0), (2, 1, None), (2, 1, None), (77, 0, 0)]]
)
def test_learns_no_rules_without_low_quality_examples(spark, labels):
    docs = create_documents_df(spark, [(1, "a"), (2, None), (2, None), (None, "b")])
    assert (
        learn_quality_rules(
            docs, create_documents_df(spark, labels, CORPUS_SCHEMAS["labels"])
        ).rules
        == ()
    )
