"""Test URL rules on handwritten cases, and the classifier by held-out accuracy. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mercastat.llm.url_filter import (
    ALLOW,
    BLOCK,
    LEXICAL_FEATURES,
    UrlClassifier,
    UrlRule,
    filter_urls,
)
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    with_conflicting_columns,
)

LABELED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


@pytest.mark.parametrize(
    "labels, fallback",
    [([], ALLOW), ([("x", True), ("x", False), (None, False)], BLOCK)],
)
def test_applies_longest_matching_rule_or_falls_back_to_classifier(
    spark, labels, fallback
):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=/en/", "example.net", "", None, fallback),
        ("http://planet/", "planet", "/", None, fallback),
        (
            "a://É.example.com/de/\n://org#b",
            "É.example.com",
            "/de/\n://org",
            "example.com/de/",
            BLOCK,
        ),
        (
            "http://net/" + "long/" * 40_000,
            "net",
            "/" + "long/" * 40_000,
            "net/",
            BLOCK,
        ),
        ("file:///de/", "", "/de/", None, fallback),
        ("example.net/en/", "", "", None, fallback),
        ("", "", "", None, fallback),
        *[(None, "", "", None, fallback)] * 2,
    ]
    classifier = UrlClassifier.train(create_documents_df(spark, labels, LABELED_SCHEMA))
    pages = with_conflicting_columns(
        create_documents_df(spark, [case[:1] for case in cases], "url string")
    )
    result = filter_urls(pages, RULES, classifier).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result
    ] == cases
    assert_columns_preserved(result, set())
    assert filter_urls(pages.limit(0), RULES, classifier).collect() == []


def test_lexical_features_match_hand_computed_values(spark):
    parsed = create_documents_df(
        spark,
        [("s://a-1.bb/c/d?e&f#g&h", "a-1.bb", "/c/d")],
        "url string, host string, path string",
    )
    features = parsed.select(*map(F.expr, LEXICAL_FEATURES.values())).first()
    entropies = [math.log2(22) - (4 * 2 + 2 + 2) / 22, math.log2(6) - 2 / 6]
    assert list(features) == pytest.approx(
        [22, 6, 4, 2, 2, 1, 1 / 22, 1 / 6, 2, *entropies]
    )


def test_classifier_learns_lexical_features_and_suffixes_and_scores_without_udfs(spark):
    rng = random.Random(0)

    def make_labeled_url(kind):
        name = "".join(rng.choices("abcdefghij", k=rng.randrange(4, 10)))
        if kind == "generated":
            return (
                f"http://{rng.getrandbits(48):x}.test/{name}?id={rng.randrange(99)}&to=1",
                True,
            )
        return (
            f"https://{name}.{'junk' if kind == 'bad zone' else 'test'}/{rng.randrange(9999)}",
            kind != "plain",
        )

    rows = [
        make_labeled_url(rng.choice(["plain", "plain", "generated", "bad zone"]))
        for _ in range(1500)
    ]
    classifier = UrlClassifier.train(
        create_documents_df(spark, rows[:1000], LABELED_SCHEMA),
        max_training_rows=800,
        trees=8,
    )
    classified = filter_urls(
        create_documents_df(spark, rows[1000:], LABELED_SCHEMA), [], classifier
    )
    assert (
        classified.filter((F.col("verdict") == BLOCK) != F.col("blocked")).count() <= 5
    )
    assert "UDF" not in classified._jdf.queryExecution().executedPlan().toString()
