"""Test the corpus pipeline end to end, running each stage on the previous stage's output. All text is synthetic."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES
from mercastat.llm.queries import SEQUENCE_TOKENS
from mercastat.llm.tables import CORPUS_SCHEMAS
from mercastat.session import materialize_as_table
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    assert_packed,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

FOOTER = "All rights reserved by the made-up shop"
CLEAN = range(12)
COPY, NEAR_COPY, SHORT, LOOPING, MISSING = range(100, 105)


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = {
        doc_id: random_text(rng, 6000 if doc_id == 11 else 200) for doc_id in CLEAN
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in (0, 1, 2)}
    texts |= {
        COPY: texts[3],
        NEAR_COPY: replace_random_words(rng, texts[4], 1),
        SHORT: "too short",
        LOOPING: "a b c " * 50,
    }
    texts |= {MISSING: None, None: random_text(rng, 200)}
    sources = ["books", "web", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], text and len(text))
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[5]]


def run_stages(spark, rows, data_dir) -> dict[str, list]:
    create_documents_df(spark, [], CORPUS_SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, CORPUS_SCHEMAS["documents"])
    )
    results = {}
    for name, stage in STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, str(data_dir)))
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_stages(spark, make_corpus_rows(), tmp_path_factory.mktemp("corpus"))


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_quality_rules_drop_only_low_quality_documents(results):
    assert ids(results["quality_rules"]) == Counter([*CLEAN, 5, COPY, NEAR_COPY, None])


def test_line_dedup_keeps_common_line_only_in_highest_id_document(results):
    rows = results["line_dedup"]
    assert ids(rows) == ids(results["quality_rules"])
    assert [row.doc_id for row in rows if FOOTER in row.text] == [2]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_near_dedup_keeps_one_document_per_group(results):
    assert ids(results["near_dedup"]) == Counter([*CLEAN, None])


def test_source_mixing_samples_each_document_at_most_twice(results):
    assert set(results["source_mixing"]) <= set(results["near_dedup"])
    assert max(ids(results["source_mixing"]).values()) == 2


def test_packing_includes_every_sampled_row(results):
    assert ids(row for row in results["packing"] if row.piece == 0) == ids(
        results["source_mixing"]
    )
    assert_packed(results["packing"], SEQUENCE_TOKENS)


def test_preserves_extra_columns(results):
    for name, _ in STAGES[:-1]:
        assert_columns_preserved(results[name], replaced=set())


def test_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, [], tmp_path).values())
