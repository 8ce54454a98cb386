"""Test word- and byte-level substring deduplication against brute-force sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mercastat.llm.arrays import hash_words
from mercastat.llm.documents import with_document_key
from mercastat.llm.passages import Windowing, build_anchored_runs
from mercastat.llm.substring_dedup import (
    find_candidate_repeats,
    remove_repeated_passages,
)
from mercastat.llm.suffix_dedup import longest_previous_factors, remove_later_copies
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    edge_case_rows,
    random_text,
    split_words,
    with_conflicting_columns,
)


def spans_of(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def assert_repeats_removed(rows, result, size):
    doc_words = {row: split_words(row[1]) for row in rows}
    windows = {
        row: [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for row, words in doc_words.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        words = doc_words[row.doc_id, row.text]
        removed = np.zeros(len(words), bool)
        for start, window in enumerate(windows[row.doc_id, row.text]):
            removed[start : start + size] |= counts[window] > 1
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            removed.sum(),
            spans_of(removed),
        )
        assert row.kept_text == " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )


def assert_later_copies_removed(rows, result, size):
    seen, expected = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed[start : start + size] = True
            seen.add(data[start : start + size])
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected[doc_id, text] = (
            len(data),
            removed.sum(),
            spans_of(removed),
            kept_bytes,
        )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (
            row.n_bytes,
            row.n_removed,
            row.removed_spans,
            row.kept_bytes,
        ) == expected[row.doc_id, row.text]


@pytest.mark.parametrize(
    "settings", [{}, {"crowd": 3}, {"depth": 1, "counters_per_run": 0.1}]
)
def test_word_dedup_handles_edge_case_rows(spark, settings):
    rows = edge_case_rows()
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), **settings
    ).collect()
    assert_repeats_removed(rows, result, 35)
    assert_columns_preserved(result, {"n_words", "n_removed"})


@pytest.mark.parametrize("crowd", [4096, 3])
def test_byte_dedup_handles_edge_case_rows(spark, crowd):
    rows = edge_case_rows()
    result = remove_later_copies(
        with_conflicting_columns(create_documents_df(spark, rows)), crowd=crowd
    ).collect()
    assert_later_copies_removed(rows, result, 100)
    assert_columns_preserved(result, {"n_removed"})


@pytest.mark.parametrize("size", [1, 12])
def test_removes_duplicates_at_any_offset_with_binary_alphabet(spark, size):
    rng = random.Random(size)
    letters = [rng.choices("ab", k=rng.randrange(80)) for _ in range(40)]
    word_rows, byte_rows = (
        list(enumerate(separator.join(text) for text in letters))
        for separator in (" ", "")
    )
    word_dedup_df = remove_repeated_passages(
        create_documents_df(spark, word_rows), size, crowd=60
    )
    byte_dedup_df = remove_later_copies(
        create_documents_df(spark, byte_rows), size, crowd=60
    )
    assert_repeats_removed(word_rows, word_dedup_df.collect(), size)
    assert_later_copies_removed(byte_rows, byte_dedup_df.collect(), size)


def test_deduplicates_long_documents_without_truncation(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 140_000)
    rows = [
        (1, long_text),
        (2, random_text(rng, 50) + long_text[-300_000:]),
        (3, "la " * 70_000),
    ]
    assert_repeats_removed(
        rows, remove_repeated_passages(create_documents_df(spark, rows)).collect(), 35
    )
    assert_later_copies_removed(
        rows, remove_later_copies(create_documents_df(spark, rows)).collect(), 100
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_later_copies])
def test_empty_input(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 500) for _ in range(60)]
    docs_df = with_document_key(
        create_documents_df(spark, list(enumerate(texts + texts[:5])))
    )
    runs_df = build_anchored_runs(
        docs_df, Windowing(35, bytes.split, b" ".join, b" ", hash_words)
    )
    anchor_counts = Counter(row.anchor for row in runs_df.collect())
    candidate_counts = Counter(
        row.anchor for row in find_candidate_repeats(runs_df, 3, 8.0).collect()
    )
    assert all(
        candidate_counts[anchor] == count
        for anchor, count in anchor_counts.items()
        if count > 1
    )
    assert sum(count == 1 for count in candidate_counts.values()) < 0.01 * len(
        anchor_counts
    )


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    width, padded = 6, text + "\0" * 6
    suffixes = [padded[start : start + width] for start in range(len(text))]
    expected = [
        max(
            (
                n
                for previous in suffixes[:start]
                for n in range(width + 1)
                if previous[:n] == suffix[:n]
            ),
            default=0,
        )
        for start, suffix in enumerate(suffixes)
    ]
    actual = longest_previous_factors(
        np.array(suffixes, f"S{width}"), np.arange(len(text))
    )
    assert actual.tolist() == expected
