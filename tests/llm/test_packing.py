"""Test tokenization and packing: exact round trips, and sequence counts against best-fit decreasing."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercastat.llm.packing import assemble_sequences, pack_pieces
from mercastat.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    assert_packed,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

CHUNK_SCHEMA = "doc_id long, piece int, length long"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    edge_case_texts = [
        "it's <|endoftext|>x <|end oftext|>",
        "e \u0301 e\u0301 ΣΑΣ İ",
        "\u00a0",
        "a\u2003b \x1c \x85 1234",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(edge_case_texts),
        (9, random_text(random.Random(0), 20_000)),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        chunks = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), path, 64, 1, by_word
    )
    assert Counter(map(tuple, chunks_df.collect())) == Counter(expected)


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).lognormal(4, 1, 3000).clip(1, 512),
        np.random.default_rng(1).integers(1, 513, 1000),
        [1] * 3000 + [512, 257, 257],
        [200] * 101,
    ],
    ids=["long tail", "uniform", "tiny", "equal"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    rows = [
        (index // 2 or None, 0, int(length)) for index, length in enumerate(lengths)
    ]
    packed = pack_pieces(
        with_conflicting_columns(create_documents_df(spark, rows, CHUNK_SCHEMA)), 512
    ).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert assert_packed(packed, 512) <= 1.005 * best_fit_decreasing(
        [row[2] for row in rows], 512
    )
    assert_columns_preserved(packed, set())


def test_packs_by_best_fit_and_preserves_token_ids(spark):
    lengths = [7, 6, 4, 3]
    rows = [
        (doc_id, 0, length, np.full(length, doc_id, ID_TYPE).tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    sequences = assemble_sequences(
        pack_pieces(create_documents_df(spark, rows, f"{CHUNK_SCHEMA}, ids binary"), 10)
    ).collect()
    actual = sorted(
        (np.frombuffer(row.ids, ID_TYPE).tolist(), row.length, row.parts)
        for row in sequences
    )
    assert actual == [
        ([0] * 7 + [3] * 3, 10, [(0, 0, 0), (3, 0, 7)]),
        ([1] * 6 + [2] * 4, 10, [(1, 0, 0), (2, 0, 6)]),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(create_documents_df(spark, [(1, 0, length)], CHUNK_SCHEMA), 10)
