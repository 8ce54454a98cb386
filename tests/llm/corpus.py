"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "text_hash",
    "size",
    "kept",
    "n_words",
    "N_REMOVED",
    "_salt",
    "node",
    "position",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return text.encode().lower().decode()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, some with multibyte characters, separated by mixed whitespace."""
    separators = [" "] * 20 + ["\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]
    prefixes = ["w", "É", "語", "W", "😀", "n b"]
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return "".join(
        f"{prefixes[word_id % len(prefixes)]}{word_id}{rng.choice(separators)}"
        for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions and rejoin the words with single spaces."""
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows covering deduplication edge cases.

    Includes exact and near duplicates, a shared passage, periodic and empty texts, null and duplicate IDs,
    and a duplicate row.
    """
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randrange(1, 200)) for _ in range(25)]
    passage = random_text(rng, 60)
    texts = [
        *originals,
        *originals[:4] * 2,
        *(replace_random_words(rng, text, 2) for text in originals[5:15]),
        *(
            random_text(rng, rng.randrange(40))
            + passage
            + random_text(rng, rng.randrange(40))
            for _ in range(25)
        ),
        *["", None, " \n\t ", "a" * 100, "b" * 101, "ha " * 35, "ho " * 36],
        *["x y z " * 300, "\0" * 150, "\0" * 99 + "."],
    ]
    ids = rng.sample(range(-50, 10**6), len(texts))
    duplicate = (1 << 62, random_text(rng, 80))
    return [
        *zip(ids, texts),
        (None, passage),
        (None, None),
        (ids[20], random_text(rng, 70)),
        duplicate,
        duplicate,
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: list, replaced: set[str]) -> None:
    """Assert that column names are unique and conflicting columns are unchanged, except those in ``replaced``."""
    assert len({name.lower() for name in result[0].__fields__}) == len(result[0])
    assert all(
        row[name] == "mine"
        for row in result
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced
    )


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``size`` lowercased words; shorter non-empty text yields one shingle."""
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    }


def connected_components(edges: list) -> dict[int, int]:
    """Map each node in ``edges`` to the minimum node ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_packed(chunks: list, capacity: int) -> int:
    """Assert that chunks fill sequences numbered from 0 without gaps or overflow, and return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
