"""Text quality filtering with interpretable rules learned from labelled documents, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_key
from mercastat.llm.decision_list import DecisionList
from mercastat.llm.documents import (
    WHITE_SPACE,
    compute_once,
    null_to_empty,
    unwrap_columns,
    words,
    wrap_columns,
)
from mercastat.operators.frames import summarize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Features available to the rules. All are ratios or means, so thresholds are independent of text length.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}

# Each value is the body of a regex character class.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_exclamations": "!?",
    "n_digits": "0123456789",
    "n_capitals": r"\p{Lu}",
}

# Pack each word trigram into a long (hash in the high bits, position in the low). Longs sort far faster than strings.
_SORTED_HASHES_SQL = """if(size(words) > 3, sort_array(transform(
    sequence(0, size(words) - 3),
    at -> shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), 32) | at
)), NULL)"""

# Build strings for exact comparison only for trigrams that share a hash.
_SORTED_TRIGRAMS_SQL = """sort_array(transform(
    array_distinct(flatten(transform(
        filter(sequence(1, array_size(hashes) - 1), i -> shiftright(hashes[i - 1] ^ hashes[i], 32) = 0),
        i -> array(int(hashes[i - 1] & 4294967295), int(hashes[i] & 4294967295))
    ))),
    at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS text, at AS at)
))"""

# Duplicate trigrams are adjacent after sorting.
_REPEAT_WORDS_SQL = """coalesce(array_size(array_distinct(flatten(transform(
    filter(triples, (triple, i) -> triple.text = get(triples, i - 1).text OR triple.text = get(triples, i + 1).text),
    triple -> sequence(triple.at, triple.at + 2)
)))), 0)"""


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DecisionList:
    """Learn a decision list over ``FEATURES`` that flags documents whose ``quality`` in ``labels`` is 0.

    Samples at most ``max_training_rows`` labels by a hash of ``doc_id``. Null labels and labels with no matching
    document are ignored, and conflicts resolve to the lowest quality. The list is empty if no example has quality 0.
    """
    doc_labels = summarize(
        labels.dropna(subset=["doc_id", "quality"]),
        ["doc_id"],
        junk=F.min("quality") == 0,
    )
    sampled_labels = doc_labels.orderBy(random_key("training", "doc_id")).limit(
        max_training_rows
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate by doc_id so the training set stays within max_training_rows.
    examples = summarize(
        _with_quality_features(labelled),
        ["doc_id", "junk"],
        features=F.min(F.struct(*FEATURES)),
    )
    return DecisionList.learn(
        examples.select("doc_id", "junk", "features.*"),
        "doc_id",
        "junk",
        list(FEATURES),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality statistics for each ``text`` and flag the rows to keep. Runs row by row, with no shuffle.

    Adds the ``STATISTICS``, which count words, code points in words, ``#*$%&|<>`` characters, non-blank lines that
    duplicate an earlier line, and words in repeated trigrams. ``base_failed`` flags texts with fewer than ``min_words``
    words (null counts as empty) or with more than ``max_repeat_percent`` percent repeated words. ``failed_rule`` is
    the first matching rule, and ``kept`` is true if the base checks pass and no rule matches.
    """
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    failed_rule = rules.first_match()
    results = {
        "base_failed": base_failed,
        "kept": ~base_failed & failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return unwrap_columns(
        _with_quality_features(wrap_columns(docs, text=null_to_empty("text"))),
        *STATISTICS,
        **results,
    )


def _with_quality_features(df: DataFrame) -> DataFrame:
    text = F.col("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(WHITE_SPACE)) != ""
    )
    # Extract all counted characters in one pass, so each count only scans a short string.
    counted_chars = F.array_join(
        F.regexp_extract_all(
            text, F.lit(f"[{''.join(_COUNTED_CHARACTERS.values())}]+"), 0
        ),
        "",
    )
    tokenized = compute_once(df, words=words(text), lines=lines, marks=counted_chars)
    counts: dict[str, Column] = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEAT_WORDS_SQL),
        **{
            name: F.length(F.regexp_replace("marks", f"[^{chars}]+", ""))
            for name, chars in _COUNTED_CHARACTERS.items()
        },
    }
    with_hashes = compute_once(tokenized, hashes=F.expr(_SORTED_HASHES_SQL))
    with_trigrams = compute_once(with_hashes, triples=F.expr(_SORTED_TRIGRAMS_SQL))
    with_counts = compute_once(
        with_trigrams, **{name: count.cast("long") for name, count in counts.items()}
    )
    return with_counts.withColumns(
        {name: F.expr(formula) for name, formula in FEATURES.items()}
    )
