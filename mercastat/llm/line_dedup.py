"""Line-level deduplication of boilerplate, such as menus and license notices, in pure Spark SQL.

Duplicate detection shuffles only line hashes. They are range-partitioned and sorted by document and position, and the
first document in sort order owns each hash. The result is joined back as a compressed bitmap of the lines to keep.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_index
from mercastat.llm.documents import (
    KEY,
    WHITE_SPACE,
    ascii_lower,
    with_document_key,
    null_to_empty,
    unwrap_columns,
)
from mercastat.operators.frames import summarize
from mercastat.operators.joins import SALT_COUNT_COLUMN, find_hot_keys
from mercastat.session import materialize, materialize_as_table

_WORD_BITS = 64


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Drop ``text`` lines found in at least ``min_documents`` documents from all but the one with the largest ``doc_id``.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII letters, and are
    always kept if shorter than ``min_chars`` characters once trimmed. Null or empty text counts as one empty line.
    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines, unmodified).
    """
    # Force a sort-merge join: the bitmaps grow with the corpus but compress so well that Spark might broadcast them.
    bitmaps = materialize_as_table(
        compute_keep_bitmaps(docs, min_chars, min_documents)
    ).hint("merge")
    lines = (
        with_document_key(docs)
        .join(bitmaps, KEY, "left")
        .withColumn("lines", _split_lines())
    )

    def is_kept(_: Column, position: Column) -> Column:
        word = F.try_element_at("keep", F.floor(position / _WORD_BITS))
        return F.coalesce(F.getbit(word, position % _WORD_BITS) == 1, F.lit(True))

    filtered = lines.withColumn("kept", F.filter("lines", is_kept))
    n_lines = F.size("lines").cast("long")
    return unwrap_columns(
        filtered,
        n_lines=n_lines,
        n_dropped=n_lines - F.size("kept"),
        kept_text=F.array_join("kept", "\n"),
    )


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return each document's ``KEY`` and a ``keep`` bitmap of the lines that :func:`drop_common_lines` retains.

    Line ``i`` is kept if bit ``i % 64`` of ``keep[i // 64]`` is set. Words with all bits set are omitted from the map,
    and documents with no dropped lines are omitted from the result.
    """
    lines = materialize_as_table(_hash_lines(with_document_key(docs), min_chars))
    salted = lines.join(F.broadcast(_aggregate_hot_lines(lines)), "hash", "left")
    salted = salted.withColumn(
        "stripe",
        random_index(
            F.coalesce(SALT_COUNT_COLUMN, F.lit(1)), "stripe", "id", "position"
        ),
    )

    hash_window = Window.partitionBy("hash", "stripe").orderBy(F.desc("id"), "position")
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered = salted.repartitionByRange("hash", "stripe").withColumn(
        "previous_id", F.lag("id").over(hash_window)
    )
    owner_id = F.coalesce("owner", F.first("id").over(full_window))
    doc_count = F.coalesce(
        "documents",
        F.count_if(~F.col("id").eqNullSafe(F.col("previous_id"))).over(full_window),
    )
    dropped = ordered.withColumn(
        "goes", (doc_count >= min_documents) & (F.col("id") != owner_id)
    ).filter("goes")

    word_index = F.floor(F.col("position") / _WORD_BITS).alias("index")
    bitmap_words = summarize(
        dropped,
        [*KEY, word_index],
        word=F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))"),
    )
    return summarize(
        bitmap_words,
        KEY,
        keep=F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("index", "word")))
        ),
    )


def _split_lines() -> Column:
    return F.split(null_to_empty("row.text"), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``position`` and 128-bit ``hash`` of each line with at least ``min_chars`` characters once trimmed."""
    lines = docs.select(*KEY, F.posexplode(_split_lines()).alias("position", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    digest = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    return trimmed.select(*KEY, "position", digest.alias("hash"))


def _aggregate_hot_lines(lines: DataFrame) -> DataFrame:
    """Compute the global ``owner`` and ``documents`` count for the few hot hashes that are salted across partitions."""
    hot_lines = lines.join(F.broadcast(find_hot_keys(lines, ["hash"])), "hash")
    return materialize(
        summarize(
            hot_lines,
            ["hash", SALT_COUNT_COLUMN],
            owner=F.max("id"),
            documents=F.count_distinct("id"),
        )
    )
