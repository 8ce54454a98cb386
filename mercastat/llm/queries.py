"""Queries that run each operator on a full table in a corpus directory. Reports contain digests instead of text."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.llm.documents import WORD_PATTERN, null_to_empty
from mercastat.llm.embedding_dedup import find_near_duplicate_vectors
from mercastat.llm.jaccard_join import find_near_duplicate_groups
from mercastat.llm.line_dedup import drop_common_lines
from mercastat.llm.mixing import assign_cyclic_weights, mix_sources
from mercastat.llm.packing import pack_pieces
from mercastat.llm.quality_rules import evaluate_quality, learn_quality_rules
from mercastat.llm.sharding import assign_shards
from mercastat.llm.substring_dedup import remove_repeated_passages
from mercastat.llm.suffix_dedup import remove_later_copies
from mercastat.llm.tables import read_corpus
from mercastat.llm.tokens import tokenize_into_pieces

SHARDS = 24
RECORD_HEADER_BYTES = 8

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality statistics and whether it passes the base checks and the learned rules."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    ).drop("text")


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in at least three documents."""
    return drop_common_lines(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of a duplicated 35-word passage."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def later_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as part of a 100-byte substring seen earlier in the corpus."""
    return remove_later_copies(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), mark_kept=True
    ).drop("text")


def similar_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and keep the first of each group."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return find_near_duplicate_vectors(vectors).drop("embedding")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, with identical texts in the same shard."""
    text = null_to_empty("text").cast("binary")
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(records, F.col("size"), F.col("text_hash"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces into sequences of at most 4096 tokens."""
    return plan_sequences(_read_texts(spark, data_dir))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_mix(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each tokenized piece with its sequence and offset. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID, by_word=True
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, SEQUENCE_TOKENS, order=["doc_id", "piece", "ids_crc32"])


def plan_mix(docs: DataFrame) -> DataFrame:
    """Compute the number of ``copies`` of each row, keyed by ``doc_id`` and a ``row_hash`` of its text and source."""
    doc_sizes = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text", "source").alias("row_hash"),
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).alias("size"),
    )
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        doc_sizes,
        F.col("size"),
        weights,
        MIX_VOLUME,
        MAX_EPOCHS,
        key=["doc_id", "row_hash"],
    )
