"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns and keeps ``n_chars`` in sync with the text. See each stage's operator for how nulls,
duplicate rows and empty tables are handled. Extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.llm.documents import unwrap_columns, wrap_columns
from mercastat.llm.jaccard_join import find_near_duplicate_groups
from mercastat.llm.line_dedup import drop_common_lines
from mercastat.llm.mixing import repeat_rows
from mercastat.llm.quality_rules import evaluate_quality, learn_quality_rules
from mercastat.llm.queries import plan_mix, plan_sequences
from mercastat.llm.tables import read_corpus
from mercastat.operators.frames import summarize
from mercastat.session import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality checks or a rule learned from the corpus labels."""
    rules = learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    return unwrap_columns(
        evaluate_quality(wrap_columns(docs, text=F.col("text")), rules).filter("kept")
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents. Documents that become empty are retained."""
    stripped = drop_common_lines(_wrap_extra_columns(docs))
    is_changed = F.col("n_dropped") > 0
    text = F.when(is_changed, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(is_changed, F.length("kept_text")).otherwise(
        F.col("others.n_chars")
    )
    extra_columns = F.col("others").withField("n_chars", n_chars)
    return _unwrap_extra_columns(
        stripped.withColumns({"text": text, "others": extra_columns}), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Rows with a null ID are retained."""
    return _unwrap_extra_columns(
        find_near_duplicate_groups(_wrap_extra_columns(docs), mark_kept=True).filter(
            "kept"
        ),
        docs,
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each document zero, one or two times. Copies keep the original ID."""
    copy_counts = summarize(
        plan_mix(docs),
        [F.struct("doc_id", "row_hash").alias("key")],
        copies=F.sum("copies"),
    )
    keyed_docs = wrap_columns(
        docs, key=F.struct("doc_id", F.xxhash64("text", "source").alias("row_hash"))
    )
    return unwrap_columns(
        repeat_rows(keyed_docs.join(copy_counts, "key").dropDuplicates(["key"]))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its position in a training sequence."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and a struct of all non-text columns, so operator output cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unwrap_extra_columns(wrapped_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped_docs.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )
