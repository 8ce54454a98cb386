"""Term ranking and topic modeling for one-star reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.frames import summarize
from mercastat.operators.text import Vocabulary, topics
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

TEXT = "review_comment_message"


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_reviews").filter(
        f"review_score = 1 AND {TEXT} IS NOT NULL"
    )


def _rank_terms(weights: DataFrame) -> DataFrame:
    terms = summarize(
        weights,
        ["term", "n_documents", "n_occurrences", "idf"],
        total_weight=F.sum("weight"),
    )
    return terms.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.round("total_weight", 6).desc(), "term")),
    )


@job
def complaint_terms(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Rank up to 1000 terms from one-star reviews by total TF-IDF weight.

    Also writes ``document_weights``, the weight of each term in each review.
    """
    complaints = _read_complaints(spark, data_dir)
    weights = Vocabulary.fit(complaints, TEXT).weights(complaints, TEXT)
    if output:
        output.write(
            "document_weights",
            weights.select("review_id", "order_id", "term", "weight"),
        )
    return _rank_terms(weights)


@job
def complaint_topics(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit a three-topic model to one-star reviews and return each topic's term probabilities.

    Also writes ``top_terms`` (the top eight per topic) and ``heaviest_terms`` (the top 15 by total TF-IDF weight).
    """
    complaints = _read_complaints(spark, data_dir)
    vocabulary = Vocabulary.fit(complaints, TEXT)
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("probability"), "term")
    )
    topic_terms = topics(complaints, TEXT, vocabulary, k=3).withColumn("rank", rank)
    if output:
        output.write("top_terms", topic_terms.filter("rank <= 8"))
        output.write(
            "heaviest_terms",
            _rank_terms(vocabulary.weights(complaints, TEXT)).filter("rank <= 15"),
        )
    return topic_terms
