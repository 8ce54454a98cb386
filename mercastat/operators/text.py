"""TF-IDF and topic modeling. Documents are read in full, but only per-term counts are shuffled."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mercastat.operators.frames import create_small_dataframe, summarize
from mercastat.session import materialize

# A term is a sequence of two or more letters, numbers or underscores.
_TERM = r"[\p{L}\p{N}_]{2,}"


def with_terms(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Tokenize a text column into an ordered array of lowercase terms. Null text yields an empty array."""
    tokenizer = RegexTokenizer(
        inputCol=text_col, outputCol=output_col, pattern=_TERM, gaps=False
    )
    return tokenizer.transform(df.fillna("", text_col))


@dataclass(frozen=True)
class Vocabulary:
    """Terms selected from a corpus of ``n_texts`` documents, each with its ``n_documents`` and ``n_occurrences``."""

    n_texts: int
    entries: list[Row]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str,
        size: int = 1000,
        min_documents: int = 10,
        max_share: float = 0.85,
    ) -> "Vocabulary":
        """Select the ``size`` most frequent terms within the minimum and maximum document frequency."""
        n_texts = df.count()
        # After sorting, a term that differs from its predecessor is that term's first occurrence in the document.
        flagged = F.expr(
            "transform(terms, (term, i) -> struct(term, NOT term <=> get(terms, i - 1) AS is_first))"
        )
        documents_df = with_terms(df, text_col, "terms").select(
            F.sort_array("terms").alias("terms")
        )
        occurrences_df = documents_df.select(F.inline(flagged))
        counts_df = summarize(
            occurrences_df,
            ["term"],
            n_documents=F.count_if("is_first"),
            n_occurrences=F.count("*"),
        )
        eligible_df = counts_df.filter(
            F.col("n_documents").between(
                min_documents, math.floor(Fraction(str(max_share)) * n_texts)
            )
        )
        return cls(
            n_texts,
            eligible_df.orderBy(F.desc("n_occurrences"), "term").limit(size).collect(),
        )

    @property
    def terms(self) -> list[str]:
        """The terms, ordered by their index in the weight vectors."""
        return [entry.term for entry in self.entries]

    @property
    def idf(self) -> list[float]:
        """The smoothed inverse document frequency of each term."""
        return [
            1 + math.log((1 + self.n_texts) / (1 + entry.n_documents))
            for entry in self.entries
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its ``index`` in the weight vectors and its ``idf``."""
        rows = [
            (index, *entry, idf)
            for index, (entry, idf) in enumerate(zip(self.entries, self.idf))
        ]
        return create_small_dataframe(
            spark,
            rows,
            "index int, term string, n_documents bigint, n_occurrences bigint, idf double",
        )

    def vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace the text column with ``weights``, a sparse, L2-normalized TF-IDF vector."""
        # MLlib requires a non-empty vocabulary, so fall back to the empty string, which never matches a token.
        stages = [
            CountVectorizerModel.from_vocabulary(
                self.terms or [""], inputCol="_terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf or [1.0]),
                inputCol="_counts",
                outputCol="_scaled",
            ),
            Normalizer(inputCol="_scaled", outputCol="weights"),
        ]
        vectors_df = with_terms(df, text_col, "_terms")
        for stage in stages:
            vectors_df = stage.transform(vectors_df)
        return vectors_df.drop(text_col, "_terms", "_counts", "_scaled")

    def weights(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per vocabulary term in each document, with the term's statistics and TF-IDF ``weight``."""
        entries = F.inline(F.arrays_zip("weights.indices", "weights.values")).alias(
            "index", "weight"
        )
        sparse_df = self.vectors(df, text_col).withColumn(
            "weights", F.unwrap_udt("weights")
        )
        return (
            sparse_df.select("*", entries)
            .drop("weights")
            .join(F.broadcast(self.table(df.sparkSession)), "index")
        )


def topics(
    df: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    k: int,
    max_iter: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Fit LDA on the TF-IDF weights and return the ``probability`` of each ``term`` in each ``topic`` (1-based).

    Each iteration is a variational update over all documents.
    """
    rows = []
    if vocabulary.entries:
        lda = LDA(
            featuresCol="weights",
            k=k,
            maxIter=max_iter,
            subsamplingRate=1.0,
            learningOffset=1e-3,
            learningDecay=0.01,
            optimizeDocConcentration=False,
            seed=seed,
        )
        weights = (
            lda.fit(materialize(vocabulary.vectors(df.select(text_col), text_col)))
            .topicsMatrix()
            .toArray()
        )
        terms = vocabulary.terms
        probabilities = weights / weights.sum(axis=0)
        rows = [
            (topic + 1, terms[index], probability)
            for (index, topic), probability in np.ndenumerate(probabilities)
        ]
    return create_small_dataframe(
        df.sparkSession, rows, "topic int, term string, probability double"
    )
