"""Schemas of the corpus tables. Each table is stored in the data directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from mercastat.sources.tables import SCHEMAS

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": SCHEMAS["embeddings"],
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
