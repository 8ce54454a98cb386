"""Helpers for document keys, passthrough columns and word tokenization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.operators.frames import alias_columns

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ["id", "text_hash"]

_NULL_ID_SENTINEL = -(1 << 63)


def null_to_empty(col_name: str) -> Column:
    """Return the named string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return F.array_remove(F.split(text, r"\s"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    slow_path = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        slow_path
    )


def wrap_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(columns))


def unwrap_columns(wrapped: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the input columns and append the result columns, which replace input columns of the same name."""
    result_cols = {*names, *columns}
    input_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        *names,
        *alias_columns(columns)
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap the input columns and add the ``KEY`` columns. A null ``doc_id`` sorts before all other ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return wrap_columns(docs, id=doc_id, text_hash=F.xxhash64(null_to_empty("text")))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into later filters and lambdas."""
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))
