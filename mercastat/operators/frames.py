"""DataFrame helpers for building and joining aggregates, and moving small results to and from the driver."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercastat.functions.arithmetic import constant_array

MAX_SUMMARY_ROWS = 100_000


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join a summary with one row per group onto ``df``, using null-safe equality on the join keys.

    Without ``by``, the summary is a single row and is attached as a scalar subquery, so ``df`` is not shuffled.
    """
    if not by:
        return df.withColumn("_summary", summary.select(F.struct("*")).scalar()).select(
            *df.columns, "_summary.*"
        )
    aliases = {key: f"_summary_{key}" for key in by}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def summarize(
    df: DataFrame, by: Sequence[str | Column] = (), /, **aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(*by).agg(...)``, aliasing each aggregate with its keyword."""
    return df.groupBy(*by).agg(*alias_columns(aggregates))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias every column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def complete_groups(
    summary: DataFrame, key: str, groups: Sequence[str], counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Return a row for each expected group. Missing groups get zero ``counts`` and nulls in the other columns."""
    expected_df = create_small_dataframe(
        summary.sparkSession, [(group,) for group in groups], f"{key} string"
    )
    return expected_df.join(summary, key, "left").fillna(0, list(counts))


def with_parameters(df: DataFrame, output_col: str, values: np.ndarray) -> DataFrame:
    """Add the same parameter array to every row for one iteration of a model fit.

    Literals would be inlined and recompiled on each iteration. Passing the values as data reuses the generated code.
    """
    return df.withColumn(
        output_col, F.explode(constant_array([np.ravel(values)], "array<double>"))
    )


def collect_single_row(df: DataFrame) -> Row:
    """Collect the single row of a global aggregation."""
    return df.collect()[0]


def collect_bounded(df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small summary, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"the summary with columns {df.columns} has more than {limit} rows"
        )
    return rows


def number(value: float | None) -> Column:
    """Convert a fitted value to a double literal. NaN becomes null."""
    return F.lit(None if value is None or np.isnan(value) else float(value)).cast(
        "double"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. NaN becomes null."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    table = pa.table(
        [pa.array(values, from_pandas=True) for values in columns], names=struct.names
    )
    return spark.createDataFrame(table, struct)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def largest_groups(df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``key`` with their count ``n``, breaking ties by lowest value."""
    return (
        summarize(df.dropna(subset=key), [key], n=F.count("*"))
        .orderBy(F.desc("n"), key)
        .limit(top_n)
    )


def keep_largest_groups(df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Filter to rows whose ``key`` is among the ``top_n`` most frequent values."""
    return df.join(F.broadcast(largest_groups(df, key, top_n)), key, "left_semi")
