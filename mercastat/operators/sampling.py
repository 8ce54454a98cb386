"""Exact-size samples, holdout sets and folds. All are derived from the row keys, so they are reproducible."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_key
from mercastat.operators.ordering import with_row_index

# Samples up to this size use a top-k query; larger ones use a distributed row index.
_SMALL_SAMPLE = 10_000


def shuffle_rows(
    df: DataFrame,
    keys: Sequence[str],
    seed: str,
    strata: Sequence[str] = (),
    name: str = "position",
) -> tuple[DataFrame, int]:
    """Add a zero-based row index, ordered by stratum and then randomly. Returns the DataFrame and its row count."""
    return with_row_index(df, [*strata, random_key(seed, *keys), *keys], name)


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: str = "sample"
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random keys. A prefilter limits the sort to about ``2 * size`` rows; the
    probability that it leaves too few is below 1e-40.
    """
    fraction = (2 * size + 200) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(random_key(seed, *keys) < int((2 * fraction - 1) * 2**63))
    if size <= _SMALL_SAMPLE:
        return df.orderBy(random_key(seed, *keys), *keys).limit(size)
    indexed_df, _ = shuffle_rows(df, keys, seed, name="_position")
    return indexed_df.filter(F.col("_position") < size).drop("_position")


def with_holdout(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    strata: Sequence[str] = (),
    folds: int | None = None,
    name: str = "is_test",
) -> DataFrame:
    """Flag ``ceil(fraction * n)`` random rows as a holdout set, proportional per stratum to within one row.

    If ``folds`` is set, the remaining rows are assigned to equal-sized stratified folds, numbered from 0 in ``fold``.
    ``name`` is also used as the random seed. The result is materialized.
    """
    indexed_df, _ = shuffle_rows(df, keys, name, strata, "_position")
    ratio = Fraction(str(fraction))

    def holdout_size_sql(count: str) -> str:
        return f"((({count}) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"

    indexed_df = indexed_df.withColumn(
        name,
        F.expr(
            f"{holdout_size_sql('_position + 1')} > {holdout_size_sql('_position')}"
        ),
    )
    if folds:
        fold = F.expr(f"(_position - {holdout_size_sql('_position')}) % {folds}").cast(
            "int"
        )
        indexed_df = indexed_df.withColumn("fold", F.when(~F.col(name), fold))
    return indexed_df.drop("_position")


def with_folds(
    df: DataFrame,
    keys: Sequence[str],
    folds: int,
    strata: Sequence[str] = (),
    name: str = "fold",
) -> DataFrame:
    """Randomly assign rows to folds, numbered from 0, whose sizes differ by at most one."""
    indexed_df, _ = shuffle_rows(df, keys, name, strata, name)
    return indexed_df.withColumn(name, (F.col(name) % folds).cast("int"))


def with_time_folds(
    df: DataFrame, order_by: Sequence[str], folds: int, name: str = "time_fold"
) -> DataFrame:
    """Split the latest rows into test folds 1 to ``folds`` of ``n // (folds + 1)`` rows each; earlier rows get 0.

    Each fold should be predicted by a model trained on all earlier folds, to avoid leaking future data.
    """
    indexed_df, n = with_row_index(df, order_by, name)
    size = n // (folds + 1)
    fold = (
        F.expr(f"greatest(0, {folds} - ({n - 1} - {name}) div {size})")
        if size
        else F.lit(0)
    )
    return indexed_df.withColumn(name, fold.cast("int"))
