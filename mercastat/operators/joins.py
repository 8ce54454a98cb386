"""Many-to-one joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName, explode_range
from mercastat.functions.randomness import random_key
from mercastat.operators.frames import join_summary, summarize
from mercastat.session import materialize, shuffle_partitions

SALT_COUNT_COLUMN = "_salts"
MAX_BROADCAST_ROWS = 500_000

# Hot keys are split into salted slices, sized so that this many fit in an average shuffle partition.
_SLICES_PER_TASK = 8


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return the skewed keys, each with a salt count in ``SALT_COUNT_COLUMN`` proportional to its share of the rows.

    ``df`` holds either raw rows or pre-aggregated counts in the column named by ``count``. The result is always safe to
    broadcast: shares sum to one, so it has fewer than eight rows per shuffle partition.
    """
    num_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    frequencies = summarize(df, keys, _n=F.sum(count) if count else F.count("*"))
    with_total = join_summary(frequencies, summarize(frequencies, _total=F.sum("_n")))
    salt_counts = with_total.select(
        *keys,
        F.ceil(F.try_divide("_n", "_total") * num_slices).alias(SALT_COUNT_COLUMN),
    )
    return materialize(salt_counts.filter(F.col(SALT_COUNT_COLUMN) > 1).repartition(1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across several tasks.

    The salt is derived from the ``salt_by`` columns, which should distinguish rows that share a key. Only the lookup
    rows of hot keys are replicated. ``hot`` takes a precomputed result of :func:`find_hot_keys`; if it is omitted, the
    keys of ``df`` are counted first.
    """
    hot = F.broadcast(find_hot_keys(df, keys) if hot is None else hot)
    salt_count = F.coalesce(SALT_COUNT_COLUMN, F.lit(1))
    hashed = join_summary(
        df.withColumn("_salt", random_key("salt", *salt_by)), hot, keys
    )
    salted = hashed.withColumn("_salt", F.pmod("_salt", salt_count)).drop(
        SALT_COUNT_COLUMN
    )
    replicated = (
        join_summary(lookup, hot, keys)
        .withColumn("_salt", explode_range(0, salt_count - 1))
        .drop(SALT_COUNT_COLUMN)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast it if small enough, otherwise use :func:`salted_join`."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)
