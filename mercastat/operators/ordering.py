"""Distributed running totals, row indexes and ranks for tables and groups of any size.

A window over a whole group runs in a single task, so these operators range-partition the rows instead. Each partition
is accumulated by its own task, and only one subtotal per partition and group is carried over to later partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName, constant_array
from mercastat.operators.frames import summarize
from mercastat.operators.joins import look_up
from mercastat.session import materialize

RANGE_COLUMN = "_range"

# monotonically_increasing_id stores the partition id in its high bits and the row number in this many low bits.
_ROW_BITS = 33


def partition_by_range(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Split ``df`` into similarly sized range partitions on ``order_by``, with the partition id in ``RANGE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same partitions.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *order_by)
    )
    partitioned = materialize(
        partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id())
    )
    return partitioned.withMetadata(
        RANGE_COLUMN, {"ranges": max(1, partitioned.rdd.getNumPartitions())}
    )


def cumulative_sum_over_ranges(
    partitioned: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``<column>_cum`` and group total ``<column>_total`` to range-partitioned rows."""
    return _accumulate(partitioned, order_by, columns, by, F.sum)


def cumulative_min_over_ranges(
    partitioned: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`cumulative_sum_over_ranges`, but compute the minimum instead of the sum."""
    return _accumulate(partitioned, order_by, columns, by, F.min)


def _accumulate(
    partitioned: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str],
    aggregate: Callable[[str], Column],
) -> DataFrame:
    # To avoid a join, prepend a carry row per partition and group with the aggregate of all preceding partitions.
    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = summarize(
        partitioned, [RANGE_COLUMN, *by], **{name: aggregate(name) for name in columns}
    ).select(
        RANGE_COLUMN,
        *by,
        F.lit(True).alias("_is_carry"),
        *(
            aggregate(name).over(preceding_window).alias(f"{name}_cum")
            for name in columns
        ),
        *(aggregate(name).over(full_window).alias(f"{name}_total") for name in columns),
    )
    running_window = Window.partitionBy(RANGE_COLUMN, *by).orderBy(
        F.desc("_is_carry"), *order_by
    )
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    cum_columns = {
        f"{name}_cum": aggregate(f"{name}_cum").over(running_window) for name in columns
    }
    total_columns = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in columns
    }
    return (
        partitioned.withColumns({f"{name}_cum": F.col(name) for name in columns})
        .unionByName(carry_rows, allowMissingColumns=True)
        .repartitionById(
            partitioned.schema[RANGE_COLUMN].metadata["ranges"], RANGE_COLUMN
        )
        .withColumns(cum_columns | total_columns)
        .filter("_is_carry IS NULL")
        .drop("_is_carry")
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_cum`` and ``<column>_total``. The sort key ``order_by`` should be unique within a group."""
    return cumulative_sum_over_ranges(
        partition_by_range(df, [*by, *order_by]), order_by, columns, by
    ).drop(RANGE_COLUMN)


def cumulative_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null ``value`` with its frequency ``n``, cumulative count ``n_cum`` and ``n_total``.

    Duplicates are aggregated before the shuffle, so even a heavily skewed value reduces to a single row.
    """
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    return running_totals(
        summarize(values, [*by, "value"], n=F.count("*")), ["value"], ["n"], by
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a 0-based row index ordered by ``order_by``, using a single shuffle.

    Returns the materialized DataFrame and its row count.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(ordered.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset = constant_array(offsets, "bigint")[partition_id]
    return (
        with_ids.withColumn(name, offset + F.col(name) % (1 << _ROW_BITS)),
        offsets[-1],
    )


def average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with its 1-based rank, assigning ties their average rank. Nulls are preserved."""
    counts = cumulative_counts(
        df.unpivot([], list(columns), "metric", "value"), "value", ["metric"]
    )
    ranks = materialize(
        counts.selectExpr("metric", "value AS _value", "n_cum - (n - 1) / 2 AS _rank")
    )
    ranked = df
    for column in columns:
        rows = ranked.withColumn("_value", F.col(column).cast("double"))
        joined = look_up(
            rows,
            ranks.filter(F.col("metric") == column).drop("metric"),
            ["_value"],
            df.columns,
            "left",
        )
        ranked = joined.withColumn(column, F.col("_rank")).select(*df.columns)
    return ranked
