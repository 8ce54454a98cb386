"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` collects every distinct value of a group in one task. These operators compute quantiles from
distributed cumulative counts instead, so they scale to groups of any size.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all, constant_array, explode_range
from mercastat.operators.frames import summarize
from mercastat.operators.ordering import cumulative_counts

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def value_at(position: Column, count_col: str = "n") -> Column:
    """Build an aggregate over cumulative counts for the value at a zero-based position in the sorted data."""
    return F.min(
        F.when(
            (F.col(count_col) > 0) & (F.col(f"{count_col}_cum") > position),
            F.col("value"),
        )
    )


def quantile_at(probability: float, count_col: str = "n") -> Column:
    """Build an aggregate over cumulative counts for the quantile at position ``probability * (n - 1)``."""
    # Use a fraction so that probabilities like 1/3 give integer positions without rounding error.
    fraction = Fraction(probability).limit_denominator(1_000_000)
    position = (
        (F.col(f"{count_col}_total") - 1) * fraction.numerator / fraction.denominator
    )
    lower = value_at(F.floor(position), count_col)
    upper = value_at(F.ceil(position), count_col)
    return lower + (upper - lower) * F.max(position % 1)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability. Nulls are ignored."""
    aggregations = {
        name: quantile_at(probability) for name, probability in probabilities.items()
    }
    return summarize(cumulative_counts(df, column, by), by, **aggregations)


def quantile_values(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Collect the quantiles of one column to the driver. Each is ``None`` if the column has no non-null values."""
    return column_quantiles(df, [column], probabilities)[column]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute :func:`quantile_values` for several columns in one pass."""
    numeric_df = df.select(
        *(F.col(name).cast("double").alias(name) for name in columns)
    )
    counts_df = cumulative_counts(
        numeric_df.unpivot([], list(columns), "metric", "value"), "value", ["metric"]
    )
    fractions = [
        Fraction(probability).limit_denominator(1_000_000)
        for probability in probabilities
    ]
    ratios = constant_array(
        [fraction.as_integer_ratio() for fraction in fractions], "array<bigint>"
    )

    def is_candidate(ratio: Column) -> Column:
        position = (F.col("n_total") - 1) * ratio[0] / ratio[1]
        return position.between(F.col("n_cum") - F.col("n") - 1, F.col("n_cum"))

    # Safe to collect: at most three distinct values are adjacent to each quantile position.
    candidates = sorted(
        counts_df.filter(F.exists(ratios, is_candidate))
        .select("n_cum", "metric", "value", "n_total")
        .collect()
    )

    def interpolate_quantile(column: str, fraction: Fraction) -> float | None:
        if not (rows := [row for row in candidates if row.metric == column]):
            return None
        position = (rows[0].n_total - 1) * fraction
        indices = math.floor(position), math.ceil(position)
        lower, upper = (
            rows[bisect_right(rows, index, key=itemgetter(0))].value
            for index in indices
        )
        return lower + (upper - lower) * float(position % 1)

    return {
        column: [interpolate_quantile(column, fraction) for fraction in fractions]
        for column in columns
    }


def quantile_curve(
    df: DataFrame, column: str, steps: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``observed`` quantile at each ``probability`` 1/steps, ..., (steps - 1)/steps, for a Q-Q plot.

    Each distinct value is exploded only to the steps that may need it for interpolation.
    """
    steps_per_position = steps / F.greatest(F.col("n_total") - 1, F.lit(1))
    first_step = F.greatest(
        F.floor((F.col("n_cum") - F.col("n") - 1) * steps_per_position), F.lit(1)
    )
    last_step = F.least(F.floor(F.col("n_cum") * steps_per_position), F.lit(steps - 1))
    position = (F.col("n_total") - 1) * F.col("step") / steps
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    candidates_df = cumulative_counts(df, column, by).withColumn(
        "step", explode_range(first_step, last_step)
    )
    curve_df = summarize(
        candidates_df,
        [*by, "step"],
        observed=lower + (upper - lower) * F.max(position % 1),
    )
    return curve_df.select(
        *by, (F.col("step") / steps).alias("probability"), "observed"
    )


def with_quantile_bucket(
    df: DataFrame, column: str, labels: Sequence[str], name: str
) -> DataFrame:
    """Assign ``column`` to labeled equal-frequency buckets. A value on a boundary belongs to the lower bucket."""
    edges = quantile_values(
        df, column, [step / len(labels) for step in range(1, len(labels))]
    )
    bucket_index = add_all((F.col(column) > edge).cast("int") for edge in edges)
    return df.withColumn(name, F.lit(list(labels))[bucket_index])


def keep_below_quantile(
    df: DataFrame, columns: Sequence[str], probability: float
) -> DataFrame:
    """Keep the rows that are strictly below the quantile in all of the given columns."""
    for column, (threshold,) in column_quantiles(df, columns, [probability]).items():
        df = df.filter(F.col(column) < threshold)
    return df
