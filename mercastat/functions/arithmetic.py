"""Column expressions for sums, clipping and evenly spaced grids."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Relative tolerance below which differences are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-13


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate function: return the sum, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def money_sum(column: ColumnOrName) -> Column:
    """Aggregate function: sum amounts in whole cents, so the result is exact and independent of row order."""
    return sum_or_zero(F.rint(as_column(column) * 100)) / 100


def weighted_mean(column: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean, or null if the weights sum to 0."""
    return F.try_divide(F.sum(as_column(column) * as_column(weight)), F.sum(weight))


def clip(column: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clip values to the range ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def add_all(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, terms)


def linear_combination(
    columns: Iterable[ColumnOrName], weights: Iterable[float], constant: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus ``constant``."""
    terms = [
        as_column(column) * float(weight)
        for column, weight in zip(columns, weights, strict=True)
    ]
    return add_all([F.lit(float(constant)), *terms])


def constant_array(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal of any length or depth from one JSON string, avoiding a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(values, default=lambda array: array.tolist())),
        f"array<{element_type}>",
    )


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last < first``."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def grid_point(
    index: ColumnOrName,
    n_points: int,
    low: Column | float | None,
    high: Column | float | None,
) -> Column:
    """Return the value at zero-based ``index`` among ``n_points`` evenly spaced points from ``low`` to ``high``."""
    low = F.lit(low).cast("double")
    high = F.lit(high).cast("double")
    return F.when(as_column(index) == n_points - 1, high).otherwise(
        low + (high - low) * as_column(index) / (n_points - 1)
    )
