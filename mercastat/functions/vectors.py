"""Vector operations on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName


def is_finite_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check whether the array has exactly ``dimensions`` elements, none of them null, NaN or infinite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & all_finite


def vector_norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's elements from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's elements, or null if the array is empty."""
    return F.try_divide(array_sum(values), F.size(values))
