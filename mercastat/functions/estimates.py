"""Aggregates and closed-form statistics. Undefined results are null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ROUNDING_TOLERANCE, ColumnOrName, as_column


def has_variation(column: ColumnOrName) -> Column:
    """Aggregate function: check for at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def sample_variance(column: ColumnOrName) -> Column:
    """Aggregate function: return the sample variance (divisor n - 1), exactly 0 for a constant column."""
    return F.var_samp(column) * has_variation(column).cast("int")


def population_stddev(column: ColumnOrName) -> Column:
    """Aggregate function: return the population standard deviation (divisor n), exactly 0 for a constant column."""
    return F.stddev_pop(column) * has_variation(column).cast("int")


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.try_divide(F.covar_pop(x, y), population_stddev(x) * population_stddev(y))


def trend_line(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate function: return the least-squares ``slope`` and ``intercept``, or null if ``x`` is constant."""
    coefficients = F.struct(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")
    )
    return F.when(has_variation(x), coefficients)


def quartile_fences(
    p25: ColumnOrName, p75: ColumnOrName, iqr_multiplier: float = 1.5
) -> tuple[Column, Column]:
    """Return Tukey's fences, with a tolerance so rounding error cannot flag boundary values as outliers."""
    p25, p75 = as_column(p25), as_column(p75)
    margin = iqr_multiplier * (p75 - p25) + ROUNDING_TOLERANCE * (
        F.abs(p25) + F.abs(p75)
    )
    return p25 - margin, p75 + margin


def two_proportion_z(
    successes_a: ColumnOrName,
    n_a: ColumnOrName,
    successes_b: ColumnOrName,
    n_b: ColumnOrName,
) -> Column:
    """Return the two-proportion z statistic (A minus B), with pooled variance and no continuity correction."""
    successes_a, n_a, successes_b, n_b = (
        as_column(count).cast("double")
        for count in (successes_a, n_a, successes_b, n_b)
    )
    pooled_rate = F.try_divide(successes_a + successes_b, n_a + n_b)
    variance = pooled_rate * (1 - pooled_rate) * F.try_divide(n_a + n_b, n_a * n_b)
    return F.try_divide(
        F.try_divide(successes_a, n_a) - F.try_divide(successes_b, n_b),
        F.sqrt(variance),
    )
