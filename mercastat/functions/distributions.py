"""Tail probabilities, quantiles and densities as column expressions.

The special functions come from Commons Math, which ships with Spark, so p-values are computed in the JVM for any
number of rows. Spark treats these calls as non-deterministic: use them in ``select``, not inside an aggregate.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName, add_all, as_column

SMALLEST_P_VALUE = 1e-300

# Above this many degrees of freedom, a normal approximation is more accurate than the incomplete beta function.
_LARGE_DOF = 1e7
_BISECTION_STEPS = 80


def _call_special_function(
    class_name: str, method: str, *args: Column | float
) -> Column:
    values = [F.lit(arg).cast("double") for arg in args]
    call = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"), F.lit(method), *values
    )
    return F.when(add_all(values).isNotNull(), call).cast("double")


def _zero_tiny_p_value(probability: Column) -> Column:
    return F.when(probability < SMALLEST_P_VALUE, 0.0).otherwise(probability)


def _bisect(
    is_below_root: Callable[[Column], Column], low: Column | float, high: Column | float
) -> Column:
    """Bisect ``[low, high]`` to find where the predicate turns false. Return null if the predicate is null."""

    def bisection_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        return F.slice(
            F.array(bounds[0], midpoint, bounds[1]),
            is_below_root(midpoint).cast("int") + 1,
            2,
        )

    initial_bounds = F.array(F.lit(low), F.lit(high)).cast("array<double>")
    return F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_STEPS), initial_bounds, bisection_step
    )[1]


def log_gamma(x: ColumnOrName) -> Column:
    """Return the natural logarithm of the gamma function."""
    return _call_special_function("Gamma", "logGamma", as_column(x))


def normal_critical_value(confidence: float = 0.95) -> float:
    """Return the critical z value for a two-sided confidence interval."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z``."""
    return _call_special_function("Erf", "erfc", -as_column(z) / math.sqrt(2)) / 2


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile, the inverse of :func:`normal_cdf`."""
    return math.sqrt(2) * _call_special_function(
        "Erf", "erfInv", 2 * as_column(probability) - 1
    )


def normal_density(z: ColumnOrName) -> Column:
    """Return the standard normal PDF at ``z``."""
    return F.exp(-as_column(z) * as_column(z) / 2) / math.sqrt(2 * math.pi)


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a z statistic."""
    return _zero_tiny_p_value(
        _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or null if ``dof`` is not positive."""
    dof = as_column(dof)
    ratio = F.try_divide(as_column(t) ** 2, dof)
    normal_approx = _call_special_function(
        "Erf", "erfc", F.sqrt((dof - 0.5) * F.log1p(ratio) / 2)
    )
    exact = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(F.lit(1.0), 1 + ratio), dof / 2, 0.5
    )
    return _zero_tiny_p_value(
        F.when(dof > _LARGE_DOF, normal_approx).when(dof > 0, exact)
    )


def t_critical(dof: ColumnOrName, confidence: float = 0.95) -> Column:
    """Return the critical t value for a two-sided confidence interval. Requires ``dof >= 1``."""
    upper_bound = math.tan(math.pi * confidence / 2)
    return _bisect(lambda t: t_p_value(t, dof) > 1 - confidence, 0.0, upper_bound)


def f_p_value(
    f: ColumnOrName, dof_between: ColumnOrName, dof_within: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    numerator_dof = as_column(dof_between)
    denominator_dof = as_column(dof_within)
    x = F.try_divide(denominator_dof, denominator_dof + numerator_dof * as_column(f))
    return _zero_tiny_p_value(
        _call_special_function(
            "Beta", "regularizedBeta", x, denominator_dof / 2, numerator_dof / 2
        )
    )


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    dof = as_column(dof)
    return _zero_tiny_p_value(
        _call_special_function(
            "Gamma",
            "regularizedGammaQ",
            F.when(dof > 0, dof / 2),
            as_column(statistic) / 2,
        )
    )


def kolmogorov_p_value(scaled_gap: ColumnOrName) -> Column:
    """Return the asymptotic Kolmogorov upper-tail probability, using the faster-converging of its two series."""
    x = as_column(scaled_gap)
    alternating_series = add_all(
        (-1) ** (k - 1) * F.exp(-2 * k * k * x * x) for k in range(1, 6)
    )
    theta_series = add_all(
        F.exp(F.try_divide(F.lit(-((k * math.pi) ** 2) / 8), x * x)) for k in (1, 3, 5)
    )
    small_x_p_value = 1 - F.try_divide(math.sqrt(2 * math.pi) * theta_series, x)
    return (
        F.when(x <= 0, 1.0)
        .when(x < 1, small_x_p_value)
        .otherwise(_zero_tiny_p_value(2 * alternating_series))
    )


def gamma_quantile(probability: ColumnOrName, shape: ColumnOrName) -> Column:
    """Return a quantile of the gamma distribution with scale 1."""
    probability = as_column(probability)
    shape = as_column(shape)
    upper_bound = shape + 10 * F.sqrt(shape) + 40
    return _bisect(
        lambda x: _call_special_function("Gamma", "regularizedGammaP", shape, x)
        < probability,
        0.0,
        upper_bound,
    )


def gamma_shape(log_gap: ColumnOrName) -> Column:
    """Return the maximum-likelihood estimate of the gamma shape, given ``log_gap = log(mean(x)) - mean(log(x))``."""
    gap = as_column(log_gap)
    upper_bound = F.when(gap > 0, F.try_divide(F.lit(1.0), gap))
    # Low-variance data causes catastrophic cancellation, but the series expansion is accurate to rounding error.
    expansion = upper_bound / 2 + 1 / 6 - gap / 18
    root = _bisect(
        lambda shape: F.log(shape) - _call_special_function("Gamma", "digamma", shape)
        > gap,
        upper_bound / 2,
        upper_bound,
    )
    return F.when(gap < 0.01, expansion).otherwise(root)


def beta_density(x: ColumnOrName, alpha: ColumnOrName, beta: ColumnOrName) -> Column:
    """Return the beta PDF on [0, 1], or null if it is infinite or a shape parameter is not positive."""
    x = as_column(x)
    alpha = as_column(alpha)
    beta = as_column(beta)

    def log_power(base: Column, exponent: Column) -> Column:
        return (
            F.when(exponent == 0, 0.0)
            .when(base > 0, exponent * F.log(base))
            .when(exponent > 0, float("-inf"))
        )

    log_density = (
        log_power(x, alpha - 1)
        + log_power(1 - x, beta - 1)
        - _call_special_function("Beta", "logBeta", alpha, beta)
    )
    return F.when((alpha > 0) & (beta > 0), F.exp(log_density))
