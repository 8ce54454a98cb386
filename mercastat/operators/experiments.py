"""Power analysis, covariate balance checks and significance testing for A/B experiments."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.distributions import normal_cdf, normal_critical_value
from mercastat.operators.mean_tests import welch_test
from mercastat.operators.rate_tests import with_two_proportion_test

ARM_COUNTS = ("n_a", "n_b", "converted_a", "converted_b")


def required_sample_size(
    effect_size: Column, power: float = 0.8, alpha: float = 0.05
) -> Column:
    """Return the sample size per arm needed for a two-sided two-sample t-test to reach ``power``.

    Uses the normal approximation with Guenther's correction for estimated variance; accurate to within one row.
    """
    z = normal_critical_value(1 - alpha)
    n = F.ceil(
        F.try_divide(F.lit(2 * (z + NormalDist().inv_cdf(power)) ** 2), effect_size**2)
        + z * z / 4
    )
    return F.when(n < 2, 2).otherwise(n)


def power_at(effect_size: Column, n_per_arm: Column, alpha: float = 0.05) -> Column:
    """Return the power of a two-sided two-sample t-test; the inverse of :func:`required_sample_size`."""
    z = normal_critical_value(1 - alpha)
    noncentrality = effect_size * F.sqrt((n_per_arm - z * z / 4) / 2)
    return normal_cdf(noncentrality - z) + normal_cdf(-noncentrality - z)


def covariate_balance(
    df: DataFrame,
    covariates: Sequence[str],
    treated: str,
    by: Sequence[str] = (),
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare treated (``_a``) and control (``_b``) rows on every ``covariate``.

    Adds ``overall_mean``, the absolute standardized mean difference ``smd`` and ``is_imbalanced`` to Welch's test.
    """
    long_df = df.unpivot([*by, treated], list(covariates), "covariate", "value")
    test_results = welch_test(long_df, "value", F.col(treated), [*by, "covariate"])
    pooled_sd = F.sqrt((F.col("var_a") + F.col("var_b")) / 2)
    overall_mean = F.expr(
        "try_divide(coalesce(n_a * mean_a, 0) + coalesce(n_b * mean_b, 0), n_a + n_b)"
    )
    smd = F.when(pooled_sd == 0, 0.0).otherwise(
        F.try_divide(F.abs(F.col("mean_a") - F.col("mean_b")), pooled_sd)
    )
    return test_results.withColumns(
        {"overall_mean": overall_mean, "smd": smd, "is_imbalanced": smd > tolerance}
    )


def with_conversion_test(counts: DataFrame) -> DataFrame:
    """Add ``rate_a``, ``rate_b``, ``z_stat`` and ``p_value`` to a DataFrame with the ``ARM_COUNTS`` columns."""
    rates = {
        f"rate_{arm}": F.try_divide(f"converted_{arm}", f"n_{arm}") for arm in "ab"
    }
    return with_two_proportion_test(
        counts.withColumns(rates), "converted_a", "n_a", "converted_b", "n_b"
    )


def peeking_curve(
    counts: DataFrame, period: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Test the cumulative ``ARM_COUNTS`` after each period and flag the first nominally significant result."""
    cumulative_window = Window.partitionBy(*by).orderBy(period)
    totals = counts.select(
        *by,
        period,
        *(F.sum(name).over(cumulative_window).alias(name) for name in ARM_COUNTS),
    )
    first_significant = F.min(F.when(F.col("p_value") < alpha, F.col(period))).over(
        cumulative_window
    )
    return with_conversion_test(totals).withColumn(
        "is_first_significant", F.col(period).eqNullSafe(first_significant)
    )
