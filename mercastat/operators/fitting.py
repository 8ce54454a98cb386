"""Maximum-likelihood fitting of normal, lognormal and gamma distributions to positive values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.distributions import (
    gamma_quantile,
    gamma_shape,
    log_gamma,
    normal_density,
    normal_quantile,
)
from mercastat.functions.estimates import has_variation
from mercastat.operators.frames import summarize


def fit_distributions(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and ``distribution`` with ``n``, ``param_1``, ``param_2`` and ``log_likelihood``.

    The parameters are mean and standard deviation (normal), their log-scale equivalents (lognormal), or shape and scale
    (gamma). All three are fitted in one pass. Parameters are null for groups with fewer than two distinct values.
    """
    log_value = F.log(column)
    moments = {
        "mean": F.avg(column),
        "sd": F.stddev_pop(column),
        "log_mean": F.avg(log_value),
        "log_sd": F.stddev_pop(log_value),
    }
    valid_moments = {
        name: F.when(has_variation(column), moment) for name, moment in moments.items()
    }
    n, mean, sd, log_mean, log_sd, shape = map(F.col, ["n", *moments, "shape"])

    def normal_entropy(stddev: Column) -> Column:
        return F.log(stddev) + math.log(2 * math.pi * math.e) / 2

    gamma_mean_log_density = (
        (shape - 1) * log_mean - shape - shape * F.log(mean / shape) - log_gamma(shape)
    )
    stacked_fits = F.stack(
        F.lit(3),
        *(F.lit("normal"), mean, sd, -n * normal_entropy(sd)),
        *(
            F.lit("lognormal"),
            log_mean,
            log_sd,
            -n * (normal_entropy(log_sd) + log_mean),
        ),
        *(F.lit("gamma"), shape, mean / shape, F.col("gamma_likelihood")),
    )
    return (
        summarize(df.filter(F.col(column) > 0), by, n=F.count("*"), **valid_moments)
        .withColumn("shape", gamma_shape(F.log(mean) - log_mean))
        .withColumn("gamma_likelihood", n * gamma_mean_log_density)
        .select(
            *by,
            "n",
            stacked_fits.alias("distribution", "param_1", "param_2", "log_likelihood"),
        )
        .select(*by, "distribution", "n", "param_1", "param_2", "log_likelihood")
    )


def fitted_quantile(probability: Column) -> Column:
    """Return the quantile of the distribution described by a row of :func:`fit_distributions`."""
    normal = F.col("param_1") + F.col("param_2") * normal_quantile(probability)
    return _by_distribution(
        normal, F.exp(normal), F.col("param_2") * gamma_quantile(probability, "param_1")
    )


def fitted_density(x: Column) -> Column:
    """Return the density at a positive ``x`` of the distribution described by a row of :func:`fit_distributions`."""
    param_1 = F.col("param_1")
    param_2 = F.col("param_2")
    return _by_distribution(
        normal_density((x - param_1) / param_2) / param_2,
        normal_density((F.log(x) - param_1) / param_2) / (param_2 * x),
        F.exp(
            (param_1 - 1) * F.log(x)
            - x / param_2
            - param_1 * F.log(param_2)
            - log_gamma(param_1)
        ),
    )


def _by_distribution(normal: Column, lognormal: Column, gamma: Column) -> Column:
    distribution = F.col("distribution")
    return (
        F.when(distribution == "normal", normal)
        .when(distribution == "lognormal", lognormal)
        .otherwise(gamma)
    )
