"""Logistic, Poisson and negative binomial regression by maximum likelihood.

MLlib has no negative binomial family, provides no standard errors for penalized fits, and returns arbitrary
coefficients for separable data. A single Newton solver over Spark aggregations handles all of these cases.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import grid_point, linear_combination, sum_or_zero
from mercastat.functions.distributions import log_gamma, normal_critical_value
from mercastat.operators.frames import (
    collect_single_row,
    create_small_dataframe,
    with_parameters,
)
from mercastat.operators.moments import Moments, table_moments
from mercastat.operators.newton import Evaluation, maximize
from mercastat.operators.regression import INTERCEPT
from mercastat.session import materialize


@dataclass(frozen=True)
class Family:
    """A response distribution, defined by SQL expressions over the response ``y`` and the linear predictor ``eta``.

    ``score`` and ``weight`` are the first and negated second derivatives of ``log_likelihood`` with respect to ``eta``.
    """

    link: Callable[[float], float]
    inverse_link: Callable[[Column], Column]
    log_likelihood: str
    score: str
    weight: str
    log_constant: Callable[[Column], Column] | None = None


_SOFTPLUS = "(greatest(eta, 0) + log1p(exp(-abs(eta))))"
_SIGMOID = "(1 / (1 + exp(-eta)))"

BINOMIAL = Family(
    link=lambda mean: np.log(mean) - np.log1p(-mean),
    inverse_link=lambda eta: 1 / (1 + F.exp(-eta)),
    log_likelihood=f"y * eta - {_SOFTPLUS}",
    score=f"y - {_SIGMOID}",
    weight=f"{_SIGMOID} * (1 - {_SIGMOID})",
)

POISSON = Family(
    link=np.log,
    inverse_link=F.exp,
    log_likelihood="y * eta - exp(eta)",
    score="y - exp(eta)",
    weight="exp(eta)",
    log_constant=lambda y: -log_gamma(y + 1),
)

# Dispersion is fixed at 1, so the variance is mean + mean^2.
NEGATIVE_BINOMIAL = Family(
    link=np.log,
    inverse_link=F.exp,
    log_likelihood=f"y * eta - (y + 1) * {_SOFTPLUS}",
    score=f"y - (y + 1) * {_SIGMOID}",
    weight=f"(y + 1) * {_SIGMOID} * (1 - {_SIGMOID})",
)


@dataclass(frozen=True)
class GlmFit:
    """A fitted GLM. Coefficients start with the intercept and are NaN if no unique finite fit exists."""

    family: Family
    features: Sequence[str]
    moments: Moments
    coefficients: np.ndarray
    std_errors: np.ndarray
    log_likelihood: float

    @property
    def is_finite(self) -> bool:
        """Whether a unique finite fit was found."""
        return bool(np.isfinite(self.coefficients).all())

    def predict(self) -> Column:
        """Return an expression for the fitted mean of the response."""
        if not self.is_finite:
            return F.lit(None).cast("double")
        return self.family.inverse_link(
            linear_combination(
                self.features, self.coefficients[1:], self.coefficients[0]
            )
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with ``n``, ``coefficient``, ``std_error`` and the model's ``aic``."""
        aic = 2 * len(self.coefficients) - 2 * self.log_likelihood
        terms = zip([INTERCEPT, *self.features], self.coefficients, self.std_errors)
        rows = [
            (term, self.moments.n, coefficient, std_error, aic)
            for term, coefficient, std_error in terms
        ]
        return create_small_dataframe(
            spark,
            rows,
            "term string, n bigint, coefficient double, std_error double, aic double",
        )


def fit_glm(
    df: DataFrame,
    response: str,
    features: Sequence[str],
    family: Family,
    penalty: float = 0.0,
) -> GlmFit:
    """Fit a GLM by maximizing the total log-likelihood minus ``penalty / 2`` times the sum of squared slopes.

    The penalty applies on the original feature scale. The solver standardizes features so that their scale does not
    affect convergence.
    """
    names = [f"x{index}" for index in range(len(features))]
    train_df = df.select(
        *(F.col(name).cast("double") for name in [response, *features])
    ).toDF("y", *names)
    train_df = materialize(train_df.dropna())
    moments = table_moments(train_df, train_df.columns)
    back_transform = np.diag(np.r_[1.0, 1 / moments.scale[1:]])
    back_transform[0, 1:] = -moments.mean[1:] / moments.scale[1:]
    ridge = np.diag(np.r_[0.0, penalty / moments.scale[1:] ** 2])

    standardized = [
        ((F.col(x) - m) / s).alias(x)
        for x, m, s in zip(names, moments.mean[1:], moments.scale[1:])
    ]
    likelihood = _likelihood(train_df.select("y", *standardized), names, family)

    def evaluate(beta: np.ndarray) -> Evaluation:
        loglik, l2_grad = likelihood(beta), ridge @ beta
        return Evaluation(
            loglik.value - beta @ l2_grad / 2,
            loglik.gradient - l2_grad,
            loglik.information + ridge,
        )

    with np.errstate(divide="ignore"):
        initial_beta = np.r_[family.link(moments.mean[0]), np.zeros(len(features))]
    optimum = maximize(evaluate, initial_beta) if np.isfinite(initial_beta[0]) else None
    if optimum is None:
        nan_values = np.full(len(initial_beta), np.nan)
        return GlmFit(family, features, moments, nan_values, nan_values, np.nan)

    beta, evaluation = optimum
    covariance = (
        back_transform @ np.linalg.inv(evaluation.information) @ back_transform.T
    )
    log_likelihood = (
        evaluation.value + beta @ ridge @ beta / 2 + _log_constant(train_df, family)
    )
    return GlmFit(
        family,
        features,
        moments,
        back_transform @ beta,
        np.sqrt(np.diag(covariance)),
        log_likelihood,
    )


def _likelihood(
    design_df: DataFrame, features: Sequence[str], family: Family
) -> Callable[[np.ndarray], Evaluation]:
    """Return the log-likelihood as a function of the coefficients. Each call runs one Spark aggregation."""
    terms = ["1", *features]
    predictor = F.expr(
        " + ".join(f"beta[{index}] * {term}" for index, term in enumerate(terms))
    )
    exprs = [
        *features,
        f"{family.log_likelihood} AS value",
        f"{family.score} AS score",
        f"{family.weight} AS weight",
    ]
    aggregates = [
        F.sum("value"),
        F.array(*(F.expr(f"sum(score * {a})") for a in terms)),
        F.array(
            *(
                F.expr(f"sum(weight * ({min(a, b)} * {max(a, b)}))")
                for a in terms
                for b in terms
            )
        ),
    ]

    def evaluate(beta: np.ndarray) -> Evaluation:
        contributions = (
            with_parameters(design_df, "beta", beta)
            .withColumn("eta", predictor)
            .selectExpr(*exprs)
        )
        value, gradient, information = collect_single_row(
            contributions.agg(*aggregates)
        )
        return Evaluation(
            value, np.array(gradient), np.reshape(information, (len(terms), len(terms)))
        )

    return evaluate


def _log_constant(df: DataFrame, family: Family) -> float:
    if family.log_constant is None:
        return 0.0
    terms = (
        df.groupBy("y")
        .count()
        .select((F.col("count") * family.log_constant(F.col("y"))).alias("term"))
    )
    return collect_single_row(terms.agg(sum_or_zero("term")))[0]


def with_ratio_interval(
    terms: DataFrame, output_col: str, confidence: float = 0.95
) -> DataFrame:
    """Add ``exp(coefficient)``, such as an odds or hazard ratio, as ``output_col`` with its Wald interval."""
    coefficient = F.col("coefficient")
    margin = normal_critical_value(confidence) * F.col("std_error")
    return terms.withColumns(
        {
            output_col: F.exp(coefficient),
            "ci_low": F.exp(coefficient - margin),
            "ci_high": F.exp(coefficient + margin),
        }
    )


def response_curve(
    df: DataFrame, fit: GlmFit, feature: str, points: int = 100
) -> DataFrame:
    """Compute the ``predicted`` mean across one feature's observed range, holding the others at their means."""
    grid_df = df.agg(
        F.min(feature).alias("low"), F.max(feature).alias("high")
    ).selectExpr("*", f"explode(sequence(0, {points - 1})) AS step")
    inputs = dict(zip(fit.features, map(F.lit, fit.moments.mean[1:])))
    inputs[feature] = grid_point("step", points, F.col("low"), F.col("high"))
    return grid_df.withColumns(inputs).select(
        *fit.features, fit.predict().alias("predicted")
    )
