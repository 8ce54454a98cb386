"""Ordinary least squares with standard inference and diagnostics. Fitting takes a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import (
    add_all,
    explode_range,
    grid_point,
    linear_combination,
)
from mercastat.functions.distributions import t_p_value
from mercastat.operators.frames import join_summary, create_small_dataframe, summarize
from mercastat.operators.moments import Moments, table_moments

INTERCEPT = "intercept"

# Features are considered collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-11

# Unexplained variance below this fraction of the target's variance is treated as rounding error in a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit with an intercept. All derived values are null if the solution is not unique."""

    target: str
    features: Sequence[str]
    moments: Moments

    @cached_property
    def is_unique(self) -> bool:
        """Whether the solution is unique, i.e. the features are not collinear."""
        return bool(
            np.linalg.eigvalsh(self.moments.correlation[1:, 1:]).min()
            > COLLINEARITY_TOLERANCE
        )

    @cached_property
    def inverse_scatter(self) -> np.ndarray:
        """The inverse of the features' scatter matrix (centered cross-products)."""
        correlation = self.moments.correlation[1:, 1:]
        scale = self.moments.scale[1:]
        if not self.is_unique:
            return np.full_like(correlation, np.nan)
        return np.linalg.inv(correlation) / np.outer(scale, scale) / self.moments.n

    @property
    def slopes(self) -> np.ndarray:
        """One coefficient per feature, on the feature's original scale."""
        return (
            self.inverse_scatter
            @ self.moments.scatter[1:, 0]
            * (self.moments.deviation[0] > 0)
        )

    @property
    def intercept(self) -> float:
        """The prediction when all features are 0."""
        return float(self.moments.mean[0] - self.slopes @ self.moments.mean[1:])

    @property
    def r_squared(self) -> float:
        """The fraction of the target's variance explained by the fit."""
        if self.moments.deviation[0] == 0:
            return np.nan
        explained = float(
            self.slopes @ self.moments.scatter[1:, 0] / self.moments.scatter[0, 0]
        )
        return 1.0 if explained > 1 - _PERFECT_FIT_TOLERANCE else explained

    @property
    def dof(self) -> int:
        """The residual degrees of freedom."""
        return self.moments.n - len(self.features) - 1

    @property
    def residual_variance(self) -> float:
        """The residual sum of squares divided by the residual degrees of freedom."""
        if self.dof <= 0 or not self.is_unique:
            return np.nan
        return float(
            np.nan_to_num(1 - self.r_squared) * self.moments.scatter[0, 0] / self.dof
        )

    def centered_features(self) -> list[Column]:
        """Return the mean-centered feature columns."""
        return [
            F.col(name) - float(mean)
            for name, mean in zip(self.features, self.moments.mean[1:])
        ]

    def predict(self, **overrides: float) -> Column:
        """Return the fitted value, optionally with some features set to fixed values."""
        if not self.is_unique:
            return F.lit(None).cast("double")
        inputs = [
            F.lit(overrides[name]) if name in overrides else name
            for name in self.features
        ]
        return linear_combination(inputs, self.slopes, self.intercept)

    def leverage(self) -> Column:
        """Return each row's diagonal element of the hat matrix."""
        if not self.is_unique:
            return F.lit(None).cast("double")
        centered = self.centered_features()
        cholesky_factor = np.linalg.cholesky(self.inverse_scatter).T
        return (
            add_all(linear_combination(centered, row) ** 2 for row in cholesky_factor)
            + 1 / self.moments.n
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per ``term``.

        Includes ``coefficient``, ``std_error``, ``t_stat``, ``p_value``, ``vif``, ``n`` and ``r_squared``.
        """
        n = self.moments.n
        mean = self.moments.mean[1:]
        inverse = self.inverse_scatter
        std_errors = np.sqrt(
            self.residual_variance
            * np.r_[1 / max(n, 1) + mean @ inverse @ mean, np.diag(inverse)]
        )
        vifs = np.r_[np.nan, np.diag(inverse) * np.diag(self.moments.scatter)[1:]]
        terms = zip(
            [INTERCEPT, *self.features],
            np.r_[self.intercept, self.slopes],
            std_errors,
            vifs,
        )
        schema = "term string, coefficient double, std_error double, vif double, n bigint, r_squared double"
        return (
            create_small_dataframe(
                spark, [(*term, n, self.r_squared) for term in terms], schema
            )
            .withColumn("t_stat", F.try_divide("coefficient", "std_error"))
            .withColumn("p_value", t_p_value("t_stat", F.lit(self.dof)))
            .select(
                "term",
                "coefficient",
                "std_error",
                "t_stat",
                "p_value",
                "vif",
                "n",
                "r_squared",
            )
        )


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Regress ``target`` on ``features``, ignoring rows with a null in any of these columns."""
    return LinearFit(target, features, table_moments(df, [target, *features]))


def with_influence(df: DataFrame, fit: LinearFit) -> DataFrame:
    """Add ``predicted``, ``residual``, ``leverage``, ``cooks_distance`` and ``is_influential`` (above 4/n)."""
    scaled_mse = float(np.nan_to_num((len(fit.features) + 1) * fit.residual_variance))
    one_minus_h = F.when(F.col("leverage") < 1 - 1e-10, 1 - F.col("leverage"))
    return (
        df.withColumns({"predicted": fit.predict(), "leverage": fit.leverage()})
        .withColumn("residual", F.col(fit.target) - F.col("predicted"))
        .withColumn(
            "cooks_distance",
            F.try_divide(
                F.col("residual") ** 2 * F.col("leverage"), scaled_mse * one_minus_h**2
            ),
        )
        .withColumn("is_influential", F.col("cooks_distance") * fit.moments.n > 4)
    )


def clustered_standard_errors(
    df: DataFrame, fit: LinearFit, cluster_col: str
) -> DataFrame:
    """Compute cluster-robust (sandwich) standard errors of the slopes, allowing for within-cluster correlation.

    Returns one row per ``term`` with ``n_clusters`` and ``clustered_se``, corrected for small cluster and row counts.
    """
    residual = F.col(fit.target) - fit.predict()
    centered = fit.centered_features()
    influences = {
        name: F.sum(residual * linear_combination(centered, np.nan_to_num(row)))
        for name, row in zip(fit.features, fit.inverse_scatter)
    }
    correction = F.try_divide(
        F.count("*") * float(fit.moments.n - 1), (F.count("*") - 1) * float(fit.dof)
    )
    has_residual_variance = int(fit.residual_variance > 0)
    std_errors = {
        name: F.sqrt(correction * F.sum(F.col(name) ** 2)) * has_residual_variance
        for name in fit.features
    }
    summary_df = summarize(
        summarize(df, [cluster_col], **influences),
        n_clusters=F.count("*"),
        **std_errors
    )
    return summary_df.unpivot("n_clusters", list(fit.features), "term", "clustered_se")


def line_points(
    lines_df: DataFrame, df: DataFrame, feature: str, num_points: int = 50
) -> DataFrame:
    """Compute ``predicted`` from each line's ``intercept`` and ``slope`` over the range of ``feature`` in ``df``."""
    bounds_df = summarize(df, low=F.min(feature), high=F.max(feature))
    grid_df = join_summary(lines_df, bounds_df).withColumn(
        "step", explode_range(0, num_points - 1)
    )
    x = grid_point("step", num_points, F.col("low"), F.col("high"))
    predicted = F.col("intercept") + F.col("slope") * x
    return grid_df.select(
        *lines_df.drop("intercept", "slope").columns,
        x.alias(feature),
        predicted.alias("predicted")
    )
