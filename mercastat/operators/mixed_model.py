"""Linear mixed model with a random intercept per group, fitted by restricted maximum likelihood (REML).

The likelihood depends on the data only through per-group moments, and groups of equal size have the same weight. Spark
therefore aggregates by group and then by group size, which leaves at most sqrt(2n) rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import linear_combination
from mercastat.operators.frames import summarize
from mercastat.operators.moments import Moments, grouped_moments
from mercastat.operators.regression import LinearFit, fit_linear
from mercastat.session import materialize

_RATIO_GRID = np.r_[0.0, np.logspace(-10, 6, 65)]


@dataclass(frozen=True)
class MixedFit:
    """A fitted mixed model: fixed effects, variance components (NaN if undefined), pooled fit and group effects."""

    intercept: float
    slopes: np.ndarray
    group_variance: float
    residual_variance: float
    pooled: LinearFit
    effects: DataFrame


def fit_random_intercepts(
    df: DataFrame, target: str, features: Sequence[str], group: str
) -> MixedFit:
    """Fit a random-intercept model in two passes over the data.

    The result's ``effects`` holds each group's size ``n`` and best linear unbiased prediction (BLUP) ``effect``.
    """
    columns = [target, *features]
    complete_rows = df.dropna(subset=[group, *columns])
    pooled = fit_linear(complete_rows, target, features)
    groups = materialize(
        summarize(
            complete_rows,
            [group],
            n=F.count("*"),
            **{name: F.avg(name) for name in columns}
        )
    )
    if not pooled.residual_variance > 0:
        variance = pooled.residual_variance
        effects = groups.select(
            group, "n", F.when(F.lit(variance == 0), 0.0).alias("effect")
        )
        return MixedFit(
            pooled.intercept, pooled.slopes, variance, variance, pooled, effects
        )

    likelihood = _ProfileLikelihood(
        pooled.moments, grouped_moments(groups, columns, ["n"])
    )
    has_multiple_groups = likelihood.group_counts.sum() > 1
    ratio = likelihood.best_ratio() if has_multiple_groups else 0.0
    centered_coefficients, residual_variance = likelihood.fixed_effects(ratio)
    slopes = centered_coefficients[1:]
    intercept = (
        centered_coefficients[0]
        + pooled.moments.mean[0]
        - slopes @ pooled.moments.mean[1:]
    )
    shrinkage = ratio * F.col("n") / (1 + ratio * F.col("n"))
    effect = shrinkage * (
        F.col(target) - linear_combination(features, slopes, intercept)
    )
    effects = groups.select(group, "n", effect.alias("effect"))
    group_variance = ratio * residual_variance if has_multiple_groups else np.nan
    return MixedFit(
        intercept, slopes, group_variance, residual_variance, pooled, effects
    )


class _ProfileLikelihood:
    """The restricted likelihood as a function of the ratio of group variance to residual variance.

    Cross-product matrices use the column order (target, 1, features), with target and features centered.
    """

    def __init__(self, total: Moments, means_by_size: dict[tuple, Moments]) -> None:
        embedding = np.delete(np.eye(len(total.mean) + 1), 1, axis=1)
        offset = np.eye(len(embedding))[1] - embedding @ total.mean
        augmented = [
            moments.transformed(embedding, offset) for moments in means_by_size.values()
        ]
        self.sizes = np.array([size for (size,) in means_by_size], dtype=float)
        self.group_counts = np.array([moments.n for moments in augmented])
        self.between = np.stack(
            [m.scatter + m.n * np.outer(m.mean, m.mean) for m in augmented], axis=-1
        )
        self.within = total.transformed(embedding).scatter - self.between @ self.sizes
        self.within[1, :] = self.within[:, 1] = 0.0
        self.dof = total.n - len(total.mean)

    def _weights(self, ratio: float) -> np.ndarray:
        return self.sizes / (1 + self.sizes * ratio)

    def _products(self, ratio: float) -> np.ndarray:
        return self.within + self.between @ self._weights(ratio)

    def fixed_effects(self, ratio: float) -> tuple[np.ndarray, float]:
        """Return the generalized least-squares coefficients and the residual variance."""
        products = self._products(ratio)
        coefficients = np.linalg.solve(products[1:, 1:], products[1:, 0])
        return coefficients, max(
            (products[0, 0] - coefficients @ products[1:, 0]) / self.dof, 1e-300
        )

    def deviance(self, ratio: float) -> float:
        """Return -2 times the restricted log-likelihood, up to a constant."""
        log_det = (
            self.group_counts @ np.log1p(self.sizes * ratio)
            + np.linalg.slogdet(self._products(ratio)[1:, 1:])[1]
        )
        return self.dof * np.log(self.fixed_effects(ratio)[1]) + log_det

    def deviance_slope(self, ratio: float) -> float:
        """Return the derivative of :meth:`deviance` with respect to the variance ratio."""
        coefficients, variance = self.fixed_effects(ratio)
        d_products = -self.between @ self._weights(ratio) ** 2
        residual = np.r_[1.0, -coefficients]
        d_log_det = np.trace(
            np.linalg.solve(self._products(ratio)[1:, 1:], d_products[1:, 1:])
        )
        return (
            residual @ d_products @ residual / variance
            + self.group_counts @ self._weights(ratio)
            + d_log_det
        )

    def best_ratio(self) -> float:
        """Find the variance ratio that minimizes the deviance.

        Runs a grid search, then bisects on the derivative between the neighbors of the best grid point.
        """
        best_index = int(np.argmin([self.deviance(ratio) for ratio in _RATIO_GRID]))
        low = _RATIO_GRID[max(best_index - 1, 0)]
        high = _RATIO_GRID[min(best_index + 1, len(_RATIO_GRID) - 1)]
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if self.deviance_slope(middle) < 0 else (low, middle)
            )
        return float(low)
