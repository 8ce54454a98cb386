"""Means and centered cross-products, the sufficient statistics for linear methods, computed in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ROUNDING_TOLERANCE
from mercastat.operators.frames import collect_bounded


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centered cross-products)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / max(n, 1)
        return Moments(
            n,
            self.mean + weight * delta,
            self.scatter + other.scatter + self.n * weight * np.outer(delta, delta),
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column, exactly 0 for a constant column."""
        stddev = np.sqrt(np.maximum(np.diag(self.scatter), 0) / max(self.n, 1))
        return np.where(stddev > ROUNDING_TOLERANCE * np.abs(self.mean), stddev, 0.0)

    @property
    def scale(self) -> np.ndarray:
        """The divisor for standardization: the standard deviation, or 1 for a constant column."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix. All entries for a constant column are 0."""
        inverse_scale = (self.deviation > 0) / self.scale
        return self.scatter / max(self.n, 1) * np.outer(inverse_scale, inverse_scale)

    def transformed(
        self, matrix: np.ndarray, offset: np.ndarray | float = 0.0
    ) -> "Moments":
        """Return the moments after the affine transformation ``matrix @ row + offset``."""
        return Moments(
            self.n, matrix @ self.mean + offset, matrix @ self.scatter @ matrix.T
        )

    def select(self, indexes: Sequence[int]) -> "Moments":
        """Return the moments of the columns at ``indexes``, in the given order."""
        return Moments(
            self.n, self.mean[list(indexes)], self.scatter[np.ix_(indexes, indexes)]
        )

    def regress_first(self) -> tuple[float, np.ndarray]:
        """Regress the first column on the others and return the intercept and slopes.

        If the system is rank-deficient, uses the minimum-norm solution for the standardized columns.
        """
        correlation = self.correlation
        standardized_slopes = np.linalg.lstsq(
            correlation[1:, 1:], correlation[1:, 0], rcond=1e-11
        )[0]
        slopes = standardized_slopes * self.scale[0] / self.scale[1:]
        return float(self.mean[0] - slopes @ self.mean[1:]), slopes


def grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of each group, skipping rows with missing values.

    Results are collected to the driver, so the number of groups must be small.
    """
    pairs = combinations_with_replacement(columns, 2)
    means = F.expr(f"array({', '.join(f'avg(`{name}`)' for name in columns)})")
    covariances = F.expr(
        f"array({', '.join(f'covar_pop(`{a}`, `{b}`)' for a, b in pairs)})"
    )
    summary = (
        df.dropna(subset=list(columns))
        .groupBy(*by)
        .agg(F.count("*").alias("_n"), means, covariances)
    )
    moments_by_group = {}
    for *key, n, mean, covariance in collect_bounded(summary.filter("_n > 0")):
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = covariance
        moments_by_group[tuple(key)] = Moments(
            n, np.array(mean), n * (upper + np.triu(upper, 1).T)
        )
    return moments_by_group


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the whole DataFrame, skipping rows with missing values."""
    return grouped_moments(df, columns, []).get((), Moments.empty(len(columns)))


def with_indicators(
    moments_by_level: Mapping[str, Moments], levels: Sequence[str], num_columns: int
) -> Moments:
    """Pool per-level moments of ``num_columns`` columns, appending a 0/1 indicator column for each of ``levels``.

    An indicator is constant within a level, so the wide one-hot encoded table never has to be materialized.
    """
    embedding = np.eye(num_columns + len(levels), num_columns)
    total = Moments.empty(num_columns + len(levels))
    for level, moments in sorted(moments_by_level.items()):
        total += moments.transformed(
            embedding,
            np.r_[np.zeros(num_columns), [level == other for other in levels]],
        )
    return total
