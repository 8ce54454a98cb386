"""Quantile binning for tree models.

Trees split only on bin edges, so rows with the same bin for every feature (a cell) are indistinguishable to them.
The number of cells is bounded by the bin counts, regardless of the size of the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mercastat.operators.quantiles import column_quantiles


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges per feature. Each bin includes its upper edge; the last bin has no upper bound."""

    edges: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], bins: int = 32) -> "Binning":
        """Fit up to ``bins`` roughly equal-frequency bins per feature, using exact quantiles as edges."""
        quantiles = column_quantiles(df, features, [i / bins for i in range(bins)])
        return cls(
            {
                name: sorted(set(edges) - {None})[1 - bins :]
                for name, edges in quantiles.items()
            }
        )

    @property
    def features(self) -> list[str]:
        """The feature names."""
        return list(self.edges)

    @property
    def columns(self) -> list[str]:
        """The names of the bin index columns."""
        return [f"_bin_{name}" for name in self.edges]

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(edges) + 1 for edges in self.edges.values())

    @property
    def max_cells(self) -> int:
        """The number of possible bin combinations."""
        return math.prod(self.shape)

    def expressions(self) -> list[str]:
        """Return one SQL expression per feature that finds its bin index by binary search."""

        def build_search(name: str, low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            edge = float(self.edges[name][mid])
            return f"if(double(`{name}`) <= {edge}D, {build_search(name, low, mid)}, {build_search(name, mid + 1, high)})"

        return [
            f"{build_search(name, 0, len(edges))} AS `_bin_{name}`"
            for name, edges in self.edges.items()
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the bin index columns. Missing values are assigned to the last bin."""
        return df.selectExpr("*", *self.expressions())

    def bins_of(self, feature: str, values: np.ndarray) -> np.ndarray:
        """Return the bin indices for a local array of ``feature`` values."""
        return np.searchsorted(self.edges[feature], values)
