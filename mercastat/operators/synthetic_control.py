"""Synthetic control: estimate a unit's counterfactual as a weighted mean of donors, fitted on pre-intervention data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_series(period: str, value: str) -> Column:
    """Aggregate a unit's values into an array sorted by period. The series must have no gaps."""
    return F.sort_array(F.collect_list(F.struct(period, value)))[value]


def with_synthetic_control(
    df: DataFrame, series_col: str, donors_col: str, n_pre_periods: int
) -> DataFrame:
    """Add donor ``weights`` and the ``synthetic`` series to rows holding a treated series and an array of donor series.

    The weights are non-negative, sum to 1, and minimize the squared error over the first ``n_pre_periods`` periods.
    Rows are fitted independently, so placebo tests for any number of units run in parallel. For a row without donors,
    the weights are empty and the synthetic series is null.
    """

    def fit_unit(
        treated: list[float], donor_series: list[list[float]]
    ) -> tuple[list[float], list[float] | None]:
        if not donor_series:
            return [], None
        donors = np.array(donor_series)
        weights = _solve_min_norm_point((donors - treated)[:, :n_pre_periods])
        return weights.tolist(), (weights @ donors).tolist()

    @F.arrow_udf("weights array<double>, synthetic array<double>")
    def fit_batch(treated: pa.Array, donors: pa.Array) -> pa.Array:
        result_type = pa.struct(
            dict.fromkeys(("weights", "synthetic"), pa.list_(pa.float64()))
        )
        return pa.array(
            map(fit_unit, treated.to_pylist(), donors.to_pylist()), result_type
        )

    return df.withColumn("_twin", fit_batch(series_col, donors_col)).select(
        *df.columns, "_twin.*"
    )


def _solve_min_norm_point(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the rows, using Wolfe's finite algorithm (1976)."""
    points = points / (np.abs(points).max() or 1.0)
    weights = np.eye(len(points))[(points**2).sum(axis=1).argmin()]
    for _ in range(20 * len(points)):
        gradient = points @ (weights @ points)
        if gradient.min() >= weights @ gradient - 1e-15:
            break
        active_set = np.union1d(np.flatnonzero(weights), gradient.argmin())
        while True:
            first, rest = active_set[0], active_set[1:]
            affine_weights = np.zeros(len(points))
            affine_weights[rest] = np.linalg.lstsq(
                (points[rest] - points[first]).T, -points[first], rcond=None
            )[0]
            affine_weights[first] = 1 - affine_weights.sum()
            negative_idx = np.flatnonzero(affine_weights < 0)
            if len(negative_idx) == 0:
                weights = affine_weights
                break
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - affine_weights[negative_idx]
            )
            weights = np.maximum(
                weights + step_sizes.min() * (affine_weights - weights), 0
            )
            active_set = active_set[active_set != negative_idx[step_sizes.argmin()]]
    return weights
