"""Robust seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990) for each series in a DataFrame."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mercastat.operators.series import with_series_columns

_INNER_PASSES = 2
_ROBUSTNESS_PASSES = 15


def with_stl(
    df: DataFrame,
    period: str,
    value: str,
    cycle: int,
    by: Sequence[str] = (),
    seasonal_span: int = 7,
) -> DataFrame:
    """Add ``trend``, a slowly varying ``seasonal`` component, and ``remainder``, which absorbs outliers.

    Each series must have no gaps. The components are null for series shorter than two cycles.
    """
    trend_span = int(np.ceil(1.5 * cycle / (1 - 1.5 / seasonal_span))) | 1
    low_pass_span = (cycle + 1) | 1

    def decompose(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        y = pdf[value].to_numpy(float)
        if len(y) < 2 * cycle:
            return {}
        trend = np.zeros(len(y))
        weights = np.ones(len(y))
        subseries = np.zeros(len(y) + 2 * cycle)
        for _ in range(1 + _ROBUSTNESS_PASSES):
            for _ in range(_INNER_PASSES):
                for phase in range(cycle):
                    subseries[phase::cycle] = _loess(
                        (y - trend)[phase::cycle],
                        weights[phase::cycle],
                        seasonal_span,
                        1,
                    )
                low_pass = subseries
                for width in (cycle, cycle, 3):
                    low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
                seasonal = subseries[cycle:-cycle] - _loess(
                    low_pass, np.ones(len(y)), low_pass_span
                )
                trend = _loess(y - seasonal, weights, trend_span)
            remainder = y - trend - seasonal
            weights = _kernel_weights(
                np.abs(remainder), 6 * np.median(np.abs(remainder)) or np.inf, 2
            )
        return {"trend": trend, "seasonal": seasonal, "remainder": remainder}

    return with_series_columns(
        df, period, by, ["trend", "seasonal", "remainder"], decompose
    )


def _loess(
    y: np.ndarray, weights: np.ndarray, span: int, padding: int = 0
) -> np.ndarray:
    """Smooth by local linear regression on the ``span`` nearest points, extrapolating ``padding`` steps at each end."""
    n, width = len(y), min(span, len(y))
    positions = np.arange(-padding, n + padding)
    neighbors = np.clip(positions - span // 2, 0, n - width)[:, None] + np.arange(width)
    offset = neighbors - positions[:, None]
    bandwidth = np.abs(offset).max(axis=1, keepdims=True) + (span - width) // 2
    local_weights = _kernel_weights(np.abs(offset), bandwidth, 3) * weights[neighbors]
    total_weight = local_weights.sum(axis=1, keepdims=True)
    local_weights /= np.where(total_weight > 0, total_weight, 1)
    center = (local_weights * offset).sum(axis=1, keepdims=True)
    variance = (local_weights * (offset - center) ** 2).sum(axis=1, keepdims=True)
    slope_factor = np.divide(
        -center,
        variance,
        out=np.zeros_like(variance),
        where=np.sqrt(variance) > 0.001 * (n - 1),
    )
    smoothed = (
        local_weights * (1 + slope_factor * (offset - center)) * y[neighbors]
    ).sum(axis=1)

    # If all weights are zero, fall back to the observed value, or to the smoothed endpoint when extrapolating.
    clipped_positions = np.clip(positions, 0, n - 1)
    has_weight = total_weight[:, 0] > 0
    smoothed = np.where(has_weight, smoothed, y[clipped_positions])
    return np.where(has_weight, smoothed, smoothed[clipped_positions + padding])


def _kernel_weights(
    distance: np.ndarray, bandwidth: np.ndarray | float, power: int
) -> np.ndarray:
    """Return bisquare (power 2) or tricube (power 3) weights."""
    ratio = distance / bandwidth
    return np.where(
        ratio <= 0.001,
        1.0,
        np.where(ratio <= 0.999, (1 - np.minimum(ratio, 1) ** power) ** power, 0.0),
    )
