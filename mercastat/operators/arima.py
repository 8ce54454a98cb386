"""ARIMA(1,1,1) with no constant and an optional exogenous regressor, fitted per series."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mercastat.functions.distributions import normal_critical_value
from mercastat.operators.series import with_series_columns

MIN_PERIODS = 8

_OUTPUT_COLUMNS = ["predicted", "ci_low", "ci_high", "effect", "ar", "ma", "sigma2"]
_COEFFICIENT_GRID = np.linspace(-1, 1, 201)


def with_arima_forecast(
    df: DataFrame,
    period_col: str,
    value_col: str,
    is_future_col: str,
    by: Sequence[str] = (),
    regressor: str | None = None,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit to the historical periods by conditional least squares and forecast those flagged in ``is_future_col``.

    ``predicted`` is the one-step-ahead prediction in sample and the recursive forecast out of sample, where ``ci_low``
    and ``ci_high`` give its interval. ``effect`` (the regressor coefficient), ``ar``, ``ma`` and ``sigma2`` are
    constant within a series. All outputs are null for a series with fewer than ``MIN_PERIODS`` historical periods.
    """
    critical_value = normal_critical_value(confidence)

    def forecast_series(pdf: pd.DataFrame) -> dict[str, np.ndarray | float]:
        num_obs = int((~pdf[is_future_col]).sum())
        if num_obs < MIN_PERIODS:
            return {}
        y = pdf[value_col].to_numpy(float)[:num_obs]
        x = pdf[regressor].to_numpy(float) if regressor else np.zeros(len(pdf))
        effect, ar, ma = _estimate_parameters(np.diff(y), np.diff(x[:num_obs]))

        level = y - effect * x[:num_obs]
        diffs = np.diff(level)
        errors = _invert_moving_average(diffs - ar * _lag(diffs), ma)
        sigma2 = np.mean(errors**2)
        decay = ar ** np.arange(len(pdf) - num_obs)
        forecast = (
            level[-1]
            + np.cumsum((ar * diffs[-1] + ma * errors[-1]) * decay)
            + effect * x[num_obs:]
        )
        psi_weights = 1 + (ar + ma) * _lag(np.cumsum(decay))
        predicted = np.r_[np.nan, y[1:] - errors, forecast]
        margin = np.r_[
            np.full(num_obs, np.nan),
            critical_value * np.sqrt(sigma2 * np.cumsum(psi_weights**2)),
        ]
        return dict(
            zip(
                _OUTPUT_COLUMNS,
                [
                    predicted,
                    predicted - margin,
                    predicted + margin,
                    effect,
                    ar,
                    ma,
                    sigma2,
                ],
            )
        )

    return with_series_columns(df, period_col, by, _OUTPUT_COLUMNS, forecast_series)


def _estimate_parameters(
    diffs: np.ndarray, regressor_diffs: np.ndarray
) -> tuple[float, float, float]:
    """Grid-search (ar, ma) over [-1, 1] x [-1, 1] with two refinements, solving for the effect in closed form.

    The squared error often has several local minima, and a grid search avoids getting stuck in them.
    """
    inputs = np.column_stack(
        [diffs, _lag(diffs), regressor_diffs, _lag(regressor_diffs)]
    )
    ar = ma = 0.0
    for radius in (1, 2e-2, 4e-4):
        ar_grid = np.clip(ar + radius * _COEFFICIENT_GRID, -1, 1)[:, None]
        ma_grid = np.clip(ma + radius * _COEFFICIENT_GRID, -1, 1)
        filtered = _invert_moving_average(inputs[:, :, None], ma_grid)
        gram = np.einsum("tim,tjm->ijm", filtered, filtered)
        yy, xy, xx = (
            gram[a, b]
            - ar_grid * (gram[a, b + 1] + gram[a + 1, b])
            + ar_grid**2 * gram[a + 1, b + 1]
            for a, b in ((0, 0), (0, 2), (2, 2))
        )
        effects = np.divide(xy, xx, out=np.zeros_like(xy), where=xx > 0)
        l2_penalty = 1e-12 * (1 + diffs @ diffs) * (ar_grid**2 + ma_grid**2)
        ar_index, ma_index = np.unravel_index(
            (yy - effects * xy + l2_penalty).argmin(), yy.shape
        )
        effect = effects[ar_index, ma_index]
        ar = ar_grid[ar_index, 0]
        ma = ma_grid[ma_index]
    return float(effect), float(ar), float(ma)


def _invert_moving_average(values: np.ndarray, ma: np.ndarray | float) -> np.ndarray:
    """Solve e(t) + ma * e(t - 1) = values(t) along the first axis."""
    errors = [0.0]
    for value in values:
        errors.append(value - ma * errors[-1])
    return np.array(errors[1:])


def _lag(values: np.ndarray) -> np.ndarray:
    return np.r_[0.0, values][:-1]
