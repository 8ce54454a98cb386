"""Additive daily forecasts per series: piecewise linear trend, weekly and yearly seasonality, and holiday effects.

The components follow Taylor and Letham (2018) and are fitted with one ridge regression per series.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mercastat.operators.series import with_series_columns

_OUTPUT_COLUMNS = [
    "trend",
    "weekly",
    "yearly",
    "holiday",
    "forecast",
    "band_low",
    "band_high",
]

_NUM_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_YEARLY_HARMONICS = 10

# Prior scale of each component's coefficients, relative to the maximum absolute value of the series.
_PRIOR_SCALE = {
    "line": 100.0,
    "bend": 0.07,
    "weekly": 1.0,
    "yearly": 0.05,
    "holiday": 1.0,
}


def with_additive_forecast(
    df: DataFrame,
    date_col: str,
    value_col: str,
    holiday_col: str,
    by: Sequence[str] = (),
    coverage: float = 0.8,
) -> DataFrame:
    """Fit to the days with a non-null value, which need not be consecutive, and predict all days.

    Adds ``trend``, ``weekly``, ``yearly`` and ``holiday`` (one effect per holiday name; 0 if null), their sum
    ``forecast``, and the prediction interval ``band_low``..``band_high``. The interval covers a ``coverage`` fraction
    of the observed values and widens with the uncertainty of the fit.
    """

    def forecast_series(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        is_observed = pdf[value_col].notna().to_numpy()
        if not is_observed.any():
            return {}
        y = pdf[value_col].to_numpy(float)[is_observed]
        blocks = _build_basis(
            pdf[date_col].to_numpy("datetime64[D]").astype(float),
            is_observed,
            pdf[holiday_col],
        )
        design = np.hstack(list(blocks.values()))
        block_names = np.repeat(
            list(blocks), [block.shape[1] for block in blocks.values()]
        )
        y_scale = np.abs(y).max() or 1.0
        prior_scales = y_scale * np.array([_PRIOR_SCALE[name] for name in block_names])
        train_design = design[is_observed]

        residuals = y - y.mean()
        for _ in range(2):
            noise_std = max(residuals.std(), 1e-3 * y_scale)
            inverse = np.linalg.inv(
                train_design.T @ train_design + np.diag((noise_std / prior_scales) ** 2)
            )
            coefficients = inverse @ train_design.T @ y
            residuals = y - train_design @ coefficients

        terms = {
            name: block @ coefficients[block_names == name]
            for name, block in blocks.items()
        }
        forecast = sum(terms.values())
        leverage = ((design @ inverse) * design).sum(axis=1)
        margin = np.quantile(np.abs(residuals), coverage) * np.sqrt(1 + leverage)
        components = [
            terms["line"] + terms["bend"],
            terms["weekly"],
            terms["yearly"],
            terms["holiday"],
        ]
        return dict(
            zip(
                _OUTPUT_COLUMNS,
                [*components, forecast, forecast - margin, forecast + margin],
            )
        )

    return with_series_columns(df, date_col, by, _OUTPUT_COLUMNS, forecast_series)


def _build_basis(
    days: np.ndarray, is_observed: np.ndarray, holiday_names: pd.Series
) -> dict[str, np.ndarray]:
    time = (days - days[is_observed].min()) / max(np.ptp(days[is_observed]), 1)

    def build_fourier_terms(period: float, harmonics: int) -> np.ndarray:
        angles = (
            2 * np.pi * np.outer(days % period / period, np.arange(1, harmonics + 1))
        )
        return np.hstack([np.sin(angles), np.cos(angles)])

    return {
        "line": np.column_stack([np.ones(len(days)), time]),
        "bend": np.maximum(
            time[:, None]
            - np.linspace(0, _CHANGEPOINT_RANGE, _NUM_CHANGEPOINTS + 1)[1:],
            0,
        ),
        "weekly": build_fourier_terms(7, 3),
        "yearly": build_fourier_terms(365.25, _YEARLY_HARMONICS),
        "holiday": pd.get_dummies(holiday_names).to_numpy(float),
    }
