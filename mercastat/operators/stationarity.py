"""Augmented Dickey-Fuller (ADF) unit root test for each time series in a DataFrame."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all
from mercastat.functions.distributions import normal_cdf

# Asymptotic 5% critical value for the test with a constant term.
CRITICAL_VALUE = -2.8615

# MacKinnon (1994) polynomial coefficients for the z-score of the p-value, and the range where each applies.
_LOWER_TAIL = (2.1659, 1.4412, 0.038269)
_UPPER_TAIL = (1.7339, 0.93202, -0.12745, -0.010368)
_TAU_MIN = -18.83
_TAU_STAR = -1.61
_TAU_MAX = 2.74


def unit_root_tests(
    df: DataFrame, period: str, value: str, by: Sequence[str] = (), max_lags: int = 12
) -> DataFrame:
    """Run the ADF test on each series and its first difference, labeled "level" and "change" in ``series``.

    Returns ``lags`` (selected by AIC), ``n_observations``, ``adf_stat``, ``is_stationary`` and ``p_value``. All are
    null if every candidate regression is degenerate.
    """

    def run_tests(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(period)[value].to_numpy(float)
        keys = pdf[list(by)].iloc[0]
        return pd.DataFrame(
            [
                (*keys, "level", *_adf_test(y, max_lags)),
                (*keys, "change", *_adf_test(np.diff(y), max_lags)),
            ]
        )

    schema = df.selectExpr(
        *by, "'' AS series", "0 AS lags", "0 AS n_observations", "0D AS adf_stat"
    ).schema
    results_df = df.groupBy(*by).applyInPandas(run_tests, schema.toNullable())
    statistic = F.col("adf_stat")
    return results_df.withColumns(
        {"is_stationary": statistic < CRITICAL_VALUE, "p_value": _p_value(statistic)}
    )


def _adf_test(
    y: np.ndarray, max_lags: int
) -> tuple[int | None, int | None, float | None]:
    n_common_obs = len(y) - 1 - max_lags
    fits = {
        lags: _fit_adf_regression(y, lags, n_common_obs) for lags in range(max_lags + 1)
    }
    aic_by_lags = {
        lags: n_common_obs * np.log(fit[0]) + 2 * lags
        for lags, fit in fits.items()
        if fit
    }
    if not aic_by_lags:
        return None, None, None
    lags = min(aic_by_lags, key=aic_by_lags.get)
    n_obs = len(y) - 1 - lags
    return lags, n_obs, _fit_adf_regression(y, lags, n_obs)[1]


def _fit_adf_regression(
    y: np.ndarray, lags: int, n_obs: int
) -> tuple[float, float] | None:
    """Fit the last ``n_obs`` differences; return the RSS and lagged-level t-statistic, or ``None`` if degenerate."""
    if n_obs <= lags + 2:
        return None
    diffs = np.diff(y)
    lagged_diffs = [diffs[-n_obs - lag : -lag] for lag in range(1, lags + 1)]
    design = np.column_stack([y[-n_obs - 1 : -1], *lagged_diffs, diffs[-n_obs:]])
    design -= design.mean(axis=0)
    design, response = design[:, :-1], design[:, -1]
    if np.linalg.matrix_rank(design, rtol=1e-10) <= lags:
        return None
    pseudoinverse = np.linalg.pinv(design)
    rss = float(((response - design @ (pseudoinverse @ response)) ** 2).sum())
    if rss < 1e-9:
        return None
    std_error = np.sqrt(
        rss / (n_obs - lags - 2) * (pseudoinverse[0] @ pseudoinverse[0])
    )
    return rss, float(pseudoinverse[0] @ response / std_error)


def _p_value(statistic: Column) -> Column:
    lower, upper = (
        add_all(c * statistic**n for n, c in enumerate(coefs))
        for coefs in (_LOWER_TAIL, _UPPER_TAIL)
    )
    z_score = F.when(statistic <= _TAU_STAR, lower).otherwise(upper)
    return (
        F.when(statistic < _TAU_MIN, 0.0)
        .when(statistic > _TAU_MAX, 1.0)
        .otherwise(normal_cdf(z_score))
    )
