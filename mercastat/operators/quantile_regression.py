"""Linear quantile regression for multiple quantiles at once, with a bounded optimality gap.

Each iteration bins the rows by feature and by residual from the current fit, with finer bins for smaller residuals.
No bin mixes residual signs, so the bins give the exact loss of the current fit. By Jensen's inequality, the optimal
fit to the bin means gives a lower bound on the loss over all rows. That fit is the next candidate, and iteration stops
when the loss meets the bound. This usually takes three or four passes, while reweighted least squares needs dozens.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import constant_array
from mercastat.functions.distributions import normal_critical_value
from mercastat.operators.frames import create_small_dataframe, summarize
from mercastat.operators.regression import LinearFit

_FEATURE_BINS_PER_STDDEV = 6
_RESIDUAL_BINS_PER_LOG_UNIT = 3
_RESIDUAL_RESOLUTION = 1e-3
_MAX_PASSES = 12

_SCHEMA = "quantile double, intercept double, slope double, mean_loss double, slope_low double, slope_high double"


def fit_quantile_regression(
    df: DataFrame,
    ols_fit: LinearFit,
    quantiles: Sequence[float],
    tolerance: float = 1e-5,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit each ``quantile``, starting from a single-feature least-squares fit. ``df`` is scanned once per iteration.

    Returns ``intercept``, ``slope``, ``mean_loss`` (within relative ``tolerance`` of its minimum) and the kernel
    sandwich confidence interval ``slope_low``..``slope_high``. All are null if the feature has zero variance.
    """
    spark, (feature,) = df.sparkSession, ols_fit.features
    if not ols_fit.is_unique:
        return create_small_dataframe(
            spark, [(quantile, *[None] * 5) for quantile in quantiles], _SCHEMA
        )

    mean_y, mean_x = ols_fit.moments.mean
    scale_y, scale_x = ols_fit.moments.scale
    scaled_df = df.select(
        (F.col(feature) - mean_x) / scale_x, (F.col(ols_fit.target) - mean_y) / scale_y
    ).toDF("x", "y")
    active_fits = [
        (float(quantile), 0.0, float(ols_fit.moments.correlation[0, 1]), 1.0)
        for quantile in quantiles
    ]
    converged_fits = []
    for iteration in range(_MAX_PASSES):
        evaluated_fits = _evaluate_fits(
            scaled_df.dropna(), active_fits, resolution=1.5 ** max(0, iteration - 3)
        ).collect()
        active_fits = []
        for fit in evaluated_fits:
            if fit.loss - fit.bound > tolerance * fit.bound + 1e-13:
                active_fits.append(
                    (fit.quantile, fit.next_intercept, fit.next_slope, fit.loss)
                )
                continue
            slope, margin = (
                np.array(
                    [fit.slope, normal_critical_value(confidence) * fit.slope_error]
                )
                * scale_y
                / scale_x
            )
            intercept = mean_y + fit.intercept * scale_y - slope * mean_x
            converged_fits.append(
                (
                    fit.quantile,
                    intercept,
                    slope,
                    fit.loss * scale_y,
                    slope - margin,
                    slope + margin,
                )
            )
        if not active_fits:
            return create_small_dataframe(spark, sorted(converged_fits), _SCHEMA)
    raise RuntimeError(
        f"no convergence for the quantiles {[fit[0] for fit in active_fits]}"
    )


def _evaluate_fits(df: DataFrame, fits: list[tuple], resolution: float) -> DataFrame:
    """Return each fit's loss, a lower bound on the optimal loss, and the coefficients that attain it on the bins."""
    candidates = constant_array(fits, "array<double>")
    residual = f"(y - line[1] - line[2] * x) / (line[3] * {_RESIDUAL_RESOLUTION}D)"
    bin_keys = [
        F.expr(f"floor(asinh(x) * {_FEATURE_BINS_PER_STDDEV * resolution}D)").alias(
            "column"
        ),
        F.expr(
            f"floor(signum({residual}) * log1p(abs({residual})) * {_RESIDUAL_BINS_PER_LOG_UNIT * resolution}D)"
        ),
    ]
    exploded_df = df.select("*", F.posexplode(candidates).alias("index", "line"))
    bins_df = summarize(
        exploded_df, ["index", *bin_keys], n=F.count("*"), x=F.avg("x"), y=F.avg("y")
    )

    def evaluate_fit(pdf: pd.DataFrame) -> pd.DataFrame:
        quantile, intercept, slope, _ = fits[pdf["index"].iloc[0]]
        design = np.column_stack([np.ones(len(pdf)), pdf["x"]])
        y = pdf["y"].to_numpy()
        weights = (pdf["n"] / pdf["n"].sum()).to_numpy()
        best_coefs = _minimize_loss(design * weights[:, None], y * weights, quantile)
        residuals = y - design @ [intercept, slope]
        losses = [
            weights @ np.maximum(quantile * r, (quantile - 1) * r)
            for r in (residuals, y - design @ best_coefs)
        ]
        std_error = _slope_standard_error(
            design, residuals, weights, quantile, pdf["n"].sum()
        )
        return pd.DataFrame(
            [[quantile, intercept, slope, *losses, *best_coefs, std_error]]
        )

    output_cols = [
        "quantile",
        "intercept",
        "slope",
        "loss",
        "bound",
        "next_intercept",
        "next_slope",
        "slope_error",
    ]
    bins_by_fit = bins_df.select("index", "n", "x", "y").groupBy("index")
    return bins_by_fit.applyInPandas(
        evaluate_fit, ", ".join(f"{name} double" for name in output_cols)
    )


def _minimize_loss(design: np.ndarray, y: np.ndarray, quantile: float) -> np.ndarray:
    """Solve the dual linear program, max y'a with X'a = (1 - q) X'1 and 0 <= a <= 1, by an interior-point method."""
    coefs = np.linalg.lstsq(design, y, rcond=None)[0]
    residuals = y - design @ coefs
    a = np.full(len(y), 1 - quantile)
    slack = np.full(len(y), quantile)
    pos_resid, neg_resid = (
        np.maximum(r, 0) + np.abs(residuals).mean() for r in (residuals, -residuals)
    )
    for _ in range(200):
        duality_gap = a @ neg_resid + slack @ pos_resid
        if duality_gap < 1e-14:
            break
        weights = 1 / (neg_resid / a + pos_resid / slack)
        rhs = y - design @ coefs + 0.05 * duality_gap / len(y) * (1 / a - 1 / slack)
        d_coefs = np.linalg.lstsq(
            design * np.sqrt(weights)[:, None], rhs * np.sqrt(weights), rcond=1e-15
        )[0]
        d_a = weights * (rhs - design @ d_coefs)
        d_neg_resid = (0.05 * duality_gap / len(y) - neg_resid * d_a) / a - neg_resid
        d_pos_resid = (
            0.05 * duality_gap / len(y) + pos_resid * d_a
        ) / slack - pos_resid
        primal_step = 0.995 / max(1.0, np.max(-d_a / a), np.max(d_a / slack))
        dual_step = 0.995 / max(
            1.0, np.max(-d_neg_resid / neg_resid), np.max(-d_pos_resid / pos_resid)
        )
        a = a + primal_step * d_a
        slack = slack - primal_step * d_a
        coefs = coefs + dual_step * d_coefs
        neg_resid = neg_resid + dual_step * d_neg_resid
        pos_resid = pos_resid + dual_step * d_pos_resid
    return coefs


def _slope_standard_error(
    design: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    quantile: float,
    n: int,
) -> float:
    """Compute Powell's sandwich standard error, using a Gaussian kernel on the residuals."""
    bandwidth = weights @ np.abs(residuals - weights @ residuals) * float(n) ** -0.2
    if bandwidth < 1e-12:
        return 0.0
    density = np.exp(-((residuals / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    inverse_hessian = np.linalg.pinv((design.T * weights * density) @ design)
    return float(
        np.sqrt(
            quantile * (1 - quantile) / n * weights @ (design @ inverse_hessian[1]) ** 2
        )
    )
