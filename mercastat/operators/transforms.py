"""Scaling and power transforms for numeric columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import constant_array, weighted_mean
from mercastat.functions.estimates import population_stddev
from mercastat.operators.frames import collect_single_row, summarize
from mercastat.operators.quantiles import quantile_values
from mercastat.session import materialize

_POWER_GRID = np.linspace(-1, 1, 65)
_MAX_POWER_PASSES = 30


def standardizers(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per column, using its mean and population stddev in ``df``; 0 if constant."""
    stats = collect_single_row(
        df.agg(*(F.array(F.avg(name), population_stddev(name)) for name in columns))
    )
    return {
        name: (
            (F.col(name) - mean) / stddev
            if stddev
            else F.when(F.col(name).isNotNull(), 0.0)
        )
        for name, (mean, stddev) in zip(columns, stats)
    }


def robust_scaler(df: DataFrame, column: str) -> Column:
    """Return an expression that subtracts the median and divides by the interquartile range, or by 1 if that is 0."""
    p25, median, p75 = quantile_values(df, column, [0.25, 0.5, 0.75])
    return (F.col(column) - median) / (1.0 if p25 == p75 else p75 - p25)


def scale_by_maximum(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each of ``columns`` by its maximum. Intended for small summary tables."""
    return df.withColumns(
        {
            name: F.try_divide(name, F.max(name).over(Window.partitionBy()))
            for name in columns
        }
    )


def box_cox(column: str, power: float | None) -> Column:
    """Apply the Box-Cox transform to positive values: ``(x^power - 1) / power``, or ``log(x)`` if the power is 0."""
    return F.log(column) if power == 0 else F.expm1(F.log(column) * power) / power


def fit_box_cox(df: DataFrame, column: str) -> float | None:
    """Return the maximum-likelihood power for a column's positive values, or ``None`` if fewer than two are distinct.

    For values divided by their geometric mean, the optimal power minimizes the variance after the transform, and that
    variance is log-convex. Each iteration runs a grid search over the distinct values, then refines the grid.
    """
    counts_df = materialize(
        summarize(
            df.filter(F.col(column) > 0), [F.log(column).alias("log")], n=F.count("*")
        )
    )
    log_mean, log_range = collect_single_row(
        counts_df.agg(weighted_mean("log", "n"), F.max("log") - F.min("log"))
    )
    if not log_range:
        return None

    centered_log = F.col("log") - log_mean
    power = F.col("power")
    transformed = F.coalesce(
        F.try_divide(F.expm1(power * centered_log), power), centered_log
    )
    variance = (
        weighted_mean(transformed * transformed, "n")
        - weighted_mean(transformed, "n") ** 2
    )
    grid_center, grid_radius = 0.0, 16 / log_range
    for _ in range(_MAX_POWER_PASSES):
        powers = grid_center + grid_radius * _POWER_GRID
        grid_df = counts_df.withColumn("power", F.explode(constant_array(powers)))
        variance_by_power = dict(grid_df.groupBy("power").agg(variance).collect())
        variances = np.nan_to_num(
            [variance_by_power[power] for power in powers], nan=np.inf
        )
        best_idx = int(variances.argmin())
        step = powers[1] - powers[0]
        if best_idx in (0, len(powers) - 1):
            grid_center = powers[best_idx]
            grid_radius = grid_radius * 4
        elif step * log_range > 0.02 or step * step * log_range > 5e-5:
            grid_center, grid_radius = powers[best_idx], step
        else:
            left, mid, right = np.log(variances[best_idx - 1 : best_idx + 2])
            curvature = left - 2 * mid + right
            return float(
                powers[best_idx]
                + (step * (left - right) / (2 * curvature) if curvature > 0 else 0.0)
            )
    raise RuntimeError(f"the Box-Cox power of {column} did not converge")
