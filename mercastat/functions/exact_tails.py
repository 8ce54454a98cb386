"""Tail probabilities for the studentized range and Fisher's exact test.

Neither has a closed form, so Arrow UDFs evaluate them once per distinct input in each batch of aggregated rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName
from mercastat.functions.distributions import SMALLEST_P_VALUE


def studentized_range_p_value(
    q: ColumnOrName, groups: ColumnOrName, dof: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the studentized range of ``groups`` means."""
    return _apply_to_non_null_rows(_studentized_range_tail, q, groups, dof)


def studentized_range_critical(
    groups: ColumnOrName, dof: ColumnOrName, confidence: float = 0.95
) -> Column:
    """Return the ``confidence`` quantile of the studentized range of ``groups`` means."""
    return _apply_to_non_null_rows(
        _studentized_range_quantile, F.lit(confidence), groups, dof
    )


def fisher_p_value(
    a: ColumnOrName, b: ColumnOrName, c: ColumnOrName, d: ColumnOrName
) -> Column:
    """Return the two-sided p-value of Fisher's exact test for the contingency table ``[[a, b], [c, d]]``."""
    return _apply_to_non_null_rows(_fisher_tail, a, b, c, d)


def _apply_to_non_null_rows(
    function: Callable[..., float | None], *columns: ColumnOrName
) -> Column:
    @F.arrow_udf("double")
    def evaluate(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(array.to_pylist() for array in arrays)))
        results = {row: function(*row) for row in set(rows) if None not in row}
        return pa.array(map(results.get, rows), pa.float64())

    return evaluate(*columns)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2


def _studentized_range_tail(q: float, groups: int, dof: int) -> float | None:
    """Compute the tail by trapezoidal integration over the largest mean and the log sample standard deviation."""
    if groups < 2 or dof < 1:
        return None
    max_mean, step = np.linspace(-8, 8, 81, retstep=True)
    log_stddev = np.linspace(
        -25 / dof - 5 / math.sqrt(dof),
        min(2.5, 5 / math.sqrt(dof)),
        240 if dof < 30 else 40,
    )
    weights = np.exp(dof * (log_stddev - np.expm1(2 * log_stddev) / 2))
    interval_prob = _normal_cdf(max_mean) - _normal_cdf(
        max_mean - q * np.exp(log_stddev)[:, None]
    )
    range_cdf = (
        groups
        * step
        * interval_prob ** (groups - 1)
        @ np.exp(-(max_mean**2) / 2)
        / math.sqrt(2 * math.pi)
    )
    return float(np.clip(1 - np.average(range_cdf, weights=weights), 0, 1))


def _studentized_range_quantile(
    confidence: float, groups: int, dof: int
) -> float | None:
    if groups < 2 or dof < 1:
        return None
    low, high = 1e-3, 1e5
    for _ in range(42):
        midpoint = math.sqrt(low * high)
        low, high = (
            (midpoint, high)
            if _studentized_range_tail(midpoint, groups, dof) > 1 - confidence
            else (low, midpoint)
        )
    return high


def _fisher_tail(a: int, b: int, c: int, d: int) -> float:
    """Sum the hypergeometric tail terms, using Hoeffding's bound to skip those that would underflow a double."""
    total = a + b + c + d
    row_total = a + b
    column_total = a + c
    if total == 0:
        return 1.0
    expected_count = row_total / total * column_total
    half_width = 20 * math.sqrt(min(row_total, column_total)) + 1
    k_min = max(0, row_total + column_total - total, int(expected_count - half_width))
    k_max = min(row_total, column_total, int(expected_count + half_width))
    if not k_min <= a <= k_max:
        return 0.0
    k = np.arange(k_min, k_max, dtype=float)
    ratios = (
        (row_total - k)
        * (column_total - k)
        / ((k + 1) * (total - row_total - column_total + k + 1))
    )
    log_terms = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    terms = np.exp(log_terms - log_terms.max())
    p_value = float(terms[terms <= terms[a - k_min] * (1 + 1e-7)].sum() / terms.sum())
    return min(p_value, 1.0) if p_value >= SMALLEST_P_VALUE else 0.0
