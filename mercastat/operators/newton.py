"""Newton's method optimizer shared by the maximum-likelihood fits.

Each evaluation of the objective is one Spark aggregation.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_PASSES = 60

# Convergence is quadratic: after a step this small, the remaining error is roughly the step size squared.
_STEP_TOLERANCE = 1e-5

# If the curvature drops to this fraction of its initial maximum, there is no finite optimum.
_CURVATURE_TOLERANCE = 1e-10


class Evaluation(NamedTuple):
    """The value, gradient and negative Hessian of a concave objective at one point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def maximize(
    evaluate: Callable[[np.ndarray], Evaluation], initial_params: np.ndarray
) -> tuple[np.ndarray, Evaluation] | None:
    """Maximize a concave objective using Newton's method with step halving.

    Returns the optimal parameters and their evaluation, or ``None`` if no finite maximum is found.
    """
    params = initial_params
    current = evaluate(initial_params)
    min_curvature = _CURVATURE_TOLERANCE * np.linalg.eigvalsh(current.information).max()
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        if np.linalg.eigvalsh(current.information).min() <= min_curvature:
            return None
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step).max() < _STEP_TOLERANCE**2:
            return params + step, current
        trial = evaluate(params + step_size * step)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return params + step_size * step, trial
        if trial.value >= current.value - 1e-12 * abs(current.value):
            params = params + step_size * step
            current = trial
            step_size = 1.0
        else:
            step_size /= 2
    return None
