"""OLS, ridge and lasso regression with cross-validated penalties, in a single pass over the data.

Squared errors depend on the data only through its moments, so one aggregation by fold and category is reused for
every model, penalty and validation fold.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from mercastat.operators.frames import create_small_dataframe
from mercastat.operators.moments import Moments, grouped_moments, with_indicators

DEFAULT_ALPHAS = tuple(np.logspace(-3, 3, 20))

_MAX_STEPS = 20_000

_SCHEMA = (
    "model string, feature string, n bigint, center double, scale double, coefficient double, intercept double, "
    "alpha double, test_r2 double"
)

# Takes the training moments (target first) and the penalties; returns one column of standardized slopes per penalty.
_Solver = Callable[[Moments, np.ndarray], np.ndarray]


def compare_penalties(
    df: DataFrame,
    target: str,
    numeric_cols: Sequence[str],
    category_col: str,
    fold_col: str = "fold",
    alphas: Sequence[float] = DEFAULT_ALPHAS,
) -> DataFrame:
    """Return one row per ``model`` (ols, ridge, lasso) and standardized ``feature``, with the selected ``alpha``.

    Rows with a null fold form the test set for ``test_r2``. ``category_col`` is one-hot encoded, dropping the first
    level. Ridge minimizes the sum of squared errors plus alpha times the squared L2 norm of the slopes; lasso minimizes
    half the mean squared error plus alpha times their L1 norm.
    """
    columns = [target, *numeric_cols]
    group_moments = grouped_moments(
        df.dropna(subset=category_col), columns, [fold_col, category_col]
    )
    levels = sorted({level for _, level in group_moments})[1:]
    features = [*numeric_cols, *(f"{category_col}={level}" for level in levels)]

    def get_fold_moments(fold_id: int | None) -> Moments:
        by_level = {
            level: moments
            for (fold, level), moments in group_moments.items()
            if fold == fold_id
        }
        return with_indicators(by_level, levels, len(columns))

    folds = [
        get_fold_moments(fold)
        for fold in sorted({fold for fold, _ in group_moments} - {None})
    ]
    test = get_fold_moments(None)
    train = sum(folds, Moments.empty(len(test.mean)))
    if train.n == 0:
        return create_small_dataframe(df.sparkSession, [], _SCHEMA)

    rows = []
    for model, solver, candidates in (
        ("ols", _ridge, [0.0]),
        ("ridge", _ridge, alphas),
        ("lasso", _lasso, alphas),
    ):
        alpha = _cross_validate(solver, folds, np.array(candidates))
        slopes = solver(train, np.array([alpha]))
        r2 = (
            1 - _mean_squared_error(train, slopes, test)[0] / test.deviation[0] ** 2
            if test.deviation[0]
            else None
        )
        for feature, center, scale, slope in zip(
            features, train.mean[1:], train.scale[1:], slopes[:, 0]
        ):
            rows.append(
                (
                    model,
                    feature,
                    train.n + test.n,
                    center,
                    scale,
                    slope,
                    train.mean[0],
                    alpha,
                    r2,
                )
            )
    return create_small_dataframe(df.sparkSession, rows, _SCHEMA)


def _cross_validate(solver: _Solver, folds: list[Moments], alphas: np.ndarray) -> float:
    errors = np.zeros(len(alphas))
    for validation in folds:
        train = sum(
            (fold for fold in folds if fold is not validation),
            Moments.empty(len(validation.mean)),
        )
        errors += _mean_squared_error(train, solver(train, alphas), validation)
    return float(alphas[errors.argmin()])


def _mean_squared_error(
    train: Moments, slopes: np.ndarray, test: Moments
) -> np.ndarray:
    residual_transform = np.vstack(
        [np.ones(slopes.shape[1]), -slopes / train.scale[1:, None]]
    ).T
    residuals = test.transformed(residual_transform, -residual_transform @ train.mean)
    return np.diag(residuals.scatter) / test.n + residuals.mean**2


def _normal_equations(train: Moments) -> tuple[np.ndarray, np.ndarray]:
    correlation = train.correlation
    return correlation[1:, 1:], correlation[1:, 0] * train.deviation[0]


def _ridge(train: Moments, alphas: np.ndarray) -> np.ndarray:
    gram, covariance = _normal_equations(train)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    regularized = eigenvalues[:, None] + alphas / max(train.n, 1)
    inverse = np.divide(
        1,
        regularized,
        out=np.zeros_like(regularized),
        where=eigenvalues[:, None] > 1e-10,
    )
    return (
        eigenvectors
        @ ((eigenvectors.T @ covariance)[:, None] * inverse)
        * (train.deviation[1:, None] > 0)
    )


def _lasso(train: Moments, alphas: np.ndarray) -> np.ndarray:
    """Solve the lasso by accelerated proximal gradient descent with restarts, vectorized over all penalties."""
    gram, covariance = _normal_equations(train)
    step_size = 1 / max(np.linalg.eigvalsh(gram).max(), 1.0)
    slopes = lookahead = np.zeros((len(gram), len(alphas)))
    momentum_steps = np.zeros(len(alphas))
    for _ in range(_MAX_STEPS):
        unpenalized = lookahead + step_size * (covariance[:, None] - gram @ lookahead)
        previous = slopes
        slopes = unpenalized - np.clip(
            unpenalized, -step_size * alphas, step_size * alphas
        )
        if np.abs(slopes - lookahead).max() <= 1e-11 * train.scale[0]:
            break
        momentum_steps = np.where(
            ((lookahead - slopes) * (slopes - previous)).sum(axis=0) > 0,
            0,
            momentum_steps + 1,
        )
        lookahead = slopes + momentum_steps / (momentum_steps + 3) * (slopes - previous)
    return slopes
