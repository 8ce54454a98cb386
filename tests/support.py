"""Shared assertions and single-machine reference implementations for tests."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Z95 = 1.959963984540054

# Reusable subqueries for the DuckDB reference queries that define a job's input rows.
ORDERS = """(
    SELECT *, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days,
           epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400 AS promise_days,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay_days,
           coalesce(delay_days > 0, false) AS is_late
    FROM shop_orders
)"""
SCORES = "(SELECT order_id, arg_min(review_score, review_id) AS review_score FROM order_reviews GROUP BY order_id)"
ORDER_AMOUNTS = "(SELECT order_id, round(sum(coalesce(payment_value, 0)), 2) AS amount FROM order_payments GROUP BY order_id)"
PRODUCTS = "(SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume FROM products)"
PARCELS = f"""(
    SELECT order_id, round(sum(coalesce(price, 0)), 2) AS price, round(sum(coalesce(freight_value, 0)), 2) AS freight,
           sum(coalesce(product_weight_g, 0)) AS weight, sum(coalesce(volume, 0)) AS volume,
           max(order_item_id) AS item_count, arg_min(product_id, order_item_id) AS product_id
    FROM order_items LEFT JOIN {PRODUCTS} USING (product_id) GROUP BY order_id
)"""
KNOWN_PARCELS = PARCELS.replace("LEFT JOIN", "JOIN")


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    return (
        to_sorted_pandas(df.selectExpr("*", "spark_partition_id() AS task"))
        .task.value_counts(normalize=True)
        .max()
    )


def assert_close(actual, expected, rtol: float = 1e-7, atol: float = 1e-10) -> None:
    """Assert that values are equal within tolerance; missing values match only other missing values."""
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float), np.asarray(expected, dtype=float), rtol, atol
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that two DataFrames have the same columns, dtypes and rows, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    pd.testing.assert_frame_equal(
        actual, expected, rtol=1e-7, atol=1e-10, check_exact=False
    )


def _canonicalize(pdf: pd.DataFrame) -> pd.DataFrame:
    expanded_columns = [
        (
            pd.DataFrame(column.tolist(), index=column.index).add_prefix(name)
            if len(column) and isinstance(column.iloc[0], np.ndarray)
            else column
        )
        for name, column in pdf.items()
    ]
    flat_pdf = pd.concat(expanded_columns, axis=1)
    return flat_pdf.sort_values(
        sorted(flat_pdf.columns, key=lambda c: flat_pdf[c].dtype == float),
        ignore_index=True,
    )


def standardize(features: pd.DataFrame) -> np.ndarray:
    """Scale each column to zero mean and unit population standard deviation."""
    values = features.to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def with_constant(features: pd.DataFrame) -> np.ndarray:
    """Build a design matrix with a leading intercept column of ones."""
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def least_squares(design: np.ndarray, y) -> np.ndarray:
    """Return the ordinary least squares coefficients."""
    return np.linalg.lstsq(design, np.asarray(y, dtype=float), rcond=None)[0]


def fit_logistic(
    design: np.ndarray, y, penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return the coefficients and their covariance."""
    beta = np.zeros(design.shape[1])
    ridge = penalty * np.diag(np.arange(design.shape[1]) > 0)
    for _ in range(200):
        p = sigmoid(design @ beta)
        hessian = design.T * (p * (1 - p)) @ design + ridge
        beta += (
            np.linalg.solve(
                hessian, design.T @ (np.asarray(y, dtype=float) - p) - ridge @ beta
            )
            / 4
        )
    return beta, np.linalg.inv(hessian)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    return np.exp(-np.logaddexp(0, -x))


def auc(label, score) -> float:
    """Compute the area under the ROC curve from rank sums."""
    label = np.asarray(label, dtype=bool)
    ranks = pd.Series(np.asarray(score, dtype=float)).rank().to_numpy()
    n_positive = label.sum()
    return (ranks[label].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~label).sum()
    )


def best_single_auc(label, features: pd.DataFrame) -> float:
    """Return the highest single-feature AUC, taking max(AUC, 1 - AUC) for each feature."""
    return max(0.5 + abs(auc(label, column) - 0.5) for _, column in features.items())


def t_tail(t: float, dof: float) -> float:
    """Compute the two-sided p-value of a Student's t statistic by numerical integration."""
    angles = (np.arange(200_000) + 0.5) * math.pi / 400_000
    return float(
        np.exp(-dof / 2 * np.log1p(t * t / (dof * np.sin(angles) ** 2))).mean()
    )


def assert_stratified(
    label: pd.Series, is_test: pd.Series, test_fraction: float
) -> None:
    """Assert that the test set contains the given fraction of each class, to within one row."""
    for _, test_mask in is_test.groupby(label):
        assert abs(test_mask.sum() - test_fraction * len(test_mask)) <= 1
