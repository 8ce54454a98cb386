"""Test imputation, transforms and outlier detection against brute-force reference implementations."""

import numpy as np

from mercastat.jobs.cleaning.anomalies import order_anomalies, price_outlier_flags
from mercastat.jobs.cleaning.preprocessing import (
    MEASURES,
    price_transforms,
    product_imputation,
)
from tests.jobs.runs import parametrize_jobs
from tests.support import (
    PARCELS,
    assert_same_rows,
    assert_close,
    to_sorted_pandas,
    least_squares,
    standardize,
    with_constant,
)


@parametrize_jobs(product_imputation)
def test_imputation(run, data):
    result = run.rows().set_index(["product_id", "measure"])
    products = data.sql("FROM products ORDER BY product_id")
    x = products[MEASURES].to_numpy()
    missing = np.isnan(x)
    imputed = np.where(missing, np.nanmean(x, axis=0), x)
    for column in list(np.argsort(missing.sum(axis=0), kind="stable")) * 10:
        design = with_constant(np.delete(imputed, column, axis=1))
        observed = ~missing[:, column]
        imputed[~observed, column] = design[~observed] @ least_squares(
            design[observed], x[observed, column]
        )

    assert len(result) == missing.sum()
    for row, column in np.argwhere(missing):
        donors = x[~missing[:, column] & (~missing & ~missing[row]).any(axis=1)]
        distances = np.nanmean((donors - x[row]) ** 2, axis=1)
        neighbors = (
            donors[np.argsort(distances, kind="stable")[:5]] if len(donors) else x
        )
        expected = [
            np.nanmedian(x[:, column]),
            np.nanmean(neighbors[:, column]),
            imputed[row, column],
        ]
        assert_close(result.loc[products.product_id[row], MEASURES[column]], expected)


@parametrize_jobs(price_transforms)
def test_price_transforms(run, data):
    result = run.rows("order_id", "order_item_id")
    price = data.sql(
        "FROM order_items WHERE price > 0 ORDER BY order_id, order_item_id"
    ).price
    (lmbda,), (p25, median, p75) = result.boxcox_lambda.unique(), price.quantile(
        [0.25, 0.5, 0.75]
    )

    def log_likelihood(lmbda):
        transformed = np.expm1(lmbda * np.log(price)) / lmbda
        return (lmbda - 1) * np.log(price).sum() - len(price) / 2 * np.log(
            np.var(transformed)
        )

    assert log_likelihood(lmbda) > max(
        log_likelihood(lmbda - 1e-5), log_likelihood(lmbda + 1e-5)
    )
    assert_close(result.log_price, np.log1p(price))
    assert_close(result.boxcox_price, (price**lmbda - 1) / lmbda)
    assert_close(result.robust_price, (price - median) / (p75 - p25))


def assert_flags_outliers(
    features, score, is_outlier, contamination, min_distance_quantile
):
    """Validate scores and flags, and return the outliers' mean percentile rank (0-1) by distance from the centroid."""
    assert ((score > 0) & (score <= 1)).all()
    assert is_outlier.equals(score > score.quantile(1 - contamination))
    assert (
        score.groupby([column for _, column in features.items()]).nunique().max() == 1
    )
    distance = np.linalg.norm(standardize(features), axis=1)
    assert distance[is_outlier].mean() > np.quantile(distance, min_distance_quantile)
    return np.searchsorted(np.sort(distance), distance[is_outlier]).mean() / len(
        distance
    )


@parametrize_jobs(price_outlier_flags)
def test_price_outliers(run, data):
    result = run.rows("order_id", "order_item_id")
    price = data.sql(
        "FROM order_items WHERE price + freight_value IS NOT NULL ORDER BY order_id, order_item_id"
    ).price
    (p25, p75), deviation = price.quantile([0.25, 0.75]), (price - price.median()).abs()
    assert result.iqr_outlier.equals(
        ~price.between(p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25))
    )
    assert result.z_outlier.equals((price - price.mean()).abs() > 3 * price.std(ddof=0))
    assert result.robust_outlier.equals(0.6745 * deviation > 3.5 * deviation.median())
    features = result[["price", "freight_value"]]
    assert (
        assert_flags_outliers(
            features, result.isolation_score, result.isolation_outlier, 0.05, 0.8
        )
        > 0.8
    )


@parametrize_jobs(order_anomalies, on=["sample"])
def test_anomalies_are_far_from_centroid_when_no_order_dominates_variance(run):
    result = run.rows()
    assert (
        assert_flags_outliers(
            result.iloc[:, 1:6], result.anomaly_score, result.is_anomaly, 0.01, 0.95
        )
        > 0.95
    )


@parametrize_jobs(order_anomalies)
def test_order_anomalies(spark, run, data, tmp_path):
    result = run.rows("order_id")
    expected = data.sql(f"""
        SELECT order_id, price, freight, weight AS weight_g, item_count, max(payment_installments) AS installments
        FROM {PARCELS} JOIN order_payments USING (order_id) WHERE payment_installments IS NOT NULL GROUP BY ALL
    """)
    assert_same_rows(result[expected.columns], expected)
    assert_flags_outliers(
        result[expected.columns[1:]],
        result.anomaly_score,
        result.is_anomaly,
        0.01,
        0.95,
    )
    reordered = data.derive(
        tmp_path, {"order_items": "FROM order_items ORDER BY price"}
    )
    assert to_sorted_pandas(order_anomalies(spark, reordered.dir), "order_id").equals(
        result
    )
