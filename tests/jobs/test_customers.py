"""Test cohort sketches, segmentation and the Cox model against brute-force reference implementations."""

import numpy as np
import pandas as pd

from mercastat.jobs.customers.cohorts import approx_cohort_activity
from mercastat.jobs.customers.repurchase import repurchase_cox
from mercastat.jobs.customers.segments import SEGMENTS, customer_personas, rfm_segments
from tests.jobs.runs import parametrize_jobs
from tests.support import (
    ORDERS,
    SCORES,
    ORDER_AMOUNTS,
    Z95,
    assert_same_rows,
    assert_close,
    standardize,
)


@parametrize_jobs(approx_cohort_activity)
def test_cohort_estimates(run, data):
    result = run.rows("cohort_month", "month_index")
    exact = data.sql("""
        WITH orders AS (
            SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought,
                   min(bought) OVER (PARTITION BY person) AS cohort, date_diff('month', cohort, bought) AS age
            FROM shop_orders NATURAL JOIN shop_customers WHERE order_status = 'delivered' AND bought IS NOT NULL
        )
        SELECT cohort, cell.age, count(*) FILTER (o.age = cell.age) AS n,
               count(DISTINCT person) FILTER (o.age = cell.age) AS active,
               count(DISTINCT person) FILTER (o.age BETWEEN 1 AND cell.age) AS returned
        FROM (SELECT DISTINCT cohort, age FROM orders) cell JOIN orders o USING (cohort) GROUP BY ALL ORDER BY ALL
    """)
    assert (
        result.iloc[:, :3].to_numpy().tolist() == exact.iloc[:, :3].to_numpy().tolist()
    )
    assert_close(result.iloc[:, 3:], exact.iloc[:, 3:], rtol=0.03)


def assert_good_clustering(points, labels):
    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return pd.DataFrame(points).groupby(labels).mean().to_numpy()

    rng, costs, labels = (
        np.random.default_rng(0),
        [],
        np.unique(labels, return_inverse=True)[1],
    )
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < 4:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(50):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        costs.append(squared_distances(centroids).min(axis=1).sum())
    assert ((points - compute_centroids(labels)[labels]) ** 2).sum() <= 1.02 * min(
        costs
    )
    assert (
        squared_distances(compute_centroids(labels)).argmin(axis=1) == labels
    ).mean() >= 0.995


@parametrize_jobs(rfm_segments)
def test_rfm_segments(run, data):
    result = run.rows()
    customers = data.sql(f"""
        SELECT customer_unique_id, (max(max(day)) OVER () + 1 - max(day))::INTEGER AS recency, count(*) AS frequency,
               round(sum(amount), 2) AS monetary
        FROM (SELECT *, order_purchase_timestamp::DATE AS day FROM shop_orders WHERE day IS NOT NULL)
        NATURAL JOIN shop_customers NATURAL JOIN {ORDER_AMOUNTS} GROUP BY customer_unique_id
    """)
    expected = customers[
        customers.monetary.between(0, customers.monetary.quantile(0.99), "left")
    ]
    assert_same_rows(result.drop(columns="segment"), expected)
    assert (
        result.groupby("segment")
        .monetary.mean()
        .sort_values(ascending=False)
        .index.tolist()
        == SEGMENTS
    )
    features = np.log1p(result[["frequency", "monetary"]]).assign(
        recency=result.recency
    )
    assert_good_clustering(standardize(features), result.segment)


@parametrize_jobs(customer_personas)
def test_personas(run, data):
    result = run.rows()
    customers = data.sql(f"""
        SELECT customer_unique_id, round(sum(amount), 2) AS spend, avg(review_score) AS score, avg(days) AS days
        FROM {ORDERS} NATURAL JOIN shop_customers NATURAL JOIN {ORDER_AMOUNTS} NATURAL JOIN {SCORES} GROUP BY ALL
    """)
    assert_same_rows(
        result[customers.columns], customers.query("spend < 1000 and 0 < days < 60")
    )
    points = standardize(result[["spend", "score", "days"]])
    labels = result.cluster.to_numpy()
    assert_good_clustering(points, labels)

    for _, members in result.groupby("cluster"):
        spend, score, days = members[["spend", "score", "days"]].mean()
        rules = [
            score > 4.5 and spend > 250,
            score < 3 and days > 20,
            score > 4 and spend <= 150,
            True,
        ]
        personas = ["happy_vip", "angry_waiting", "satisfied_standard", "neutral"]
        assert set(members.persona) == {personas[rules.index(True)]}

    silhouettes = []
    for point, label in zip(points, labels):
        neighbor_counts = np.bincount(labels) - (np.arange(4) == label)
        mean_dists = (
            np.bincount(labels, np.linalg.norm(points - point, axis=1))
            / neighbor_counts
        )
        nearest_cluster_dist = np.delete(mean_dists, label).min()
        silhouettes.append(
            (nearest_cluster_dist - mean_dists[label])
            / max(nearest_cluster_dist, mean_dists[label])
        )
    assert_close(result.silhouette, np.mean(silhouettes), atol=0.004)


@parametrize_jobs(repurchase_cox)
def test_cox_maximizes_efron_partial_likelihood(run, data):
    row = run.rows().iloc[0]
    customers = data.sql(f"""
        WITH histories AS (
            SELECT list(order_purchase_timestamp::DATE ORDER BY order_purchase_timestamp) AS dates,
                   first(order_id ORDER BY order_purchase_timestamp, order_id) AS order_id,
                   max(max(order_purchase_timestamp::DATE)) OVER () AS today
            FROM shop_orders NATURAL JOIN shop_customers WHERE order_purchase_timestamp IS NOT NULL
            GROUP BY customer_unique_id
        )
        SELECT coalesce(dates[2], today) - dates[1] AS wait, len(dates) > 1 AS event, ln(1 + amount) AS x
        FROM histories NATURAL JOIN {ORDER_AMOUNTS} WHERE wait > 0 AND amount > -1
    """)

    def log_likelihood(beta):
        hazard = np.exp(beta * customers.x)
        total = beta * customers.x[customers.event].sum()
        for duration, tied in hazard[customers.event].groupby(customers.wait):
            total -= np.log(
                hazard[customers.wait >= duration].sum()
                - np.arange(len(tied)) * tied.mean()
            ).sum()
        return total

    ll_minus, ll_fitted, ll_plus = (
        log_likelihood(row.coefficient + step) for step in (-1e-3, 0, 1e-3)
    )
    curvature = (2 * ll_fitted - ll_minus - ll_plus) / 1e-6
    assert (row.n_people, row.n_events) == (len(customers), customers.event.sum())
    assert abs(ll_plus - ll_minus) / 2e-3 / curvature < 1e-6
    assert_close(row.std_error, curvature**-0.5, 1e-5)
    assert_close(
        row.iloc[4:], np.exp(row.coefficient + np.array([0, -Z95, Z95]) * row.std_error)
    )
