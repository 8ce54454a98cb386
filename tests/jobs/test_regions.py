"""Tests for differentially private mean spend by state."""

from mercastat.jobs.regions.states import private_state_spend
from tests.jobs.runs import parametrize_jobs
from tests.support import ORDER_AMOUNTS, assert_same_rows, to_sorted_pandas


@parametrize_jobs(private_state_spend)
def test_private_mean_noise_is_calibrated_and_differs_between_runs(spark, run, data):
    result = run.rows("customer_state")
    expected = data.sql(f"""
        SELECT customer_state, count(*) AS n_orders, avg(least(greatest(amount, 0), 1000)) AS true_mean,
               1000 / n_orders AS sensitivity, sensitivity / 0.5 AS noise_scale
        FROM shop_orders NATURAL JOIN shop_customers NATURAL JOIN {ORDER_AMOUNTS}
        GROUP BY customer_state ORDER BY n_orders DESC, customer_state LIMIT 5
    """)
    assert_same_rows(result[expected.columns], expected)
    assert (
        ((result.private_mean - result.true_mean).abs() / result.noise_scale)
        .between(0, 20, "neither")
        .all()
    )
    assert (
        to_sorted_pandas(
            private_state_spend(spark, data.dir), "customer_state"
        ).private_mean
        != result.private_mean
    ).all()
