"""Test per-state sample size and power calculations for experiments."""

from statistics import NormalDist

from mercastat.jobs.causal.experiments import state_sample_sizes
from tests.jobs.runs import parametrize_jobs
from tests.support import ORDER_AMOUNTS, Z95, assert_same_rows


@parametrize_jobs(state_sample_sizes)
def test_state_sample_sizes(run, data):
    result = run.rows("customer_state")
    expected = data.sql(f"""
        SELECT customer_state, count(*) AS n_orders, avg(amount) AS baseline_mean, stddev(amount) AS baseline_sd
        FROM shop_orders NATURAL JOIN shop_customers NATURAL JOIN {ORDER_AMOUNTS} WHERE amount < 1000 GROUP BY ALL
    """)
    assert_same_rows(result[expected.columns], expected)
    estimates = result.dropna()
    # Estimating the variance requires about one more order per arm than the standard known-variance formula.
    known_variance_n = (
        2 * ((Z95 + NormalDist().inv_cdf(0.8)) * estimates.baseline_sd / 5) ** 2
    )
    assert (
        len(estimates) > 1
        and (estimates.required_n - known_variance_n).between(0.9, 2).all()
    )
    assert estimates.is_feasible.tolist() == (estimates.power >= 0.8).tolist()
