"""Test experiment designs and treatment effect estimates against brute-force reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from mercastat.jobs.causal.campaign import (
    DONOR_STATES,
    state_placebo_effects,
    state_synthetic_control,
)
from mercastat.jobs.causal.experiments import (
    experiment_assignment_balance,
    order_value_sample_size,
)
from mercastat.jobs.causal.observational import (
    freight_propensity_matching,
    heavy_order_doubly_robust,
    photo_uplift,
)
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs
from tests.support import (
    KNOWN_PARCELS,
    ORDERS,
    PARCELS,
    PRODUCTS,
    SCORES,
    ORDER_AMOUNTS,
    Z95,
    assert_close,
    to_sorted_pandas,
    least_squares,
    fit_logistic,
    sigmoid,
    t_tail,
    with_constant,
)


def t_test_power(effect_size, n):
    """Compute power as a noncentral t tail probability, integrating numerically over the sample standard deviation."""
    dof = 2 * n - 2
    t_critical = (
        Z95
        + (Z95**3 + Z95) / (4 * dof)
        + (5 * Z95**5 + 16 * Z95**3 + 3 * Z95) / (96 * dof**2)
    )
    std_grid = 1 + np.linspace(-8, 8, 401) / math.sqrt(2 * dof)
    weights = np.exp((dof - 1) * np.log(std_grid) - dof * (std_grid**2 - 1) / 2)
    erfc_args = (t_critical * std_grid - effect_size * math.sqrt(n / 2)) / math.sqrt(2)
    return np.average([math.erfc(x) / 2 for x in erfc_args], weights=weights)


@parametrize_jobs(order_value_sample_size)
def test_sample_sizes_are_minimal_for_target_power(run, data):
    result = run.rows("scenario")
    values = data.sql(f"FROM {ORDER_AMOUNTS} WHERE amount < 1000").amount
    assert_close(
        result[["n_orders", "baseline_mean", "baseline_sd"]],
        [[len(values), values.mean(), values.std()]] * 51,
    )
    assert_close(result.effect_size, np.r_[5, np.linspace(2, 15, 50)] / values.std())
    for row in result.itertuples():
        power_below, power_above = (
            t_test_power(row.effect_size, row.required_n + offset) for offset in (-2, 1)
        )
        assert power_below < 0.8 < power_above


@pytest.mark.parametrize("data", ["sample", "hostile"], indirect=True)
def test_assignment_balance(spark, data, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    result = to_sorted_pandas(
        experiment_assignment_balance(spark, data.dir, output)
    ).set_index(["design", "covariate"])
    eligible = data.sql(
        f"FROM {ORDERS} NATURAL JOIN {PARCELS} WHERE price < 1000 AND days > 0 AND days < 60"
    )
    orders = eligible.merge(to_sorted_pandas(output.read("assignments")))
    assert len(result) == 8
    for (design, covariate), row in result.iterrows():
        propensity = (
            np.where(orders.price > 150, 0.7, 0.3) if design == "biased" else 0.5
        )
        x = orders[covariate]
        a = orders[covariate][orders[design]]
        b = orders[covariate][~orders[design]]
        assert abs(a.sum() - (propensity * x).sum()) < 5 * math.sqrt(
            (propensity * (1 - propensity) * x**2).sum()
        )
        smd = abs(a.mean() - b.mean()) / math.sqrt((a.var() + b.var()) / 2)
        std_error = math.hypot(a.sem(), b.sem())
        dof = std_error**4 / (a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1))
        p_value = t_tail((a.mean() - b.mean()) / std_error, dof)
        assert_close(
            row,
            [
                len(eligible),
                x.mean(),
                len(a),
                a.mean(),
                b.mean(),
                a.var(),
                b.var(),
                smd,
                smd > 0.1,
                p_value,
            ],
        )


@parametrize_jobs(freight_propensity_matching)
def test_propensity_matching(run, data):
    result = run.rows("order_id")
    orders = data.sql(f"""
        FROM {ORDERS} NATURAL JOIN {KNOWN_PARCELS} NATURAL JOIN {SCORES} WHERE days > 0 AND days < 60 ORDER BY order_id
    """)
    design = with_constant(orders[["days", "weight", "price"]])
    orders["propensity"] = sigmoid(
        (design * fit_logistic(design, orders.freight > 20, penalty=1)[0]).sum(axis=1)
    )
    treated = orders[orders.freight > 20]
    controls = orders[orders.freight <= 20]
    matches = controls.iloc[
        [
            np.abs(controls.propensity.to_numpy() - score).argmin()
            for score in treated.propensity
        ]
    ]
    assert result.order_id.tolist() == treated.order_id.tolist()
    assert result.control_order_id.tolist() == matches.order_id.tolist()
    assert_close(
        result[["propensity", "control_propensity"]].T,
        [treated.propensity, matches.propensity],
    )
    assert_close(
        result.naive_effect, treated.review_score.mean() - controls.review_score.mean()
    )
    assert_close(
        result.matched_effect, treated.review_score.mean() - matches.review_score.mean()
    )


@parametrize_jobs(heavy_order_doubly_robust)
def test_doubly_robust_effect(run, data):
    orders = data.sql(
        f"FROM {KNOWN_PARCELS} NATURAL JOIN {SCORES} WHERE price < 1000 AND freight < 150"
    )
    y = orders.review_score
    t = (orders.weight > 5000) * 1
    design = with_constant(orders[["freight", "price"]])
    e = np.clip(sigmoid(design @ fit_logistic(design, t, penalty=1)[0]), 0.05, 0.95)
    beta = least_squares(np.column_stack([design, t]), y)
    m0 = design @ beta[:3]
    m1 = design @ beta[:3] + beta[3]
    ipw = t * y / e - (1 - t) * y / (1 - e)
    aipw = m1 - m0 + t * (y - m1) / e - (1 - t) * (y - m0) / (1 - e)
    expected = [
        len(y),
        t.sum(),
        y[t == 1].mean() - y[t == 0].mean(),
        ipw.mean(),
        beta[3],
        aipw.mean(),
    ]
    assert_close(run.rows().iloc[0], expected)


@parametrize_jobs(photo_uplift)
def test_photo_uplift(run, data):
    result = run.rows("order_id", "order_item_id")
    items = data.sql(f"""
        FROM order_items NATURAL JOIN {PRODUCTS}
        WHERE price < 1000 AND product_weight_g < 30000 AND product_photos_qty > 0 AND volume IS NOT NULL
        ORDER BY order_id, order_item_id
    """)
    quartile = np.searchsorted(items.volume.quantile([0.25, 0.5, 0.75]), items.volume)
    assert (
        result.volume_segment.tolist()
        == np.array(["small", "medium", "large", "bulky"])[quartile].tolist()
    )
    assert result.is_treated.equals(items.product_photos_qty >= 3)
    assert (
        result.uplift.groupby([items.product_weight_g, items.volume]).nunique().max()
        == 1
    )
    assert_close(result.uplift, result.price_if_treated - result.price_if_control)
    predicted = result.price_if_treated.where(
        result.is_treated, result.price_if_control
    )
    for group in (result.is_treated, ~result.is_treated):
        design = with_constant(items[group][["product_weight_g", "volume"]])
        price = items.price[group]
        ols_predicted = design @ least_squares(design, price)
        assert ((price - predicted[group]) ** 2).sum() <= 1.05 * (
            (price - ols_predicted) ** 2
        ).sum()


def revenue_panel(data):
    revenue = data.sql("""
        SELECT customer_state, date_diff('month', DATE '2017-01-01', order_purchase_timestamp) AS month,
               sum(payment_value) AS revenue
        FROM shop_orders NATURAL JOIN shop_customers NATURAL JOIN order_payments
        WHERE order_purchase_timestamp::DATE BETWEEN '2017-01-01' AND '2018-08-31' GROUP BY ALL
    """)
    return (
        revenue.pivot(index="month", columns="customer_state", values="revenue")
        .reindex(range(20))
        .fillna(0)
    )


def brute_force_synthetic_control(target, donors):
    """Find the optimal non-negative donor weights by exhaustive search over donor subsets."""
    diffs = donors.to_numpy() - target.to_numpy()[:, None]
    candidates = []
    for size in range(1, diffs.shape[1] + 1):
        for subset in map(list, combinations(range(diffs.shape[1]), size)):
            weights = np.zeros(diffs.shape[1])
            weights[subset] = np.linalg.solve(
                diffs[:, subset].T @ diffs[:, subset], np.ones(size)
            )
            candidates.append(weights / weights.sum())
    return min(
        (weights for weights in candidates if weights.min() >= 0),
        key=lambda w: np.linalg.norm(diffs @ w),
    )


@parametrize_jobs(state_synthetic_control)
def test_synthetic_control(run, data):
    result = run.rows("month_start")
    panel = revenue_panel(data)
    actual = 0.3 * panel.SP
    weights = brute_force_synthetic_control(actual[:12], panel[DONOR_STATES][:12])
    synthetic = panel[DONOR_STATES] @ weights
    assert result.month_start.tolist() == list(
        pd.date_range("2017-01", "2018-08", freq="MS").date
    )
    assert_close(
        result.iloc[:, 1:5].T,
        [np.arange(20) >= 12, actual, synthetic, actual - synthetic],
        atol=1e-6,
    )
    assert_close(result.iloc[:, 5:], [weights] * 20)


@parametrize_jobs(state_placebo_effects)
def test_placebo_effects(run, data):
    result, panel = run.rows(), revenue_panel(data)
    pre_means = (
        panel[:12]
        .mean()
        .loc[lambda mean: mean > 0]
        .sort_values(ascending=False, kind="stable")
    )
    normalized = panel[pre_means.index] / pre_means
    assert sorted(result.customer_state) == sorted(pre_means.index)
    for row in result.itertuples():
        actual = normalized[row.customer_state]
        donors = [
            state
            for state in pre_means.index
            if state not in ("SP", row.customer_state)
        ][:5]
        weights = brute_force_synthetic_control(actual[:12], normalized[donors][:12])
        synthetic = normalized[donors] @ weights
        pre_rmspe, post_rmspe = (
            math.sqrt(((actual - synthetic)[months] ** 2).mean())
            for months in (slice(12), slice(12, 20))
        )
        assert list(row.donors) == donors
        assert_close(
            [*row.weights, *row[4:]],
            [
                *weights,
                pre_rmspe,
                post_rmspe,
                post_rmspe / pre_rmspe,
                actual[12:].mean(),
                synthetic[12:].mean(),
            ],
        )
