"""Verify confidence intervals and hypothesis tests against their textbook definitions."""

import math

import numpy as np
import pandas as pd

from mercastat.jobs.inference.means import (
    PAYMENT_TYPES,
    category_review_multiple_tests,
    installment_welch_test,
    order_value_bootstrap,
    payment_anova_tukey,
    payment_confidence_intervals,
)
from mercastat.jobs.inference.rates import payment_satisfaction_independence
from tests.jobs.runs import parametrize_jobs
from tests.support import (
    PARCELS,
    SCORES,
    ORDER_AMOUNTS,
    Z95,
    assert_close,
    to_sorted_pandas,
    t_tail,
)


@parametrize_jobs(order_value_bootstrap)
def test_bootstrap_matches_numpy_resampling(spark, run, data, tmp_path):
    result = run.rows("statistic")
    values = data.sql(f"FROM {ORDER_AMOUNTS} ORDER BY amount").amount.to_numpy()
    rng = np.random.default_rng(1)
    for row, statistic in zip(result.itertuples(), (np.mean, np.median)):
        resampled = [statistic(rng.choice(values, len(values))) for _ in range(10_000)]
        low, high = np.percentile(resampled, [[1.5, 3.5], [96.5, 98.5]])
        assert_close(
            [row.n_orders, row.n_resamples, row.estimate],
            [len(values), 5000, statistic(values)],
        )
        assert low[0] <= row.ci_low <= low[1] and high[0] <= row.ci_high <= high[1]
    reordered = data.derive(
        tmp_path, {"order_payments": "FROM order_payments ORDER BY payment_value"}
    )
    reordered_result = to_sorted_pandas(
        order_value_bootstrap(spark, reordered.dir), "statistic"
    )
    assert reordered_result[["ci_low", "ci_high"]].equals(result[["ci_low", "ci_high"]])


@parametrize_jobs(payment_confidence_intervals)
def test_confidence_intervals(run, data):
    result = run.rows().set_index("metric")
    payments = data.sql("FROM order_payments")
    for payment_type in ("credit_card", "boleto"):
        values = payments.payment_value[payments.payment_type == payment_type].dropna()
        row = result.loc[f"{payment_type}_mean"]
        assert_close(
            [row.n, row.estimate, (row.ci_low + row.ci_high) / 2],
            [len(values), values.mean(), values.mean()],
        )
        assert_close(
            t_tail((row.ci_high - row.estimate) / values.sem(), len(values) - 1), 0.05
        )
    successes = (
        payments.payment_installments[payments.payment_type == "credit_card"] > 1
    )
    margin = Z95 * successes.sem(ddof=0)
    assert_close(
        result.loc["installment_share"],
        [
            len(successes),
            successes.mean(),
            successes.mean() - margin,
            successes.mean() + margin,
        ],
    )


@parametrize_jobs(installment_welch_test)
def test_welch(run, data):
    payments = data.sql("FROM order_payments WHERE payment_value IS NOT NULL")
    a, b = (
        payments.query(f"payment_installments {condition}").payment_value
        for condition in ("> 1", "== 1")
    )
    t = (a.mean() - b.mean()) / math.hypot(a.sem(), b.sem())
    dof = math.hypot(a.sem(), b.sem()) ** 4 / (
        a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1)
    )
    expected = [
        len(a),
        len(b),
        a.mean(),
        b.mean(),
        t,
        dof,
        t_tail(t, dof),
        t_tail(t, dof) < 0.05,
    ]
    assert_close(run.rows().iloc[0], expected, atol=1e-290)


@parametrize_jobs(payment_anova_tukey)
def test_anova_and_tukey(run, data):
    result = run.rows()
    payments = data.sql(
        f"FROM order_payments WHERE payment_value <= 1000 AND payment_type IN {tuple(PAYMENT_TYPES)}"
    )
    groups = payments.groupby("payment_type").payment_value
    dof = len(payments) - 4
    ms_within = ((payments.payment_value - groups.transform("mean")) ** 2).sum() / dof
    assert_close(
        result.f_stat,
        ((groups.transform("mean") - payments.payment_value.mean()) ** 2).sum()
        / 3
        / ms_within,
    )

    rng = np.random.default_rng(0)
    means = rng.normal(size=(1_000_000, 4))
    variances = rng.chisquare(dof, 1_000_000) / dof
    studentized_ranges = np.ptp(means, axis=1) / np.sqrt(variances)
    assert_close(
        result.anova_p,
        (means.var(axis=1, ddof=1) / variances > result.f_stat[0]).mean(),
        atol=0.002,
    )
    assert len(result) == 6 and (result.type_a < result.type_b).all()
    for row in result.itertuples():
        a = groups.get_group(row.type_a)
        b = groups.get_group(row.type_b)
        std_error = math.sqrt(ms_within / 2 * (1 / len(a) + 1 / len(b)))
        assert_close(
            [row.n_a, row.n_b, row.mean_diff, row.std_error],
            [len(a), len(b), b.mean() - a.mean(), std_error],
        )
        assert_close(
            row.adjusted_p,
            (studentized_ranges > abs(row.mean_diff) / std_error).mean(),
            atol=0.002,
        )
        assert_close(
            (studentized_ranges > row.margin / std_error).mean(), 0.05, atol=0.001
        )
        assert row.reject == (row.adjusted_p < 0.05)


@parametrize_jobs(payment_satisfaction_independence)
def test_chi_square_and_fisher(run, data):
    result = run.rows("payment_type", "satisfied")
    orders = data.sql(f"""
        SELECT DISTINCT ON (order_id) * FROM order_payments JOIN {SCORES} USING (order_id) ORDER BY payment_sequential
    """)
    observed = (
        pd.crosstab(orders.payment_type, orders.review_score >= 4)
        .loc[["boleto", "credit_card"]]
        .to_numpy()
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi2 = (np.maximum(np.abs(observed - expected) - 0.5, 0) ** 2 / expected).sum()
    a, b, c, d = observed.ravel().tolist()
    hypergeom_counts = [
        math.comb(a + b, k) * math.comb(c + d, a + c - k)
        for k in range(min(a + b, a + c) + 1)
    ]
    fisher_p = sum(
        count for count in hypergeom_counts if count <= hypergeom_counts[a]
    ) / sum(hypergeom_counts)
    row_percent = 100 * observed / observed.sum(axis=1, keepdims=True)
    assert_close(
        result[["observed", "expected", "row_percent"]].T,
        [observed.ravel(), expected.ravel(), row_percent.ravel()],
    )
    expected_stats = [chi2, math.erfc(math.sqrt(chi2 / 2)), (b / a) / (d / c), fisher_p]
    assert_close(
        result[["chi2", "chi2_p", "odds_ratio", "fisher_p"]],
        [expected_stats] * 4,
        atol=0,
    )


@parametrize_jobs(category_review_multiple_tests)
def test_category_multiple_testing_corrections(run, data):
    result = run.rows("category")
    scores = data.sql(f"""
        SELECT product_category_name_english AS category, review_score FROM {PARCELS} JOIN {SCORES} USING (order_id)
        JOIN products USING (product_id) JOIN category_translation USING (product_category_name)
    """)
    category_stats = scores.groupby("category").review_score.agg(
        ["size", "mean", "sem"]
    )
    top = (
        category_stats.sort_values("size", ascending=False, kind="stable")
        .head(50)
        .sort_index()
    )
    t = (top["mean"] - scores.review_score.mean()) / top["sem"].replace(0, np.nan)
    p = pd.Series(map(t_tail, t, top["size"] - 1))
    rank_scaled_p = p * p.count() / p.rank(method="max")
    assert result.category.tolist() == top.index.tolist()
    assert_close(
        result[["n_orders", "mean_score", "t_stat", "p_value"]].T,
        [top["size"], top["mean"], t, p],
        1e-6,
        0,
    )
    assert_close(result.bonferroni_p, np.minimum(p * p.count(), 1), 1e-6)
    assert_close(
        result.fdr_p, [rank_scaled_p[p >= p_value].min() for p_value in p], 1e-6
    )
