"""Verify distributions and correlations against their textbook definitions."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np

from mercastat.jobs.exploration.correlations import ITEM_METRICS, item_correlations
from mercastat.jobs.exploration.distributions import (
    approx_seller_price_quantiles,
    delivery_distribution_fit,
    payment_histogram_density,
)
from tests.jobs.runs import parametrize_jobs
from tests.support import ORDERS, assert_close, least_squares, t_tail, with_constant


@parametrize_jobs(payment_histogram_density)
def test_histogram_and_density(run, data):
    result = run.rows("bin")
    x = data.sql(
        "SELECT payment_value FROM order_payments WHERE payment_value < 1000"
    ).payment_value.to_numpy()
    cents = np.rint(100 * x).astype(int)
    counts = np.bincount(
        np.minimum((cents - cents.min()) * 50 // np.ptp(cents), 49), minlength=50
    )
    edges = np.linspace(x.min(), x.max(), 51)
    bandwidth = x.std(ddof=1) * len(x) ** -0.2
    distances = ((edges[:-1] + edges[1:])[:, None] / 2 - x) / bandwidth
    kde = np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    assert result.n_payments.tolist() == counts.tolist()
    assert_close(
        result[["bin_low", "bin_high", "density"]].T,
        [edges[:-1], edges[1:], counts / len(x) / np.diff(edges)],
    )
    assert_close(result.smoothed, kde, atol=0.001 * kde.max())


@parametrize_jobs(delivery_distribution_fit)
def test_distribution_fits(run, data):
    fits = run.rows().set_index("distribution")
    days = data.sql(
        f"SELECT days FROM {ORDERS} WHERE days > 0 AND days <= 60"
    ).days.to_numpy()
    for name, x, inverse_transform in (
        ("normal", days, float),
        ("lognormal", np.log(days), math.exp),
    ):
        dist = NormalDist(x.mean(), x.std())
        log_likelihood = np.log([dist.pdf(value) for value in x]).sum() - (
            x.sum() if name == "lognormal" else 0
        )
        quantiles = [inverse_transform(dist.inv_cdf(p)) for p in (0.5, 0.9, 0.95)]
        assert_close(
            fits.loc[name], [len(x), dist.mean, dist.stdev, log_likelihood, *quantiles]
        )

    def gamma_logpdf(x, shape, scale):
        return (
            (shape - 1) * np.log(x)
            - x / scale
            - shape * math.log(scale)
            - math.lgamma(shape)
        )

    gamma = fits.loc["gamma"]
    assert_close(
        gamma.log_likelihood, gamma_logpdf(days, gamma.param_1, gamma.param_2).sum()
    )
    assert_close(gamma.param_1 * gamma.param_2, days.mean())
    perturbed_loglik = [
        gamma_logpdf(days, gamma.param_1 + step, gamma.param_2).mean()
        for step in (-1e-4, 1e-4)
    ]
    assert abs(perturbed_loglik[1] - perturbed_loglik[0]) / 2e-4 < 1e-7
    for p, quantile in ((0.5, gamma.p50), (0.9, gamma.p90), (0.95, gamma.p95)):
        grid = (np.arange(100_000) + 0.5) * quantile / 100_000
        assert_close(
            np.exp(gamma_logpdf(grid, gamma.param_1, gamma.param_2)).mean() * quantile,
            p,
        )


@parametrize_jobs(approx_seller_price_quantiles)
def test_approximate_quantiles_stay_within_their_rank_error(run, data):
    result = run.rows().set_index("seller_id")
    lines = data.sql("FROM order_items WHERE price IS NOT NULL")
    assert len(result) == lines.seller_id.nunique() + 1 and result.index[
        result.is_total
    ].tolist() == ["ALL"]
    for seller, rows in [("ALL", lines), *lines.groupby("seller_id")]:
        row = result.loc[seller]
        prices = np.sort(rows.price)
        assert_close(
            row[["n_lines", "mean", "minimum", "maximum"]],
            [len(prices), prices.mean(), prices[0], prices[-1]],
        )
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert (
                np.abs(np.flatnonzero(prices == row[name]) + 1 - p * len(prices)).min()
                <= 0.001 * len(prices) + 1
            )


@parametrize_jobs(item_correlations)
def test_item_correlations_match_brute_force(run, data):
    result = run.rows().set_index(["metric_a", "metric_b"])
    lines = data.sql("FROM order_items JOIN products USING (product_id)")[
        ITEM_METRICS
    ].dropna()
    ranks = {
        name: values.rank(method="dense").to_numpy(np.int16)
        for name, values in lines.items()
    }
    signs = {
        name: np.sign(rank[:, None] - rank).astype(np.int8)
        for name, rank in ranks.items()
    }
    design = with_constant(lines.product_weight_g)
    residuals = lines - design @ least_squares(design, lines)
    assert len(result) == 6
    for a, b in combinations(ITEM_METRICS, 2):
        tau = (signs[a] * signs[b]).sum() / math.sqrt(
            np.count_nonzero(signs[a]) * np.count_nonzero(signs[b])
        )
        partial_r = (
            np.nan if "product_weight_g" in (a, b) else residuals[a].corr(residuals[b])
        )
        p_value = t_tail(
            partial_r * math.sqrt((len(lines) - 2) / (1 - partial_r**2)), len(lines) - 2
        )
        spearman = lines[a].rank().corr(lines[b].rank())
        assert_close(
            result.loc[a, b],
            [len(lines), lines[a].corr(lines[b]), spearman, tau, partial_r, p_value],
            1e-6,
            1e-290,
        )
