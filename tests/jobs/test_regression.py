"""Test regression jobs against reference fits on the explicit design matrix."""

import math

import numpy as np
import pandas as pd

from mercastat.jobs.regression.orders import installment_logit_odds, item_count_glm
from mercastat.jobs.regression.prices import (
    price_regression,
    price_regression_influence,
    price_ridge_lasso,
    spend_quantile_regression,
)
from mercastat.jobs.regression.reviews import (
    category_mixed_model,
    review_delay_clustered_errors,
    review_driver_effects,
)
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
    standardize,
    t_tail,
    with_constant,
)

LINES = f"""
    SELECT price, product_weight_g AS weight, volume, product_photos_qty AS photos, freight_value AS freight,
           product_category_name AS category
    FROM order_items JOIN {PRODUCTS} USING (product_id) WHERE price < 1000 AND weight < 20000
    ORDER BY order_id, order_item_id
"""


@parametrize_jobs(price_regression)
def test_price_regression_and_influence(spark, run, data):
    features = ["weight", "volume", "photos"]
    order_lines = data.sql(LINES).dropna(subset=features)
    design = with_constant(order_lines[features])
    n = len(order_lines)
    beta = least_squares(design, order_lines.price)
    leverage = (np.linalg.qr(design).Q ** 2).sum(axis=1)
    residual = order_lines.price - design @ beta
    residual_variance = residual @ residual / (n - 4)
    std_errors = np.sqrt(residual_variance * (np.linalg.pinv(design) ** 2).sum(axis=1))

    terms = run.rows().set_index("term").loc[["intercept", *features]]
    assert_close(
        terms[["coefficient", "std_error", "t_stat"]].T,
        [beta, std_errors, beta / std_errors],
    )
    assert_close(
        terms.p_value, [t_tail(t, n - 4) for t in beta / std_errors], 1e-6, 1e-290
    )
    assert_close(
        terms.vif, [np.nan, *np.diag(np.linalg.inv(order_lines[features].corr()))]
    )
    assert_close(
        terms[["n", "r_squared"]],
        [[n, 1 - residual.var() / order_lines.price.var()]] * 4,
    )

    cooks_distance = (
        residual**2 / (4 * residual_variance) * leverage / (1 - leverage) ** 2
    )
    rows = to_sorted_pandas(
        price_regression_influence(spark, data.dir), "order_id", "order_item_id"
    )
    assert_close(
        rows.iloc[:, 2:].T,
        [design @ beta, residual, leverage, cooks_distance, cooks_distance > 4 / n],
        atol=1e-8,
    )


@parametrize_jobs(price_ridge_lasso)
def test_ridge_and_lasso_mse_is_close_to_ols(run, data):
    result = run.rows()
    complete_cases = data.sql(LINES).drop(columns="photos").dropna()
    encoded = pd.get_dummies(
        complete_cases, prefix_sep="=", drop_first=True, dtype=float
    )
    features = encoded.drop(columns="price")
    ols_residual = encoded.price - with_constant(features) @ least_squares(
        with_constant(features), encoded.price
    )
    assert (
        set(result.model) == {"ols", "ridge", "lasso"}
        and (result.n == len(encoded)).all()
    )
    for name, model in result.set_index("feature").groupby("model"):
        assert sorted(model.index) == sorted(features.columns)
        assert np.isclose(
            model.alpha.iloc[0], [0] if name == "ols" else np.logspace(-3, 3, 20)
        ).any()
        residual = (
            encoded.price
            - model.intercept.iloc[0]
            - ((features - model.center) / model.scale) @ model.coefficient
        )
        assert (residual**2).mean() - ols_residual.var(
            ddof=0
        ) < 0.03 * encoded.price.var(ddof=0)


@parametrize_jobs(spend_quantile_regression)
def test_quantile_regression_minimizes_pinball_loss(run, data):
    result = run.rows("quantile_percent")
    orders = data.sql(
        f"SELECT amount, freight FROM {ORDER_AMOUNTS} JOIN {PARCELS} USING (order_id)"
    )
    y, x = (
        orders[(orders < orders.quantile(0.95)).all(axis=1) & (orders.freight > 0)]
        .to_numpy()
        .T
    )

    def pinball_loss(q, slope, intercept=None):
        residual = y - slope * x
        residual -= (
            np.quantile(residual, q, method="inverted_cdf")
            if intercept is None
            else intercept
        )
        return np.maximum(q * residual, (q - 1) * residual).mean()

    assert result.quantile_percent.tolist() == list(range(5, 100, 5))
    assert_close(result[["n", "ols_slope"]], [[len(y), np.polyfit(x, y, 1)[0]]] * 19)
    for row in result.itertuples():
        q, low, high = row.quantile_percent / 100, -50.0, 50.0
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right)
                if pinball_loss(q, left) < pinball_loss(q, right)
                else (left, high)
            )
        assert_close(row.mean_loss, pinball_loss(q, row.slope, row.intercept))
        assert row.mean_loss <= pinball_loss(q, low) * (1 + 2e-5)
        assert (
            row.slope - 3 < row.slope_low < row.slope < row.slope_high < row.slope + 3
        )


@parametrize_jobs(installment_logit_odds)
def test_logistic_regression_odds_ratios(run, data):
    orders = data.sql(f"""
        SELECT payment, freight, weight / 1000 AS weight_kg, label FROM {KNOWN_PARCELS} JOIN (
            SELECT order_id, round(sum(payment_value), 2) AS payment, bool_or(payment_installments > 1) AS label
            FROM order_payments WHERE payment_type = 'credit_card' GROUP BY order_id
        ) USING (order_id) WHERE payment > 10 AND payment < 1500 AND freight < 200 AND weight_kg < 30
    """).dropna()
    beta, covariance = fit_logistic(with_constant(orders.iloc[:, :3]), orders.label)
    se = np.sqrt(np.diag(covariance))
    result = run.rows().set_index("term").loc[["intercept", *orders.columns[:3]]]
    assert_close(
        result.T,
        [
            [len(orders)] * 4,
            beta,
            se,
            *np.exp([beta, beta - Z95 * se, beta + Z95 * se]),
        ],
    )


@parametrize_jobs(item_count_glm)
def test_count_glms_satisfy_score_equations(run, data):
    result = run.rows().set_index(["family", "term"])
    orders = data.sql(f"FROM {PARCELS} WHERE price < 1000 AND item_count < 15")
    design = with_constant(orders[["price", "freight"]])
    y = orders.item_count
    assert_close(
        result.iloc[:, 2:], [[len(y), y.mean(), y.var(), y.var() > y.mean()]] * 6
    )
    for family in ("poisson", "negative_binomial"):
        terms = result.loc[family].loc[["intercept", "price", "freight"]]
        mean = np.exp(design @ terms.coefficient)
        if family == "poisson":
            score = y - mean
            log_likelihood = y * np.log(mean) - mean - (y + 1).map(math.lgamma)
        else:
            score = (y - mean) / (1 + mean)
            log_likelihood = y * np.log(mean / (1 + mean)) - np.log1p(mean)
        assert_close(score @ design / len(y), 0, atol=1e-7)
        assert_close(terms.aic, 6 - 2 * log_likelihood.sum())


@parametrize_jobs(review_delay_clustered_errors)
def test_clustered_standard_errors(run, data):
    orders = data.sql(f"""
        FROM {ORDERS} NATURAL JOIN {SCORES} NATURAL JOIN shop_customers WHERE days > 0 AND days <= 60
    """)
    design = with_constant(orders.days)
    n = len(orders)
    n_states = orders.customer_state.nunique()
    beta = least_squares(design, orders.review_score)
    xtx_inv = np.linalg.inv(design.T @ design)
    residual = (orders.review_score - design @ beta).to_numpy()
    scores = (
        pd.DataFrame(design * residual[:, None])
        .groupby(orders.customer_state)
        .sum()
        .to_numpy()
    )
    naive_se = math.sqrt(residual @ residual / (n - 2) * xtx_inv[1, 1])
    clustered_se = math.sqrt(
        (xtx_inv @ scores.T @ scores @ xtx_inv)[1, 1]
        * n_states
        / (n_states - 1)
        * (n - 1)
        / (n - 2)
    )
    row = run.rows().iloc[0]
    assert_close(row.iloc[:6], [n, n_states, *beta, naive_se, clustered_se])
    assert_close(t_tail(row.naive_margin / naive_se, n - 2), 0.05)
    assert_close(
        [row.clustered_margin, row.margin_ratio],
        [Z95 * clustered_se, Z95 * clustered_se / row.naive_margin],
    )


@parametrize_jobs(category_mixed_model)
def test_mixed_model_is_a_fixed_point_of_hendersons_equations(run, data):
    result = run.rows("category")
    rows = data.sql(f"""
        SELECT product_category_name_english AS category, product_description_lenght / 100 AS x, review_score AS y
        FROM {PARCELS} JOIN {SCORES} USING (order_id) JOIN products USING (product_id)
        JOIN category_translation USING (product_category_name) WHERE x IS NOT NULL
    """)
    category_counts = (
        rows.groupby("category")
        .size()
        .sort_values(ascending=False, kind="stable")
        .head(8)
        .sort_index()
    )
    rows = rows[rows.category.isin(category_counts.index)]
    fit = result.iloc[0]
    assert dict(zip(result.category, result.n_orders)) == category_counts.to_dict()

    design = np.hstack(
        [with_constant(rows.x), pd.get_dummies(rows.category, dtype=float)]
    )
    inverse = np.linalg.inv(
        design.T @ design
        + np.diag([0, 0] + [fit.residual_variance / fit.category_variance] * 8)
    )
    solution = inverse @ design.T @ rows.y
    assert_close([fit.intercept, fit.slope, *result.category_effect], solution)
    assert_close(
        fit.residual_variance, rows.y @ (rows.y - design @ solution) / (len(rows) - 2)
    )
    assert_close(
        fit.category_variance,
        (
            solution[2:] @ solution[2:]
            + fit.residual_variance * np.trace(inverse[2:, 2:])
        )
        / 8,
    )
    assert_close(fit.ols_slope, np.polyfit(rows.x, rows.y, 1)[0])


@parametrize_jobs(review_driver_effects)
def test_review_driver_effects(run, data):
    result = run.rows("driver")
    orders = data.sql(f"""
        FROM {ORDERS} JOIN {SCORES} USING (order_id) JOIN {PARCELS} USING (order_id) WHERE days > 0 AND days < 60
    """)
    drivers = orders[["days", "freight", "price", "weight"]]
    assert_close(result.n, len(orders))
    assert_close(result.spearman, drivers.rank().corrwith(orders.review_score.rank()))
    assert_close(
        result.impact,
        least_squares(with_constant(standardize(drivers)), orders.review_score)[1:],
    )
    assert list(map(list, result.acts_on)) == [
        ["review_score"],
        ["days"],
        ["freight", "review_score"],
        ["freight"],
    ]
