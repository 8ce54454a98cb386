"""Test that published supporting tables are consistent with each job's main output and input data."""

import numpy as np

from mercastat.jobs import all_jobs
from tests.jobs.runs import parametrize_jobs
from tests.support import ORDERS, auc, assert_close, sigmoid


def parametrize_sample_job(job_name):
    return parametrize_jobs(all_jobs()[job_name], on=["sample"])


@parametrize_sample_job("delivery_distribution_fit")
def test_fitted_densities_and_qq_plot(run, data):
    days = data.sql(f"SELECT days FROM {ORDERS} WHERE days > 0 AND days <= 60").days
    fits = run.rows().set_index("distribution")
    for distribution, bins in run.published("histogram").groupby("distribution"):
        width = bins.bin_high - bins.bin_low
        assert (
            len(bins) == 60
            and bins.n.sum() == len(days)
            and 0.9 < bins.fitted @ width <= 1.001
        )
        assert_close(
            bins.fitted[bins.bin_low > fits.p90[distribution]].sum() * width.mean(),
            0.1,
            atol=0.03,
        )
    for distribution, qq_plot in run.published("quantile_plot", "probability").groupby(
        "distribution"
    ):
        assert_close(qq_plot.observed, days.quantile(np.arange(1, 100) / 100))
        assert_close(
            qq_plot.fitted.iloc[[49, 89, 94]],
            fits.loc[distribution, ["p50", "p90", "p95"]],
        )


@parametrize_sample_job("product_imputation")
def test_imputation_preserves_observed_values(run, data):
    imputations = run.rows()
    assert run.published("gaps").set_index("column_name").n_missing.to_dict() == dict(
        imputations.measure.value_counts()
    )
    for method in ("by_median", "by_neighbors", "by_regression"):
        imputed = run.published(f"completed_{method}").set_index("product_id")
        observed = (
            data.sql("FROM products")
            .set_index("product_id")
            .loc[imputed.index, imputed.columns]
        )
        assert_close(
            imputed,
            observed.fillna(
                imputations.pivot(index="product_id", columns="measure", values=method)
            ),
        )


@parametrize_sample_job("seller_rating_shrinkage")
def test_densities_match_prior_and_posterior_means(run):
    sellers = run.rows().set_index("seller_id")
    for name, curve in run.published("densities", "rate").groupby("curve"):
        mean = (
            sellers.global_rate.iloc[0]
            if name == "prior"
            else sellers.shrunk_rate[curve.seller_id.iloc[0]]
        )
        moments = [
            np.trapezoid(curve.density * curve.rate**power, curve.rate)
            for power in (0, 1)
        ]
        assert_close([len(curve), *moments], [500, 1, mean], rtol=1e-5)


@parametrize_sample_job("order_value_sample_size")
def test_power_curve_reaches_target_at_required_sample_size(run):
    curves = run.published("power_curves")
    required_n = run.rows("scenario").required_n[0]
    target_curve = curves[curves.effect == 5]
    assert len(curves) == 3 * 58 and (target_curve.power >= 0.8).equals(
        target_curve.n_per_arm >= required_n
    )


@parametrize_sample_job("cohort_retention_ltv")
def test_cohort_matrices(run):
    for table, value_col in (
        ("retention_matrix", "retention_percent"),
        ("ltv_matrix", "cumulative_ltv"),
    ):
        expected = run.rows().pivot(
            index="cohort_month", columns="month_index", values=value_col
        )
        assert_close(
            run.published(table, "cohort_month").set_index("cohort_month"), expected
        )


@parametrize_sample_job("installment_logit_odds")
def test_probability_curve_matches_coefficients(run):
    curve = run.published("probability_curve")
    beta = run.rows().set_index("term").coefficient
    assert curve.nunique().to_dict() == {
        "payment": 100,
        "freight": 1,
        "weight_kg": 1,
        "predicted": 100,
    }
    assert_close(curve.predicted, sigmoid(curve.assign(intercept=1)[beta.index] @ beta))


@parametrize_sample_job("price_regression")
def test_residual_plots(run):
    diagnostics = run.published("line_diagnostics")
    trend = run.published("residual_trend", "bin")
    qq_plot = run.published("residual_quantiles", "probability")
    assert_close(qq_plot.observed, diagnostics.residual.quantile(qq_plot.probability))
    assert_close(
        [qq_plot.normal[94], trend.n.sum(), trend.n @ trend.mean_y],
        [1.6448536, len(diagnostics), 0],
        atol=1e-6,
    )


@parametrize_sample_job("spend_quantile_regression")
def test_quantile_regression_lines_match_fitted_slopes(run):
    fits = run.rows().set_index("quantile_percent")
    lines = run.published("lines")
    slopes = {
        "mean": fits.ols_slope[50],
        "0.1": fits.slope[10],
        "0.5": fits.slope[50],
        "0.9": fits.slope[90],
    }
    assert len(lines) == 200
    for name, points in lines.groupby("line"):
        assert_close(np.polyfit(points.freight, points.predicted, 1)[0], slopes[name])


@parametrize_sample_job("category_mixed_model")
def test_category_lines_match_mixed_model_coefficients(run):
    lines = run.published("lines")
    joined = lines.merge(run.rows())
    assert len(joined) == 400 and lines.category.isna().sum() == 50
    assert_close(
        joined.predicted,
        joined.intercept + joined.category_effect + joined.slope * joined.x,
    )


@parametrize_sample_job("rfm_segments")
def test_segment_profiles(run):
    segments = run.rows().groupby("segment")[["recency", "frequency", "monetary"]]
    medians = segments.median().drop(columns="frequency")
    assert_close(
        run.published("segment_profiles", "segment").iloc[:, 2:], segments.mean()
    )
    assert_close(
        run.published("scaled_medians", "segment").iloc[:, 1:], medians / medians.max()
    )


@parametrize_sample_job("repurchase_survival")
def test_customer_records_match_survival_curve(run):
    curve = run.rows("duration_days")
    customers = run.published("people")
    assert (
        len(customers) == curve.at_risk[0]
        and customers.is_event.sum() == curve.n_events.sum()
    )
    assert_close(
        run.published("single_order_share").share, 1 - customers.is_event.mean()
    )
    assert run.published("hazard_ratio").n[0] == customers.first_order_value.count()


@parametrize_sample_job("freight_propensity_matching")
def test_matching_balances_propensity_scores(run):
    histograms = run.published("propensity_distributions").pivot(
        index="bin", columns=["stage", "is_treated"], values="n"
    )
    cdfs = (histograms / histograms.sum()).cumsum()
    ks_before, ks_after = (
        np.ptp(cdfs[stage].to_numpy(), axis=1).max() for stage in ("before", "after")
    )
    assert (
        histograms["after"].sum() == len(run.table)
    ).all() and ks_after < ks_before / 3


@parametrize_sample_job("five_star_stacking")
def test_roc_auc_matches_predictions(run):
    test_set = run.rows().query("is_test")
    metrics = run.published("test_auc")
    assert_close(
        metrics.roc_auc,
        [auc(test_set.is_five_star, test_set[model]) for model in metrics.model],
    )


@parametrize_sample_job("freight_surrogate_tree")
def test_decision_rules_match_tree_leaves(run):
    for rule, (_, leaf) in zip(
        run.published("rules", "leaf").rule, run.rows("leaf").iterrows(), strict=True
    ):
        assert rule.endswith(f"predict {leaf.prediction:.2f} ({leaf.n_lines:.0f} rows)")
        assert rule.count(" and ") + 1 == leaf.filter(regex="_low|_high").count()


@parametrize_sample_job("state_flow_centrality")
def test_edge_weights_sum_to_weighted_out_degree(run):
    out_weights = run.published("edges").groupby("source").weight.sum()
    assert (
        out_weights.to_dict()
        == run.rows().query("out_degree > 0").set_index("state").out_weight.to_dict()
    )


@parametrize_sample_job("private_state_spend")
def test_error_is_inversely_proportional_to_epsilon(run):
    curve = run.published("error_by_epsilon", "epsilon")
    smallest_state = run.rows("n_orders").iloc[0]
    assert_close(curve.epsilon, np.linspace(0.05, 2, 50))
    assert_close(
        (curve.mean_abs_error * curve.epsilon).mean(),
        smallest_state.sensitivity,
        rtol=0.05,
    )
