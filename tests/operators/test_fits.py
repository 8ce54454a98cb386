"""Test model fitting on small synthetic problems with known solutions, and on problems with no solution."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercastat.operators import survival
from mercastat.operators.bootstrap import bootstrap
from mercastat.operators.glm import BINOMIAL, POISSON, fit_glm
from mercastat.operators.imputation import fit_chained_imputation, impute_knn
from mercastat.operators.mixed_model import fit_random_intercepts
from mercastat.operators.quantile_regression import fit_quantile_regression
from mercastat.operators.rate_tests import contingency_table, with_chi_square_test
from mercastat.operators.regression import fit_linear, with_influence
from mercastat.operators.regularization import compare_penalties
from mercastat.operators.transforms import fit_box_cox
from tests.support import (
    assert_close,
    to_sorted_pandas,
    fit_logistic,
    standardize,
    with_constant,
)


@pytest.fixture
def rng():
    return np.random.default_rng(5)


def test_collinear_features_give_nulls(spark):
    df = spark.range(30).selectExpr("id * id AS y", "id / 10 AS a", "3 * id + 1 AS b")
    fit = fit_linear(df, "y", ["a", "b"])
    assert (
        to_sorted_pandas(fit.summary(spark))
        .drop(columns=["term", "n"])
        .isna()
        .all(axis=None)
    )
    assert to_sorted_pandas(with_influence(df, fit)).iloc[:, 3:].isna().all(axis=None)
    assert not fit_glm(df, "y", ["a", "b"], POISSON).is_finite


@pytest.mark.parametrize("label", ["x > 4", "x > 4 OR id = 4"])
def test_separable_classes_require_regularization(spark, label):
    df = spark.range(40).selectExpr("id % 10 AS x", f"{label} AS y")
    pdf = to_sorted_pandas(df)
    assert not fit_glm(df, "y", ["x"], BINOMIAL).is_finite
    assert_close(
        fit_glm(df, "y", ["x"], BINOMIAL, 1.0).coefficients,
        fit_logistic(with_constant(pdf.x), pdf.y, 1.0)[0],
    )


def test_newton_recovers_from_overshooting(spark, rng):
    x = np.r_[rng.normal(size=300), 12]
    y = rng.poisson(np.exp(0.5 + 0.9 * x))
    fit = fit_glm(
        spark.createDataFrame(pd.DataFrame({"x": x, "y": y})), "y", ["x"], POISSON
    )
    assert_close(
        (y - np.exp(with_constant(x) @ fit.coefficients)) @ with_constant(x),
        0,
        atol=1e-3,
    )


def test_penalized_fits_satisfy_optimality_conditions(spark, rng):
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=400),
            "kind": rng.choice(list("pqrst"), 400),
            "fold": np.arange(400) % 4,
        }
    )
    pdf["y"] = 3 * pdf.a + 2 * (pdf.kind == "r") + rng.normal(size=400)
    df = spark.createDataFrame(pdf).withColumn("fold", F.nullif("fold", F.lit(3)))
    result = to_sorted_pandas(
        compare_penalties(df, "y", ["a"], "kind", alphas=[0.2, 500.0]), "feature"
    ).set_index("model")
    encoded = pd.get_dummies(pdf[["a", "kind"]], drop_first=True, dtype=float)
    is_train = pdf.fold < 3
    x = standardize(encoded[is_train])
    y = pdf.y[is_train] - pdf.y[is_train].mean()
    ols, ridge, lasso = (
        result.coefficient[name].to_numpy() for name in ("ols", "ridge", "lasso")
    )
    neg_gradient = x.T @ (y - x @ lasso) / 300
    assert_close(x.T @ (y - x @ ols), 0, atol=1e-8)
    assert_close(x.T @ (y - x @ ridge), 0.2 * ridge, atol=1e-8)
    assert_close(neg_gradient[lasso != 0], 0.2 * np.sign(lasso[lasso != 0]))
    assert (lasso != 0).sum() == 2 and (np.abs(neg_gradient[lasso == 0]) < 0.2).all()
    fit, y_test = result.loc["ols"], pdf.y[~is_train]
    predicted = (
        fit.intercept.iloc[0]
        + (encoded[~is_train] - fit.center.values) / fit.scale.values @ ols
    )
    assert_close(
        fit.test_r2, 1 - ((y_test - predicted) ** 2).mean() / y_test.var(ddof=0)
    )


def test_random_intercept_variances_match_anova_for_balanced_groups(spark, rng):
    pdf = pd.DataFrame(
        {"group": np.repeat(np.arange(200), 4), "x": np.tile([-3, -1, 1, 3], 200)}
    )
    pdf["y"] = 0.5 * pdf.x + rng.normal(0, 2, 200)[pdf.group] + rng.normal(size=800)
    fit = fit_random_intercepts(spark.createDataFrame(pdf), "y", ["x"], "group")
    groups = pdf.groupby("group").y
    slope = np.polyfit(pdf.x, pdf.y, 1)[0]
    within_var = ((pdf.y - groups.transform("mean") - slope * pdf.x) ** 2).sum() / 599
    assert_close(
        [*fit.slopes, fit.residual_variance, fit.group_variance],
        [slope, within_var, groups.mean().var() - within_var / 4],
    )
    demeaned_df = spark.createDataFrame(pdf.assign(y=pdf.y - groups.transform("mean")))
    assert fit_random_intercepts(demeaned_df, "y", ["x"], "group").group_variance == 0


def test_quantile_regression_recovers_slopes_under_heteroscedasticity(spark, rng):
    x = rng.uniform(1, 5, 20_000)
    df = spark.createDataFrame(
        pd.DataFrame({"x": x, "y": 10 + x * rng.uniform(0, 4, len(x))})
    )
    fits = to_sorted_pandas(
        fit_quantile_regression(
            df, fit_linear(df, "y", ["x"]), [0.1, 0.5, 0.9], confidence=0.999
        )
    )
    assert (4 * fits["quantile"]).between(fits.slope_low, fits.slope_high).all()
    assert (fits.slope_high - fits.slope_low < 0.25).all()


@pytest.mark.parametrize("y", ["2 * id + 1", "7", "id % 2", "if(id = 3, 1e6, id)"])
def test_quantile_regression_minimizes_loss_on_degenerate_data(spark, y):
    df = spark.range(5).selectExpr("id AS x", f"double({y}) AS y")
    pdf, (median_fit,) = (
        to_sorted_pandas(df),
        fit_quantile_regression(df, fit_linear(df, "y", ["x"]), [0.5]).collect(),
    )
    pairwise_fits = (
        np.polyfit(pdf.x[[i, j]], pdf.y[[i, j]], 1) for i in range(5) for j in range(i)
    )
    min_loss = min(
        (pdf.y - np.polyval(fit, pdf.x)).abs().mean() / 2 for fit in pairwise_fits
    )
    assert_close(median_fit.mean_loss, min_loss, rtol=1e-5)


@pytest.mark.parametrize(
    "values",
    [[1.0] * 30 + [2.0], [100.0, 100.01, 100.03, 100.08], [1e-3, 1, 5, 7, 9, 1e4]],
)
def test_box_cox_finds_optimal_power_for_extreme_inputs(spark, values):
    power = fit_box_cox(spark.createDataFrame(pd.DataFrame({"x": values})), "x")
    logs = np.log(values)

    def variance(power):
        return np.var(np.expm1(power * (logs - logs.mean())) / power)

    step = 1e-5 * max(1, abs(power))
    assert variance(power) <= min(variance(power - step), variance(power + step))


def test_cox_fit_is_stable_with_heavily_tied_event_times(spark, rng, monkeypatch):
    x = rng.normal(size=(6000, 2))
    durations = np.ceil(rng.exponential(np.exp(-x @ [0.5, -0.3])) * 2)
    pdf = pd.DataFrame(
        {
            "wait": np.minimum(durations, 5),
            "event": durations <= 5,
            "a": x[:, 0],
            "b": x[:, 1],
        }
    )
    df = spark.createDataFrame(pdf)
    reference_fit = survival.fit_cox(df, "wait", "event", ["a", "b"])
    monkeypatch.setattr(survival, "_TERMS_PER_TASK", 100)
    assert_close(
        survival.fit_cox(df, "wait", "event", ["a", "b"]).coefficients,
        reference_fit.coefficients,
    )
    assert_close(reference_fit.coefficients, [0.5, -0.3], atol=0.05)
    curve = to_sorted_pandas(
        survival.cox_survival_curves(
            df, reference_fit, F.expr("array(struct(0D AS a, 0D AS b))")
        ),
        "wait",
    )
    relative_hazard = np.exp(x @ reference_fit.coefficients)
    hazard_increments = [
        pdf.event[pdf.wait == day].sum() / relative_hazard[pdf.wait >= day].sum()
        for day in curve.wait
    ]
    assert_close(curve.survival, np.exp(-np.cumsum(hazard_increments)))


def test_cox_returns_nan_when_likelihood_has_no_finite_maximum(spark):
    df = spark.range(1, 9).selectExpr("id AS wait", "true AS event", "-id AS x")
    assert np.isnan(survival.fit_cox(df, "wait", "event", ["x"]).coefficients).all()


def test_bootstrap_of_three_values_matches_exact_distribution(spark):
    _, replicates = bootstrap(
        spark.createDataFrame(pd.DataFrame({"x": [0.0, 3.0, 9.0]})), "x", 20_000
    )
    values = to_sorted_pandas(replicates).groupby("statistic").value
    assert_close(
        values.get_group("median").value_counts(normalize=True).sort_index(),
        [7 / 27, 13 / 27, 7 / 27],
        atol=0.012,
    )
    assert_close([values.mean()["mean"], values.var()["mean"]], [4, 14 / 3], rtol=0.03)


def test_all_null_column_is_not_imputed_or_used_as_predictor(spark):
    rows = [
        (1, 1.0, 2.0, None),
        (2, 2.0, 4.0, None),
        (3, 4.0, None, None),
        (4, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    columns = ["a", "b", "c"]
    assert_close(
        to_sorted_pandas(impute_knn(df, "id", columns, k=1), "id").b, [2, 4, 4, 3]
    )
    observed_df = df.where("id < 4")
    imputed = to_sorted_pandas(
        observed_df.withColumns(fit_chained_imputation(observed_df, columns)), "id"
    )
    assert_close([imputed.b, imputed.c], [[2, 4, 8], [np.nan] * 3])


def test_chi_square_skips_continuity_correction_for_tables_larger_than_2x2(spark):
    df = spark.range(60).selectExpr("id % 3 AS a", "id % 3 = 0 OR id % 2 = 0 AS b")
    row = with_chi_square_test(
        contingency_table(df, "a", [0, 1, 2], "b", [False, True]), "a", "b"
    ).first()
    assert_close([row.dof, row.chi2, row.chi2_p], [2, 15, np.exp(-7.5)])
