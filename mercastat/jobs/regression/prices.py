"""Regression models for order line price and order value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.distributions import normal_quantile
from mercastat.jobs import job
from mercastat.operators.density import binned_trend
from mercastat.operators.frames import number, create_small_dataframe, summarize
from mercastat.operators.quantile_regression import fit_quantile_regression
from mercastat.operators.quantiles import keep_below_quantile, quantile_curve
from mercastat.operators.regression import (
    LinearFit,
    fit_linear,
    line_points,
    with_influence,
)
from mercastat.operators.regularization import compare_penalties
from mercastat.operators.sampling import with_holdout
from mercastat.plans.marketplace import LINE_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

PRICE_FEATURES = ["weight", "volume", "photos"]


def _read_lines_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines for known products, excluding price and weight outliers."""
    lines = (
        Marketplace(spark, data_dir)
        .product_lines()
        .filter("price < 1000 AND product_weight_g < 20000")
    )
    return lines.selectExpr(
        *LINE_KEY,
        "price",
        "freight_value AS freight",
        "product_weight_g AS weight",
        "volume_cm3 AS volume",
        "product_photos_qty AS photos",
        "product_category_name AS category",
    )


def _compute_line_influence(lines: DataFrame, fit: LinearFit) -> DataFrame:
    diagnostics = with_influence(lines.dropna(subset=PRICE_FEATURES), fit)
    return diagnostics.select(
        *LINE_KEY,
        "predicted",
        "residual",
        "leverage",
        "cooks_distance",
        "is_influential",
    )


@job
def price_regression(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Regress line price on product weight, volume and photo count, with significance and collinearity diagnostics.

    Also writes ``line_diagnostics``, ``residual_quantiles`` (normal Q-Q plot data) and ``residual_trend``.
    """
    lines = _read_lines_without_outliers(spark, data_dir)
    fit = fit_linear(lines, "price", PRICE_FEATURES)
    if output:
        output.write("line_diagnostics", _compute_line_influence(lines, fit))
        diagnostics = output.read("line_diagnostics")
        curve = quantile_curve(diagnostics, "residual")
        output.write(
            "residual_quantiles",
            curve.withColumn("normal", normal_quantile("probability")),
        )
        output.write(
            "residual_trend", binned_trend(diagnostics, "predicted", "residual")
        )
    return fit.summary(spark)


@job
def price_regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's influence on the price regression, using leverage and Cook's distance."""
    lines = _read_lines_without_outliers(spark, data_dir)
    return _compute_line_influence(lines, fit_linear(lines, "price", PRICE_FEATURES))


@job
def price_ridge_lasso(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit OLS, ridge and lasso regressions of price on weight, volume, freight and one-hot encoded category.

    Penalties are selected by five-fold cross-validation, and models are evaluated on a 20% holdout set. Also
    writes ``nonzero_coefficients``, the number of nonzero coefficients per model.
    """
    lines = with_holdout(
        _read_lines_without_outliers(spark, data_dir).drop("photos").dropna(),
        LINE_KEY,
        0.2,
        folds=5,
    )
    models = compare_penalties(
        lines, "price", ["weight", "volume", "freight"], "category"
    )
    if output:
        output.write(
            "nonzero_coefficients",
            summarize(models, ["model"], n=F.count_if(F.col("coefficient") != 0)),
        )
    return models


@job
def spend_quantile_regression(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit a quantile regression of order value on freight at every fifth percentile.

    Shows how the slope differs between low- and high-value orders. Orders in the top 5% by value or freight are
    excluded. Also writes ``lines``, the points on the fitted mean, 10%, 50% and 90% lines.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = materialize(
        marketplace.order_values()
        .join(marketplace.line_totals(), "order_id")
        .select("value", "freight")
    )
    orders = keep_below_quantile(orders, ["value", "freight"], 0.95).filter(
        "freight > 0"
    )
    ols_fit = fit_linear(orders, "value", ["freight"])
    fits = fit_quantile_regression(
        orders, ols_fit, [percent / 100 for percent in range(5, 100, 5)]
    )
    if output:
        schema = "line string, intercept double, slope double"
        mean_line = create_small_dataframe(
            spark, [("mean", ols_fit.intercept, *ols_fit.slopes)], schema
        )
        quantile_lines = fits.filter(F.col("quantile").isin(0.1, 0.5, 0.9)).selectExpr(
            "string(quantile)", "intercept", "slope"
        )
        output.write(
            "lines", line_points(mean_line.union(quantile_lines), orders, "freight")
        )
    return fits.select(
        F.rint(F.col("quantile") * 100).cast("int").alias("quantile_percent"),
        F.lit(ols_fit.moments.n).cast("long").alias("n"),
        *fits.drop("quantile").columns,
        number(ols_fit.slopes[0]).alias("ols_slope"),
    )
