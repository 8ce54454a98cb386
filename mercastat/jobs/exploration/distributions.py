"""Descriptive statistics and distributions of payments, customer spend, prices and delivery times."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.jobs import job
from mercastat.operators.density import hexagon_counts, histogram, kernel_density
from mercastat.operators.describe import (
    box_summary,
    kpi_profile,
    robust_means,
    skew_profile,
)
from mercastat.operators.fitting import (
    fit_distributions,
    fitted_density,
    fitted_quantile,
)
from mercastat.operators.frames import join_summary, complete_groups, summarize
from mercastat.operators.quantiles import quantile_curve, quantile_values
from mercastat.plans.marketplace import CUSTOMER_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

TYPICAL_PAYMENT_FILTER = "payment_value < 1000"

SKEWED_METRICS = {
    "product_weight_g": "products",
    "price": "order_items",
    "freight_value": "order_items",
    "payment_value": "order_payments",
}


@job
def payment_kpi_profile(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Profile payment values: missing values, mean, variance and exact quartiles.

    Also writes the ``box_summary`` and ``histogram`` of payments below 1000.
    """
    payments = read_table(spark, data_dir, "order_payments")
    if output:
        typical_payments = payments.filter(TYPICAL_PAYMENT_FILTER)
        output.write("box_summary", box_summary(typical_payments, "payment_value"))
        output.write(
            "histogram", histogram(typical_payments, "payment_value", 50, decimals=2)
        )
    return kpi_profile(payments, "payment_value")


@job
def payment_histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of payments below 1000, with a kernel density estimate at each bin midpoint."""
    typical_payments = read_table(spark, data_dir, "order_payments").filter(
        TYPICAL_PAYMENT_FILTER
    )
    bins = histogram(
        typical_payments, "payment_value", 50, decimals=2
    ).withColumnRenamed("n", "n_payments")
    density = kernel_density(typical_payments, "payment_value", 50, at_bin_middles=True)
    return bins.join(density.selectExpr("point AS bin", "density AS smoothed"), "bin")


@job
def customer_spend_robust_means(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute five measures of central tendency for customer spend, with increasing robustness to outliers.

    Also writes the ``histogram`` of spend up to its 98th percentile.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = marketplace.customer_orders().join(marketplace.order_values(), "order_id")
    customer_spend = (
        summarize(orders, [CUSTOMER_KEY], spend=money_sum("value"))
        .filter("spend > 0")
        .select("spend")
    )
    if output:
        customer_spend = materialize(customer_spend)
        (spend_p98,) = quantile_values(customer_spend, "spend", [0.98])
        output.write(
            "histogram",
            histogram(
                customer_spend.filter(F.col("spend") <= spend_p98),
                "spend",
                50,
                decimals=2,
            ),
        )
    return robust_means(customer_spend, "spend").withColumnRenamed("n", "n_people")


@job
def mean_median_skew(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare the mean and median of weight, price, freight and payment value to show the effect of skewness.

    Also writes each metric's kernel ``density`` estimate.
    """
    metric_dfs = (
        read_table(spark, data_dir, table).select(
            F.lit(column).alias("metric"), F.col(column).alias("value")
        )
        for column, table in SKEWED_METRICS.items()
    )
    metric_values = reduce(DataFrame.union, metric_dfs)
    if output:
        output.write(
            "density", kernel_density(metric_values, "value", 1000, ["metric"])
        )
    return complete_groups(
        skew_profile(metric_values, "value", ["metric"]), "metric", list(SKEWED_METRICS)
    )


@job
def delivery_distribution_fit(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit three distributions to delivery times of up to 60 days; their upper quantiles suggest achievable SLAs.

    Also writes a ``histogram`` with each fitted density and Q-Q data of observed vs. fitted days (``quantile_plot``).
    """
    deliveries = Marketplace(spark, data_dir).orders().filter("days > 0 AND days <= 60")
    fits = fit_distributions(deliveries, "days")
    if output:
        fits = materialize(fits)
        fit_params = summarize(
            fits, laws=F.collect_list(F.struct("distribution", "param_1", "param_2"))
        )

        def cross_join_fits(points: DataFrame) -> DataFrame:
            return join_summary(points, fit_params).select(
                F.inline("laws"), *points.columns
            )

        bins = cross_join_fits(histogram(deliveries, "days", 60))
        output.write(
            "histogram",
            bins.withColumn(
                "fitted", fitted_density(F.expr("(bin_low + bin_high) / 2"))
            ),
        )
        quantile_points = cross_join_fits(quantile_curve(deliveries, "days"))
        output.write(
            "quantile_plot",
            quantile_points.withColumn("fitted", fitted_quantile(F.col("probability"))),
        )
    return fits.withColumns(
        {
            f"p{percentile}": fitted_quantile(F.lit(percentile / 100))
            for percentile in (50, 90, 95)
        }
    )


@job
def price_freight_hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines in hexagonal bins of price and freight, as a scalable alternative to a scatter plot."""
    hex_bins = hexagon_counts(
        read_table(spark, data_dir, "order_items"), "price", "freight_value"
    )
    return hex_bins.withColumnsRenamed(
        {"center_x": "center_price", "center_y": "center_freight", "n": "n_lines"}
    )


@job
def approx_seller_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile prices per seller and overall, using mergeable quantile sketches to avoid a sort.

    Count, mean, minimum and maximum are exact; percentiles have a rank error of at most 0.05%.
    """
    probabilities = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    lines = read_table(spark, data_dir, "order_items").dropna(subset="price")
    aggregates = {
        "n_lines": F.count("*"),
        "mean": F.avg("price"),
        "minimum": F.min("price"),
        "maximum": F.max("price"),
        "percentiles": F.percentile_approx("price", list(probabilities.values()), 2000),
    }
    seller_stats = summarize(lines, ["seller_id"], **aggregates).selectExpr(
        "false AS is_total", "*"
    )
    overall_stats = (
        summarize(lines, **aggregates)
        .filter("n_lines > 0")
        .selectExpr("true", "'ALL'", "*")
    )
    percentiles = {
        name: F.col("percentiles")[index] for index, name in enumerate(probabilities)
    }
    return (
        seller_stats.union(overall_stats).withColumns(percentiles).drop("percentiles")
    )
