"""Regression models for the drivers of review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.distributions import normal_critical_value, t_critical
from mercastat.jobs import job
from mercastat.operators.correlation import spearman_matrix
from mercastat.operators.describe import box_summary
from mercastat.operators.frames import (
    keep_largest_groups,
    number,
    create_small_dataframe,
)
from mercastat.operators.mixed_model import fit_random_intercepts
from mercastat.operators.regression import (
    clustered_standard_errors,
    fit_linear,
    line_points,
)
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

# Assumed causal graph for review scores: maps each driver to the variables it directly affects.
CAUSE_GRAPH = {
    "weight": ["freight"],
    "price": ["freight", "review_score"],
    "freight": ["days"],
    "days": ["review_score"],
}


@job
def review_delay_clustered_errors(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Regress review score on delivery days and compare naive and state-clustered standard errors.

    Also writes a ``box_summary`` of delivery days for the ten states with the most orders.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.customer_orders()
        .filter("days > 0 AND days <= 60")
        .join(marketplace.review_scores(), "order_id")
    )
    orders = materialize(orders.select("customer_state", "days", "review_score"))
    fit = fit_linear(orders, "review_score", ["days"])
    if output:
        top_state_orders = keep_largest_groups(orders, "customer_state", 10)
        output.write(
            "box_summary", box_summary(top_state_orders, "days", ["customer_state"])
        )
    std_errors = clustered_standard_errors(orders, fit, "customer_state").join(
        fit.summary(spark), "term"
    )
    return std_errors.select(
        "n",
        F.col("n_clusters").alias("n_states"),
        number(fit.intercept).alias("intercept"),
        F.col("coefficient").alias("slope"),
        F.col("std_error").alias("naive_se"),
        "clustered_se",
        (F.col("std_error") * t_critical(F.lit(fit.dof))).alias("naive_margin"),
        (F.col("clustered_se") * normal_critical_value()).alias("clustered_margin"),
    ).withColumn("margin_ratio", F.try_divide("clustered_margin", "naive_margin"))


@job
def category_mixed_model(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Regress review score on description length (per 100 characters), with a random intercept per category.

    Uses the eight largest categories. Also writes ``lines``, the points on each category's fitted line and on the
    pooled OLS line, which has a null category.
    """
    reviews = Marketplace(spark, data_dir).category_reviews()
    reviews = reviews.selectExpr(
        "category", "review_score", "product_description_lenght / 100 AS x"
    ).dropna()
    reviews = keep_largest_groups(materialize(reviews), "category", 8)
    fit = fit_random_intercepts(reviews, "review_score", ["x"], "category")
    if output:
        category_lines = fit.effects.select(
            "category", F.col("effect") + number(fit.intercept), number(fit.slopes[0])
        )
        pooled_line = [(None, fit.pooled.intercept, fit.pooled.slopes[0])]
        lines = create_small_dataframe(
            spark, pooled_line, "category string, intercept double, slope double"
        ).union(category_lines)
        output.write("lines", line_points(lines, reviews, "x"))
    model_stats = {
        "intercept": fit.intercept,
        "slope": fit.slopes[0],
        "category_variance": fit.group_variance,
        "residual_variance": fit.residual_variance,
        "ols_slope": fit.pooled.slopes[0],
    }
    effects = fit.effects.toDF("category", "n_orders", "category_effect")
    return effects.withColumns(
        {name: number(value) for name, value in model_stats.items()}
    )


@job
def review_driver_effects(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute each assumed driver's Spearman correlation with review score and its effect per standard deviation.

    Also writes the pairwise ``rank_correlations`` of all variables.
    """
    marketplace = Marketplace(spark, data_dir)
    drivers = list(CAUSE_GRAPH)
    delivered = marketplace.orders().filter("days > 0 AND days < 60")
    orders = delivered.join(marketplace.parcel_totals(), "order_id").join(
        marketplace.review_scores(), "order_id"
    )
    orders = materialize(orders.select(*drivers, "review_score"))
    correlations = spearman_matrix(orders, orders.columns)
    if output:
        correlations = materialize(correlations)
        output.write("rank_correlations", correlations)
    fit = fit_linear(orders, "review_score", drivers)
    effect_rows = zip(
        drivers, fit.slopes * fit.moments.deviation[1:], CAUSE_GRAPH.values()
    )
    effects = create_small_dataframe(
        spark, effect_rows, "metric_a string, impact double, acts_on array<string>"
    )
    driver_stats = correlations.filter("metric_b = 'review_score'").join(
        effects, "metric_a"
    )
    return driver_stats.selectExpr(
        "metric_a AS driver", "n", "spearman", "impact", "acts_on"
    )
