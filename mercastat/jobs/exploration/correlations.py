"""Correlation analysis of order and order line metrics."""

from pyspark.sql import DataFrame, SparkSession

from mercastat.jobs import job
from mercastat.operators.correlation import (
    PAIR_COLUMNS,
    joined_pearson_matrix,
    kendall_tau,
    partial_correlations,
    pearson_matrix,
    spearman_matrix,
)
from mercastat.plans.marketplace import Marketplace
from mercastat.session import map_concurrently, materialize

WEIGHT = "product_weight_g"
ITEM_METRICS = ["price", "freight_value", WEIGHT, "product_photos_qty"]


@job
def order_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between price, freight, payment value, installments and review score.

    Each (order line, payment) pair within a reviewed order counts as one observation.
    """
    marketplace = Marketplace(spark, data_dir)
    lines = marketplace.table("order_items").select(
        "order_id", "price", "freight_value"
    )
    payments = marketplace.table("order_payments").select(
        "order_id", "payment_value", "payment_installments"
    )
    return joined_pearson_matrix(
        [lines, payments, marketplace.review_scores()], "order_id"
    ).select(*PAIR_COLUMNS, "n", "pearson")


@job
def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson, Spearman, Kendall and partial (controlling for weight) correlations of order line metrics."""
    lines = materialize(
        Marketplace(spark, data_dir).product_lines().select(*ITEM_METRICS).dropna()
    )
    spearman, kendall = map_concurrently(
        spark,
        lambda corr_fn: corr_fn(lines, ITEM_METRICS),
        [spearman_matrix, kendall_tau],
    )
    partial = partial_correlations(
        lines, [name for name in ITEM_METRICS if name != WEIGHT], given=WEIGHT
    )
    return (
        pearson_matrix(lines, ITEM_METRICS)
        .join(spearman.drop("n"), PAIR_COLUMNS)
        .join(kendall, PAIR_COLUMNS)
        .join(partial, PAIR_COLUMNS, "left")
        .select(
            *PAIR_COLUMNS, "n", "pearson", "spearman", "kendall", "partial", "partial_p"
        )
    )
