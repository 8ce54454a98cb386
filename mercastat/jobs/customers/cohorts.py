"""Cohort analysis of customers, grouped by the month of their first delivered order."""

from pyspark.sql import DataFrame, SparkSession

from mercastat.jobs import job
from mercastat.operators.customers import cohort_matrix, cohort_sketches, cohort_value
from mercastat.plans.marketplace import CUSTOMER_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput


@job
def cohort_retention_ltv(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute monthly retention and cumulative lifetime value (LTV) per customer for the 2017 cohorts.

    Also writes both metrics, pivoted by cohort and month, as ``retention_matrix`` and ``ltv_matrix``.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.customer_orders()
        .filter("order_status = 'delivered'")
        .join(marketplace.order_values(), "order_id")
    )
    cohort_metrics = cohort_value(orders, CUSTOMER_KEY, "purchased_at", "value").filter(
        "year(cohort_month) = 2017"
    )
    if output:
        cohort_metrics = materialize(cohort_metrics)
        output.write(
            "retention_matrix", cohort_matrix(cohort_metrics, "retention_percent")
        )
        output.write("ltv_matrix", cohort_matrix(cohort_metrics, "cumulative_ltv"))
    return cohort_metrics


@job
def approx_cohort_activity(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate active and cumulative returning customer counts per cohort and month using mergeable sketches.

    Also writes the ``sketches`` so that they can be reaggregated by other groupings later.
    """
    orders = (
        Marketplace(spark, data_dir)
        .customer_orders()
        .filter("order_status = 'delivered'")
    )
    cohort_activity = cohort_sketches(orders, CUSTOMER_KEY, "purchased_at")
    if output:
        cohort_activity = materialize(cohort_activity)
        output.write(
            "sketches", cohort_activity.select("cohort_month", "month_index", "sketch")
        )
    return cohort_activity.drop("sketch")
