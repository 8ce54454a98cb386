"""Comparisons of satisfaction and late delivery rates across payment types, states and sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip, explode_range, grid_point
from mercastat.functions.distributions import beta_density
from mercastat.jobs import job
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.multiple_testing import ALPHA, with_adjusted_p_values
from mercastat.operators.rate_tests import (
    contingency_table,
    with_chi_square_test,
    with_fisher_test,
    with_shrunk_rate,
    with_two_proportion_test,
    with_wald_interval,
)
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

MIN_SCREENED_ORDERS = 30
PRIOR_ORDERS = 10
DENSITY_POINTS = 500


@job
def payment_satisfaction_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether satisfaction (4+ stars) is independent of an order's first payment type (boleto or credit card)."""
    marketplace = Marketplace(spark, data_dir)
    first_payment_type = F.min_by("payment_type", "payment_sequential")
    first_payments = summarize(
        marketplace.table("order_payments"),
        ["order_id"],
        payment_type=first_payment_type,
    )
    orders = first_payments.join(marketplace.review_scores(), "order_id").withColumn(
        "satisfied", F.col("review_score") >= 4
    )
    contingency = contingency_table(
        orders, "payment_type", ["boleto", "credit_card"], "satisfied", [False, True]
    )
    test_results = with_fisher_test(
        with_chi_square_test(contingency, "payment_type", "satisfied"),
        "payment_type",
        "satisfied",
    )
    return test_results.drop("dof").withColumn("significant", F.col("chi2_p") < ALPHA)


@job
def state_late_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late delivery rates in SP and RJ using a two-proportion z-test."""
    state = F.col("customer_state")
    orders = (
        Marketplace(spark, data_dir)
        .customer_orders()
        .dropna(subset="delay_days")
        .filter(state.isin("SP", "RJ"))
    )
    counts = summarize(
        orders,
        n_sp=F.count_if(state == "SP"),
        n_rj=F.count_if(state == "RJ"),
        late_sp=F.count_if((state == "SP") & F.col("is_late")),
        late_rj=F.count_if((state == "RJ") & F.col("is_late")),
    )
    state_results = with_two_proportion_test(
        counts, "late_sp", "n_sp", "late_rj", "n_rj"
    ).selectExpr(
        "stack(2, 'SP', n_sp, late_sp, 'RJ', n_rj, late_rj) AS (customer_state, n_orders, n_late)",
        "z_stat",
        "p_value",
    )
    return with_wald_interval(state_results, "n_late", "n_orders").select(
        "customer_state",
        "n_orders",
        "n_late",
        F.col("rate").alias("late_rate"),
        *(clip(bound, 0.0, 1.0).alias(bound) for bound in ("ci_low", "ci_high")),
        "z_stat",
        "p_value",
        (F.col("p_value") < ALPHA).alias("significant"),
    )


@job
def seller_late_rate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each seller's late delivery rate against all other sellers, controlling the false discovery rate at 5%.

    Only sellers with at least 30 orders are tested. Each order is attributed to the seller of its first line.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.orders()
        .dropna(subset="delay_days")
        .join(marketplace.line_totals(), "order_id")
    )
    sellers = materialize(
        summarize(
            orders, ["seller_id"], n_orders=F.count("*"), n_late=F.count_if("is_late")
        )
    )
    totals = summarize(sellers, all_orders=F.sum("n_orders"), all_late=F.sum("n_late"))
    eligible_sellers = join_summary(
        sellers.filter(F.col("n_orders") >= MIN_SCREENED_ORDERS), totals
    )
    other_orders = F.expr("all_orders - n_orders")
    other_late = F.expr("all_late - n_late")
    test_results = with_two_proportion_test(
        eligible_sellers, "n_late", "n_orders", other_late, other_orders
    )
    direction = F.when(F.col("z_stat") > 0, "worse").otherwise("better")
    return with_adjusted_p_values(test_results, "seller_id").select(
        *sellers.columns,
        F.try_divide("n_late", "n_orders").alias("late_rate"),
        F.try_divide(other_late, other_orders).alias("other_rate"),
        "z_stat",
        "p_value",
        "fdr_p",
        F.when(F.col("fdr_p") <= ALPHA, direction)
        .otherwise("unclear")
        .alias("verdict"),
    )


@job
def seller_rating_shrinkage(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate each seller's five-star rate with Bayesian shrinkage, so small samples do not dominate the ranking.

    Also writes the ``densities`` of the prior and of the posteriors for a top-rated low-volume seller and the
    highest-volume seller.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = marketplace.line_totals().join(marketplace.review_scores(), "order_id")
    counts = summarize(
        orders,
        ["seller_id"],
        n_orders=F.count("*"),
        n_five_star=F.count_if(F.col("review_score") == 5),
    )
    sellers = with_shrunk_rate(
        materialize(counts), "n_five_star", "n_orders", PRIOR_ORDERS
    )
    if output:
        output.write("densities", _build_beta_density_curves(sellers))
    return sellers


def _build_beta_density_curves(sellers: DataFrame) -> DataFrame:
    low_volume_seller = sellers.orderBy(
        F.abs(F.col("n_orders") - 3), F.desc("raw_rate"), "seller_id"
    ).limit(1)
    high_volume_seller = sellers.orderBy(F.desc("n_orders"), "seller_id").limit(1)
    posterior_exprs = [
        "seller_id",
        "posterior_alpha AS alpha",
        "posterior_beta AS beta",
    ]
    prior_exprs = [
        "NULL",
        f"{PRIOR_ORDERS} * global_rate",
        f"{PRIOR_ORDERS} * (1 - global_rate)",
    ]
    beta_params = (
        low_volume_seller.selectExpr("'newcomer' AS curve", *posterior_exprs)
        .union(high_volume_seller.selectExpr("'veteran'", *posterior_exprs))
        .union(high_volume_seller.selectExpr("'prior'", *prior_exprs))
    )
    rate = grid_point("step", DENSITY_POINTS, 0.0, 1.0)
    return beta_params.withColumn("step", explode_range(0, DENSITY_POINTS - 1)).select(
        "curve",
        "seller_id",
        rate.alias("rate"),
        beta_density(rate, "alpha", "beta").alias("density"),
    )
