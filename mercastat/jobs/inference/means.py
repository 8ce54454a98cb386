"""Confidence intervals and hypothesis tests for payments, order values and review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import weighted_mean
from mercastat.jobs import job
from mercastat.operators.bootstrap import bootstrap
from mercastat.operators.density import histogram
from mercastat.operators.describe import box_summary, cumulative_distribution
from mercastat.operators.frames import join_summary, complete_groups, summarize
from mercastat.operators.mean_tests import (
    group_moments,
    mann_whitney,
    mean_interval,
    one_way_anova,
    tukey_pairs,
    welch_test,
    with_one_sample_test,
)
from mercastat.operators.multiple_testing import ALPHA, with_adjusted_p_values
from mercastat.operators.quantiles import QUARTILES, quantiles
from mercastat.operators.rate_tests import with_wald_interval
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

RESAMPLES = 5000
PAYMENT_TYPES = ["boleto", "credit_card", "debit_card", "voucher"]
TESTED_CATEGORIES = 50


@job
def order_value_bootstrap(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for mean and median order value from 5000 resamples of all orders.

    Also writes ``histograms`` of the bootstrap replicates.
    """
    intervals, replicates = bootstrap(
        Marketplace(spark, data_dir).order_values(), "value", RESAMPLES
    )
    if output:
        output.write("histograms", histogram(replicates, "value", 50, ["statistic"]))
    return intervals.selectExpr(
        "statistic",
        "n AS n_orders",
        f"{RESAMPLES} AS n_resamples",
        "estimate",
        "ci_low",
        "ci_high",
    )


@job
def payment_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for mean credit card and boleto payments and for the card installment rate."""
    payments = read_table(spark, data_dir, "order_payments").filter(
        "payment_type IN ('credit_card', 'boleto')"
    )
    labeled = payments.withColumn("metric", F.concat("payment_type", F.lit("_mean")))
    mean_intervals = mean_interval(labeled, "payment_value", ["metric"])
    card_payments = payments.filter("payment_type = 'credit_card'")
    counts = summarize(
        card_payments,
        n=F.count("*"),
        hits=F.count_if(F.col("payment_installments") > 1),
    )
    rate_interval = with_wald_interval(counts, "hits", "n").select(
        F.lit("installment_share"), "n", "rate", "ci_low", "ci_high"
    )
    return complete_groups(
        mean_intervals, "metric", ["credit_card_mean", "boleto_mean"]
    ).union(rate_interval)


@job
def installment_welch_test(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare the mean values of installment and single payments using a two-sided Welch's t-test.

    Also writes each group's ``quartiles`` for payments up to 800.
    """
    payments = read_table(spark, data_dir, "order_payments").filter(
        "payment_installments >= 1"
    )
    payments = payments.withColumn("in_installments", F.col("payment_installments") > 1)
    if output:
        filtered = payments.filter("payment_value <= 800")
        output.write(
            "quartiles",
            quantiles(filtered, "payment_value", QUARTILES, ["in_installments"]),
        )
    return welch_test(payments, "payment_value", F.col("in_installments")).selectExpr(
        "n_a AS n_installment",
        "n_b AS n_single",
        "mean_a AS mean_installment",
        "mean_b AS mean_single",
        "t_stat",
        "dof",
        "p_value",
        f"p_value < {ALPHA} AS significant",
    )


@job
def review_spend_rank_test(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare one-star and five-star order values using the Mann-Whitney U test, which is robust to outliers.

    Also writes each group's ``box_summary`` and ``cumulative_distribution``.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.order_values()
        .join(marketplace.review_scores(), "order_id")
        .filter("review_score IN (1, 5)")
    )
    if output:
        orders = materialize(orders.select("review_score", "value"))
        output.write("box_summary", box_summary(orders, "value", ["review_score"]))
        output.write(
            "cumulative_distribution",
            cumulative_distribution(orders, "value", ["review_score"]),
        )
    return mann_whitney(orders, "value", F.col("review_score") == 1).selectExpr(
        "n_a AS n_one",
        "n_b AS n_five",
        "median_a AS median_one",
        "median_b AS median_five",
        "u_stat",
        "z_stat",
        "p_value",
        f"p_value < {ALPHA} AS significant",
    )


@job
def payment_anova_tukey(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare mean values across the four payment types using one-way ANOVA and pairwise Tukey tests.

    Payments above 1000 are excluded. Also writes each type's mean and ``box_summary``.
    """
    payments = read_table(spark, data_dir, "order_payments")
    payments = payments.filter(
        F.col("payment_type").isin(PAYMENT_TYPES) & (F.col("payment_value") <= 1000)
    )
    if output:
        output.write(
            "box_summary", box_summary(payments, "payment_value", ["payment_type"])
        )
    return tukey_pairs(
        one_way_anova(payments, "payment_value", "payment_type")
    ).selectExpr(
        "level_a AS type_a",
        "level_b AS type_b",
        "n_a",
        "n_b",
        "f_stat",
        "p_value AS anova_p",
        "mean_diff",
        "std_error",
        "adjusted_p",
        "margin",
        "reject",
    )


@job
def category_review_multiple_tests(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Test the 50 largest categories against the overall mean review score, with multiple testing correction.

    Also writes the number of ``discoveries`` without correction, under Bonferroni and under Benjamini-Hochberg.
    """
    reviews = Marketplace(spark, data_dir).category_reviews()
    category_stats = materialize(group_moments(reviews, "review_score", ["category"]))
    top_categories = category_stats.orderBy(F.desc("n"), "category").limit(
        TESTED_CATEGORIES
    )
    test_inputs = join_summary(
        top_categories,
        summarize(category_stats, overall_mean=weighted_mean("mean", "n")),
    )
    test_results = with_adjusted_p_values(
        with_one_sample_test(test_inputs, F.col("overall_mean")), "category"
    ).selectExpr(
        "category",
        "n AS n_orders",
        "mean AS mean_score",
        "overall_mean",
        "t_stat",
        "p_value",
        "bonferroni_p",
        "fdr_p",
        f"p_value < {ALPHA} AS significant_naive",
        f"bonferroni_p <= {ALPHA} AS significant_bonferroni",
        f"fdr_p <= {ALPHA} AS significant_fdr",
    )
    if output:
        discovery_counts = {
            method: F.count_if(f"significant_{method}")
            for method in ("naive", "bonferroni", "fdr")
        }
        output.write(
            "discoveries",
            summarize(test_results, **discovery_counts).unpivot(
                [], list(discovery_counts), "rule", "n_discoveries"
            ),
        )
    return test_results
