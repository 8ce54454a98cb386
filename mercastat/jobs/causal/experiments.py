"""A/B test jobs: power analysis, covariate balance checks and daily monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range, grid_point
from mercastat.functions.randomness import uniform
from mercastat.jobs import job
from mercastat.operators.experiments import (
    covariate_balance,
    peeking_curve,
    power_at,
    required_sample_size,
)
from mercastat.operators.mean_tests import group_moments
from mercastat.plans.logs import daily_arm_counts
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

PLANNED_EFFECT = 5.0

# SQL expression for an order's treatment probability under each design.
DESIGNS = {"fair": "0.5", "biased": "if(price > 150, 0.7, 0.3)"}


@job
def order_value_sample_size(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute the sample size per arm needed to detect a change in mean order value.

    Covers the planned effect of 5 and a grid of 50 effects from 2 to 15. Also writes ``power_curves`` for effects of
    3, 5 and 7.
    """
    baseline = _compute_baseline(
        _get_order_values_without_outliers(Marketplace(spark, data_dir))
    )
    effect_size = F.try_divide("effect", "baseline_sd")
    if output:
        baseline = materialize(baseline)
        param_grid = baseline.withColumn("effect", F.explode(F.lit([3.0, 5.0, 7.0])))
        param_grid = param_grid.withColumn(
            "n_per_arm", F.expr("explode(sequence(1000, 29500, 500))")
        )
        power = power_at(effect_size, F.col("n_per_arm")).alias("power")
        output.write("power_curves", param_grid.select("effect", "n_per_arm", power))
    scenario = F.col("scenario")
    return (
        baseline.select(explode_range(0, 50).alias("scenario"), "*")
        .withColumn(
            "effect",
            F.when(scenario == 0, PLANNED_EFFECT).otherwise(
                grid_point(scenario - 1, 50, 2, 15)
            ),
        )
        .withColumns(
            {
                "effect_size": effect_size,
                "required_n": required_sample_size(effect_size),
            }
        )
    )


@job
def state_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's sample size per arm needed to detect a change of 5 in mean order value.

    ``is_feasible`` indicates whether the state has enough orders. ``power`` assumes its historical order count is split
    evenly between arms. The sample size is null for states with constant order values or only one order.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = marketplace.customer_orders().join(
        _get_order_values_without_outliers(marketplace), "order_id"
    )
    effect_size = F.try_divide(F.lit(PLANNED_EFFECT), "baseline_sd")
    n_per_arm = F.floor(F.col("n_orders") / 2)
    return _compute_baseline(orders, "customer_state").withColumns(
        {
            "effect_size": effect_size,
            "required_n": required_sample_size(effect_size),
            "is_feasible": n_per_arm >= required_sample_size(effect_size),
            "power": F.when(n_per_arm >= 2, power_at(effect_size, n_per_arm)),
        }
    )


def _get_order_values_without_outliers(marketplace: Marketplace) -> DataFrame:
    return marketplace.order_values().filter("value < 1000")


def _compute_baseline(orders: DataFrame, *group_cols: str) -> DataFrame:
    moments = group_moments(orders, "value", group_cols)
    return moments.selectExpr(
        *group_cols,
        "n AS n_orders",
        "mean AS baseline_mean",
        "sqrt(variance) AS baseline_sd"
    )


@job
def experiment_assignment_balance(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Check covariate balance under 50/50 random assignment and under assignment biased toward expensive orders.

    Also writes ``assignments``, each order's treatment indicator under each design.
    """
    marketplace = Marketplace(spark, data_dir)
    covariates = ["price", "freight", "weight", "days"]
    orders = (
        marketplace.orders()
        .join(marketplace.parcel_totals(), "order_id")
        .filter("price < 1000 AND days > 0 AND days < 60")
    )
    treatment_flags = [
        (uniform(design, "order_id") < F.expr(prob)).alias(design)
        for design, prob in DESIGNS.items()
    ]
    orders = orders.select("order_id", *covariates, *treatment_flags)
    if output:
        orders = materialize(orders)
        output.write("assignments", orders.select("order_id", *DESIGNS))
    assignments = orders.unpivot(covariates, list(DESIGNS), "design", "is_treated")
    return covariate_balance(
        assignments, covariates, "is_treated", ["design"]
    ).selectExpr(
        "design",
        "covariate",
        "n_a + n_b AS n",
        "overall_mean",
        "n_a AS n_treated",
        "mean_a AS mean_treated",
        "mean_b AS mean_control",
        "var_a AS var_treated",
        "var_b AS var_control",
        "smd",
        "is_imbalanced",
        "p_value",
    )


@job
def ab_test_daily_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each checkout experiment day by day, flagging the day on which peeking would have stopped it early."""
    return peeking_curve(
        daily_arm_counts(read_table(spark, data_dir, "baskets")), "day", ["experiment"]
    )
