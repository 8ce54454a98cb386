"""Generalized linear models of ordering and payment behavior."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.describe import dispersion, frequency_table
from mercastat.operators.frames import join_summary
from mercastat.operators.glm import (
    BINOMIAL,
    NEGATIVE_BINOMIAL,
    POISSON,
    fit_glm,
    response_curve,
    with_ratio_interval,
)
from mercastat.plans.marketplace import Marketplace
from mercastat.session import map_concurrently, materialize
from mercastat.sources.output import JobOutput

COUNT_FAMILIES = {"poisson": POISSON, "negative_binomial": NEGATIVE_BINOMIAL}


@job
def installment_logit_odds(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit a logistic regression of installment use and report per-unit odds ratios for payment, freight and weight.

    Also writes the ``probability_curve`` as a function of payment amount.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.card_payments()
        .join(marketplace.parcel_totals("inner"), "order_id")
        .withColumn("weight_kg", F.col("weight") / 1000)
        .filter("payment > 10 AND payment < 1500 AND freight < 200 AND weight_kg < 30")
    )
    model = fit_glm(
        orders, "is_installment", ["payment", "freight", "weight_kg"], BINOMIAL
    )
    if output:
        output.write("probability_curve", response_curve(orders, model, "payment"))
    return with_ratio_interval(model.summary(spark).drop("aic"), "odds_ratio")


@job
def item_count_glm(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Fit Poisson and negative binomial GLMs to the item count per order; a lower AIC indicates a better fit.

    Also writes each order's ``fitted_counts`` and the item count ``frequencies``.
    """
    orders = (
        Marketplace(spark, data_dir)
        .line_totals()
        .filter("price < 1000 AND item_count < 15")
    )
    orders = materialize(orders.select("order_id", "item_count", "price", "freight"))
    models = map_concurrently(
        spark,
        lambda family: fit_glm(orders, "item_count", ["price", "freight"], family),
        COUNT_FAMILIES.values(),
    )
    models_by_family = dict(zip(COUNT_FAMILIES, models))
    if output:
        output.write(
            "fitted_counts",
            orders.withColumns(
                {name: model.predict() for name, model in models_by_family.items()}
            ),
        )
        output.write("frequencies", frequency_table(orders, "item_count"))
    summaries = [
        model.summary(spark).withColumn("family", F.lit(name))
        for name, model in models_by_family.items()
    ]
    coefficients = reduce(DataFrame.union, summaries)
    return join_summary(
        coefficients.select("family", "term", "coefficient", "aic"),
        dispersion(orders, "item_count"),
    )
