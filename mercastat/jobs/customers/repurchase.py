"""Survival analysis of time to second purchase. Customers who have not repurchased are right-censored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.customers import time_to_second_purchase
from mercastat.operators.frames import number, summarize
from mercastat.operators.quantiles import quantile_values
from mercastat.operators.survival import (
    CoxFit,
    cox_survival_curves,
    fit_cox,
    kaplan_meier,
)
from mercastat.plans.marketplace import CUSTOMER_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

DURATION = "duration_days"
EVENT = "is_event"
COVARIATE = "log_value"
CURVE_PERCENTILES = (10, 50, 90)


def _build_repurchase_histories(marketplace: Marketplace) -> DataFrame:
    """Return each customer's time to second purchase and first order ``value`` (null if it has no payment)."""
    customers = time_to_second_purchase(
        marketplace.customer_orders(), CUSTOMER_KEY, "purchased_at", "order_id"
    )
    return customers.join(marketplace.order_values(), "order_id", "left").withColumn(
        COVARIATE, F.log1p("value")
    )


@job
def repurchase_survival(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days to second purchase.

    Also writes the per-customer data (``people``), ``single_order_share`` and the first order value's ``hazard_ratio``.
    """
    customers = _build_repurchase_histories(Marketplace(spark, data_dir))
    if output:
        customers = materialize(customers)
        output.write(
            "people",
            customers.select(
                CUSTOMER_KEY, DURATION, EVENT, F.col("value").alias("first_order_value")
            ),
        )
        output.write(
            "single_order_share",
            summarize(customers, share=F.avg((~F.col(EVENT)).cast("int"))),
        )
        output.write(
            "hazard_ratio",
            fit_cox(customers, DURATION, EVENT, [COVARIATE]).summary(spark),
        )
    return kaplan_meier(customers, DURATION, EVENT)


@job
def repurchase_cox(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate the repurchase hazard ratio for log first order value with a Cox proportional hazards model.

    Also writes the fitted ``survival_curves`` at the 10th, 50th and 90th percentiles of first order value.
    """
    customers, model = _fit_hazard_model(spark, data_dir)
    if output:
        output.write("survival_curves", _predict_survival_curves(customers, model))
    return model.summary(spark).drop("term").withColumnRenamed("n", "n_people")


@job
def repurchase_cox_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Cox survival curves for repurchase at the 10th, 50th and 90th percentiles of first order value."""
    return _predict_survival_curves(*_fit_hazard_model(spark, data_dir))


def _fit_hazard_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CoxFit]:
    customers = materialize(
        _build_repurchase_histories(Marketplace(spark, data_dir))
        .select(DURATION, EVENT, COVARIATE)
        .dropna()
    )
    return customers, fit_cox(customers, DURATION, EVENT, [COVARIATE])


def _predict_survival_curves(customers: DataFrame, model: CoxFit) -> DataFrame:
    covariate_values = quantile_values(
        customers, COVARIATE, [percentile / 100 for percentile in CURVE_PERCENTILES]
    )
    profiles = [
        F.struct(F.lit(percentile).alias("percentile"), number(value).alias(COVARIATE))
        for percentile, value in zip(CURVE_PERCENTILES, covariate_values)
    ]
    curves = cox_survival_curves(customers, model, F.array(*profiles))
    return curves.select(
        "percentile", DURATION, COVARIATE, "cumulative_hazard", "survival"
    )
