"""Revenue growth and forecasting by purchase date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.functions.dates import month_start, within_days
from mercastat.jobs import job
from mercastat.operators.arima import with_arima_forecast
from mercastat.operators.frames import summarize
from mercastat.operators.series import fill_calendar, with_growth, with_recent_flag
from mercastat.plans.marketplace import STABLE_DATE_RANGE, Marketplace

SALE_WEEK = ("2017-11-20", "2017-11-26")
TEST_DAYS = 45


def _aggregate_revenue(marketplace: Marketplace, period: Column) -> DataFrame:
    orders = (
        marketplace.orders()
        .filter(within_days("purchased_at", *STABLE_DATE_RANGE))
        .join(marketplace.order_values(), "order_id")
    )
    return summarize(orders, [period], revenue=money_sum("value"))


@job
def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with its growth, log return, three-month rolling mean and compound annual growth rate."""
    monthly_revenue = _aggregate_revenue(
        Marketplace(spark, data_dir), month_start("purchased_at").alias("month_start")
    )
    return with_growth(
        fill_calendar(monthly_revenue, "month_start", "month"), "month_start", "revenue"
    )


@job
def daily_revenue_event_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue over a holdout of the last 45 days using ARIMA with a Black Friday week regressor."""
    daily_revenue = _aggregate_revenue(
        Marketplace(spark, data_dir), F.to_date("purchased_at").alias("day")
    )
    daily_revenue = fill_calendar(
        daily_revenue, "day", "day", span=STABLE_DATE_RANGE
    ).withColumn("is_event", F.col("day").between(*SALE_WEEK))
    daily_revenue = with_recent_flag(daily_revenue, "day", TEST_DAYS, "is_test")
    return with_arima_forecast(
        daily_revenue, "day", "revenue", "is_test", regressor="is_event"
    ).selectExpr(
        *daily_revenue.columns,
        "if(is_test, predicted, NULL) AS forecast",
        "ci_low",
        "ci_high",
        "effect AS event_effect",
        "ar",
        "ma",
        "sigma2",
    )
