"""Decomposition and forecasting of daily orders with weekly seasonality and holiday effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import within_days
from mercastat.jobs import job
from mercastat.operators.additive_forecast import with_additive_forecast
from mercastat.operators.frames import summarize
from mercastat.operators.series import fill_calendar
from mercastat.operators.stl import with_stl
from mercastat.plans.marketplace import STABLE_DATE_RANGE, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

# Brazilian national holidays, keyed by MM-dd for fixed holidays and yyyy-MM-dd for movable ones.
HOLIDAYS = {
    "01-01": "New Year",
    "04-21": "Tiradentes",
    "05-01": "Labor Day",
    "09-07": "Independence Day",
    "10-12": "Our Lady of Aparecida",
    "11-02": "All Souls",
    "11-15": "Republic Day",
    "12-25": "Christmas",
    "2017-04-14": "Good Friday",
    "2018-03-30": "Good Friday",
}


def _count_daily_orders(
    spark: SparkSession, data_dir: str, ahead: int = 0
) -> DataFrame:
    orders = Marketplace(spark, data_dir).orders().filter("order_status != 'canceled'")
    orders = orders.filter(within_days("purchased_at", *STABLE_DATE_RANGE))
    counts = summarize(
        orders, [F.to_date("purchased_at").alias("day")], n_orders=F.count("*")
    )
    return fill_calendar(counts, "day", "day", ahead=ahead)


def _holiday_name(date_col: str) -> Column:
    holiday_map = F.map_from_arrays(
        F.lit(list(HOLIDAYS)), F.lit(list(HOLIDAYS.values()))
    )
    date_str = F.col(date_col).cast("string")
    return F.coalesce(
        F.try_element_at(holiday_map, date_str),
        F.try_element_at(holiday_map, F.right(date_str, F.lit(5))),
    )


@job
def daily_orders_stl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily orders into trend, weekly seasonality and residual using STL that is robust to one-day spikes."""
    return with_stl(_count_daily_orders(spark, data_dir), "day", "n_orders", cycle=7)


@job
def daily_orders_holiday_forecast(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Forecast daily orders 30 days ahead as trend plus weekly, yearly and holiday effects, with an 80% interval.

    Days with no orders are treated as outages and excluded. Also writes the robust STL ``decomposition`` of the
    history and ``strong_holidays``, the holidays with an absolute effect of more than 50 orders.
    """
    daily_orders = materialize(_count_daily_orders(spark, data_dir, ahead=30))
    non_outage_days = daily_orders.filter("n_orders IS DISTINCT FROM 0").withColumn(
        "name", _holiday_name("day")
    )
    forecast = with_additive_forecast(non_outage_days, "day", "n_orders", "name")
    if output:
        output.write(
            "decomposition", with_stl(daily_orders.dropna(), "day", "n_orders", cycle=7)
        )
        output.write(
            "strong_holidays",
            forecast.filter("abs(holiday) > 50").select("day", "name", "holiday"),
        )
    return forecast.drop("name")
