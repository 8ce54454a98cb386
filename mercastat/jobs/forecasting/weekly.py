"""Weekly demand overall, per state and per category. Weeks are labeled by their end date (Sunday)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import week_end, within_days
from mercastat.jobs import job
from mercastat.operators.arima import with_arima_forecast
from mercastat.operators.evaluation import with_forecast_errors
from mercastat.operators.frames import summarize
from mercastat.operators.series import (
    fill_calendar,
    series_windows,
    with_decomposition,
    with_recent_flag,
)
from mercastat.operators.stationarity import unit_root_tests
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

WEEK = "week_end"
STATE = "customer_state"
CATEGORY = "product_category_name"
HORIZON = 8

# The state and category panels cover 82 full weeks, given as a date range and as the first and last week-ending dates.
PANEL_DATE_RANGE = ("2017-01-02", "2018-07-29")
PANEL_WEEK_RANGE = ("2017-01-08", "2018-07-29")


def _count_weekly_orders(
    marketplace: Marketplace, start: str, end: str, ahead: int = 0
) -> DataFrame:
    """Count orders per week from 00:00 on ``start`` to 00:00 on ``end``, inclusive."""
    orders = marketplace.orders().filter(F.col("purchased_at").between(start, end))
    counts = summarize(
        orders, [week_end("purchased_at").alias(WEEK)], n_orders=F.count("*")
    )
    return fill_calendar(counts, WEEK, "week", ahead=ahead)


def _build_weekly_panel(
    purchases: DataFrame, group_col: str, **aggregates: Column
) -> DataFrame:
    filtered = purchases.filter(within_days("purchased_at", *PANEL_DATE_RANGE)).dropna(
        subset=group_col
    )
    counts = summarize(
        filtered, [group_col, week_end("purchased_at").alias(WEEK)], **aggregates
    )
    return fill_calendar(counts, WEEK, "week", [group_col], PANEL_WEEK_RANGE)


@job
def weekly_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive (previous week) forecast over the last 20 weeks as a baseline for other models."""
    weekly_orders = _count_weekly_orders(
        Marketplace(spark, data_dir), "2017-03-01", "2018-07-01"
    )
    ordered_window, _ = series_windows(WEEK)
    naive_forecast = weekly_orders.select(
        WEEK,
        F.col("n_orders").alias("actual"),
        F.lag("n_orders").over(ordered_window).alias("forecast"),
    )
    recent = (
        with_recent_flag(naive_forecast.dropna(), WEEK, 20, "is_recent")
        .filter("is_recent")
        .drop("is_recent")
    )
    return with_forecast_errors(recent, "actual", "forecast")


@job
def weekly_orders_arima(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Forecast weekly order counts eight weeks ahead using ARIMA(1,1,1), with a 95% prediction interval.

    Also writes the seasonal ``decomposition`` (four-week period) and ``unit_root_tests`` of the history.
    """
    weekly_orders = _count_weekly_orders(
        Marketplace(spark, data_dir), "2017-01-01", "2018-08-01", HORIZON
    )
    if output:
        weekly_orders = materialize(weekly_orders)
        output.write(
            "decomposition",
            with_decomposition(weekly_orders.dropna(), WEEK, "n_orders", cycle=4),
        )
        output.write(
            "unit_root_tests", unit_root_tests(weekly_orders.dropna(), WEEK, "n_orders")
        )
    forecast = with_arima_forecast(
        weekly_orders.withColumn("is_future", F.isnull("n_orders")),
        WEEK,
        "n_orders",
        "is_future",
    )
    return forecast.drop("is_future", "effect")


@job
def state_weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's weekly orders into trend, four-week seasonality and residual."""
    panel = _build_weekly_panel(
        Marketplace(spark, data_dir).customer_orders(), STATE, n_orders=F.count("*")
    )
    ordered_window, _ = series_windows(WEEK, [STATE])
    changes = panel.withColumn(
        "change", F.col("n_orders") - F.lag("n_orders").over(ordered_window)
    )
    return with_decomposition(changes, WEEK, "n_orders", cycle=4, by=[STATE])


@job
def state_stationarity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each state's weekly orders and first differences for a unit root, to check if differencing is needed."""
    panel = _build_weekly_panel(
        Marketplace(spark, data_dir).customer_orders(), STATE, n_orders=F.count("*")
    )
    return unit_root_tests(panel, WEEK, "n_orders", [STATE]).drop("p_value")


@job
def category_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA against a naive baseline on each category's last eight weeks of order line counts."""
    marketplace = Marketplace(spark, data_dir)
    line_counts = summarize(
        marketplace.product_lines(), ["order_id", CATEGORY], n_lines=F.count("*")
    )
    panel = _build_weekly_panel(
        line_counts.join(marketplace.orders(), "order_id"),
        CATEGORY,
        actual=F.sum("n_lines"),
    )
    _, unbounded_window = series_windows(WEEK, [CATEGORY])
    last_train_value = F.last(
        F.when(~F.col("is_test"), F.col("actual")), ignorenulls=True
    ).over(unbounded_window)
    panel = with_recent_flag(panel, WEEK, HORIZON, "is_test", [CATEGORY]).withColumn(
        "naive", last_train_value
    )
    holdout = with_arima_forecast(panel, WEEK, "actual", "is_test", [CATEGORY]).filter(
        "is_test"
    )
    naive_errors = with_forecast_errors(
        holdout, "actual", "naive", [CATEGORY]
    ).withColumnRenamed("mae", "naive_mae")
    return with_forecast_errors(
        naive_errors, "actual", "predicted", [CATEGORY]
    ).selectExpr(
        CATEGORY,
        WEEK,
        "actual",
        "naive",
        "predicted AS forecast",
        "ar",
        "ma",
        "mae",
        "naive_mae",
    )
