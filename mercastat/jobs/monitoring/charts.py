"""Control charts and alerts for feature drift, accuracy degradation and rising cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import month_start, within_days
from mercastat.jobs import job
from mercastat.operators.density import kernel_density
from mercastat.operators.frames import summarize
from mercastat.operators.monitoring import cusum_chart, drift_tests, ewma_chart
from mercastat.operators.series import fill_calendar
from mercastat.plans.logs import BASELINE_END, daily_accuracy
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

MODEL_INPUTS = ["v1", "v2", "amount"]

# Cancellations are monitored over this date range; the first month is the baseline.
MONITORING_DATE_RANGE = ("2018-01-01", "2018-04-30")
BASELINE_END_DATE = "2018-01-31"


def count_daily_cancellations(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_canceled`` per purchase ``day`` in the monitoring period, from batch or streaming raw orders."""
    timestamp_col = "order_purchase_timestamp"
    canceled = orders.filter("order_status = 'canceled'").filter(
        within_days(timestamp_col, *MONITORING_DATE_RANGE)
    )
    return summarize(
        canceled, [*by, F.to_date(timestamp_col).alias("day")], n_canceled=F.count("*")
    )


def build_cancellation_chart(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a CUSUM chart from :func:`count_daily_cancellations`, with a row for every day in the monitoring period."""
    daily_counts = fill_calendar(counts, "day", "day", by, MONITORING_DATE_RANGE)
    return cusum_chart(
        daily_counts, "day", "n_canceled", F.col("day") <= BASELINE_END_DATE, by
    )


@job
def cancellation_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in early 2018 after which cancellations stayed above the January baseline."""
    return build_cancellation_chart(
        count_daily_cancellations(read_table(spark, data_dir, "shop_orders"))
    )


@job
def accuracy_ewma_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an EWMA chart of the fraud model's daily accuracy and flag drops below the baseline of its first 20 days."""
    return ewma_chart(
        daily_accuracy(read_table(spark, data_dir, "card_transactions")),
        "day",
        "accuracy",
    )


@job
def feature_drift_monitor(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Test each model feature's monthly distribution for drift against the training month.

    Also writes ``v1_densities`` for the baseline and post-baseline periods, and the ``accuracy_chart``.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    transactions = transactions.select(
        "txn_id", "txn_time", *MODEL_INPUTS
    ).dropDuplicates(["txn_id"])
    is_baseline = F.col("txn_time") < BASELINE_END
    if output:
        with_baseline_flag = transactions.withColumn("is_baseline", is_baseline)
        output.write(
            "v1_densities", kernel_density(with_baseline_flag, "v1", by=["is_baseline"])
        )
        output.write("accuracy_chart", accuracy_ewma_chart(spark, data_dir))
    with_month = transactions.withColumn(
        "month_start", F.when(~is_baseline, month_start("txn_time"))
    )
    feature_values = with_month.unpivot(
        "month_start", MODEL_INPUTS, "feature", "value"
    ).dropna(subset="value")
    return drift_tests(
        feature_values.withColumn("n", F.lit(1)), "month_start", ["feature"]
    )
