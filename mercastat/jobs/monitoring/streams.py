"""Structured Streaming monitoring jobs.

Each run incrementally processes the files added since the last run with the same output directory, updating the
``current`` table after every micro-batch. The final result is independent of row arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import week_end
from mercastat.jobs import job
from mercastat.jobs.monitoring.charts import (
    build_cancellation_chart,
    count_daily_cancellations,
)
from mercastat.operators.experiments import ARM_COUNTS, with_conversion_test
from mercastat.operators.frames import summarize
from mercastat.operators.monitoring import ewma_chart
from mercastat.operators.multiple_testing import ALPHA
from mercastat.plans.logs import BASELINE_END, daily_accuracy, daily_arm_counts
from mercastat.plans.marketplace import Marketplace
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table, stream_table
from mercastat.streaming.drift import monitor_drift
from mercastat.streaming.tables import run_available_now, current_table_writer


@job
def stream_daily_orders(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Incrementally update order counts by purchase day and status."""
    output = output or JobOutput.scratch(spark)
    timestamp_col = "order_purchase_timestamp"
    daily_counts = summarize(
        stream_table(spark, data_dir, "shop_orders").dropna(subset=timestamp_col),
        [F.to_date(timestamp_col).alias("day"), "order_status"],
        n_orders=F.count("*"),
        first_purchase=F.min(timestamp_col),
        last_purchase=F.max(timestamp_col),
    )
    return run_available_now(current_table_writer(daily_counts, output), output)


@job
def stream_cancellation_cusum(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Incrementally update the cancellation CUSUM chart and its alerts for each customer state."""
    output = output or JobOutput.scratch(spark)
    group_cols = ["customer_state"]
    orders = stream_table(spark, data_dir, "shop_orders")
    counts = count_daily_cancellations(
        Marketplace(spark, data_dir).look_up(orders, "shop_customers", ["order_id"]),
        group_cols,
    )
    writer = current_table_writer(
        counts,
        output,
        lambda df: build_cancellation_chart(df, group_cols).drop("is_change_point"),
    )
    return run_available_now(writer, output)


@job
def stream_accuracy_ewma(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Incrementally update the fraud model's EWMA accuracy chart and its alerts."""
    output = output or JobOutput.scratch(spark)
    accuracy = daily_accuracy(stream_table(spark, data_dir, "card_transactions"))
    return run_available_now(
        current_table_writer(
            accuracy, output, lambda df: ewma_chart(df, "day", "accuracy")
        ),
        output,
    )


@job
def stream_ab_test(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Incrementally update the A/B test results for each checkout experiment."""
    output = output or JobOutput.scratch(spark)

    def compute_test_results(daily_counts: DataFrame) -> DataFrame:
        sums = {name: F.sum(name) for name in ARM_COUNTS}
        totals = summarize(
            daily_counts, ["experiment"], **sums, last_basket=F.max("last_basket")
        )
        result_exprs = [
            "rate_a - rate_b AS rate_difference",
            "z_stat",
            "p_value",
            f"p_value < {ALPHA} AS significant",
        ]
        return with_conversion_test(totals).selectExpr(*totals.columns, *result_exprs)

    return run_available_now(
        current_table_writer(
            daily_arm_counts(stream_table(spark, data_dir, "baskets")),
            output,
            compute_test_results,
        ),
        output,
    )


@job
def stream_feature_drift(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Incrementally update the weekly drift test of feature v1 against the training month."""
    output = output or JobOutput.scratch(spark)
    is_baseline = F.col("txn_time") < BASELINE_END

    def extract_feature_values(transactions: DataFrame) -> DataFrame:
        deduplicated = (
            transactions.select("txn_id", "txn_time", "v1")
            .dropna()
            .dropDuplicates(["txn_id"])
        )
        return deduplicated.select(
            week_end("txn_time").alias("week_end"), F.col("v1").alias("value")
        )

    baseline = extract_feature_values(
        read_table(spark, data_dir, "card_transactions").filter(is_baseline)
    )
    feature_stream = extract_feature_values(
        stream_table(spark, data_dir, "card_transactions").filter(~is_baseline)
    )
    return run_available_now(
        monitor_drift(feature_stream, "week_end", baseline, output), output
    )
