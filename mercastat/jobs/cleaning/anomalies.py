"""Outlier and anomaly detection for order lines and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.density import histogram
from mercastat.operators.frames import summarize
from mercastat.operators.outliers import (
    with_isolation_score,
    with_outlier_flags,
    with_top_share_flag,
)
from mercastat.plans.marketplace import LINE_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table


@job
def price_outlier_flags(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Flag price outliers by three univariate rules, and the top 5% by isolation forest score on price and freight.

    Also writes ``outlier_counts`` per method.
    """
    features = ["price", "freight_value"]
    lines = (
        read_table(spark, data_dir, "order_items").select(*LINE_KEY, *features).dropna()
    )
    scored = with_isolation_score(
        with_outlier_flags(lines, "price"), LINE_KEY, features, "isolation_score"
    )
    flagged = with_top_share_flag(scored, "isolation_score", 0.05, "isolation_outlier")
    if output:
        flag_cols = [name for name in flagged.columns if name.endswith("_outlier")]
        method_flags = flagged.unpivot([], flag_cols, "method", "is_outlier")
        output.write(
            "outlier_counts",
            summarize(method_flags, ["method"], n_outliers=F.count_if("is_outlier")),
        )
    return flagged


@job
def order_anomalies(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute order anomaly scores from price, freight, weight, item count and installments, and flag the top 1%.

    Also writes ``score_histograms`` for flagged and unflagged orders.
    """
    marketplace = Marketplace(spark, data_dir)
    features = ["price", "freight", "weight_g", "item_count", "installments"]
    installments = summarize(
        marketplace.table("order_payments"),
        ["order_id"],
        installments=F.max("payment_installments"),
    )
    orders = (
        marketplace.parcel_totals()
        .withColumnRenamed("weight", "weight_g")
        .join(installments.dropna(), "order_id")
    )
    orders = materialize(orders.select("order_id", *features))
    scored = with_isolation_score(orders, ["order_id"], features, "anomaly_score")
    flagged = with_top_share_flag(scored, "anomaly_score", 0.01, "is_anomaly")
    if output:
        output.write(
            "score_histograms",
            histogram(flagged, "anomaly_score", 100, ["is_anomaly"], bounds=(0, 1)),
        )
    return flagged
