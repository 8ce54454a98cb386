"""Plans for the transaction and basket logs. Both logs contain duplicates. Inputs can be batch or streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAUD_THRESHOLD = 0.5

# The deployed fraud model was trained on transactions before this date.
BASELINE_END = "2017-02-01"


def labeled_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return transactions that have both a model score and a fraud label, deduplicated by ``txn_id``."""
    labeled_df = transactions_df.filter(
        "model_score IS NOT NULL AND is_fraud IN (0, 1)"
    )
    return labeled_df.select(
        "txn_id", "txn_time", "model_score", "is_fraud"
    ).dropDuplicates(["txn_id"])


def daily_accuracy(transactions_df: DataFrame) -> DataFrame:
    """Return the labeled transaction count ``n`` and model ``accuracy`` per ``day``."""
    is_correct = (F.col("model_score") >= FRAUD_THRESHOLD) == (F.col("is_fraud") == 1)
    by_day = labeled_transactions(transactions_df).groupBy(
        F.to_date("txn_time").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("n"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def daily_arm_counts(baskets_df: DataFrame) -> DataFrame:
    """Return each arm's basket and conversion counts, and the latest basket time, per ``experiment`` and ``day``."""
    valid_df = (
        baskets_df.filter(
            "experiment IS NOT NULL AND arm IN ('A', 'B') AND converted IS NOT NULL"
        )
        .select(
            "basket_id",
            "created_at",
            "experiment",
            (F.col("arm") == "A").alias("is_a"),
            "converted",
        )
        .distinct()
    )
    is_a = F.col("is_a")
    converted = F.col("converted")
    return valid_df.groupBy("experiment", F.to_date("created_at").alias("day")).agg(
        F.count_if(is_a).alias("n_a"),
        F.count_if(~is_a).alias("n_b"),
        F.count_if(is_a & converted).alias("converted_a"),
        F.count_if(~is_a & converted).alias("converted_b"),
        F.max("created_at").alias("last_basket"),
    )
