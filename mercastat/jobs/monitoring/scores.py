"""Evaluation of the fraud model's logged scores against delayed ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from mercastat.functions.dates import month_start
from mercastat.jobs import job
from mercastat.operators.evaluation import (
    curve_areas,
    reliability_bins,
    score_counts,
    threshold_curve,
)
from mercastat.operators.frames import join_summary
from mercastat.operators.isotonic import isotonic_steps
from mercastat.operators.monitoring import with_retraining_policy
from mercastat.plans.logs import labeled_transactions
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

LABEL = "is_fraud"
SCORE = "model_score"
MIN_AUC = 0.75


def _read_labeled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_transactions(read_table(spark, data_dir, "card_transactions"))


@job
def score_roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and rates at every distinct score threshold, plus ROC AUC and average precision."""
    curve = threshold_curve(
        score_counts(_read_labeled_transactions(spark, data_dir), LABEL, SCORE)
    )
    return join_summary(
        curve.drop("positives", "negatives"),
        curve_areas(curve).select("roc_auc", "average_precision"),
    )


@job
def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed fraud rate in ten bins, and compute the Brier score."""
    return reliability_bins(_read_labeled_transactions(spark, data_dir), LABEL, SCORE)


@job
def score_isotonic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression that maps logged scores to observed fraud rates."""
    return isotonic_steps(
        _read_labeled_transactions(spark, data_dir), LABEL, SCORE
    ).withColumnRenamed("positives", "n_fraud")


@job
def model_retrain_triggers(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute the model's exact monthly AUC and flag it for retraining whenever AUC falls below 0.75.

    Also writes the ``retrain_months``.
    """
    month_col = "month_start"
    counts = score_counts(
        _read_labeled_transactions(spark, data_dir).withColumn(
            month_col, month_start("txn_time")
        ),
        LABEL,
        SCORE,
        [month_col],
    )
    monthly_auc = curve_areas(threshold_curve(counts, [month_col]), [month_col])
    monthly_auc = monthly_auc.selectExpr(
        month_col, "n", "n_positive AS n_fraud", "roc_auc AS auc"
    )
    decisions = with_retraining_policy(monthly_auc, month_col, "auc", MIN_AUC)
    if output:
        decisions = materialize(decisions)
        output.write("retrain_months", decisions.filter("action = 'retrain'"))
    return decisions
