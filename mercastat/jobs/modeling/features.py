"""Order feature engineering for a shared feature table and a deployable model pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import is_weekend
from mercastat.jobs import job
from mercastat.jobs.modeling.lateness import KEY, LABEL, count_labels
from mercastat.operators.evaluation import curve_areas, score_counts, threshold_curve
from mercastat.operators.frames import join_summary, create_small_dataframe
from mercastat.operators.imbalance import balanced_weight
from mercastat.operators.imputation import fill_nulls, modes
from mercastat.operators.preparation import Preparation
from mercastat.operators.sampling import with_holdout
from mercastat.operators.transforms import standardizers
from mercastat.operators.trees import train_forest
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

NUMERIC_FEATURES = ["price", "freight", "weight", "volume", "freight_ratio"]
CATEGORICAL_LEVELS = {"hour": range(24), "weekend": range(2)}


def build_order_features(marketplace: Marketplace) -> DataFrame:
    """Return the label and raw features of each order with line items, as input for the published lateness model."""
    return (
        marketplace.orders()
        .join(marketplace.parcel_totals(), KEY)
        .withColumn("freight_ratio", F.try_divide("freight", F.col("price") + 0.01))
        .withColumns(
            {
                "hour": F.hour("purchased_at"),
                "weekend": is_weekend("purchased_at").cast("int"),
            }
        )
        .select(KEY, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_LEVELS)
    )


@job
def order_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for lateness models: label, features, assembled feature vector and class weight.

    The vector contains five standardized numeric features and the one-hot encoded hour (24) and weekend flag (2).
    """
    orders = materialize(build_order_features(Marketplace(spark, data_dir)))
    orders = fill_nulls(orders, modes(orders, list(CATEGORICAL_LEVELS))).fillna(
        0, ["freight_ratio", *CATEGORICAL_LEVELS]
    )
    one_hot_cols = [
        F.expr(f"double({name} = {level})")
        for name, levels in CATEGORICAL_LEVELS.items()
        for level in levels
    ]
    feature_table = orders.select(
        KEY,
        LABEL,
        *NUMERIC_FEATURES,
        F.col("hour").alias("purchase_hour"),
        F.col("weekend").cast("boolean").alias("is_weekend"),
        F.array(*standardizers(orders, NUMERIC_FEATURES).values(), *one_hot_cols).alias(
            "features"
        ),
        balanced_weight(orders, LABEL).alias("class_weight"),
    )
    return feature_table.withColumnsRenamed(
        {"weight": "weight_g", "volume": "volume_cm3"}
    )


@job
def late_feature_model(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Train a lateness random forest, fitting preprocessing on the training set only, and rank features by importance.

    Also writes the top ten features (``top_inputs``) and ``model``, an MLlib ``PipelineModel`` that scores raw features.
    """
    orders = with_holdout(
        build_order_features(Marketplace(spark, data_dir)), [KEY], 0.2, [LABEL]
    )
    preprocessor = Preparation.fit(
        orders.filter("NOT is_test"), NUMERIC_FEATURES, list(CATEGORICAL_LEVELS)
    )
    train, test = (
        preprocessor.apply(orders.filter(split_filter))
        for split_filter in ("NOT is_test", "is_test")
    )
    forest = train_forest(train, LABEL, preprocessor.binning(train), trees=100, depth=6)
    auc_metrics = curve_areas(
        threshold_curve(score_counts(forest.score(test), LABEL, "score"))
    )

    ranked_features = sorted(
        forest.importances().items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked_features, start=1)
    ]
    importances = create_small_dataframe(
        spark, rows, "feature string, importance double, rank int"
    )
    if output:
        output.write("top_inputs", importances.filter("rank <= 10"))
        if forest.model is not None:
            output.publish("model", preprocessor.with_forest(forest).save)
    report = join_summary(
        join_summary(importances, count_labels(orders)),
        auc_metrics.selectExpr("roc_auc AS test_auc"),
    )
    return report.select(
        "feature", "n_orders", "n_late", "importance", "rank", "test_auc"
    )
