"""Models that predict five-star and one-star reviews."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.binning import Binning
from mercastat.operators.ensembles import with_stacked_scores
from mercastat.operators.evaluation import (
    confusion_counts,
    curve_areas,
    score_counts,
    threshold_curve,
    with_confusion_metrics,
)
from mercastat.operators.forest_search import (
    MAX_TRAINING_ROWS,
    ForestSetting,
    nested_cross_validation,
)
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.imbalance import (
    balanced_weight,
    count_classes,
    generate_smote_samples,
    undersample,
)
from mercastat.operators.sampling import with_holdout
from mercastat.operators.trees import train_boosted_trees, train_forest
from mercastat.plans.marketplace import Marketplace
from mercastat.session import map_concurrently, materialize
from mercastat.sources.output import JobOutput

KEY = "order_id"
FIVE_STAR = "is_five_star"
ESCALATION = "is_escalation"
ESCALATION_FEATURES = ["delay_days", "price", "freight"]

STANDARD_FOREST = ForestSetting(trees=100, max_depth=0, min_split=2)
FOREST_GRID = [
    ForestSetting(*values) for values in product((50, 100), (0, 5, 10), (2, 10))
]


def _read_rated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.orders()
        .join(marketplace.line_totals(), KEY)
        .join(marketplace.review_scores(), KEY)
    )
    return orders.withColumns(
        {FIVE_STAR: F.col("review_score") == 5, ESCALATION: F.col("review_score") == 1}
    )


@job
def five_star_nested_cv(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare nested and non-nested cross-validation of a five-star model to measure the optimistic bias from tuning.

    Each forest is trained on at most ``max_training_rows`` orders and evaluated on the full validation fold.
    Also writes the ``mean_accuracy`` per method.
    """
    orders = _read_rated_orders(spark, data_dir).filter("days > 0 AND days < 60")
    features = ["days", "price", "freight"]
    cv_scores = nested_cross_validation(
        orders,
        KEY,
        FIVE_STAR,
        features,
        STANDARD_FOREST,
        FOREST_GRID,
        max_training_rows,
    )
    if output:
        output.write(
            "mean_accuracy",
            summarize(cv_scores, ["method"], accuracy=F.avg("accuracy")),
        )
    return cv_scores.withColumnRenamed("n", "n_orders").drop("min_leaf")


@job
def five_star_stacking(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Predict five-star review probability with a random forest, boosted trees and a stacked ensemble of both.

    Also writes each model's ``test_auc`` and ``roc_curves``.
    """
    features = ["days", "price", "freight", "item_count"]
    orders = _read_rated_orders(spark, data_dir).filter(
        "days > 0 AND days < 60 AND price < 1000"
    )
    orders = with_holdout(
        orders.select(KEY, FIVE_STAR, *features), [KEY], 0.3, [FIVE_STAR], folds=3
    )
    binning = Binning.fit(orders.filter("NOT is_test"), features)
    trainers = {
        "forest_score": partial(
            train_forest, target=FIVE_STAR, binning=binning, trees=100, depth=6
        ),
        "boosting_score": partial(
            train_boosted_trees, label=FIVE_STAR, binning=binning, trees=100, depth=4
        ),
    }
    score_cols = [*trainers, "stack_score"]
    scored = with_stacked_scores(orders, FIVE_STAR, trainers, folds=3).select(
        KEY, FIVE_STAR, "is_test", *score_cols
    )
    if output:
        scores = scored.filter("is_test").unpivot(
            FIVE_STAR, score_cols, "model", "score"
        )
        curves = threshold_curve(
            score_counts(scores, FIVE_STAR, "score", ["model"]), ["model"]
        )
        output.write(
            "roc_curves",
            curves.select("model", "threshold", "false_positive_rate", "recall"),
        )
        output.write(
            "test_auc", curve_areas(curves, ["model"]).select("model", "roc_auc")
        )
    return scored


@job
def escalation_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic one-star orders with SMOTE to balance the classes."""
    orders = materialize(
        _read_rated_orders(spark, data_dir)
        .select(KEY, ESCALATION, *ESCALATION_FEATURES)
        .dropna()
    )
    class_counts = count_classes(orders, ESCALATION)
    samples = generate_smote_samples(
        orders.filter(ESCALATION),
        KEY,
        ESCALATION_FEATURES,
        class_counts[False] - class_counts[True],
    )
    return samples.withColumnsRenamed(
        {"source": "source_order_id", "neighbor": "neighbor_order_id"}
    )


@job
def escalation_imbalance_comparison(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare one-star review classifiers trained with no rebalancing, class weights, undersampling and SMOTE.

    All four forests are evaluated on the same test set, which is not resampled. Also writes the ``synthetic_points``.
    """
    orders = (
        _read_rated_orders(spark, data_dir)
        .select(KEY, ESCALATION, *ESCALATION_FEATURES)
        .dropna()
    )
    orders = with_holdout(orders, [KEY], 0.3, [ESCALATION])
    train = orders.filter("NOT is_test")
    test = orders.filter("is_test")
    binning = Binning.fit(train, ESCALATION_FEATURES)

    def oversample_with_smote() -> DataFrame:
        class_counts = count_classes(train, ESCALATION)
        minority_label = min(class_counts, key=class_counts.get)
        minority_df = train.filter(F.col(ESCALATION) == minority_label)
        samples = materialize(
            generate_smote_samples(
                minority_df,
                KEY,
                ESCALATION_FEATURES,
                class_counts[not minority_label] - class_counts[minority_label],
            )
        )
        if output:
            output.write("synthetic_points", samples)
        return train.select(ESCALATION, *ESCALATION_FEATURES).union(
            samples.select(F.lit(minority_label), *ESCALATION_FEATURES)
        )

    training_set_builders = {
        "baseline": lambda: train,
        "weighted": lambda: train,
        "undersampled": lambda: materialize(undersample(train, KEY, ESCALATION)),
        "smote": oversample_with_smote,
    }

    def evaluate_strategy(strategy: str) -> DataFrame:
        training_set = training_set_builders[strategy]()
        class_weight = (
            balanced_weight(training_set, ESCALATION)
            if strategy == "weighted"
            else None
        )
        forest = train_forest(training_set, ESCALATION, binning, 100, 6, class_weight)
        class_counts = count_classes(training_set, ESCALATION)
        return confusion_counts(
            forest.score(test), ESCALATION, F.col("score") > 0.5
        ).selectExpr(
            f"'{strategy}' AS strategy",
            f"{class_counts[True]}L AS train_positive",
            f"{class_counts[False]}L AS train_negative",
            "*",
        )

    counts = reduce(
        DataFrame.union,
        map_concurrently(spark, evaluate_strategy, training_set_builders),
    )
    totals = summarize(
        orders, n_orders=F.count("*"), n_escalations=F.count_if(ESCALATION)
    )
    report = join_summary(with_confusion_metrics(counts).fillna(0.0), totals)
    return report.select(
        "strategy", *totals.columns, *counts.columns[1:], "precision", "recall", "f1"
    )
