"""Models that predict late delivery at purchase time."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.binning import Binning
from mercastat.operators.density import histogram
from mercastat.operators.ensembles import with_calibrated_scores
from mercastat.operators.evaluation import (
    brier_score,
    confusion_counts,
    cost_curve,
    curve_areas,
    reliability_bins,
    score_counts,
    threshold_curve,
    with_confusion_metrics,
)
from mercastat.operators.forest_search import (
    MAX_TRAINING_ROWS,
    ForestSetting,
    cross_validated_auc,
)
from mercastat.operators.frames import join_summary, create_small_dataframe, summarize
from mercastat.operators.imbalance import balanced_weight
from mercastat.operators.sampling import with_holdout, with_time_folds
from mercastat.operators.trees import SEED, train_forest
from mercastat.plans.marketplace import (
    LINE_KEY,
    Marketplace,
    first_line_value,
    parcel_aggregates,
)
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

KEY = "order_id"
LABEL = "is_late"

# Each predicted positive costs a voucher; a false negative (an unflagged late order) causes customer churn.
OUTCOME_COSTS = {"tp": 5, "fp": 5, "fn": 50, "tn": 0}
THRESHOLDS = [0.01 + 0.98 * step / 99 for step in range(100)]
DEFAULT_THRESHOLD_INDEX = 50

SEARCH_SPACE = {
    "trees": range(50, 301, 50),
    "max_depth": range(3, 16),
    "min_split": range(2, 21),
    "min_leaf": range(1, 11),
}
TRIALS = 30


def count_labels(orders: DataFrame) -> DataFrame:
    """Return a single row with the total (``n_orders``) and late (``n_late``) order counts."""
    return summarize(orders, n_orders=F.count("*"), n_late=F.count_if(LABEL))


def _split(
    orders: DataFrame, features: list[str], folds: int | None = None
) -> DataFrame:
    return with_holdout(
        orders.select(KEY, LABEL, *features), [KEY], 0.3, [LABEL], folds
    )


@job
def late_order_splits(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Split orders in three ways: a random 10% holdout, a stratified 10% holdout and four time-based folds.

    Also writes the train and test ``late_rates`` for both holdouts; only stratification keeps the rates equal.
    """
    orders = (
        Marketplace(spark, data_dir)
        .orders()
        .dropna(subset=["purchased_at", "delay_days"])
    )
    orders = with_time_folds(
        orders.select(KEY, LABEL, "purchased_at"), ["purchased_at", KEY], 4
    ).drop("purchased_at")
    orders = with_holdout(orders, [KEY], 0.1, name="random_test")
    orders = with_holdout(orders, [KEY], 0.1, [LABEL], name="stratified_test")
    if output:
        splits = orders.unpivot(
            LABEL, ["random_test", "stratified_test"], "split", "is_test"
        )
        rates = summarize(
            splits,
            ["split", "is_test"],
            n_orders=F.count("*"),
            late_rate=F.avg(F.col(LABEL).cast("int")),
        )
        output.write("late_rates", rates)
    return orders.select(KEY, LABEL, "random_test", "stratified_test", "time_fold")


@job
def late_classifier_evaluation(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Score orders with a class-weighted random forest and report test metrics, since accuracy alone is misleading.

    Also writes the test ``confusion_matrix`` and the ROC and precision-recall ``curves`` with the base rate.
    """
    marketplace = Marketplace(spark, data_dir)
    features = ["promise_days", "price", "freight"]
    valid_orders = marketplace.orders().dropna(subset=["promise_days", "delay_days"])
    orders = _split(valid_orders.join(marketplace.line_totals(), KEY), features)
    train = orders.filter("NOT is_test")
    forest = train_forest(
        train,
        LABEL,
        Binning.fit(train, features),
        100,
        8,
        balanced_weight(train, LABEL),
    )
    scored = materialize(forest.score(orders).select(KEY, LABEL, "is_test", "score"))

    test = scored.filter("is_test")
    confusion_matrix = confusion_counts(test, LABEL, F.col("score") > 0.5)
    curve = threshold_curve(score_counts(test, LABEL, "score"))
    auc_metrics = curve_areas(curve)
    if output:
        output.write("confusion_matrix", confusion_matrix)
        output.write("curves", join_summary(curve, auc_metrics.select("base_rate")))
    metrics = (
        with_confusion_metrics(confusion_matrix)
        .select("accuracy", "precision", "recall", "f1")
        .fillna(0.0)
    )
    return join_summary(
        join_summary(scored, metrics),
        auc_metrics.select("roc_auc", "average_precision"),
    )


@job
def late_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set cost of 100 decision thresholds, flag the minimum and report savings over the default 0.5."""
    marketplace = Marketplace(spark, data_dir)
    features = ["price", "freight", "weight"]
    orders = _split(
        marketplace.orders().join(marketplace.parcel_totals(), KEY), features
    )
    train = orders.filter("NOT is_test")
    forest = train_forest(
        train, LABEL, Binning.fit(train, features), trees=100, depth=5
    )
    # Materialize the scores so Spark does not re-evaluate the forest for every threshold.
    scored = materialize(forest.score(orders.filter("is_test")).select(LABEL, "score"))
    curve = cost_curve(scored, LABEL, "score", THRESHOLDS, OUTCOME_COSTS)
    default_cost = F.max(
        F.when(F.col("step") == DEFAULT_THRESHOLD_INDEX, F.col("cost"))
    ).over(Window.partitionBy())
    return join_summary(curve, count_labels(orders)).select(
        "step",
        "threshold",
        "n_orders",
        "n_late",
        *OUTCOME_COSTS,
        "cost",
        "is_best",
        (100_000 * (default_cost - F.col("cost"))).alias("saving_per_100k"),
    )


def sample_hyperparameters() -> list[ForestSetting]:
    """Sample ``TRIALS`` settings that cover each hyperparameter's range evenly, using a split-plot design.

    Trials with the same leaf size are evaluated by truncating one shared forest. They get similar tree counts and
    depths, so that little of that forest is trained for only one trial.
    """
    rng = np.random.default_rng(SEED)

    def sample_values(name: str) -> list[int]:
        n_blocks = TRIALS if name == "min_split" else len(SEARCH_SPACE["min_leaf"])
        return (
            rng.permutation(
                np.sort(np.resize(SEARCH_SPACE[name], TRIALS)).reshape(n_blocks, -1)
            )
            .ravel()
            .tolist()
        )

    return [
        ForestSetting(*values)
        for values in zip(*map(sample_values, ForestSetting._fields))
    ]


@job
def late_model_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Evaluate 30 hyperparameter settings by three-fold cross-validated AUC and track the running best.

    Trials run concurrently and cover each hyperparameter's range evenly. Each forest is trained on at most
    ``max_training_rows`` orders and evaluated on the full validation fold. Also writes the ``best_setting``.
    """
    marketplace = Marketplace(spark, data_dir)
    features = ["price", "freight", "weight", "item_count"]
    orders = _split(
        marketplace.orders().join(marketplace.parcel_totals(), KEY), features, folds=3
    )
    settings = sample_hyperparameters()

    schema = ", ".join(f"{name} int" for name in ("trial", *ForestSetting._fields))
    trials = create_small_dataframe(
        spark,
        [(trial, *setting) for trial, setting in enumerate(settings, start=1)],
        schema,
    )
    cv_scores = cross_validated_auc(
        orders.filter("NOT is_test"),
        KEY,
        LABEL,
        features,
        3,
        settings,
        max_training_rows,
    )
    results = join_summary(trials, count_labels(orders)).join(
        cv_scores, F.col("trial") == F.col("setting") + 1, "left"
    )
    results = results.select(
        "trial",
        "n_orders",
        "n_late",
        *ForestSetting._fields,
        "cv_auc",
        F.max("cv_auc").over(Window.orderBy("trial")).alias("best_so_far"),
        (F.row_number().over(Window.orderBy(F.desc("cv_auc"), "trial")) == 1).alias(
            "is_best"
        ),
    )
    if output:
        output.write("best_setting", results.filter("is_best"))
    return results


@job
def late_probability_calibration(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Predict late delivery from route, weight and volume, and calibrate the scores to match observed late rates.

    Also writes test set ``reliability`` curves and ``histograms`` for the raw and calibrated scores.
    """
    marketplace = Marketplace(spark, data_dir)
    features = ["is_cross_state", "weight", "volume"]
    lines = marketplace.look_up(marketplace.product_lines(), "sellers", LINE_KEY)
    parcels = lines.groupBy(KEY).agg(
        first_line_value("seller_state"), *parcel_aggregates()
    )
    shipments = (
        marketplace.customer_orders().dropna(subset="delay_days").join(parcels, KEY)
    )
    orders = _split(
        shipments.withColumn(
            "is_cross_state", F.expr("customer_state != seller_state")
        ),
        features,
        folds=3,
    )

    binning = Binning.fit(orders.filter("NOT is_test"), features)
    trainer = partial(train_forest, target=LABEL, binning=binning, trees=100, depth=6)
    scored = with_calibrated_scores(orders, LABEL, trainer, folds=3)
    scored = materialize(
        scored.select(
            KEY, LABEL, "is_cross_state", "is_test", "raw_score", "calibrated_score"
        )
    )
    test = scored.filter("is_test")
    if output:
        scores = test.unpivot(
            LABEL, ["raw_score", "calibrated_score"], "model", "score"
        )
        output.write(
            "reliability", reliability_bins(scores, LABEL, "score", by=["model"])
        )
        output.write(
            "histograms", histogram(scores, "score", 20, ["model"], bounds=(0, 1))
        )
    brier_scores = {
        f"{kind}_brier": brier_score(LABEL, f"{kind}_score")
        for kind in ("raw", "calibrated")
    }
    return join_summary(scored, summarize(test, **brier_scores))
