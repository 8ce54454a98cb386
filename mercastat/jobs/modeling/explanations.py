"""Explainability jobs for the installment payment and freight cost models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.binning import Binning
from mercastat.operators.explanation import (
    ResponseTable,
    partial_dependence,
    permutation_importance,
    format_rules,
    surrogate_rules,
    with_shapley_values,
)
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.sampling import with_holdout
from mercastat.operators.trees import TreeModel, train_forest
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

KEY = "order_id"
INSTALLMENT = "is_installment"
INSTALLMENT_FEATURES = ["payment", "freight", "price", "promise_days"]
FREIGHT_FEATURE_UNITS = {"weight": "kg", "volume": "l", "price": ""}


def _train_installment_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ResponseTable]:
    """Return card orders with a stratified 20% holdout and the response table of a forest fit on the training set."""
    marketplace = Marketplace(spark, data_dir)
    orders = (
        marketplace.card_payments()
        .join(marketplace.line_totals(), KEY)
        .join(marketplace.orders(), KEY)
    )
    orders = with_holdout(
        orders.select(KEY, INSTALLMENT, *INSTALLMENT_FEATURES).dropna(),
        [KEY],
        0.2,
        [INSTALLMENT],
    )
    train = orders.filter("NOT is_test")
    forest = train_forest(
        train, INSTALLMENT, Binning.fit(train, INSTALLMENT_FEATURES), trees=300, depth=8
    )
    return orders, ResponseTable.of(forest)


def _train_freight_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeModel]:
    """Return parcel-sized order lines and a random forest trained to predict their freight cost."""
    lines = materialize(
        Marketplace(spark, data_dir)
        .product_lines()
        .selectExpr(
            "freight_value",
            "product_weight_g / 1000 AS weight",
            "volume_cm3 / 1000 AS volume",
            "price",
        )
        .filter(
            "price IS NOT NULL AND freight_value < 100 AND weight < 30 AND volume < 100"
        )
    )
    binning = Binning.fit(lines, list(FREIGHT_FEATURE_UNITS))
    return lines, train_forest(lines, "freight_value", binning, trees=100, depth=8)


@job
def installment_model_explanation(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute permutation importance and mean absolute Shapley value for each installment model feature.

    Also writes ``payment_dependence``, the partial dependence of the predicted probability on the payment amount.
    """
    orders, model = _train_installment_model(spark, data_dir)
    test = orders.filter("is_test")
    if output:
        output.write(
            "payment_dependence",
            partial_dependence(model, test, ["payment"], points=100),
        )
    shapley_values = with_shapley_values(model, test, orders.filter("NOT is_test"))
    mean_abs_shapley = summarize(
        shapley_values,
        **{name: F.avg(F.abs(f"shapley_{name}")) for name in INSTALLMENT_FEATURES},
    )
    totals = summarize(
        orders, n_orders=F.count("*"), n_installment=F.count_if(INSTALLMENT)
    )
    return (
        join_summary(permutation_importance(model, test, KEY, INSTALLMENT), totals)
        .join(
            mean_abs_shapley.unpivot(
                [], INSTALLMENT_FEATURES, "feature", "mean_abs_shapley"
            ),
            "feature",
        )
        .withColumnRenamed("accuracy", "test_accuracy")
        .select(
            "feature",
            *totals.columns,
            "test_accuracy",
            "permutation_importance",
            "mean_abs_shapley",
        )
    )


@job
def installment_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test order's installment probability into a base value and exact per-feature Shapley values."""
    orders, model = _train_installment_model(spark, data_dir)
    shapley_values = with_shapley_values(
        model, model.score(orders), orders.filter("NOT is_test")
    )
    shapley_exprs = [
        f"if(is_test, shapley_{name}, NULL) AS shapley_{name}"
        for name in INSTALLMENT_FEATURES
    ]
    return shapley_values.selectExpr(
        KEY, INSTALLMENT, "is_test", "score", "base_value", *shapley_exprs
    )


@job
def freight_surrogate_tree(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Approximate the freight model with a surrogate tree of at most eight rules and report its fidelity.

    Also writes the ``rules`` as text and ``size_dependence``, the forest's partial dependence on weight and volume.
    """
    lines, forest = _train_freight_model(spark, data_dir)
    rules = surrogate_rules(forest, lines)
    if output:
        output.write("rules", format_rules(rules, FREIGHT_FEATURE_UNITS))
        output.write(
            "size_dependence",
            partial_dependence(ResponseTable.of(forest), lines, ["weight", "volume"]),
        )
    return rules.withColumnRenamed("n", "n_lines")


@job
def freight_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of freight on a 30x30 weight and volume grid, averaging over all line prices."""
    lines, forest = _train_freight_model(spark, data_dir)
    surface = partial_dependence(ResponseTable.of(forest), lines, ["weight", "volume"])
    return join_summary(surface, summarize(lines, n_lines=F.count("*"))).selectExpr(
        "weight_step",
        "volume_step",
        "n_lines",
        "weight AS weight_kg",
        "volume AS volume_liters",
        "mean_prediction",
    )
