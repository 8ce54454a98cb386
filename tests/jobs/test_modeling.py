"""Verify predictive models by checking holdout performance and recomputing their reported metrics."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from mercastat.jobs.modeling import explanations, features, lateness, ratings
from mercastat.plans.marketplace import Marketplace
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs
from tests.support import (
    ORDERS,
    PARCELS,
    PRODUCTS,
    SCORES,
    assert_stratified,
    auc,
    best_single_auc,
    assert_close,
    to_sorted_pandas,
    least_squares,
    with_constant,
)

SHIPPED = f"FROM {ORDERS} NATURAL JOIN {PARCELS}"
RATED = f"{SHIPPED} NATURAL JOIN {SCORES}"
PAID_BY_CARD = f"""
    {SHIPPED} NATURAL JOIN (
        SELECT order_id, sum(coalesce(payment_value, 0)) AS payment, bool_or(payment_installments > 1) AS label
        FROM order_payments WHERE payment_type = 'credit_card' GROUP BY order_id
    ) WHERE promise_days IS NOT NULL AND label IS NOT NULL ORDER BY order_id
"""
PARCEL_LINES = f"""
    SELECT freight_value, price, product_weight_g / 1000 AS weight, volume / 1000 AS volume
    FROM order_items NATURAL JOIN {PRODUCTS}
    WHERE price IS NOT NULL AND freight_value < 100 AND weight < 30 AND volume < 100000
"""


@parametrize_jobs(lateness.late_order_splits)
def test_train_test_splits(spark, run, data, tmp_path):
    result = run.rows("order_id")
    orders = data.sql(
        f"FROM {ORDERS} WHERE days + delay_days IS NOT NULL ORDER BY order_purchase_timestamp, order_id"
    )
    by_time = orders[["order_id", "is_late"]].merge(result)
    n = len(orders)
    assert len(by_time) == len(result) == n
    assert (
        by_time.time_fold.tolist()
        == [0] * (n - 4 * (n // 5)) + np.repeat([1, 2, 3, 4], n // 5).tolist()
    )
    for is_test in (by_time.random_test, by_time.stratified_test):
        assert (
            is_test.sum() == math.ceil(n / 10)
            and abs(np.flatnonzero(is_test).mean() / n - 0.5) < 0.06
        )
    assert_stratified(result.is_late, result.stratified_test, math.ceil(n / 10) / n)
    reordered = data.derive(
        tmp_path, {"shop_orders": "FROM shop_orders ORDER BY order_status, customer_id"}
    )
    assert to_sorted_pandas(
        lateness.late_order_splits(spark, reordered.dir), "order_id"
    ).equals(result)


@parametrize_jobs(lateness.late_classifier_evaluation)
def test_classifier_evaluation(run, data):
    result = run.rows("order_id")
    orders = data.sql(
        f"{SHIPPED} WHERE days + delay_days IS NOT NULL ORDER BY order_id"
    )
    assert result[["order_id", "is_late"]].equals(orders[["order_id", "is_late"]])
    assert_stratified(result.is_late, result.is_test, 0.3)
    is_late = result.is_late[result.is_test]
    score = result.score[result.is_test]
    precision = is_late[score > 0.5].mean()
    recall = (score[is_late] > 0.5).mean()
    average_precision = np.mean(
        [is_late[score >= threshold].mean() for threshold in score[is_late]]
    )
    f1 = 2 * precision * recall / (precision + recall)
    accuracy = ((score > 0.5) == is_late).mean()
    test_features = orders[result.is_test][["promise_days", "price", "freight"]]
    assert_close(
        result.iloc[0, 4:],
        [accuracy, precision, recall, f1, auc(is_late, score), average_precision],
    )
    assert auc(is_late, score) >= best_single_auc(is_late, test_features) - 0.08


@parametrize_jobs(lateness.late_cost_threshold)
def test_cost_threshold(run, data):
    curve = run.rows("step")
    orders = data.sql(SHIPPED)
    n_late = curve.tp + curve.fn
    n_on_time = curve.fp + curve.tn
    cost = (5 * curve.tp + 5 * curve.fp + 50 * curve.fn) / (n_late + n_on_time)
    assert_close(
        curve[["n_orders", "n_late"]], [[len(orders), orders.is_late.sum()]] * 100
    )
    assert_close(
        [n_late, n_on_time],
        np.outer([orders.is_late.sum(), (~orders.is_late).sum()], [0.3] * 100),
        atol=1,
    )
    assert_close(curve.threshold, np.linspace(0.01, 0.99, 100))
    assert_close([curve.cost, curve.saving_per_100k], [cost, 1e5 * (cost[50] - cost)])
    assert curve.tp.is_monotonic_decreasing and curve.fp.is_monotonic_decreasing
    assert curve.step[curve.is_best].tolist() == [cost.idxmin()]
    roc_auc = -np.trapezoid(
        [1, *(curve.tp / n_late), 0], [1, *(curve.fp / n_on_time), 0]
    )
    assert (
        roc_auc
        >= best_single_auc(orders.is_late, orders[["price", "freight", "weight"]])
        - 0.08
    )


@pytest.mark.parametrize("data", ["sample", "hostile"], indirect=True)
def test_feature_model_saves_full_pipeline(spark, data, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    result = to_sorted_pandas(
        features.late_feature_model(spark, data.dir, output), "rank"
    )
    features_df = features.build_order_features(Marketplace(spark, data.dir))
    scored = to_sorted_pandas(
        PipelineModel.load(output.path("model")).transform(features_df)
    )
    assert set(result.feature) == {
        *features.NUMERIC_FEATURES,
        "weekend_0",
        "weekend_1",
        *(f"hour_{hour}" for hour in range(24)),
    }
    assert result.importance.is_monotonic_decreasing and math.isclose(
        result.importance.sum(), 1
    )
    assert (
        len(scored) == result.n_orders[0] == len(data.sql(SHIPPED))
        and scored.score.between(0, 1).all()
    )
    assert auc(scored.is_late, scored.score) > result.test_auc[0] - 0.03
    assert (
        result.test_auc[0]
        >= best_single_auc(scored.is_late, scored[features.NUMERIC_FEATURES]) - 0.08
    )


@parametrize_jobs(lateness.late_model_parameter_search)
def test_hyperparameter_search(run, data):
    trials = run.rows("trial")
    orders = data.sql(SHIPPED)
    assert trials.trial.tolist() == list(range(1, 31))
    assert len(trials[list(lateness.SEARCH_SPACE)].drop_duplicates()) >= 15
    assert all(
        set(trials[name]) == set(values)
        for name, values in lateness.SEARCH_SPACE.items()
    )
    assert_close(
        trials[["n_orders", "n_late"]], [[len(orders), orders.is_late.sum()]] * 30
    )
    assert_close(trials.best_so_far, trials.cv_auc.cummax())
    assert trials.index[trials.is_best].tolist() == [trials.cv_auc.idxmax()]
    order_features = orders[["price", "freight", "weight", "item_count"]]
    assert trials.cv_auc.max() >= best_single_auc(orders.is_late, order_features) - 0.05


@parametrize_jobs(lateness.late_probability_calibration)
def test_calibration(run, data):
    result = run.rows("order_id")
    orders = data.sql(f"""
        SELECT order_id, is_late, arg_min(seller_state != customer_state, order_item_id) AS is_cross_state
        FROM {ORDERS} NATURAL JOIN shop_customers NATURAL JOIN order_items NATURAL JOIN sellers NATURAL JOIN products
        WHERE delay_days IS NOT NULL GROUP BY ALL ORDER BY order_id
    """)
    assert result[orders.columns].equals(orders)
    assert_stratified(result.is_late, result.is_test, 0.3)
    test = result[result.is_test]
    for score_type in ("raw", "calibrated"):
        assert result[f"{score_type}_score"].between(0, 1).all()
        assert_close(
            result[f"{score_type}_brier"],
            ((test[f"{score_type}_score"] - test.is_late) ** 2).mean(),
        )
    assert abs(test.calibrated_score.mean() - test.is_late.mean()) <= 0.02
    assert result.calibrated_brier[0] <= test.is_late.var(ddof=0) + 0.002


@parametrize_jobs(ratings.five_star_nested_cv)
def test_nested_cross_validation(run, data):
    result = run.rows("fold").set_index("method")
    is_five_star = data.sql(f"{RATED} WHERE days > 0 AND days < 60").review_score == 5
    hyperparams = result[["trees", "max_depth", "min_split"]]
    assert (
        result.fold.loc["nested"].tolist() == [1, 2, 3, 4, 5]
        and np.ptp(result.n_test) <= 1
    )
    assert (
        result.n_test.loc["nested"].sum()
        == result.n_orders.iloc[0]
        == len(is_five_star)
    )
    assert hyperparams.loc["standard"].to_numpy().tolist() == [[100, 0, 2]] * 5
    assert len(hyperparams.loc["tuned"].drop_duplicates()) == 1
    accuracy = result.groupby("method").accuracy.mean()
    assert (
        accuracy.tuned >= accuracy.standard
        and accuracy.nested >= max(is_five_star.mean(), 1 - is_five_star.mean()) - 0.02
    )


@parametrize_jobs(ratings.five_star_stacking, on=["sample"])
def test_stacking(run, data):
    result = run.rows("order_id")
    orders = data.sql(
        f"{RATED} WHERE days > 0 AND days < 60 AND price < 1000 ORDER BY order_id"
    )
    assert result.order_id.equals(orders.order_id) and result.is_five_star.equals(
        orders.review_score == 5
    )
    assert_stratified(result.is_five_star, result.is_test, 0.3)
    log_odds = np.log(result.stack_score / (1 - result.stack_score))
    design = with_constant(result.iloc[:, 3:5])
    assert_close(design @ least_squares(design, log_odds), log_odds, atol=1e-9)
    test = result[result.is_test]
    min_auc = (
        best_single_auc(
            test.is_five_star,
            orders[result.is_test][["days", "price", "freight", "item_count"]],
        )
        - 0.08
    )
    assert all(
        auc(test.is_five_star, score) >= min_auc
        for _, score in test.iloc[:, 3:].items()
    )


@parametrize_jobs(ratings.escalation_rebalancing)
def test_smote_interpolates_between_nearest_neighbors(run, data):
    result = run.rows("example")
    feature_cols = ratings.ESCALATION_FEATURES
    orders = data.sql(f"{RATED} WHERE delay_days IS NOT NULL")
    minority = orders[orders.review_score == 1].set_index("order_id")[feature_cols]
    source = minority.loc[result.source_order_id].to_numpy()
    neighbor = minority.loc[result.neighbor_order_id].to_numpy()
    fifth_neighbor_distance = np.sort(
        np.linalg.norm(minority.to_numpy()[:, None] - minority.to_numpy(), axis=2)
    )[:, 5]
    assert result.example.tolist() == list(
        range(1, len(orders) - 2 * len(minority) + 1)
    )
    assert (result.source_order_id != result.neighbor_order_id).all()
    max_distance = fifth_neighbor_distance[
        minority.index.get_indexer(result.source_order_id)
    ]
    assert (np.linalg.norm(source - neighbor, axis=1) <= max_distance + 1e-9).all()
    assert_close(
        result[feature_cols],
        source + result.mix.to_numpy()[:, None] * (neighbor - source),
    )
    assert_close(result.mix.quantile([0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.04)
    assert result.source_order_id.nunique() > 0.95 * len(minority)


@parametrize_jobs(ratings.escalation_imbalance_comparison)
def test_class_imbalance_strategies(run, data):
    result = run.rows().set_index("strategy")
    labels = data.sql(f"{RATED} WHERE delay_days IS NOT NULL").review_score == 1
    positives = labels.sum() - (result.tp + result.fn).iloc[0]
    negatives = (~labels).sum() - (result.fp + result.tn).iloc[0]
    assert_close(
        [positives, negatives], [0.7 * labels.sum(), 0.7 * (~labels).sum()], atol=1
    )
    class_counts = result.loc[
        ["baseline", "weighted", "undersampled", "smote"],
        ["train_positive", "train_negative"],
    ]
    assert_close(
        class_counts,
        [
            [positives, negatives],
            [positives, negatives],
            [positives, positives],
            [negatives, negatives],
        ],
    )
    assert_close(result.recall, result.tp / (result.tp + result.fn))
    assert (result.recall >= result.recall.baseline).all()


@parametrize_jobs(explanations.installment_shapley_values, on=["sample"])
def test_shapley_values_are_additive(run, data):
    result = run.rows("order_id")
    orders = data.sql(PAID_BY_CARD)
    assert result.order_id.equals(orders.order_id) and result.is_installment.equals(
        orders.label
    )
    assert_stratified(result.is_installment, result.is_test, 0.2)
    test = result[result.is_test]
    train = result[~result.is_test]
    assert_close(test.iloc[:, 4:].sum(axis=1), test.score)
    assert_close(result.base_value, train.score.mean())
    assert train.iloc[:, 5:].isna().all(axis=None)
    min_auc = (
        best_single_auc(
            test.is_installment,
            orders[result.is_test][explanations.INSTALLMENT_FEATURES],
        )
        - 0.08
    )
    assert auc(test.is_installment, test.score) >= min_auc


def test_constant_feature_has_zero_importance(spark, sample, tmp_path):
    data = sample.derive(
        tmp_path,
        {
            "order_items": "SELECT * REPLACE (0.0::DOUBLE AS freight_value) FROM order_items"
        },
    )
    result = to_sorted_pandas(
        explanations.installment_model_explanation(spark, data.dir)
    ).set_index("feature")
    orders = data.sql(PAID_BY_CARD)
    baseline_accuracy = max(
        ((orders.payment > threshold) == orders.label).mean()
        for threshold in orders.payment
    )
    assert_close(
        result[["n_orders", "n_installment"]], [[len(orders), orders.label.sum()]] * 4
    )
    assert result.loc[
        "freight", ["permutation_importance", "mean_abs_shapley"]
    ].tolist() == [0, 0]
    assert result.test_accuracy.iloc[0] >= baseline_accuracy - 0.08
    assert (
        result.mean_abs_shapley.idxmax() in ("payment", "price")
        and result.permutation_importance.max() > 0
    )


@parametrize_jobs(explanations.freight_surrogate_tree)
def test_surrogate_rules_partition_order_lines(run, data):
    rules = run.rows("leaf")
    lines = data.sql(PARCEL_LINES)
    assert (
        rules.leaf.tolist() == list(range(1, len(rules) + 1)) and 4 <= len(rules) <= 8
    )
    assert (
        rules.n_lines.sum() == rules.n_total[0] == len(lines)
        and 0.6 < rules.fidelity[0] <= 1
    )
    for _, rule in rules.iterrows():
        leaf_rows = lines
        for name in ("weight", "volume", "price"):
            leaf_rows = leaf_rows[
                ~(leaf_rows[name] <= rule[f"{name}_low"])
                & ~(leaf_rows[name] > rule[f"{name}_high"])
            ]
        assert len(leaf_rows) == rule.n_lines
        assert (
            len(leaf_rows) < 200
            or abs(rule.prediction / leaf_rows.freight_value.mean() - 1) <= 0.15
        )


@parametrize_jobs(explanations.freight_partial_dependence)
def test_partial_dependence_approximates_observed_means(run, data):
    grid = run.rows("weight_step", "volume_step")
    lines = data.sql(PARCEL_LINES)
    weights, volumes = (
        np.linspace(*lines[name].quantile([0.05, 0.95]), 30)
        for name in ("weight", "volume")
    )
    assert_close(
        grid[["n_lines", "weight_kg", "volume_liters"]],
        [[len(lines), w, v] for w in weights for v in volumes],
    )
    assert grid.mean_prediction.between(
        lines.freight_value.min(), lines.freight_value.max()
    ).all()
    for point in grid.itertuples():
        in_cell = (lines.weight - point.weight_kg).abs() <= (
            weights[1] - weights[0]
        ) / 2
        in_cell &= (lines.volume - point.volume_liters).abs() <= (
            volumes[1] - volumes[0]
        ) / 2
        if in_cell.sum() >= max(100, len(lines) / 100):
            assert (
                abs(point.mean_prediction / lines.freight_value[in_cell].mean() - 1)
                <= 0.3
            )
