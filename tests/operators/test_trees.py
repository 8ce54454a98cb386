"""Test tree models and their explanations against MLlib predictions."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from mercastat.operators.binning import Binning
from mercastat.operators.explanation import (
    ResponseTable,
    partial_dependence,
    with_shapley_values,
)
from mercastat.operators.preparation import Preparation
from mercastat.operators.trees import train_forest
from tests.support import assert_close, to_sorted_pandas

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        rng.normal(size=(3000, 3)) @ [[1, 0.5, 0], [0, 1, 0], [0, 0, 1]],
        columns=FEATURES,
    )
    return pdf.assign(
        y=pdf.a * pdf.b + pdf.a + rng.normal(size=3000) > 0.5, fold=np.arange(3000) % 2
    )


@pytest.fixture(scope="module")
def forest(spark, rows):
    df = spark.createDataFrame(rows)
    return train_forest(df, "y", Binning.fit(df, FEATURES, bins=12), trees=10, depth=5)


def predict(spark, forest, pdf):
    return to_sorted_pandas(
        forest.score(spark.createDataFrame(pdf.assign(id=range(len(pdf))))), "id"
    ).score.to_numpy()


def test_response_table_matches_forest_predictions(spark, rows, forest):
    scored = to_sorted_pandas(
        ResponseTable.of(forest).score(
            forest.score(spark.createDataFrame(rows)), "looked_up"
        )
    )
    assert_close(scored.looked_up, scored.score)


def test_shapley_values_match_average_over_feature_permutations(spark, rows, forest):
    background = rows[FEATURES][:60]
    row = rows[FEATURES].iloc[-1]
    feature_orders = list(permutations(FEATURES))
    coalition_inputs = [
        background.assign(**row[list(order[:size])])
        for order in feature_orders
        for size in range(4)
    ]
    coalition_values = (
        predict(spark, forest, pd.concat(coalition_inputs))
        .reshape(len(feature_orders), 4, -1)
        .mean(axis=2)
    )
    contributions = [
        dict(zip(order, deltas))
        for order, deltas in zip(feature_orders, np.diff(coalition_values))
    ]
    expected = pd.DataFrame(contributions)[FEATURES].mean()
    input_dfs = spark.createDataFrame(row.to_frame().T), spark.createDataFrame(
        background
    )
    assert_close(
        with_shapley_values(ResponseTable.of(forest), *input_dfs).first()[3:],
        [coalition_values[0, 0], *expected],
    )


def test_partial_dependence_matches_brute_force(spark, rows, forest):
    grid = to_sorted_pandas(
        partial_dependence(
            ResponseTable.of(forest),
            spark.createDataFrame(rows[:200]),
            ["c", "a"],
            points=4,
        )
    )
    grid_inputs = pd.concat(
        rows[:200].assign(a=point.a, c=point.c) for point in grid.itertuples()
    )
    assert_close(
        grid.mean_prediction,
        predict(spark, forest, grid_inputs).reshape(16, -1).mean(axis=1),
    )


def test_forest_predicts_positive_rates_of_two_large_bins(spark):
    df = spark.range(200_000).selectExpr(
        "int(id % 50 > 0) AS x", "id % 7 < if(id % 50 > 0, 1, 5) AS y"
    )
    forest = train_forest(df, "y", Binning.fit(df, ["x"]), trees=20, depth=3)
    assert_close(
        to_sorted_pandas(forest.score(df.select("x").distinct()), "x").score,
        [5 / 7, 1 / 7],
        atol=1e-3,
    )


def test_forest_does_not_depend_on_partitioning(spark, wide_spark, rows, forest):
    df = wide_spark.createDataFrame(rows[::-1]).repartition(5)
    retrained_forest = train_forest(
        df, "y", Binning.fit(df, FEATURES, bins=12), trees=10, depth=5
    )
    assert_close(predict(spark, retrained_forest, rows), predict(spark, forest, rows))


def test_preprocessing_is_fit_on_training_rows_only(spark):
    train_df = spark.createDataFrame(
        [(1.0, "it's"), (3.0, "it's"), (None, "b"), (2.0, None)],
        "x double, kind string",
    )
    test_df = spark.createDataFrame([(None, None), (1000.0, "unseen")], train_df.schema)
    prepared = to_sorted_pandas(
        Preparation.fit(train_df, ["x"], ["kind"]).apply(test_df), "x"
    )
    assert_close(
        prepared[["x", "kind_b", "kind_it's"]], [[0, 0, 1], [998 / 0.5**0.5, 0, 0]]
    )
