"""Test the per-task memory footprint of random forest training data."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from mercastat.operators.binning import Binning
from mercastat.operators.trees import train_forest
from tests.support import to_sorted_pandas

# Each case is (number of trees, number of features, target expression, weight expression).
FORESTS = {
    "many trees": (300, 4, "id % 3 = 0", "1D"),
    "many trees and one class": (300, 4, "true", "1D"),
    "even classes": (100, 3, "id % 2 = 0", "1D"),
    "few cells": (100, 2, "double(id % 5)", "1D"),
    "many features": (100, 31, "id % 9 = 0", "1D"),
    "numeric target": (100, 3, "id % 50 / 7", "1D"),
    "one usual target": (100, 3, "if(id % 99 = 0, id / 7, 0)", "1D"),
    "rare class": (100, 3, "id % 15 = 0", "1D"),
    "a third without target": (100, 3, "if(id % 3 = 0, NULL, id % 8 = 0)", "1D"),
    "class weights": (100, 3, "id % 9 = 0", "if(y, 4.5D, 0.5625D)"),
}


@pytest.mark.parametrize("trees, width, target, weight", FORESTS.values(), ids=FORESTS)
def test_trains_on_all_labeled_rows_with_bounded_partition_size(
    spark, monkeypatch, trees, width, target, weight
):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda self, dataset: (self, dataset)
    )
    binning = Binning({f"x{i}": range(7) for i in range(width)})
    features = [f"pmod(hash(id % 1009, {i}), 8) AS x{i}" for i in range(width)]
    df = spark.range(1_600_000).selectExpr("id", *features, f"{target} AS y")
    estimator, train_df = train_forest(df, "y", binning, trees, 8, F.expr(weight)).model
    partition_sizes = to_sorted_pandas(
        train_df.groupBy(F.spark_partition_id()).count()
    )["count"]
    integers_per_tree = 3 if estimator.getCacheNodeIds() else 1
    assert partition_sizes.sum() == df.dropna(subset="y").count()
    assert (
        partition_sizes.max() * 4 * (trees * integers_per_tree + width) <= 150_000_000
    )
