"""Test memory usage and held-out scoring in random forest searches."""

import threading
import weakref

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from mercastat.operators import tree_nodes
from tests.support import to_sorted_pandas


def test_saving_large_forest_in_batches_preserves_nodes(spark, monkeypatch):
    df = spark.range(0, 300, 1, 1).selectExpr("sin(id) AS x", "cos(id * id) AS label")
    train_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    forest = RandomForestRegressor(numTrees=7, maxDepth=3, seed=0).fit(train_df)
    expected = to_sorted_pandas(tree_nodes.node_table(spark, forest), "tree", "node")
    original_save = RandomForestRegressionModel.save
    batch_sizes = []

    def spy_save(self, path):
        batch_sizes.append(len(self.trees))
        original_save(self, path)

    monkeypatch.setattr(RandomForestRegressionModel, "save", spy_save)
    monkeypatch.setattr(tree_nodes, "_NODES_PER_SAVE", forest.totalNumNodes // 2)
    assert to_sorted_pandas(
        tree_nodes.node_table(spark, forest), "tree", "node"
    ).equals(expected) and batch_sizes == [3, 3, 1]
