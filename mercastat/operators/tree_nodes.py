"""Read the nodes of a fitted MLlib tree ensemble from its saved Parquet data."""

from collections.abc import Iterator

from pyspark.ml import Model
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from mercastat.session import scratch_path

# Limits memory use: while saving a model, MLlib holds several copies of all its nodes in one process.
_NODES_PER_SAVE = 30_000


def node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per ``tree`` and ``node``, with its ``prediction`` and training row count ``n``. Roots are node 0.

    Rows with ``feature`` at most ``threshold`` go to the ``left`` child, others to ``right``. Both are -1 for a leaf.
    """
    path = scratch_path(spark, "model")
    for tree_offset, submodel in _split_forest(spark, model):
        submodel.save(f"{path}/first={tree_offset}")
    return (
        spark.read.option("basePath", path)
        .parquet(f"{path}/*/data")
        .selectExpr(
            "int(first) + treeID AS tree",
            "nodeData.id AS node",
            "nodeData.prediction",
            "nodeData.rawCount AS n",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
        )
    )


def _split_forest(spark: SparkSession, model: Model) -> Iterator[tuple[int, Model]]:
    """Split a large forest into (first tree index, sub-forest) pairs. Other models are yielded unsplit."""
    if (
        not isinstance(model, RandomForestRegressionModel)
        or model.totalNumNodes <= _NODES_PER_SAVE
    ):
        yield 0, model
        return
    # Use the JVM class because the Python API cannot build a forest from existing trees.
    java_cls = spark._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel
    trees = model._java_obj.trees()
    step = max(1, len(trees) * _NODES_PER_SAVE // model.totalNumNodes)
    for start in range(0, len(trees), step):
        yield start, RandomForestRegressionModel(
            java_cls(model.uid, trees[start : start + step], model.numFeatures)
        )
