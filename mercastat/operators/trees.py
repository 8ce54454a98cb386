"""MLlib random forests and boosted trees on binned features, trained on all rows and reproducible across clusters."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.randomness import random_index
from mercastat.operators.binning import Binning
from mercastat.operators.frames import collect_single_row, summarize
from mercastat.operators.tree_nodes import node_table
from mercastat.session import materialize

SEED = 42

# Training uses up to this many small tasks, then switches to as many large tasks as the data size requires.
_SMALL_TASKS = 8
_ROWS_PER_SMALL_TASK = 4000
_BYTES_PER_LARGE_TASK = 150_000_000

# For each row, an MLlib pass reads one integer per feature and three per tree: the row's bootstrap count and its node
# ID before and after the last split. This is the approximate additional object overhead per row, in bytes.
_ROW_OVERHEAD = 250

# Boosting runs hundreds of short sequential passes, so fewer, larger tasks are faster.
_ROWS_PER_BOOSTING_TASK = 50_000

_FEATURES_COLUMN = "_features"


@dataclass(frozen=True)
class TreeModel:
    """A binning and the MLlib model trained on it. With no training rows, the model is ``None`` and scores are null."""

    binning: Binning
    model: Model | None

    @property
    def assembler(self) -> VectorAssembler:
        """The assembler that combines the bin columns into the model's feature vector."""
        return _assembler(self.binning)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a prediction column. For a boolean target, this is the positive-class probability."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        is_classifier = isinstance(self.model, GBTClassificationModel)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        features_df = self.assembler.transform(self.binning.apply(df))
        return self.model.transform(features_df).select(
            *df.columns, prediction.alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        values = (
            np.zeros(len(self.binning.edges))
            if self.model is None
            else self.model.featureImportances.toArray()
        )
        return dict(zip(self.binning.features, values))

    def leaves(self) -> list[tuple[tuple[int, ...], tuple[int, ...], float]]:
        """Return the bin bounds (``low`` inclusive, ``high`` exclusive) and prediction of each leaf in a forest."""
        if self.model is None:
            return []
        root_bounds = ((0,) * len(self.binning.shape), self.binning.shape)
        node_bounds = {}
        leaves = []
        nodes_pdf = node_table(SparkSession.active(), self.model).toArrow().to_pandas()
        for node in nodes_pdf.sort_values(["tree", "node"]).itertuples():
            low, high = node_bounds.pop(node.node, root_bounds)
            if node.left < 0:
                leaves.append((low, high, node.prediction))
                continue
            axis = node.feature
            split_bin = math.floor(node.threshold) + 1
            node_bounds[node.left] = low, (*high[:axis], split_bin, *high[axis + 1 :])
            node_bounds[node.right] = (*low[:axis], split_bin, *low[axis + 1 :]), high
        return leaves


def train_forest(
    df: DataFrame,
    target: str,
    binning: Binning,
    trees: int,
    depth: int,
    weight: Column | None = None,
) -> TreeModel:
    """Train a random forest on a numeric or boolean target. ``trees=1`` fits a single decision tree on all rows.

    For a 0/1 target, variance ranks splits exactly as Gini impurity does and leaf means are probabilities, so one
    regressor handles both cases. By convention, classification considers a random feature subset at each split.
    """
    forest = RandomForestRegressor(
        featuresCol=_FEATURES_COLUMN,
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        maxBins=max(2, *binning.shape),
        featureSubsetStrategy="sqrt" if dict(df.dtypes)[target] == "boolean" else "all",
        bootstrap=trees > 1,
        cacheNodeIds=True,
        seed=SEED,
    )
    counts_df, _, n_rows = _count_rows(df, target, binning, weight)
    if n_rows is None:
        return TreeModel(binning, None)
    cache_bytes = n_rows * (_ROW_OVERHEAD + 4 * (3 * trees + len(binning.columns)))
    n_tasks = max(
        min(_SMALL_TASKS, math.ceil(n_rows / _ROWS_PER_SMALL_TASK)),
        math.ceil(cache_bytes / _BYTES_PER_LARGE_TASK),
    )
    return TreeModel(binning, forest.fit(_training_rows(counts_df, binning, n_tasks)))


def train_boosted_trees(
    df: DataFrame, label: str, binning: Binning, trees: int, depth: int
) -> TreeModel:
    """Train gradient-boosted trees on a boolean label.

    Boosting does not subsample, so duplicate rows always have equal gradients. If the data exceeds one task, rows are
    therefore deduplicated and weighted by their count. The loss is unchanged, and the number of bins bounds the cost.
    """
    counts_df, n_distinct, n_rows = _count_rows(df, label, binning, None)
    if n_rows is None:
        return TreeModel(binning, None)
    booster = GBTClassifier(
        featuresCol=_FEATURES_COLUMN,
        maxIter=trees,
        maxDepth=depth,
        maxBins=max(2, *binning.shape),
        seed=SEED,
    )
    if n_rows > _ROWS_PER_BOOSTING_TASK:
        counts_df = counts_df.withColumns(
            {"weight": F.col("n").cast("double"), "n": F.lit(1)}
        )
        # MLlib finds split thresholds from a sample of maxBins^2 rows, which must not miss a heavily weighted row.
        booster.setWeightCol("weight").setMaxBins(
            max(booster.getMaxBins(), math.isqrt(n_distinct) + 1)
        )
    n_tasks = math.ceil(n_distinct / _ROWS_PER_BOOSTING_TASK)
    return TreeModel(binning, booster.fit(_training_rows(counts_df, binning, n_tasks)))


def _count_rows(
    df: DataFrame, target: str, binning: Binning, weight: Column | None
) -> tuple[DataFrame, int, int | None]:
    """Return the distinct labeled, binned rows with their frequency ``n``, the distinct count, and the total count."""
    label = F.col(target).cast("double").alias("label")
    weight = (F.lit(1.0) if weight is None else weight).alias("weight")
    binned_df = binning.apply(df.dropna(subset=target)).select(
        *binning.columns, label, weight
    )
    counts_df = materialize(summarize(binned_df, binned_df.columns, n=F.count("*")))
    return counts_df, *collect_single_row(counts_df.agg(F.count("*"), F.sum("n")))


def _training_rows(counts_df: DataFrame, binning: Binning, n_tasks: int) -> DataFrame:
    """Expand counts into training rows whose partitioning and order depend only on their values and counts.

    MLlib's seeded bagging depends on this layout. Duplicates are shuffled as counts and distributed round-robin across
    partitions to avoid skew.
    """
    key_cols = [*binning.columns, "label", "weight"]
    expanded_df = (
        counts_df.withColumn("turn", explode_range(0, F.least("n", F.lit(n_tasks)) - 1))
        .repartitionById(
            n_tasks,
            (random_index(n_tasks, "task", *key_cols) + F.col("turn")).cast("int"),
        )
        .sortWithinPartitions(*key_cols)
        .withColumn(
            "copy", explode_range(1, F.ceil((F.col("n") - F.col("turn")) / n_tasks))
        )
    )
    return _assembler(binning).transform(expanded_df)


def _assembler(binning: Binning) -> VectorAssembler:
    return VectorAssembler(inputCols=binning.columns, outputCol=_FEATURES_COLUMN)
