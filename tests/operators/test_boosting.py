"""Test boosting on deduplicated, count-weighted rows against boosting on the full dataset."""

from pyspark.ml.classification import GBTClassifier

from mercastat.operators.binning import Binning
from mercastat.operators.trees import TreeModel, train_boosted_trees
from tests.support import assert_close, to_sorted_pandas


def test_boosting_deduplicates_rows_without_changing_model(spark, monkeypatch):
    original_fit, row_counts = GBTClassifier.fit, []

    def spy_fit(self, dataset):
        row_counts.append(dataset.count())
        return original_fit(self, dataset)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    df = spark.range(60_000).selectExpr(
        "id % 7 AS a", "id * id % 11 AS b", "pmod(hash(id), 70) < a * b + 5 AS y"
    )
    binning = Binning({"a": range(6), "b": range(10)})
    weighted_model = train_boosted_trees(df, "y", binning, trees=4, depth=3)
    estimator = GBTClassifier(
        featuresCol=weighted_model.assembler.getOutputCol(), maxIter=4, maxDepth=3
    )
    train_df = weighted_model.assembler.transform(binning.apply(df)).selectExpr(
        "*", "double(y) AS label"
    )
    scored = to_sorted_pandas(
        TreeModel(binning, original_fit(estimator, train_df)).score(
            weighted_model.score(df.limit(77)), "expected"
        )
    )
    assert_close(scored.score, scored.expected)
    assert row_counts == [df.distinct().count()]
