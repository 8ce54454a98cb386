"""Cross-validated ensembles: stacking and probability calibration.

Input DataFrames have a zero-based ``fold`` column, which is null for rows that must be excluded from all training.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all
from mercastat.operators.glm import BINOMIAL, fit_glm
from mercastat.operators.isotonic import calibrate, isotonic_steps
from mercastat.operators.trees import TreeModel
from mercastat.session import map_concurrently, materialize

Trainer = Callable[[DataFrame], TreeModel]


def with_stacked_scores(
    df: DataFrame,
    label: str,
    trainers: Mapping[str, Trainer],
    folds: int,
    output_col: str = "stack_score",
) -> DataFrame:
    """Add one score per trainer, and a stacked score from a logistic regression fitted on out-of-fold scores."""
    models = _train_per_fold(df, trainers, folds)

    def score_fold(fold: int | None) -> DataFrame:
        fold_df = df if fold is None else df.filter(F.col("fold") == fold)
        return materialize(
            reduce(
                lambda acc, name: models[name, fold].score(acc, name), trainers, fold_df
            )
        )

    scored, *out_of_fold = map_concurrently(
        df.sparkSession, score_fold, [None, *range(folds)]
    )
    meta_model = fit_glm(
        reduce(DataFrame.union, out_of_fold),
        label,
        list(trainers),
        BINOMIAL,
        penalty=1.0,
    )
    return scored.withColumn(output_col, meta_model.predict())


def with_calibrated_scores(
    df: DataFrame, label: str, trainer: Trainer, folds: int
) -> DataFrame:
    """Add a model's ``raw_score`` and a ``calibrated_score`` that can be interpreted as a probability.

    The latter averages one model per fold, trained on the other folds and isotonically calibrated on the held-out fold.
    """
    models = _train_per_fold(df, {"model": trainer}, folds)
    score_cols = [f"_score_{fold}" for fold in range(folds)]
    scored = models["model", None].score(df, "raw_score")
    for fold, name in enumerate(score_cols):
        scored = models["model", fold].score(scored, name)
    scored = materialize(scored)
    out_of_fold = scored.filter("fold IS NOT NULL").withColumn(
        "_score", F.array(*score_cols)[F.col("fold")]
    )
    steps = materialize(isotonic_steps(out_of_fold, label, "_score", ["fold"]))
    calibrated = add_all(
        calibrate(steps.filter(F.col("fold") == fold), name)
        for fold, name in enumerate(score_cols)
    )
    return scored.withColumn("calibrated_score", calibrated / folds).drop(*score_cols)


def _train_per_fold(
    df: DataFrame, trainers: Mapping[str, Trainer], folds: int
) -> dict[tuple[str, int | None], TreeModel]:
    """Train one model per trainer and held-out fold. The fold key ``None`` holds the model trained on all folds."""

    def train(task: tuple[str, int | None]) -> TreeModel:
        name, holdout_fold = task
        return trainers[name](
            df.filter(
                F.col("fold").isNotNull() & ~F.col("fold").eqNullSafe(holdout_fold)
            )
        )

    tasks = [(name, fold) for name in trainers for fold in (None, *range(folds))]
    return dict(zip(tasks, map_concurrently(df.sparkSession, train, tasks)))
