"""Principal components. Every axis has unit length and is signed so that its largest loading is positive."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import linear_combination
from mercastat.operators.frames import (
    alias_columns,
    number,
    collect_single_row,
    create_small_dataframe,
)
from mercastat.operators.moments import grouped_moments, with_indicators


def with_table_components(
    df: DataFrame, numeric: Sequence[str], category: str, k: int = 2
) -> DataFrame:
    """Add ``pc_1`` to ``pc_k`` and their ``explained_share``, from standardized numeric and one-hot encoded columns.

    The first category level is dropped from the encoding. A row's indicators reduce to one offset per level and
    component, so neither the fit nor the projection builds the one-hot matrix.
    """
    by_level = {
        level: stats
        for (level,), stats in grouped_moments(df, numeric, [category]).items()
    }
    levels, n_numeric = sorted(by_level), len(numeric)
    moments = with_indicators(by_level, levels[1:], n_numeric)
    variances, axes = (
        result[..., ::-1] for result in np.linalg.eigh(moments.correlation)
    )
    loadings = (
        axes[:, :k]
        * _dominant_loading_signs(axes[:, :k])
        * ((moments.deviation > 0) / moments.scale)[:, None]
    )

    names = [f"pc_{index}" for index in range(1, k + 1)]
    offsets = np.vstack([np.zeros(k), loadings[n_numeric:]]) - moments.mean @ loadings
    schema = ", ".join([f"{category} string", *(f"{name} double" for name in names)])
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [(level, *offset) for level, offset in zip(levels, offsets)],
        schema,
    )
    coordinates = {
        pc: F.col(pc) + linear_combination(numeric, axis[:n_numeric])
        for pc, axis in zip(names, loadings.T)
    }
    variance_ratio = F.try_divide(
        F.lit(variances[:k].sum()), F.lit(variances.sum())
    ).alias("explained_share")
    return df.join(F.broadcast(offsets_df), category).select(
        *df.columns, *alias_columns(coordinates), variance_ratio
    )


def with_vector_components(df: DataFrame, vector: str, k: int = 2) -> DataFrame:
    """Add ``pc_1`` to ``pc_k`` and their ``explained_share``, from a centered but unscaled array column."""
    names = [f"pc_{index}" for index in range(1, k + 1)]
    vectors_df = df.withColumn(
        "_vector", array_to_vector(F.col(vector).cast("array<double>"))
    )
    summary = Summarizer.metrics("mean", "min", "max").summary(F.col("_vector"))
    mean, mins, maxs = (
        (None, None, None)
        if vectors_df.isEmpty()
        else collect_single_row(vectors_df.agg(summary))[0]
    )
    if mins == maxs:
        return df.withColumns(dict.fromkeys(names, F.lit(0.0))).withColumn(
            "explained_share", number(None)
        )

    model = PCA(k=k, inputCol="_vector", outputCol="_projected").fit(vectors_df)
    axes = model.pc.toArray()
    projected = vector_to_array(F.col("_projected"))
    projected_mean = mean.toArray() @ axes
    signs = _dominant_loading_signs(axes)
    coordinates = {
        name: (projected[index] - projected_mean[index]) * signs[index]
        for index, name in enumerate(names)
    }
    variance_ratio = F.lit(model.explainedVariance.toArray().sum()).alias(
        "explained_share"
    )
    return model.transform(vectors_df).select(
        *df.columns, *alias_columns(coordinates), variance_ratio
    )


def _dominant_loading_signs(axes: np.ndarray) -> np.ndarray:
    return np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
