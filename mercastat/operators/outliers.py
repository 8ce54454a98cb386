"""Rule-based outlier flags and isolation forest anomaly scores."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.estimates import quartile_fences
from mercastat.functions.randomness import random_index, random_key
from mercastat.operators.frames import as_matrix, number
from mercastat.operators.quantiles import quantile_values
from mercastat.operators.transforms import standardizers
from mercastat.session import materialize

# The median absolute deviation of a standard normal variable.
_NORMAL_MAD = 0.6745


def with_outlier_flags(
    df: DataFrame,
    column: str,
    iqr_multiplier: float = 1.5,
    z_threshold: float = 3.0,
    robust_threshold: float = 3.5,
) -> DataFrame:
    """Add ``iqr_outlier`` (Tukey's fences), ``z_outlier`` (z-score) and ``robust_outlier`` (modified z-score)."""
    value = F.col(column)
    p25, median, p75 = map(number, quantile_values(df, column, [0.25, 0.5, 0.75]))
    abs_deviation = F.abs(value - median)
    (mad,) = quantile_values(
        df.select(abs_deviation.alias("distance")), "distance", [0.5]
    )
    flags = {
        "iqr_outlier": ~value.between(*quartile_fences(p25, p75, iqr_multiplier)),
        "z_outlier": F.abs(standardizers(df, [column])[column]) > z_threshold,
        "robust_outlier": _NORMAL_MAD * abs_deviation > robust_threshold * number(mad),
    }
    return df.withColumns(flags)


def with_top_share_flag(
    df: DataFrame, score_col: str, fraction: float, name: str
) -> DataFrame:
    """Flag rows scoring strictly above the ``1 - fraction`` quantile. Materializes ``df`` to compute scores once."""
    scored_df = materialize(df)
    (threshold,) = quantile_values(scored_df, score_col, [1 - fraction])
    return scored_df.withColumn(name, F.col(score_col) > threshold)


def with_isolation_score(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    name: str,
    trees: int = 100,
    sample_size: int = 256,
) -> DataFrame:
    """Add an isolation forest anomaly score between 0 and 1 (Liu, Ting and Zhou, 2008).

    As in the paper, each tree is fitted on its own sample of ``sample_size`` rows. Sampling is keyed, so scores are
    reproducible. The forest (a few hundred nodes per tree) is sent to the executors, so scoring needs no shuffle.
    """
    point = F.array(*features).cast("array<double>")
    depth = math.ceil(math.log2(sample_size))
    samples_df = _sample_per_tree(
        df.select(*keys, point.alias("point")), keys, trees, sample_size
    )
    schema = "tree int, axis array<int>, cut array<double>, length array<double>"
    forest = sorted(
        samples_df.groupBy("tree")
        .applyInPandas(lambda pdf: _grow_tree(pdf, depth), schema)
        .collect()
    )
    forest = [
        (np.array(tree.axis), np.array(tree.cut), np.array(tree.length))
        for tree in forest
    ]

    @F.arrow_udf("double")
    def score_points(points: pa.Array) -> pa.Array:
        flat_values = as_matrix(points).ravel()
        row_offsets = np.arange(len(points)) * len(features)
        total_path_length = np.zeros(len(points))
        for split_features, thresholds, path_lengths in forest:
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(depth):
                node = 2 * node + (
                    flat_values[row_offsets + split_features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - len(thresholds)]
        return pa.array(2 ** (-total_path_length / len(forest)))

    return df.withColumn(name, score_points(point))


def _sample_per_tree(
    points_df: DataFrame, keys: Sequence[str], trees: int, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per tree. Rows are assigned to multiple trees only if the input is small."""
    num_candidates = 2 * trees * sample_size
    n = max(points_df.count(), 1)
    candidates = points_df.where(
        random_index(n, "offer", *keys) < num_candidates
    ).withColumn("offer", explode_range(1, min(trees, math.ceil(num_candidates / n))))
    assigned = candidates.withColumn(
        "tree",
        ((random_index(trees, "tree", *keys) + F.col("offer")) % trees).cast("int"),
    )
    window = Window.partitionBy("tree").orderBy(random_key("draw", "tree", *keys))
    return (
        assigned.withColumn("draw", F.row_number().over(window))
        .where(F.col("draw") <= sample_size)
        .select("tree", "point")
    )


def _grow_tree(pdf: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Fit a complete binary tree in heap order. Below a leaf, infinite thresholds route rows to the bottom level."""
    tree_id = int(pdf["tree"].iloc[0])
    points = np.stack(pdf["point"].to_numpy())
    draws = np.random.default_rng(tree_id).random((2**depth, 2))
    split_features = np.zeros(2**depth, dtype=np.int32)
    thresholds = np.full(2**depth, np.inf)
    path_lengths = np.zeros(2**depth)
    stack = [(1, 0, points)]
    while stack:
        node, level, rows = stack.pop()
        splittable = (
            np.flatnonzero((rows != rows[0]).any(axis=0))
            if level < depth and len(rows) > 1
            else []
        )
        if len(splittable) == 0:
            path_lengths[(node << (depth - level)) - 2**depth] = (
                level + _average_path_length(len(rows))
            )
            continue
        split_features[node] = splittable[int(draws[node, 0] * len(splittable))]
        values = rows[:, split_features[node]]
        thresholds[node] = values.min() + draws[node, 1] * (values.max() - values.min())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node, level + 1, rows[~right_mask]),
            (2 * node + 1, level + 1, rows[right_mask]),
        ]
    return pd.DataFrame(
        [
            [
                tree_id,
                split_features,
                thresholds,
                path_lengths / max(_average_path_length(len(points)), 1.0),
            ]
        ]
    )


def _average_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` rows."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma - (n - 1) / n)
        if n > 2
        else max(n - 1.0, 0.0)
    )
