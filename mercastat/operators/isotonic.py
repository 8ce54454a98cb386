"""Exact isotonic regression of a binary outcome on a score.

Adjacent scores with non-increasing rates always end up in the same step, regardless of the surrounding data. Each range
partition can therefore be pooled independently, batch by batch, and only the few remaining steps are pooled again
across partitions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.operators.evaluation import score_counts
from mercastat.operators.frames import collect_bounded
from mercastat.session import materialize


def isotonic_steps(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_steps: int = 5_000_000,
) -> DataFrame:
    """Fit an isotonic regression per group and return one row per step.

    The result has the 1-based ``step``, ``score_low``, ``score_high``, ``n``, ``positives`` and the increasing
    ``calibrated`` rate. Raises ``ValueError`` if a group has more than ``max_steps`` steps after per-partition pooling.
    """
    blocks = score_counts(df, label, score, by).selectExpr(
        *by,
        "score AS score_low",
        "score AS score_high",
        "positives + negatives AS n",
        "positives",
    )

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = []
        for batch in batches:
            rows = pd.concat([*carryover, batch])
            groups = (
                [group for _, group in rows.groupby(list(by), dropna=False, sort=False)]
                if by
                else [rows]
            )
            yield from map(_pool_violators, groups[:-1])
            carryover = [_pool_violators(groups[-1])]
        yield from carryover

    partitioned = blocks.repartitionByRange(*by, "score_low").sortWithinPartitions(
        *by, "score_low"
    )
    pooled = materialize(partitioned.mapInPandas(pool_partition, blocks.schema))
    if not pooled.groupBy(*by).count().where(F.col("count") > max_steps).isEmpty():
        raise ValueError(
            f"more than {max_steps} steps are left to pool in one task; round the scores first"
        )
    steps = pooled.groupBy(*by).applyInPandas(_pool_violators, blocks.schema)
    step_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy("score_low")).alias("step")
    )
    calibrated = (F.col("positives") / F.col("n")).alias("calibrated")
    return steps.select(
        *by, step_number, "score_low", "score_high", "n", "positives", calibrated
    )


def _pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent blocks that violate monotonicity into steps.

    The steps are the edges of the lower convex hull of cumulative positives against cumulative rows (quickhull).
    """
    blocks = blocks.sort_values("score_low")
    cum_rows, cum_positives = (
        np.r_[0, blocks[name].cumsum()] for name in ("n", "positives")
    )
    step_ends, stack = [], [(0, len(blocks))]
    while stack:
        first, last = stack.pop()
        n = cum_rows[first + 1 : last + 1] - cum_rows[first]
        positives = cum_positives[first + 1 : last + 1] - cum_positives[first]
        distance_below_chord = n * (positives[-1] / n[-1] - positives / n)
        vertex = first + 1 + int(distance_below_chord.argmax())
        if distance_below_chord.max() > 0:
            stack += [(vertex, last), (first, vertex)]
        else:
            step_ends.append(last)
    vertices = np.r_[0, step_ends]
    rates = np.diff(cum_positives[vertices]) / np.diff(cum_rows[vertices])
    vertices = vertices[np.r_[True, rates[:-1] < rates[1:], True]]
    return blocks.iloc[vertices[:-1]].assign(
        score_high=blocks["score_high"].to_numpy()[vertices[1:] - 1],
        n=np.diff(cum_rows[vertices]),
        positives=np.diff(cum_positives[vertices]),
    )


def calibrate(steps: DataFrame, score: str) -> Column:
    """Map a score to a calibrated probability using the steps of a single group.

    The mapping is constant within a step and outside the fitted range, and linearly interpolated between steps.
    """
    knots = sorted(
        {
            (bound, step.calibrated)
            for step in collect_bounded(steps)
            for bound in (step.score_low, step.score_high)
        }
    )
    if not knots:
        return F.col(score)
    scores, probabilities = np.array(knots).T

    @F.arrow_udf("double")
    def interpolate(raw_scores: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(raw_scores.to_numpy(zero_copy_only=False), scores, probabilities),
            from_pandas=True,
        )

    return interpolate(score)
