"""Weighted mixing of data sources, using subset-sum fitting to meet each source's budget.

Each source is repeated for as many full epochs as fit in its target size. To fill the remainder, documents are counted
by exact size, a bounded knapsack determines how many of each size to sample, and a seeded ordering selects them.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import constant_array
from mercastat.functions.randomness import random_key
from mercastat.llm.documents import unwrap_columns, wrap_columns
from mercastat.operators.frames import collect_single_row, summarize
from mercastat.operators.joins import find_hot_keys, salted_join
from mercastat.operators.ordering import with_row_index
from mercastat.session import materialize

# Budget reserved for the knapsack, as a multiple of the largest size, so it has room to hit the target exactly.
_KNAPSACK_RESERVE_FACTOR = 4


def assign_cyclic_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    sources, _ = with_row_index(
        df.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        constant_array(weights)[(F.col("position") % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def mix_sources(
    df: DataFrame,
    size: Column,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row for a weighted mix of ``volume`` times the total ``size``.

    ``weights`` has one ``weight`` per ``source``. Null is a separate source, and sources without a weight get no
    copies. Targets are capped at ``max_epochs`` times the source size, with the excess redistributed by weight. Null
    or negative sizes count as 0, and duplicate rows count separately. ``key`` and ``seed`` control sampling among rows
    of equal size. All columns of ``df`` pass through the sort, so drop text columns that can be joined back later.

    Adds ``size``, ``source_size``, the source's ``target``, and ``copies`` (0 to ``max_epochs``).
    """
    sample_key = random_key(f"mix {seed}", *key)
    rows = wrap_columns(
        df,
        source=F.struct("source"),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=sample_key,
    )
    rows, _ = with_row_index(materialize(rows), ["source", "size", "draw"])
    histogram = materialize(
        summarize(rows, ["source", "size"], n=F.count("*"), first=F.min("position"))
    )
    sources = summarize(
        histogram, ["source"], source_size=F.sum(F.col("n") * F.col("size"))
    )
    weights = summarize(
        weights,
        [F.struct("source").alias("source")],
        weight=F.max("weight").cast("double"),
    )
    targets = _compute_target_sizes(
        materialize(sources.join(weights, "source", "left").fillna(0, "weight")),
        volume,
        max_epochs,
    )

    def plan_sampling(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        source_size = group["source_size"][0].as_py()
        epochs, remainder = divmod(
            round(group["target"][0].as_py()), max(source_size, 1)
        )
        extra_counts = fit_budget(
            group["size"].to_numpy(),
            group["n"].to_numpy(),
            remainder,
            np.random.default_rng(seed),
        )
        return group.append_column(
            "epochs", pa.repeat(epochs, len(group))
        ).append_column("extra", pa.array(extra_counts))

    histogram = histogram.join(targets, "source")
    plans = histogram.groupBy("source").applyInArrow(
        plan_sampling, f"{histogram.schema.toDDL()}, epochs long, extra long"
    )
    joined = salted_join(
        rows,
        plans,
        ["source", "size"],
        ["position"],
        hot=find_hot_keys(histogram, ["source", "size"], "n"),
    )
    copies = F.expr("int(epochs) + int(position - first < extra)")
    return unwrap_columns(joined, "size", "source_size", "target", copies=copies)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies with a zero-based ``epoch``."""
    return df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, copies - 1)"))
    )


def _compute_target_sizes(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    max_size = max_epochs * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        remaining = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        (next_scale,) = collect_single_row(
            sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
            )
        )
        if (
            next_scale is None
            or next_scale < scale
            or math.isclose(next_scale, scale, rel_tol=1e-15)
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(max_size, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many items of each of the ascending ``sizes`` to select, up to ``counts``, to total about ``budget``.

    Most of the budget is filled by sampling every size at the same rate, which preserves the length distribution. The
    knapsack fills only the remainder, so its DP table is bounded by the largest size rather than by the budget.
    """
    fraction = max(0, budget - _KNAPSACK_RESERVE_FACTOR * sizes[-1]) / max(
        1, sizes @ counts
    )
    selected = np.zeros_like(counts)
    carry = 0.0
    for index in np.flatnonzero(sizes)[::-1]:
        carry += fraction * sizes[index] * counts[index]
        selected[index] = min(counts[index], carry // sizes[index])
        carry -= selected[index] * sizes[index]
    return selected + _solve_bounded_knapsack(
        sizes, np.where(sizes > 0, counts - selected, 0), budget - sizes @ selected, rng
    )


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item counts with total size closest to ``target``, using binary splitting (bundles of 1, 2, 4, ...)."""
    bundles, remaining, bundle_size = [], counts.copy(), 1
    while remaining.any():
        bundles += [
            (index, min(bundle_size, remaining[index]))
            for index in rng.permutation(np.flatnonzero(remaining))
        ]
        remaining = np.maximum(0, remaining - bundle_size)
        bundle_size *= 2

    # For each sum up to twice the target, record the bundle that first reached it, for backtracking.
    reachable = np.arange(2 * target + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_index, (index, n_items) in enumerate(bundles):
        if reachable[target]:
            break
        weight = sizes[index] * n_items
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, n_items = bundles[backpointers[total]]
        selected[index] += n_items
        total -= sizes[index] * n_items
    return selected
