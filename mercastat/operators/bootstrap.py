"""Nonparametric bootstrap of the mean and median over the full dataset.

A resample is fully described by its count of each distinct value. The sorted distinct values are split into blocks;
one multinomial sample allocates the n draws to blocks, and each block's task allocates its draws to its values.
This is equivalent to sampling n rows with replacement, without copying any rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import sum_or_zero, weighted_mean
from mercastat.functions.vectors import array_sum
from mercastat.operators.frames import join_summary, collect_bounded, summarize
from mercastat.operators.ordering import running_totals
from mercastat.operators.quantiles import quantile_at
from mercastat.session import materialize

STATISTICS = ["mean", "median"]

_MIN_BLOCK_VALUES = 1024
_MAX_BLOCKS = 1024
_CHUNK_CELLS = 250_000

# Up to this many rows per distinct value, sampling rows directly is cheaper than a multinomial draw.
_SPARSE_FREQUENCY = 6


def bootstrap(
    df: DataFrame,
    column: str,
    num_resamples: int = 5000,
    confidence: float = 0.95,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Return percentile confidence intervals for the mean and median, along with the bootstrap replicates.

    The intervals have ``statistic``, ``n``, ``estimate``, ``ci_low`` and ``ci_high``. The replicates have one
    ``value`` per ``resample`` and ``statistic``. Neither depends on row order or partitioning.
    """
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    counts = summarize(values, ["value"], n=F.count("*")).withColumn(
        "distinct", F.lit(1)
    )
    block = F.expr(
        f"(distinct_cum - 1) div greatest({_MIN_BLOCK_VALUES}, ceil(distinct_total / {_MAX_BLOCKS}))"
    )
    counts = materialize(
        running_totals(counts, ["value"], ["n", "distinct"]).withColumn(
            "block", block.cast("int")
        )
    )
    replicates = materialize(_compute_replicates(counts, num_resamples, seed))

    estimates = summarize(
        counts,
        n=sum_or_zero("n"),
        mean=weighted_mean("value", "n"),
        median=quantile_at(0.5),
    )
    tail_prob = (1 - confidence) / 2
    bounds = summarize(
        replicates,
        ["statistic"],
        ci_low=F.percentile("value", tail_prob),
        ci_high=F.percentile("value", 1 - tail_prob),
    )
    return (
        join_summary(
            estimates.unpivot("n", STATISTICS, "statistic", "estimate"),
            bounds,
            ["statistic"],
        ),
        replicates,
    )


def _compute_replicates(counts: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    block_rows = sorted(collect_bounded(counts.groupBy("block").sum("n"), _MAX_BLOCKS))
    block_sizes = np.array([size for _, size in block_rows], dtype=np.int64)
    num_rows = int(block_sizes.sum())

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block, block_id = block.sort_values("value"), int(block["block"].iloc[0])
        # Every task repeats this draw with the same seed, so the allocation is consistent across blocks.
        draws = np.random.default_rng([seed]).multinomial(
            num_rows, block_sizes / num_rows, num_resamples
        )
        preceding_draws = draws[:, :block_id].sum(axis=1)
        block_draws = draws[:, block_id]
        values = block["value"].to_numpy()
        mean = np.zeros(num_resamples)
        median = np.zeros(num_resamples)
        for chunk, value_counts in _draw_counts(
            np.random.default_rng([seed, block_id + 1]),
            block["n"].to_numpy(),
            block_draws,
        ):
            mean[chunk] = value_counts @ values / num_rows
            for median_rank in ((num_rows - 1) // 2, num_rows // 2):
                offset = median_rank - preceding_draws[chunk]
                in_block = (offset >= 0) & (offset < block_draws[chunk])
                median[chunk[in_block]] += (
                    values[
                        (
                            value_counts[in_block].cumsum(axis=1)
                            <= offset[in_block, None]
                        ).sum(axis=1)
                    ]
                    / 2
                )
        return pd.DataFrame(
            {
                "block": block_id,
                "resample": np.arange(num_resamples),
                "mean": mean,
                "median": median,
            }
        )

    partial_stats = (
        counts.select("block", "value", "n")
        .repartitionById(max(len(block_sizes), 1), "block")
        .groupBy("block")
        .applyInPandas(
            resample_block, "block int, resample int, mean double, median double"
        )
    )
    # Sum the per-block contributions in a fixed order so that results are bitwise reproducible.
    mean = array_sum(F.sort_array(F.collect_list("mean")))
    replicates = summarize(
        partial_stats, ["resample"], mean=mean, median=F.sum("median")
    )
    return replicates.unpivot("resample", STATISTICS, "statistic", "value")


def _draw_counts(
    rng: np.random.Generator, frequencies: np.ndarray, draws: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of resample indices along with each resample's count of every distinct value."""
    num_values = len(frequencies)
    num_rows = frequencies.sum()
    row_to_value_index = (
        np.repeat(np.arange(num_values), frequencies)
        if num_rows <= _SPARSE_FREQUENCY * num_values
        else None
    )
    for chunk in np.array_split(
        np.arange(len(draws)),
        min(len(draws), len(draws) * num_values // _CHUNK_CELLS + 1),
    ):
        if row_to_value_index is None:
            yield chunk, rng.multinomial(draws[chunk], frequencies / num_rows)
        else:
            flat_indices = np.repeat(np.arange(len(chunk)) * num_values, draws[chunk])
            flat_indices += row_to_value_index[
                rng.integers(num_rows, size=len(flat_indices))
            ]
            yield chunk, np.bincount(
                flat_indices, minlength=len(chunk) * num_values
            ).reshape(len(chunk), num_values)
