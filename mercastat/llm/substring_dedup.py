"""Exact substring deduplication, with a count-min sketch as a prefilter for the exact grouping.

The sketch (Cormode and Muthukrishnan 2005) hashes each window by its anchor. Identical windows therefore share counters
and are never undercounted, while a whole run of windows costs one update and one lookup. The sketch grows with the
corpus, so it is hash-partitioned into shards and never collected or broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_index
from mercastat.llm.arrays import hash_words, find_run_starts
from mercastat.llm.documents import KEY, with_document_key, unwrap_columns
from mercastat.llm.passages import (
    RUN_COLUMNS,
    RUN_SCHEMA,
    Excerpts,
    Windowing,
    build_anchored_runs,
    remove_windows,
)
from mercastat.operators.frames import to_list_array
from mercastat.session import shuffle_partitions, materialize_as_table

_RUNS_PER_SHARD = 250_000
_BATCHES_PER_SKETCH = 32


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    depth: int = 3,
    counters_per_run: float = 8.0,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every word of ``text`` covered by a window of ``min_words`` words that also occurs at another position.

    All occurrences are removed, including the first and those within one document. Words are not normalized. Shorter
    texts are kept in full, and duplicate rows do not match each other. ``depth`` and ``counters_per_run`` size the
    sketch and ``crowd`` limits the runs grouped in one task; they affect performance only, not the result.

    Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` (word offsets ``[start, stop)``) and
    ``kept_text``, the remaining words joined by single spaces.
    """
    windowing = Windowing(min_words, bytes.split, b" ".join, b" ", hash_words)
    docs = with_document_key(docs)
    candidates = find_candidate_repeats(
        materialize_as_table(build_anchored_runs(docs, windowing)),
        depth,
        counters_per_run,
    )
    deduped_df = remove_windows(
        docs,
        candidates,
        windowing,
        partial(_find_unique_windows, size=min_words),
        crowd,
    )
    cut = F.col("cut")
    kept_text = cut.kept.cast("string")
    return unwrap_columns(
        deduped_df,
        n_words=cut.n_units,
        n_removed=cut.n_removed,
        removed_spans=cut.removed_spans,
        kept_text=kept_text,
    )


def find_candidate_repeats(
    runs: DataFrame, depth: int, counters_per_run: float
) -> DataFrame:
    """Return the runs with an estimated count of at least two: all true repeats plus a few false positives."""
    num_runs = runs.count()
    num_shards = max(
        2 * shuffle_partitions(runs.sparkSession), math.ceil(num_runs / _RUNS_PER_SHARD)
    )
    sketch = _CountMinSketch(
        depth, width=1 + int(counters_per_run * num_runs / num_shards)
    )
    anchor_shard = random_index(num_shards, "shard", "anchor")
    partial_sketches = runs.select(anchor_shard.alias("shard"), "anchor").mapInArrow(
        sketch.count, "shard long, cells array<int>, counts array<tinyint>"
    )
    # Runs flagged as echo need no estimate, so spread them across all shards to avoid skew from hot anchors.
    sharded_runs = runs.withColumn(
        "shard",
        F.when(F.col("echo"), random_index(num_shards, "any", *KEY, "start")).otherwise(
            anchor_shard
        ),
    )
    cogrouped = partial_sketches.groupBy("shard").cogroup(sharded_runs.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda sketches, shard_runs: sketch.sift(sketches, shard_runs), RUN_SCHEMA
    )


@dataclass(frozen=True)
class _CountMinSketch:
    """Dimensions of one sketch shard: ``depth`` rows of ``width`` counters. Only counts up to two are needed."""

    depth: int
    width: int

    def cells(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's counter index in every sketch row, using multiply-shift hashing."""
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 64, size=(self.depth, 1), dtype=np.uint64
            )
            | 1
        )
        columns = (multipliers * anchors.view(np.uint64) >> 32).astype(
            np.int64
        ) % self.width
        return columns + self.width * np.arange(self.depth)[:, None]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a partition's sketch in sparse form, yielding the non-zero counters of each shard."""
        cells_per_shard = self.depth * self.width
        while chunk := list(islice(batches, _BATCHES_PER_SKETCH)):
            runs = pa.concat_batches(chunk)
            global_cells = runs["shard"].to_numpy() * cells_per_shard + self.cells(
                runs["anchor"].to_numpy()
            )
            global_cells, counts = np.unique(global_cells, return_counts=True)
            shard_ids, cells = np.divmod(global_cells, cells_per_shard)
            shard_starts = find_run_starts(shard_ids)
            sizes = np.diff(shard_starts, append=len(cells))
            list_arrays = [
                to_list_array(values, sizes)
                for values in (
                    cells.astype(np.int32),
                    counts.clip(0, 2).astype(np.int8),
                )
            ]
            yield pa.record_batch(
                [shard_ids[shard_starts], *list_arrays], ["shard", "cells", "counts"]
            )

    def sift(self, sketches: pa.Table, runs: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and keep runs with an estimated count above one or the ``echo`` flag."""
        counters = np.zeros(self.depth * self.width, np.int32)
        cells, counts = (
            pc.list_flatten(sketches[name]).to_numpy().astype(np.int32)
            for name in ("cells", "counts")
        )
        np.add.at(counters, cells, counts)
        estimates = counters[self.cells(runs["anchor"].to_numpy())].min(axis=0)
        return runs.select(RUN_COLUMNS).filter(
            (estimates > 1) | runs["echo"].to_numpy()
        )


def _find_unique_windows(excerpts: Excerpts, size: int) -> np.ndarray:
    """Group windows by exact word sequence and return a mask of those that occur at only one position."""
    word_ids = (
        pc.split_pattern(excerpts.batch["excerpt"], " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_indices, group_ids = np.unique(
        excerpts.window_strings(word_ids, size), return_index=True, return_inverse=True
    )
    positions = excerpts.positions()
    is_duplicate = excerpts.per_window("recurs") | (
        positions != positions[first_indices][group_ids]
    )
    return np.bincount(group_ids, is_duplicate)[group_ids] == 0
