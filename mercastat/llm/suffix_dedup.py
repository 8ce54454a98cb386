"""Suffix array deduplication that keeps the first occurrence of each byte string, using longest previous factors.

The earlier suffix with the longest common prefix (LCP) with a given suffix is at its previous or next smaller position
in the suffix array (Crochemore and Ilie 2008). Only the first ``min_bytes`` of a suffix matter here, and suffixes that
share that prefix have the same anchor, so the array is built in independent chunks of a few anchors each.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.llm.documents import KEY, with_document_key, unwrap_columns
from mercastat.llm.passages import (
    RUN_COLUMNS,
    RUN_SCHEMA,
    Excerpts,
    Windowing,
    build_anchored_runs,
    remove_windows,
)


def remove_later_copies(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 4096
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by offset; matches may overlap but never span documents. Null ids sort
    first, and different texts with the same id are ordered by hash. Shorter texts are kept in full, and duplicate rows
    do not match each other. ``crowd`` limits the runs sorted together and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (byte offsets ``[start, stop)``) and ``kept_bytes``,
    which is binary because a span boundary may split a multi-byte character.
    """
    windowing = Windowing(
        min_bytes, bytes, bytes, b"", partial(np.frombuffer, dtype=np.uint8)
    )
    docs = with_document_key(docs)
    candidates = (
        build_anchored_runs(docs, windowing)
        .repartition("anchor", F.when(F.col("echo"), F.xxhash64(*KEY, "start")))
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_repeated_anchors, RUN_SCHEMA)
    )
    deduped_df = remove_windows(
        docs,
        candidates,
        windowing,
        partial(_find_first_occurrences, size=min_bytes),
        crowd,
    )
    cut = F.col("cut")
    return unwrap_columns(
        deduped_df,
        n_bytes=cut.n_units,
        n_removed=cut.n_removed,
        removed_spans=cut.removed_spans,
        kept_bytes=cut.kept,
    )


def _filter_repeated_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        # Keep the first and last run, which may have a duplicate in another batch; false positives are dropped later.
        same_anchor = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
        is_known_repeat = np.asarray(batch["echo"]) | np.asarray(batch["echoed"])
        yield batch.select(RUN_COLUMNS).filter(
            same_anchor[:-1] | same_anchor[1:] | is_known_repeat
        )


def _find_first_occurrences(excerpts: Excerpts, size: int) -> np.ndarray:
    suffixes = excerpts.window_strings(
        np.frombuffer(b"".join(excerpts.texts), np.uint8), size
    )
    return longest_previous_factors(suffixes, excerpts.positions()) < size


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each fixed-width suffix's maximum LCP length with any suffix at a smaller position."""
    order = np.argsort(suffixes, kind="stable")
    sorted_bytes = suffixes[order].view(np.uint8).reshape(len(order), -1)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    adjacent_lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_bytes.shape[1]
    )
    previous_lcp = _lcp_with_previous_smaller(positions[order], adjacent_lcp)
    next_lcp = _lcp_with_previous_smaller(positions[order[::-1]], adjacent_lcp[::-1])[
        ::-1
    ]
    factors = np.empty_like(previous_lcp)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position, using pointer jumping.

    ``adjacent_lcp`` holds the LCP lengths of adjacent suffixes; for any other pair it is the range minimum between them.
    """
    nearest = np.arange(len(positions)) - 1
    lcp = np.concatenate([[0], adjacent_lcp])
    active = np.arange(len(positions))
    while len(
        active := active[
            (lcp[active] > 0) & (positions[nearest[active]] >= positions[active])
        ]
    ):
        skipped = nearest[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        nearest[active] = nearest[skipped]
    return lcp
